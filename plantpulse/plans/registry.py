"""Jobs over the machine registry, its change requests and the alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.operators import registry as reg
from plantpulse.session import pin_utc
from plantpulse.sources.sinks import write_snapshot
from plantpulse.sources.tables import read_table

# Time stamped on rows changed by the one-shot maintenance jobs below.
DEFAULT_NOW = "2026-03-05T00:00:00Z"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, name)


def apply_machine_changes(spark: SparkSession, root: str) -> DataFrame:
    """Replay all requests in order and write the new registry snapshot.

    Toggles of machines that were not registered at that moment are reported in a snapshot of their own.
    """
    registry, changes = _read(spark, root, "machine_registry"), _read(spark, root, "machine_changes")
    write_snapshot(reg.change_log(registry, changes).filter("outcome = 'not found'"), spark, "unknown_toggles")
    return write_snapshot(reg.apply_changes(registry, changes), spark, "machine_registry")


def machine_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every registry request, and the machine's enabled flag right after it."""
    return reg.change_log(_read(spark, root, "machine_registry"), _read(spark, root, "machine_changes"))


def upsert_machines(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """All add requests applied at once."""
    return reg.upsert_machines(_read(spark, root, "machine_registry"), _read(spark, root, "machine_changes"), now)


def delete_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines named by delete requests removed."""
    return reg.delete_machines(_read(spark, root, "machine_registry"), _read(spark, root, "machine_changes"))


def toggle_machines(spark: SparkSession, root: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Enabled flags flipped by toggle requests."""
    return reg.toggle_machines(_read(spark, root, "machine_registry"), _read(spark, root, "machine_changes"), now)


def unknown_toggle_ids(spark: SparkSession, root: str) -> DataFrame:
    """Toggle requests naming unregistered machines."""
    return reg.unknown_toggle_ids(_read(spark, root, "machine_registry"), _read(spark, root, "machine_changes"))


def set_global_threshold(spark: SparkSession, root: str, value: float = 0.8, now: str = DEFAULT_NOW) -> DataFrame:
    """The thresholds table with every global row set to ``value``."""
    return reg.set_global_threshold(_read(spark, root, "alert_thresholds"), value, now)


def seed_defaults(spark: SparkSession, root: str, now: str = DEFAULT_NOW, machine_id: str = "pipe-00-0001") -> DataFrame:
    """Seed the default machine and global threshold when absent; both written as snapshots."""
    thresholds = reg.seed_thresholds(_read(spark, root, "alert_thresholds"), now)
    write_snapshot(thresholds, spark, "alert_thresholds")
    machines = reg.seed_machines(_read(spark, root, "machine_registry"), now, machine_id)
    return write_snapshot(machines, spark, "machine_registry")


def global_threshold(spark: SparkSession, root: str) -> DataFrame:
    """The threshold in force: lowest-id global row, or 0.7."""
    return reg.global_threshold(_read(spark, root, "alert_thresholds"))


def enabled_machines(spark: SparkSession, root: str) -> DataFrame:
    """Enabled machines with set points and smoothing factors."""
    return reg.enabled_machines(_read(spark, root, "machine_registry"))


def active_machine_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of enabled machines, always one row."""
    return reg.active_machine_count(_read(spark, root, "machine_registry"))


def list_machines(spark: SparkSession, root: str) -> DataFrame:
    """The registry as the configuration page lists it, sorted by id."""
    return reg.list_machines(_read(spark, root, "machine_registry"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.  Tests compare jobs with it.
_NOW = "TIMESTAMPTZ '2026-03-05 00:00:00+00'"
ENABLED_MACHINES_SQL = """
SELECT machine_id, target_temp, target_vib, alpha_temp, alpha_vib FROM machine_registry WHERE enabled
"""
ACTIVE_MACHINE_COUNT_SQL = "SELECT COUNT(*) FILTER (WHERE enabled) AS machines FROM machine_registry"
LIST_MACHINES_SQL = """
SELECT machine_id, machine_type, enabled, target_temp, target_vib, alpha_temp, alpha_vib
FROM machine_registry ORDER BY machine_id
"""
GLOBAL_THRESHOLD_SQL = """
WITH g AS (SELECT id, threshold FROM alert_thresholds WHERE machine_id IS NULL AND sensor_type IS NULL
           ORDER BY id LIMIT 1)
SELECT COALESCE((SELECT threshold FROM g), 0.7) AS threshold, (SELECT id FROM g) AS source_id
"""
DELETE_MACHINES_SQL = """
SELECT * FROM machine_registry
WHERE machine_id NOT IN (SELECT machine_id FROM machine_changes WHERE action = 'delete')
"""
TOGGLE_MACHINES_SQL = f"""
WITH t AS (SELECT machine_id, COUNT(*) AS n FROM machine_changes WHERE action = 'toggle' GROUP BY machine_id)
SELECT m.machine_id, m.machine_type, CASE WHEN t.n % 2 = 1 THEN NOT m.enabled ELSE m.enabled END AS enabled,
       m.target_temp, m.target_vib, m.alpha_temp, m.alpha_vib, m.created_at,
       CASE WHEN t.n IS NOT NULL THEN {_NOW} ELSE m.updated_at END AS updated_at
FROM machine_registry m LEFT JOIN t ON t.machine_id = m.machine_id
"""
UNKNOWN_TOGGLE_IDS_SQL = """
SELECT machine_id, COUNT(*) AS requests, MIN(requested_at) AS first_requested_at FROM machine_changes
WHERE action = 'toggle' AND machine_id NOT IN (SELECT machine_id FROM machine_registry) GROUP BY machine_id
"""
UPSERT_MACHINES_SQL = f"""
WITH a AS (SELECT * FROM machine_changes WHERE action = 'add'),
f AS (SELECT DISTINCT machine_id,
        FIRST_VALUE(machine_type) OVER w AS first_type,
        LAST_VALUE(target_temp) OVER w AS tt, LAST_VALUE(target_vib) OVER w AS tv
      FROM a WINDOW w AS (PARTITION BY machine_id ORDER BY requested_at, request_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
SELECT COALESCE(m.machine_id, f.machine_id) AS machine_id,
       CASE WHEN m.machine_id IS NOT NULL THEN m.machine_type ELSE f.first_type END AS machine_type,
       CASE WHEN f.machine_id IS NOT NULL THEN TRUE ELSE m.enabled END AS enabled,
       CASE WHEN f.machine_id IS NOT NULL THEN f.tt ELSE m.target_temp END AS target_temp,
       CASE WHEN f.machine_id IS NOT NULL THEN f.tv ELSE m.target_vib END AS target_vib,
       CASE WHEN m.machine_id IS NOT NULL THEN m.alpha_temp ELSE 0.05 END AS alpha_temp,
       CASE WHEN m.machine_id IS NOT NULL THEN m.alpha_vib ELSE 0.2 END AS alpha_vib,
       CASE WHEN m.machine_id IS NOT NULL THEN m.created_at ELSE {_NOW} END AS created_at,
       CASE WHEN m.machine_id IS NOT NULL THEN m.updated_at ELSE {_NOW} END AS updated_at
FROM machine_registry m FULL OUTER JOIN f ON m.machine_id = f.machine_id
"""
SET_GLOBAL_THRESHOLD_SQL = f"""
SELECT id, machine_id, sensor_type,
       CASE WHEN machine_id IS NULL AND sensor_type IS NULL THEN 0.8 ELSE threshold END AS threshold,
       CASE WHEN machine_id IS NULL AND sensor_type IS NULL THEN {_NOW} ELSE updated_at END AS updated_at
FROM alert_thresholds
"""
SEED_DEFAULTS_SQL = f"""
SELECT * FROM machine_registry
UNION ALL
SELECT 'pipe-00-0001', 'pipe', TRUE, 95.0, 1.2, 0.05, 0.2, {_NOW}, {_NOW}
WHERE NOT EXISTS (SELECT 1 FROM machine_registry WHERE machine_id = 'pipe-00-0001')
"""

REFERENCE_SQL = {
    "enabled_machines": ENABLED_MACHINES_SQL,
    "active_machine_count": ACTIVE_MACHINE_COUNT_SQL,
    "list_machines": LIST_MACHINES_SQL,
    "global_threshold": GLOBAL_THRESHOLD_SQL,
    "delete_machines": DELETE_MACHINES_SQL,
    "toggle_machines": TOGGLE_MACHINES_SQL,
    "unknown_toggle_ids": UNKNOWN_TOGGLE_IDS_SQL,
    "upsert_machines": UPSERT_MACHINES_SQL,
    "set_global_threshold": SET_GLOBAL_THRESHOLD_SQL,
    "seed_defaults": SEED_DEFAULTS_SQL,
}
