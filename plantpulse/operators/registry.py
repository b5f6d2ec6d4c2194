"""Machine registry and alert threshold maintenance.

The service changes one row per request; here a whole DataFrame of requests
is applied and the new snapshot returned, with ``now`` a parameter so results
repeat.  Machine ids match as exact text.  Requests act in
``(requested_at, request_id)`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.operators.scan import last_before, running_totals

REGISTRY_COLUMNS = [
    "machine_id",
    "machine_type",
    "enabled",
    "target_temp",
    "target_vib",
    "alpha_temp",
    "alpha_vib",
    "created_at",
    "updated_at",
]
THRESHOLD_COLUMNS = ["id", "machine_id", "sensor_type", "threshold", "updated_at"]

# Defaults of a newly registered machine and of the seeded configuration.
DEFAULT_ALPHA_TEMP = 0.05
DEFAULT_ALPHA_VIB = 0.2
DEFAULT_TARGET_TEMP = 95.0
DEFAULT_TARGET_VIB = 1.2
DEFAULT_MACHINE_TYPE = "pipe"
DEFAULT_THRESHOLD = 0.7


def ts_lit(now: dt.datetime | str) -> Column:
    """A timestamp literal; strings are ISO-8601 and read as UTC when zone-less."""
    if isinstance(now, str):
        text = now if now.endswith("Z") or "+" in now[10:] else now + "Z"
        return F.lit(text).cast("timestamp")
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.lit(now.isoformat()).cast("timestamp")


def _order() -> Column:
    return F.struct(F.col("requested_at"), F.col("request_id"))


def _flip(enabled: Column, flips: Column) -> Column:
    """Negate ``enabled`` for an odd number of flips; NULL stays NULL."""
    odd = F.coalesce(flips, F.lit(0)) % 2 == 1
    return F.when(odd, ~enabled).otherwise(enabled)


def change_log(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """What each request did to the registry as it stood at that moment.

    The last ``add`` or ``delete`` before a request decides whether its machine was there,
    and the toggles since then decide its flag; both are found by scans that spread a
    machine with very many requests over several tasks.
    """
    keys, order = ["machine_id"], ["requested_at", "request_id"]
    toggle, add, delete = (F.col("action") == a for a in ("toggle", "add", "delete"))
    counted = running_totals(changes, keys, [F.col(c) for c in order], {"_toggles": toggle.cast("long")})
    settled = F.when(add | delete, F.struct(add.alias("present"), F.col("_toggles").alias("toggles")))
    placed = last_before(counted, keys, order, settled, "_settled")
    known = registry.select("machine_id", F.lit(True).alias("_registered"), F.col("enabled").alias("_enabled"))
    found = placed.join(known, "machine_id", "left")

    first = F.col("_settled").isNull()
    present = F.when(first, F.col("_registered").isNotNull()).otherwise(F.col("_settled.present"))
    since = F.col("_toggles") - F.coalesce("_settled.toggles", F.lit(0))
    before = F.when(present, _flip(F.when(first, F.col("_enabled")).otherwise(F.lit(True)), since))
    outcome = (
        F.when(add, F.when(present, "updated").otherwise("inserted"))
        .when(toggle, F.when(present, "toggled").otherwise("not found"))
        .when(delete, F.when(present, "deleted").otherwise("unchanged"))
        .otherwise("ignored")
    )
    after = F.when(add, F.lit(True)).when(toggle, ~before).when(delete, F.lit(None)).otherwise(before)
    return found.select("request_id", "requested_at", "action", "machine_id", outcome.alias("outcome"), after.alias("enabled_after"))


def upsert_machines(registry: DataFrame, changes: DataFrame, now) -> DataFrame:
    """Apply all ``add`` requests at once.

    New id: machine type of its first add, targets of its last, enabled, default
    alphas, ``created_at = updated_at = now``.  Known id: targets of its last add
    and enabled; type, alphas and both times stay.
    """
    adds = (
        changes.filter(F.col("action") == "add")
        .groupBy("machine_id")
        .agg(
            F.min_by("machine_type", _order()).alias("_type"),
            F.max_by(F.struct("target_temp", "target_vib"), _order()).alias("_last"),
        )
    )
    j = registry.withColumn("_reg", F.lit(True)).join(adds, "machine_id", "full_outer")
    known = F.col("_reg").isNotNull()
    touched = F.col("_last").isNotNull()
    now_c = ts_lit(now)
    return j.select(
        "machine_id",
        F.when(known, F.col("machine_type")).otherwise(F.col("_type")).alias("machine_type"),
        F.when(touched, F.lit(True)).otherwise(F.col("enabled")).alias("enabled"),
        F.when(touched, F.col("_last.target_temp")).otherwise(F.col("target_temp")).alias("target_temp"),
        F.when(touched, F.col("_last.target_vib")).otherwise(F.col("target_vib")).alias("target_vib"),
        F.when(known, F.col("alpha_temp")).otherwise(F.lit(DEFAULT_ALPHA_TEMP)).alias("alpha_temp"),
        F.when(known, F.col("alpha_vib")).otherwise(F.lit(DEFAULT_ALPHA_VIB)).alias("alpha_vib"),
        F.when(known, F.col("created_at")).otherwise(now_c).alias("created_at"),
        F.when(known, F.col("updated_at")).otherwise(now_c).alias("updated_at"),
    )


def delete_machines(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove machines named by ``delete`` requests; unknown ids do nothing."""
    ids = changes.filter(F.col("action") == "delete").select("machine_id").distinct()
    return registry.join(ids, "machine_id", "left_anti")


def toggle_machines(registry: DataFrame, changes: DataFrame, now) -> DataFrame:
    """Negate ``enabled`` for an odd number of toggle requests and stamp ``updated_at``."""
    toggles = changes.filter(F.col("action") == "toggle").groupBy("machine_id").agg(F.count(F.lit(1)).alias("_n"))
    j = registry.join(toggles, "machine_id", "left")
    hit = F.col("_n").isNotNull()
    return j.select(
        *[
            _flip(F.col("enabled"), F.col("_n")).alias("enabled")
            if c == "enabled"
            else F.when(hit, ts_lit(now)).otherwise(F.col("updated_at")).alias("updated_at")
            if c == "updated_at"
            else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def unknown_toggle_ids(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Toggle requests naming machines absent from the registry, per id."""
    return (
        changes.filter(F.col("action") == "toggle")
        .join(registry.select("machine_id"), "machine_id", "left_anti")
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at"))
    )


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay add, toggle and delete requests in order; ``now`` is each request's time.

    Requests for different ids are independent, and one id's outcome has a
    closed form, so no sequential loop is needed:

    * only requests after the id's last delete matter;
    * the id exists at the end if it was registered and never deleted, or an
      add follows (the first such add creates it);
    * ``enabled`` is true after the last add (or the registered value without
      adds), negated by each later toggle;
    * ``updated_at`` is the last toggle on the existing machine, else its
      creation time or the registered value.

    Everything is aggregations per id and joins on id.
    """
    reqs = changes.withColumn("_o", _order())
    deletes = reqs.filter(F.col("action") == "delete").groupBy("machine_id").agg(F.max("_o").alias("_del"))
    live = reqs.join(deletes, "machine_id", "left").filter(F.col("_del").isNull() | (F.col("_o") > F.col("_del")))
    adds = (
        live.filter(F.col("action") == "add")
        .groupBy("machine_id")
        .agg(
            F.min(F.struct("_o", "machine_type", "requested_at")).alias("_first"),
            F.max(F.struct("_o", "target_temp", "target_vib")).alias("_last"),
        )
    )
    reg_ids = registry.select("machine_id", F.lit(True).alias("_reg"))
    ids = (
        changes.select("machine_id")
        .distinct()
        .join(deletes, "machine_id", "left")
        .join(adds, "machine_id", "left")
        .join(reg_ids, "machine_id", "left")
    )
    initially = F.col("_del").isNull() & F.col("_reg").isNotNull()
    created = ~initially & F.col("_first").isNotNull()
    per_id = ids.select(
        "machine_id",
        "_first",
        "_last",
        initially.alias("_initially"),
        created.alias("_created"),
        F.when(created, F.col("_first._o")).alias("_begin"),
        F.col("_last._o").alias("_reset"),
    )
    toggles = (
        live.filter(F.col("action") == "toggle")
        .join(per_id.select("machine_id", "_initially", "_created", "_begin", "_reset"), "machine_id")
        .filter(F.col("_initially") | (F.col("_created") & (F.col("_o") > F.col("_begin"))))
        .groupBy("machine_id")
        .agg(
            F.count_if(F.col("_reset").isNull() | (F.col("_o") > F.col("_reset"))).alias("_flips"),
            F.max("requested_at").alias("_last_toggle"),
        )
    )
    state = per_id.join(toggles, "machine_id", "left")
    j = registry.join(state, "machine_id", "full_outer")
    untouched = F.col("_initially").isNull()  # id never named by a request
    has_add = F.col("_last").isNotNull()
    enabled_base = F.when(has_add, F.lit(True)).otherwise(F.col("enabled"))
    out = j.filter(untouched | F.col("_initially") | F.col("_created")).select(
        "machine_id",
        F.when(F.col("_created"), F.col("_first.machine_type")).otherwise(F.col("machine_type")).alias("machine_type"),
        F.when(untouched, F.col("enabled")).otherwise(_flip(enabled_base, F.col("_flips"))).alias("enabled"),
        F.when(has_add, F.col("_last.target_temp")).otherwise(F.col("target_temp")).alias("target_temp"),
        F.when(has_add, F.col("_last.target_vib")).otherwise(F.col("target_vib")).alias("target_vib"),
        F.when(F.col("_created"), F.lit(DEFAULT_ALPHA_TEMP)).otherwise(F.col("alpha_temp")).alias("alpha_temp"),
        F.when(F.col("_created"), F.lit(DEFAULT_ALPHA_VIB)).otherwise(F.col("alpha_vib")).alias("alpha_vib"),
        F.when(F.col("_created"), F.col("_first.requested_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.coalesce(
            F.col("_last_toggle"),
            F.when(F.col("_created"), F.col("_first.requested_at")).otherwise(F.col("updated_at")),
        ).alias("updated_at"),
    )
    return out


def set_global_threshold(thresholds: DataFrame, value: float | None, now) -> DataFrame:
    """Set every global row (both scopes NULL) to ``value``; insert nothing.

    A value outside [0, 1] (or NULL) is refused with ``ValueError``.
    """
    if value is None or not (0.0 <= float(value) <= 1.0):
        raise ValueError(f"threshold must lie in [0, 1], got {value!r}")
    is_global = F.col("machine_id").isNull() & F.col("sensor_type").isNull()
    return thresholds.withColumns(
        {
            "threshold": F.when(is_global, F.lit(float(value))).otherwise(F.col("threshold")),
            "updated_at": F.when(is_global, ts_lit(now)).otherwise(F.col("updated_at")),
        }
    ).select(*THRESHOLD_COLUMNS)


def seed_machines(registry: DataFrame, now, machine_id: str = "pipe-00-0001") -> DataFrame:
    """Add the default machine when no row has exactly its id (idempotent)."""
    spark = registry.sparkSession
    now_c = ts_lit(now)
    row = spark.range(1).select(
        F.lit(machine_id).alias("machine_id"),
        F.lit(DEFAULT_MACHINE_TYPE).alias("machine_type"),
        F.lit(True).alias("enabled"),
        F.lit(DEFAULT_TARGET_TEMP).alias("target_temp"),
        F.lit(DEFAULT_TARGET_VIB).alias("target_vib"),
        F.lit(DEFAULT_ALPHA_TEMP).alias("alpha_temp"),
        F.lit(DEFAULT_ALPHA_VIB).alias("alpha_vib"),
        now_c.alias("created_at"),
        now_c.alias("updated_at"),
    )
    missing = row.join(registry.select("machine_id"), "machine_id", "left_anti")
    return registry.select(*REGISTRY_COLUMNS).unionByName(missing)


def seed_thresholds(thresholds: DataFrame, now, value: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add a global row with the next id when no row has both scopes NULL (idempotent)."""
    stats = thresholds.agg(
        F.coalesce(F.max("id"), F.lit(0)).alias("_max"),
        F.count_if(F.col("machine_id").isNull() & F.col("sensor_type").isNull()).alias("_globals"),
    )
    row = stats.filter(F.col("_globals") == 0).select(
        (F.col("_max") + 1).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("machine_id"),
        F.lit(None).cast("string").alias("sensor_type"),
        F.lit(float(value)).alias("threshold"),
        ts_lit(now).alias("updated_at"),
    )
    return thresholds.select(*THRESHOLD_COLUMNS).unionByName(row)


def global_threshold(thresholds: DataFrame, default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The global row with the lowest id: its threshold (``default`` when absent or NULL) and id."""
    g = thresholds.filter(F.col("machine_id").isNull() & F.col("sensor_type").isNull())
    first = g.agg(F.min_by(F.struct("threshold", "id"), "id").alias("r"))
    return first.select(
        F.coalesce(F.col("r.threshold"), F.lit(default)).alias("threshold"), F.col("r.id").alias("source_id")
    )


def enabled_machines(registry: DataFrame) -> DataFrame:
    return registry.filter(F.col("enabled") == F.lit(True)).select(
        "machine_id", "target_temp", "target_vib", "alpha_temp", "alpha_vib"
    )


def active_machine_count(registry: DataFrame) -> DataFrame:
    """Always one row: the number of enabled machines."""
    return registry.agg(F.count_if(F.col("enabled") == F.lit(True)).cast("bigint").alias("machines"))


def list_machines(registry: DataFrame) -> DataFrame:
    return registry.select(
        "machine_id", "machine_type", "enabled", "target_temp", "target_vib", "alpha_temp", "alpha_vib"
    ).orderBy("machine_id")
