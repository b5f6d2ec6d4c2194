"""Batch jobs over the raw message archive: cleaning, KPIs and data-quality reports.

Each job takes a session and the folder holding the tables, and returns a
DataFrame; nothing is collected.  Times are handled in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import ingest, kpi, quality, transform
from plantpulse.operators.joins import keep_enabled
from plantpulse.session import pin_utc
from plantpulse.sources.sinks import write_snapshot
from plantpulse.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "sensor_messages")


def clean(spark: SparkSession, root: str, keep_arrival: bool = False) -> DataFrame:
    """Valid readings of the accepted records, each once, optionally with ``arrival_ts``.

    Copies of a record are equal, so they are removed after decoding, when only narrow
    valid rows are left to shuffle.
    """
    keep = ("arrival_ts",) if keep_arrival else ()
    decoded = ingest.decode_messages(ingest.filter_topics(_messages(spark, root)), keep)
    return ingest.filter_valid(decoded).dropDuplicates(list(ingest.RECORD_KEY))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct record decoded into typed reading fields (NULL when unusable)."""
    return ingest.decode_messages(_messages(spark, root)).dropDuplicates(list(ingest.RECORD_KEY))


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per broker record with the number of stored copies."""
    c = ingest.count_copies(_messages(spark, root))
    return c.select("msg_partition", "msg_offset", "msg_key", "topic", "payload", "arrival_ts", "copies")


def filter_topics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records published on the accepted plant1 temperature and vibration topics."""
    msgs = ingest.filter_topics(_messages(spark, root)).select("msg_partition", "msg_offset", "topic")
    return msgs.dropDuplicates(list(ingest.RECORD_KEY))


def drop_malformed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed payloads pass unchanged; the rest are written to a quarantine snapshot."""
    msgs = ingest.distinct_records(_messages(spark, root))
    rejected = ingest.malformed_messages(msgs).select(*ingest.RECORD_KEY, "topic", "reason", "arrival_ts", "payload")
    write_snapshot(rejected, spark, "malformed_quarantine")
    return ingest.drop_malformed(msgs).select("msg_partition", "msg_offset", "payload")


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded accepted readings of a known sensor type with a plausible value."""
    return clean(spark, root)


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records per first failed validation step, or acceptance."""
    return ingest.validation_report(_messages(spark, root))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write every rejected record with its reason and raw payload to a quarantine table."""
    return write_snapshot(ingest.rejected_messages(_messages(spark, root)), spark, "quarantine")


def minute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide one-minute mean per sensor type with its unit: the KPI table."""
    return kpi.window_kpi(clean(spark, root), "1 minute")


def hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide hourly mean, minimum and maximum per sensor type."""
    return kpi.window_kpi(clean(spark, root), "1 hour", extremes=True)


def machine_minute_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-minute mean per machine and sensor type."""
    return kpi.window_kpi(clean(spark, root), "1 minute", by=["machine_id", "sensor_type"])


def daily_machine_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily count, minimum, maximum and mean per machine and sensor type."""
    return kpi.daily_stats(clean(spark, root))


def downsample_history(spark: SparkSession, root: str, keep: str = "1 day") -> DataFrame:
    """Recent readings raw, older ones as one-minute means per series."""
    r = clean(spark, root).filter(F.col("ts").isNotNull())
    return kpi.downsample_history(r, r.agg(F.max("ts")).scalar(), keep=keep)


def sensor_series(spark: SparkSession, root: str, sensor_type: str = "temperature") -> DataFrame:
    """Dashboard curve points of one sensor type (a curve per machine)."""
    r = clean(spark, root).filter(F.col("ts").isNotNull() & (F.col("sensor_type") == sensor_type))
    return r.select("msg_partition", "msg_offset", "machine_id", "ts", "value")


def smoothed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each series smoothed with its machine's inertia factor from the registry."""
    r = clean(spark, root).filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    registry = read_table(spark, root, "machine_registry")
    s = transform.smooth_series(transform.with_alpha(r, registry), ["ts", "msg_partition", "msg_offset"])
    return s.select("msg_partition", "msg_offset", "machine_id", "sensor_type", "ts", "value", "alpha", "smoothed")


def approx_reading_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly median, 95th and 99th percentile per sensor type."""
    return kpi.hourly_quantiles(clean(spark, root), "value", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], "readings")


def approx_reporting_machines(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct machines per sensor type and hour."""
    return kpi.hourly_distinct_machines(clean(spark, root))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings arriving after the 30-second allowance has closed their minute window."""
    return quality.late_readings(clean(spark, root, keep_arrival=True))


def reading_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Series instants reported more than once."""
    return quality.reading_duplicates(clean(spark, root))


def unregistered_machine_readings(spark: SparkSession, root: str) -> DataFrame:
    """Machines with valid readings but no registry entry."""
    return quality.unregistered_machines(clean(spark, root), read_table(spark, root, "machine_registry"))


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Interruptions longer than 10 seconds in each sensor series."""
    return quality.series_gaps(clean(spark, root))


def encode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings turned back into wire messages."""
    return transform.encode_readings(clean(spark, root))


def clamp_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded accepted readings clipped into the physical limits."""
    decoded = ingest.decode_messages(ingest.filter_topics(_messages(spark, root)))
    c = transform.clamp_readings(decoded.dropDuplicates(list(ingest.RECORD_KEY)))
    return c.select("msg_partition", "msg_offset", "machine_id", "sensor_type", "ts", "value", "clipped")


def readings_of_enabled_machines(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings of registered, enabled machines."""
    return keep_enabled(clean(spark, root), read_table(spark, root, "machine_registry"))


def machine_state_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Operating-state intervals (online, maintenance, offline, ...) per machine from status messages."""
    status = ingest.decode_status(_messages(spark, root)).dropDuplicates(list(ingest.RECORD_KEY))
    return quality.state_intervals(status)


def readings_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings labelled with their machine's recorded operating state at the reading time."""
    status = ingest.decode_status(_messages(spark, root)).dropDuplicates(list(ingest.RECORD_KEY))
    r = clean(spark, root).select("msg_partition", "msg_offset", "machine_id", "sensor_type", "ts", "value")
    return quality.readings_with_state(r, quality.state_intervals(status))
