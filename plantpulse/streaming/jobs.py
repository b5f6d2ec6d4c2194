"""Structured Streaming jobs of the live pipeline.

Offline, the broker subscription is a file stream over the message archive
folder (each new file is one more slice of the topic).  Records are stored once
each, however late they come; KPIs and scores are computed from the stored
readings, read as a stream.  Each query has its own checkpoint; checkpoints are
never deleted here.

The ``(spark, root)`` job functions run a query to completion over what is
available (``availableNow``) and return the stored result.  Given the ``paths`` of an
earlier run, they go on where it stopped and grow the same table.
"""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from plantpulse import schemas
from plantpulse.functions.timeparse import utc_date
from plantpulse.operators import alerts as alert_ops
from plantpulse.operators import ingest, kpi, quality
from plantpulse.operators import model as mdl
from plantpulse.operators.features import LAGS
from plantpulse.operators.joins import keep_enabled
from plantpulse.plans.training import trained_model
from plantpulse.session import pin_utc, run_dir
from plantpulse.sources.messages import read_messages, write_messages
from plantpulse.sources.sinks import batch_appender, distinct_appender, read_batches, stream_batches
from plantpulse.sources.tables import read_table, read_table_stream, stream_source
from plantpulse.sources.versions import file_system
from plantpulse.streaming import state as st

# Stored bytes that a micro-batch takes, which bounds what a series holds in one task.
MAX_BYTES = 256_000_000
# Messages in a file of a replayed archive, and files that its micro-batches take at most.
FILE_ROWS = 500_000
MOST_FILES = 16
KPIS = "window_start timestamp, sensor_type string, mean_value double, unit string, readings bigint"
LATE_ROWS = (
    "msg_partition int, msg_offset bigint, batch_start timestamp, machine_id string, sensor_type string, "
    "ts timestamp, arrival_ts timestamp, watermark timestamp"
)
MARKS = "batch_start timestamp, newest timestamp"
# Names of the live tables in reports.
SHOWN = {"clean_readings": "readings", "minute_kpis": "kpis", "scores": "scores"}
# Lateness allowance of the KPI windows.
KPI_DELAY = "30 seconds"
# Scoring trigger of the live job.
SCORING_EVERY = "2 seconds"


@dataclass
class StreamPaths:
    """Output and checkpoint folders of one streaming query."""

    output: str
    checkpoint: str

    @classmethod
    def new(cls, spark: SparkSession, job: str) -> StreamPaths:
        base = run_dir(spark, os.path.join("streams", job))
        return cls(os.path.join(base, "output"), os.path.join(base, "checkpoint"))


def await_all(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended; when one fails, stop the others and raise its error."""
    active = list(queries)
    try:
        while active:
            active = [q for q in active if not q.awaitTermination(1)]
    except Exception as exc:
        for q in queries:
            q.stop()
        raise RuntimeError(f"streaming query failed: {exc}") from exc


def accepted_stream(spark: SparkSession, root: str) -> DataFrame:
    """Messages of the accepted topics, read as a stream (copies not yet collapsed)."""
    path, options = stream_source(spark, root, "sensor_messages")
    return ingest.filter_topics(read_messages(spark, "parquet", options | {"maxBytesPerTrigger": str(MAX_BYTES)}, path))


def decoded_stream(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages decoded into reading fields, keeping ``arrival_ts``."""
    return ingest.decode_messages(accepted_stream(spark, root), keep=("arrival_ts",))


def start_distinct(
    records: DataFrame,
    paths: StreamPaths,
    columns: list[str],
    trigger: dict | None = None,
    key: list[str] = ingest.RECORD_KEY,
    time_column: str = "arrival_ts",
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append every distinct record of a stream once; ``columns`` are stored."""
    store = distinct_appender(paths.output, paths.output + "-seen", list(key), time_column, columns, partition_by)
    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", paths.checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _file_sink(df: DataFrame, paths: StreamPaths, name: str, trigger: dict | None, partition_by=None, mode="append"):
    w = (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .queryName(name)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_clean_readings(decoded: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    """Append the valid readings of a decoded stream (with ``arrival_ts``) to the clean readings table."""
    return start_distinct(ingest.filter_valid(decoded), paths, schemas.READINGS.names, trigger)


def stored_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The clean readings table as a stream."""
    return stream_batches(spark, paths.output, schemas.READINGS, MAX_BYTES)


RELAYED = "msg_partition int, msg_offset bigint, topic string, msg_key string, payload binary"


def relay_sensor_messages(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Forward well-formed messages of the accepted topics into one output stream.

    Distinct messages are stored first; the output follows that table.
    """
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "relay")
    distinct = StreamPaths(paths.output + "-distinct", paths.checkpoint + "-distinct")
    columns = ["msg_partition", "msg_offset", "topic", "msg_key", "payload"]
    await_all(start_distinct(ingest.drop_malformed(accepted_stream(spark, root)), distinct, columns))
    await_all(write_messages(stream_batches(spark, distinct.output, RELAYED, MAX_BYTES), paths.checkpoint, "parquet", path=paths.output))
    return spark.read.schema(RELAYED).parquet(paths.output)


def clean_readings_stream(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Decode, validate and append clean readings; returns the stored table."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "clean_readings")
    await_all(start_clean_readings(decoded_stream(spark, root), paths))
    return read_batches(spark, paths.output, schemas.READINGS)


def kpi_stream(readings: DataFrame, width: str = "1 minute", delay: str = KPI_DELAY) -> DataFrame:
    """Windowed fleet means under a lateness allowance; each window is emitted once, when closed.

    ``readings`` is a stream of distinct clean readings (for example the clean
    readings table read as a stream); the watermark is on ``ts``.
    """
    timed = readings.filter(F.col("ts").isNotNull()).withWatermark("ts", delay)
    return kpi.window_kpi(timed, width)


def stream_minute_kpis(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Clean the archive into the readings table, stream that table into KPI windows, return the closed ones."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "minute_kpis")
    clean = StreamPaths(paths.output + "-readings", paths.checkpoint + "-readings")
    await_all(start_clean_readings(decoded_stream(spark, root), clean))
    await_all(_file_sink(kpi_stream(stored_readings(spark, clean)), paths, "minute_kpis", None))
    return spark.read.parquet(paths.output).select(
        "window_start", "sensor_type", "mean_value", "unit", "readings"
    )


def preview_decoded_stream(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Debug stream: print each micro-batch of decoded accepted messages, and keep the distinct ones."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "preview")
    store = distinct_appender(paths.output, paths.output + "-seen", list(ingest.RECORD_KEY), "arrival_ts", schemas.READINGS.names)

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.drop("arrival_ts").show(20, truncate=False)
        store(batch, batch_id)

    q = (
        decoded_stream(spark, root)
        .writeStream.foreachBatch(show)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_all(q)
    return read_batches(spark, paths.output, schemas.READINGS)


def archive_raw_messages(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Archive every distinct record unchanged, partitioned by UTC arrival date."""
    pin_utc(spark)
    messages = read_table_stream(spark, root, "sensor_messages", MAX_BYTES)
    paths = paths or StreamPaths.new(spark, "archive")
    dated = messages.withColumn("arrival_date", utc_date(F.col("arrival_ts")))
    columns = ["msg_partition", "msg_offset", "msg_key", "topic", "payload", "arrival_ts", "arrival_date"]
    await_all(start_distinct(dated, paths, columns, partition_by=["arrival_date"]))
    return read_batches(spark, paths.output, dated.select(columns).schema)


def stage_slices(spark: SparkSession, messages: DataFrame, slices: int) -> tuple[str, int]:
    """Write an archive as files in arrival order, to be replayed as a stream of ``slices`` micro-batches or more.

    A task sorts and writes one file, of about ``FILE_ROWS`` messages at most.  Returns the
    folder, whose files are named so that listing order is arrival order, and the files of a micro-batch.
    """
    path = run_dir(spark, "slices")
    each = -(-messages.count() // (slices * FILE_ROWS)) or 1
    ordered = messages.repartitionByRange(slices * each, "arrival_ts", "msg_partition", "msg_offset").sortWithinPartitions(
        "arrival_ts", "msg_partition", "msg_offset"
    )
    target = os.path.join(path, "sensor_messages.parquet")
    ordered.write.parquet(target)
    _stamp_in_name_order(spark, target)
    return path, min(each, MOST_FILES)


def _stamp_in_name_order(spark: SparkSession, folder: str) -> None:
    """Give the data files rising modification times in name (= range) order.

    A file stream takes files oldest first, and files written by one job share
    nearly the same time.
    """
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(
        str(s.getPath().toString()) for s in fs.listStatus(fs_path) if s.getPath().getName().startswith("part-")
    )
    base = int(fs.getFileStatus(fs_path).getModificationTime())
    for i, name in enumerate(names):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(name), base + 1000 * (i + 1), -1)


def resume_after_restart(spark: SparkSession, root: str, slices: int = 4, stop_after: int = 2) -> DataFrame:
    """Stop the clean-readings stream after ``stop_after`` slices and resume from its checkpoint.

    The archive is replayed one slice per micro-batch; the second run reuses the
    checkpoint of the first, so every reading is stored exactly once.
    """
    pin_utc(spark)
    staged, files = stage_slices(spark, read_table(spark, root, "sensor_messages"), slices)
    src = os.path.join(staged, "sensor_messages.parquet")
    paths = StreamPaths.new(spark, "resume")

    def stream() -> DataFrame:
        msgs = spark.readStream.schema(schemas.SENSOR_MESSAGES).option("maxFilesPerTrigger", str(files)).parquet(src)
        return ingest.decode_messages(ingest.filter_topics(msgs), keep=("arrival_ts",))

    first = start_clean_readings(stream(), paths, {"processingTime": "0 seconds"})
    while first.isActive and len(first.recentProgress) < stop_after:
        first.awaitTermination(0.5)
    first.stop()
    second = start_clean_readings(stream(), paths)
    await_all(second)
    return read_batches(spark, paths.output, schemas.READINGS)


def stream_enabled_machine_readings(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Filter the stored clean readings to enabled machines, re-reading the registry per micro-batch."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "enabled_readings")
    clean = StreamPaths(paths.output + "-readings", paths.checkpoint + "-readings")
    await_all(start_clean_readings(decoded_stream(spark, root), clean))
    store = batch_appender(paths.output)

    def keep(batch: DataFrame, batch_id: int) -> None:
        store(keep_enabled(batch, read_table(spark, root, "machine_registry")), batch_id)

    q = (
        stored_readings(spark, clean)
        .writeStream.foreachBatch(keep)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    await_all(q)
    return read_batches(spark, paths.output, schemas.READINGS)


def _micros(col: str):
    return F.unix_micros(F.col(col)).cast("double")


SCORED = (
    "msg_partition int, msg_offset bigint, ts timestamp, machine_id string, sensor_type string, "
    "value double, prediction double, score double"
)


def score_stream(readings: DataFrame, model) -> DataFrame:
    """Lags carried across micro-batches per series in keyed state, then the model.

    ``readings`` is a stream of distinct clean readings.
    """
    rows = readings.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull()).select(
        "msg_partition", "msg_offset", "machine_id", "sensor_type", "value", F.unix_micros("ts").alias("micros")
    )
    series = ["machine_id", "sensor_type"]
    arrays = {"msg_partition": "int", "msg_offset": "bigint", "value": "double", "micros": "bigint"} | dict.fromkeys(LAGS, "double")
    lagged = rows.groupBy(*series).applyInPandasWithState(
        st.packed(st.lag_features(len(LAGS), ["micros", "msg_partition", "msg_offset"]), series),
        ", ".join([*(f"{c} string" for c in series), *(f"{c} array<{kind}>" for c, kind in arrays.items())]),
        st.LAG_STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ).select(*series, F.inline(F.arrays_zip(*arrays)))
    feats = lagged.withColumns({
        "ts": F.timestamp_micros("micros"),
        "slope_1": F.col("value") - F.col("lag_1"),
        "slope_3": (F.col("value") - F.col("lag_3")) / F.lit(3.0),
    })
    return mdl.score(model, feats).select(
        "msg_partition", "msg_offset", "ts", "machine_id", "sensor_type", "value", "prediction", "score"
    )


def start_stateful(df: DataFrame, paths: StreamPaths, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query whose state has an idle timeout.

    Such a query asks for another micro-batch for ever, even without data, so those
    are switched off for it; timeouts are then handled along with new data.
    """
    spark, setting = df.sparkSession, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return _file_sink(df, paths, name, trigger)
    finally:
        spark.conf.set(setting, before)


def stream_scores(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Score the stored clean readings with lags carried across micro-batches; append scores."""
    pin_utc(spark)
    model = trained_model(spark, root)
    paths = paths or StreamPaths.new(spark, "scores")
    clean = StreamPaths(paths.output + "-readings", paths.checkpoint + "-readings")
    await_all(start_clean_readings(decoded_stream(spark, root), clean))
    await_all(start_stateful(score_stream(stored_readings(spark, clean), model), paths, "scores"))
    return spark.read.schema(SCORED).parquet(paths.output)


def _score_stream_rows(spark: SparkSession, root: str, paths: StreamPaths) -> DataFrame:
    """Stored scores read as a stream, exact repeats collapsed, with numeric order keys."""
    s = read_table_stream(spark, root, "anomaly_scores", MAX_BYTES)
    s = s.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    distinct = StreamPaths(paths.output + "-distinct", paths.checkpoint + "-distinct")
    await_all(start_distinct(s, distinct, s.columns, key=alert_ops.SCORE_COLUMNS, time_column="ts"))
    return stream_batches(spark, distinct.output, s.schema, MAX_BYTES).select(
        "machine_id", "sensor_type", "ts", "value", "score", "prediction", "batch_id",
        _micros("ts").alias("k_ts"), F.col("value").alias("k_v"), F.col("score").alias("k_s"),
        F.col("prediction").alias("k_p"), F.col("batch_id").cast("double").alias("k_b"),
    )


_SCORE_KEYS = ["k_ts", "k_v", "k_s", "k_p", "k_b"]
_SCORE_ROW = (
    "machine_id string, sensor_type string, ts timestamp, value double, score double, prediction double, "
    "batch_id bigint, k_ts double, k_v double, k_s double, k_p double, k_b double"
)


def stream_m_of_n_alarms(spark: SparkSession, root: str, m: int = 3, n: int = 5, paths: StreamPaths | None = None) -> DataFrame:
    """3-of-5 alarms over the score stream, the last scores of each series kept in state."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "m_of_n_alarms")
    rows = _score_stream_rows(spark, root, paths)
    alarms = rows.groupBy("machine_id", "sensor_type").applyInPandasWithState(
        st.m_of_n(m, n, alert_ops.ALERT_THRESHOLD, _SCORE_KEYS),
        _SCORE_ROW + ", hits int, first_of_run boolean",
        st.ALARM_STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ).select("machine_id", "sensor_type", "ts", "score", "hits", "first_of_run")
    await_all(start_stateful(alarms, paths, "m_of_n_alarms"))
    return spark.read.parquet(paths.output)


def stream_onset_alerts(spark: SparkSession, root: str, paths: StreamPaths | None = None) -> DataFrame:
    """Per-series alert onsets over the score stream, the previous score kept in state."""
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "onsets")
    rows = _score_stream_rows(spark, root, paths)
    found = rows.groupBy("machine_id", "sensor_type").applyInPandasWithState(
        st.onsets(alert_ops.ALERT_THRESHOLD, _SCORE_KEYS),
        _SCORE_ROW,
        st.ONSET_STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    ).select("machine_id", "sensor_type", "ts", "score")
    await_all(start_stateful(found, paths, "onsets"))
    return spark.read.parquet(paths.output)


TABLES = ("clean_readings", "minute_kpis", "scores")


def live_paths(home: str) -> dict[str, StreamPaths]:
    """Tables and checkpoints of the live job below its folder."""
    return {n: StreamPaths(os.path.join(home, n), os.path.join(home, "checkpoints", n)) for n in TABLES}


def start_pipeline(decoded: DataFrame, model, home: str) -> dict[str, StreamingQuery]:
    """Start three concurrent queries: clean readings from a decoded stream, and minute KPIs and scores that follow them.

    ``home`` is the folder of their tables and checkpoints; a start with the same folder
    goes on where the last one stopped.  End them with :func:`drain` or await them with
    :func:`await_all`.
    """
    spark, paths, live = decoded.sparkSession, live_paths(home), {"processingTime": "0 seconds"}
    followed = stream_batches(spark, paths["clean_readings"].output, schemas.READINGS)
    return {
        "clean_readings": start_clean_readings(decoded, paths["clean_readings"], live),
        "minute_kpis": _file_sink(kpi_stream(followed), paths["minute_kpis"], "live_minute_kpis", live),
        "scores": start_stateful(score_stream(followed, model), paths["scores"], "live_scores", {"processingTime": SCORING_EVERY}),
    }


def drain(queries: dict[str, StreamingQuery]) -> None:
    """Let running queries handle all that is available, each after those that it follows, then stop all.

    When one fails, the others are stopped and its error is raised.
    """
    try:
        for query in queries.values():
            query.processAllAvailable()
    except Exception as exc:
        raise RuntimeError(f"streaming query failed: {exc}") from exc
    finally:
        for query in queries.values():
            query.stop()


def live_tables(spark: SparkSession, home: str) -> dict[str, DataFrame]:
    """The stored tables of the live job; one that has no rows yet is empty."""
    paths = live_paths(home)
    stored = {"clean_readings": read_batches(spark, paths["clean_readings"].output, schemas.READINGS)}
    for name, schema in (("minute_kpis", KPIS), ("scores", SCORED)):
        fs, folder = file_system(spark, paths[name].output)
        stored[name] = spark.read.schema(schema).parquet(paths[name].output) if fs.exists(folder) else spark.createDataFrame([], schema)
    return stored


def live_monitoring(spark: SparkSession, root: str) -> DataFrame:
    """Run the three live queries over what is available and report rows stored per query."""
    pin_utc(spark)
    home = run_dir(spark, "live")
    drain(start_pipeline(decoded_stream(spark, root), trained_model(spark, root), home))
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("query"), "rows") for n, t in live_tables(spark, home).items()]
    return functools.reduce(DataFrame.unionByName, counts)


def continue_live_monitoring(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Run the live job once for each day of arrivals, always on the same tables, and report how each table grew.

    Each day's messages are put into an inbox that the job reads as a stream, as one
    micro-batch.  Every start takes up the checkpoints of the last one: readings are
    stored once, KPI windows close by the watermark reached so far, and scores go on from
    the kept series.  A run whose day lies in the inbox already adds nothing.  ``home``
    keeps tables, checkpoints and inbox for later calls.
    """
    pin_utc(spark)
    home = home or run_dir(spark, "live-days")
    inbox = os.path.join(home, "inbox")
    model = trained_model(spark, root)
    messages = read_table(spark, root, "sensor_messages")
    days = sorted(r[0] for r in messages.select(utc_date(F.col("arrival_ts"))).distinct().collect())
    put = batch_appender(inbox)
    report = []
    sizes = {n: t.count() for n, t in live_tables(spark, home).items()}
    for day in days:
        start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
        put(messages.filter((F.col("arrival_ts") >= start) & (F.col("arrival_ts") < start + F.expr("INTERVAL 1 DAY"))), day.toordinal())
        arrived = ingest.filter_topics(stream_batches(spark, inbox, schemas.SENSOR_MESSAGES))
        drain(start_pipeline(ingest.decode_messages(arrived, keep=("arrival_ts",)), model, home))
        for name, table in live_tables(spark, home).items():
            total = table.count()
            report.append((day, SHOWN[name], total - sizes[name], total))
            sizes[name] = total
    return spark.createDataFrame(report, "arrival_date date, table_name string, added_rows bigint, total_rows bigint")


def stream_kpi_late_rows(spark: SparkSession, root: str, paths: StreamPaths | None = None, span_hours: int = 6) -> DataFrame:
    """Readings that a KPI stream with one micro-batch for every ``span_hours`` of arrivals drops, with the watermark that drops them.

    The newest time of each span is stored beside the dropped rows, so a later run over
    newer arrivals knows the watermark of the earlier ones.
    """
    pin_utc(spark)
    paths = paths or StreamPaths.new(spark, "kpi_late_rows")
    clean = StreamPaths(paths.output + "-readings", paths.checkpoint + "-readings")
    marks = paths.output + "-marks"
    timed = ingest.filter_valid(decoded_stream(spark, root)).filter(F.col("ts").isNotNull())
    await_all(start_distinct(timed, clean, [*schemas.READINGS.names, "arrival_ts"]))
    drop, mark = batch_appender(paths.output), batch_appender(marks)

    def keep(batch: DataFrame, batch_id: int) -> None:
        spanned = quality.with_span(batch, span_hours)
        newest = quality.newest_by_span(spanned)
        drop(quality.dropped_by_span(spanned, newest.unionByName(read_batches(spark, marks, MARKS))), batch_id)
        mark(newest, batch_id)

    arrivals = stream_batches(spark, clean.output, T.StructType([*schemas.READINGS, T.StructField("arrival_ts", T.TimestampType())]))
    await_all(arrivals.writeStream.foreachBatch(keep).option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    return read_batches(spark, paths.output, LATE_ROWS)
