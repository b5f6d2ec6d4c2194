"""Work that must be shared between tasks: plans, and results where a series spreads over several of them."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from plantpulse.operators import alerts, quality, transform


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_spans_are_sent_to_the_readings(spark):
    """A span of arrivals never gathers in one task, even where Spark would not broadcast by itself."""
    readings = spark.range(10).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit("m").alias("machine_id"),
        F.lit("vibration").alias("sensor_type"), F.timestamp_seconds("id").alias("ts"), F.timestamp_seconds(F.col("id") * 3600).alias("arrival_ts"),
    )
    spanned = quality.with_span(readings, 6)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in plan(quality.dropped_by_span(spanned, quality.newest_by_span(spanned)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_alert_rows_of_episodes_follow_the_row_count(spark, monkeypatch):
    """Placing alert rows in their episodes takes as many tasks as sorting the scores."""
    monkeypatch.setattr("plantpulse.operators.sequence.TASK_ROWS", 10)
    scores = spark.range(970).select(
        F.timestamp_seconds(F.col("id") * 600).alias("ts"), F.lit("m").alias("machine_id"), F.lit("vibration").alias("sensor_type"),
        F.lit(1.0).alias("value"), F.lit(1.0).alias("prediction"), F.when(F.col("id") % 10 < 7, 0.9).otherwise(0.1).alias("score"), F.lit(1).cast("long").alias("batch_id"),
    )
    found = alerts.episodes(scores, distinct=True)
    assert plan(found).count(", 98), REPARTITION_BY_NUM") >= 3  # both branches of the window, and the placing
    assert [tuple(r) for r in found.groupBy("rows").count().collect()] == [(7, 97)]


def test_smoothing_of_interleaved_series(spark):
    """Series that share tasks and Arrow batches do not mix, whatever join Spark would choose."""
    rows = spark.range(3000).select(
        F.col("id").alias("msg_offset"), F.concat(F.lit("m"), F.col("id") % 7).alias("machine_id"), F.lit("vibration").alias("sensor_type"),
        F.timestamp_seconds(F.col("id") * 97).alias("ts"), (F.col("id") * 31 % 11).cast("double").alias("value"), F.lit(0.25).alias("alpha"),
    )
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        got = {r["msg_offset"]: r["smoothed"] for r in transform.smooth_series(rows, ["ts", "msg_offset"]).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    state = {}
    for i in range(3000):
        value = float(i * 31 % 11)
        state[i % 7] = 0.75 * state.get(i % 7, value) + 0.25 * value
        assert abs(got[i] - state[i % 7]) < 1e-9
