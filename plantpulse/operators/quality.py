"""Data-quality reports on clean readings: late arrivals, repeats, gaps, unknown machines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.timeparse import floor_time
from plantpulse.operators.joins import without_registry_entry
from plantpulse.operators.sequence import (
    hour_bucket,
    lag_of,
    last_marker_at_or_before,
    previous_rows,
    running_max_before,
    running_total,
)

SERIES = ["machine_id", "sensor_type"]


def late_readings(readings: DataFrame, delay_seconds: int = 30, width_seconds: int = 60) -> DataFrame:
    """Readings that arrive after the lateness allowance has passed their KPI window.

    In arrival order ``(arrival_ts, msg_partition, msg_offset)``, a reading's
    watermark is the greatest ``ts`` among readings that arrived strictly
    earlier, minus the delay; it is late when its window ends at or before it.
    The running maximum is computed per arrival minute and carried across
    minutes, so no single task sees the whole archive.
    """
    timed = readings.filter(F.col("ts").isNotNull())
    order = [F.col(c).asc() for c in ["arrival_ts", "msg_partition", "msg_offset"]]
    bucket = F.floor(F.unix_micros(F.col("arrival_ts")) / F.lit(60_000_000))
    with_max = running_max_before(timed, order, "ts", bucket, "_maxts")
    watermark = F.col("_maxts") - F.make_dt_interval(secs=F.lit(delay_seconds))
    window_end = floor_time(F.col("ts"), width_seconds) + F.make_dt_interval(secs=F.lit(width_seconds))
    return (
        with_max.withColumn("watermark", watermark)
        .filter(F.col("watermark").isNotNull() & (window_end <= F.col("watermark")))
        .select("msg_partition", "msg_offset", "machine_id", "sensor_type", "ts", "arrival_ts", "watermark")
    )


def with_span(readings: DataFrame, span_hours: int) -> DataFrame:
    """Add ``batch_start``: the start of the span of arrivals that a reading belongs to, counted from midnight UTC."""
    return readings.withColumn("batch_start", floor_time(F.col("arrival_ts"), span_hours * 3600))


def newest_by_span(readings: DataFrame) -> DataFrame:
    """The newest reading time of each span of arrivals."""
    return readings.groupBy("batch_start").agg(F.max("ts").alias("newest"))


def dropped_by_span(readings: DataFrame, newest: DataFrame, delay_seconds: int = 30, width_seconds: int = 60) -> DataFrame:
    """Readings whose KPI window was closed before their span of arrivals began.

    A span's watermark is the newest time of all earlier spans, minus the delay.  There is
    one row for each span, so the watermarks are few however many readings there are, and
    are sent to the readings: gathering a whole span of readings would fill one task.
    """
    earlier = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.max("newest").over(earlier) - F.make_dt_interval(secs=F.lit(delay_seconds))
    spans = newest.groupBy("batch_start").agg(F.max("newest").alias("newest")).select("batch_start", watermark.alias("watermark"))
    window_end = floor_time(F.col("ts"), width_seconds) + F.make_dt_interval(secs=F.lit(width_seconds))
    return (
        readings.join(F.broadcast(spans), "batch_start")
        .filter(window_end <= F.col("watermark"))
        .select("msg_partition", "msg_offset", "batch_start", "machine_id", "sensor_type", "ts", "arrival_ts", "watermark")
    )


def reading_duplicates(readings: DataFrame) -> DataFrame:
    """Series instants reported more than once, with how many and how different."""
    return (
        readings.filter(F.col("ts").isNotNull())
        .groupBy("machine_id", "sensor_type", "ts")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("readings") > 1)
    )


def unregistered_machines(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Machines sending readings with no exact registry entry (NULL id is its own row)."""
    return (
        without_registry_entry(readings, registry)
        .groupBy("machine_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def series_gaps(readings: DataFrame, min_gap_seconds: float = 10.0) -> DataFrame:
    """Consecutive distinct times of a series more than ``min_gap_seconds`` apart."""
    instants = (
        readings.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
        .select(*SERIES, "ts")
        .distinct()
    )
    prev = previous_rows(instants, SERIES, [F.col("ts").asc()], ["ts"], 1, hour_bucket(F.col("ts")))
    gap_start = lag_of("_prev", "ts", 1)
    seconds = (F.unix_micros(F.col("ts")) - F.unix_micros(gap_start)) / F.lit(1_000_000.0)
    return (
        prev.select(*SERIES, gap_start.alias("gap_start"), F.col("ts").alias("gap_end"), seconds.alias("seconds"))
        .filter(F.col("gap_start").isNotNull() & (F.col("seconds") > min_gap_seconds))
    )


def state_intervals(status: DataFrame) -> DataFrame:
    """Operating-state intervals per machine from its status messages.

    Messages of a machine (exact id, NULL ids and states left out) are taken in
    arrival order ``(arrival_ts, msg_partition, msg_offset)``; consecutive
    messages with the same state form one interval, which starts at the first
    of them and ends when the next different state arrives (NULL while current).
    """
    rows = status.filter(F.col("machine_id").isNotNull() & F.col("state").isNotNull())
    order = [F.col(c).asc() for c in ["arrival_ts", "msg_partition", "msg_offset"]]
    prev = previous_rows(rows, ["machine_id"], order, ["state"], 1, hour_bucket(F.col("arrival_ts")))
    changes = prev.filter(lag_of("_prev", "state", 1).isNull() | (lag_of("_prev", "state", 1) != F.col("state")))
    changes = changes.drop("_prev")
    back = [F.col(c).desc() for c in ["arrival_ts", "msg_partition", "msg_offset"]]
    nxt = previous_rows(changes, ["machine_id"], back, ["arrival_ts"], 1, -hour_bucket(F.col("arrival_ts")))
    ended = lag_of("_prev", "arrival_ts", 1)
    return nxt.select(
        "machine_id",
        "state",
        F.col("arrival_ts").alias("started"),
        ended.alias("ended"),
        ((F.unix_micros(ended) - F.unix_micros(F.col("arrival_ts"))) / F.lit(1_000_000.0)).alias("seconds"),
    )


def logged_states(log: DataFrame) -> DataFrame:
    """Start of each operating state from the controllers' log: ``machine_id``, ``started``, ``state``.

    States are compared in upper case without padding.  Of several entries for one
    machine and instant the last one counts; entries without a state are left out.
    """
    known = log.select("machine_id", F.col("started_at").alias("started"), "entry_id", F.upper(F.trim("state")).alias("state")).dropna()
    return known.groupBy("machine_id", "started").agg(F.max_by("state", "entry_id").alias("state"))


def latest_before(rows: DataFrame, marks: DataFrame, mark: Column, out: str) -> DataFrame:
    """Add ``out``: of the marks of the row's machine at or before its ``ts``, the latest.

    ``marks`` has ``machine_id`` and ``started``; ``mark`` is a struct of its columns that
    begins with ``started``.  An as-of join without pairs: marks and rows are unioned per
    machine, ordered by time (a mark at the same instant counts), and each row takes the
    latest mark before it, hour by hour with an exact carry across hours.  Rows without
    a machine or time are left out; rows before the first mark get NULL.
    """
    timed = rows.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    cols = timed.columns
    starts = marks.select("machine_id", F.col("started").alias("ts"), mark.alias("_mark"), F.lit(0).alias("_is_row"))
    both = timed.withColumn("_is_row", F.lit(1)).unionByName(starts, allowMissingColumns=True)
    order = [F.col("ts").asc(), F.col("_is_row").asc()]
    marked = last_marker_at_or_before(both, ["machine_id"], order, "_mark", hour_bucket(F.col("ts")), out)
    return marked.filter(F.col("_is_row") == 1).select(*cols, out)


def readings_with_state(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each reading with its machine's latest recorded state at or before the reading time; NULL before the first one."""
    placed = latest_before(readings, intervals, F.struct("started", "state"), "_state")
    return placed.select(*readings.columns, F.col("_state.state").alias("state"))


def abnormal_periods(log: DataFrame, normal: str = "NORMAL") -> DataFrame:
    """Periods in which a machine's controller logged other states than ``normal``: ``machine_id``, ``started`` and ``ended`` (NULL while open).

    Of several entries for one machine and instant the last one counts.  An entry without
    a state is not abnormal and ends a period.
    """
    last = log.filter(F.col("machine_id").isNotNull() & F.col("started_at").isNotNull()).groupBy("machine_id", F.col("started_at").alias("started")).agg(F.max_by("state", "entry_id").alias("state"))
    entries = last.select("machine_id", "started", F.coalesce(F.upper(F.trim("state")) != normal, F.lit(False)).alias("abnormal"))
    order = F.col("started")
    before = lag_of("_prev", "abnormal", 1)
    placed = previous_rows(entries, ["machine_id"], [order.asc()], ["abnormal"], 1, hour_bucket(order))
    turns = placed.filter(F.coalesce(before, F.lit(False)) != F.col("abnormal")).drop("_prev")
    following = previous_rows(turns, ["machine_id"], [order.desc()], ["started"], 1, -hour_bucket(order))
    return following.filter("abnormal").select("machine_id", "started", lag_of("_prev", "started", 1).alias("ended"))


def inside_interventions(readings: DataFrame, log: DataFrame, as_of: Column) -> DataFrame:
    """Add ``in_intervention``: the reading lies inside some intervention on its machine.

    Intervals are ``[started_at, ended_at]`` (open ones end at ``as_of``) and may
    overlap.  A sweep counts open interventions: each start adds one, each end
    subtracts one, and readings sit between them at equal times, so a reading
    exactly at a start or end is inside.  The running count is computed hour by
    hour with an exact carry, so no reading is paired with intervals.
    """
    cols = readings.columns
    end = F.coalesce(F.col("ended_at"), as_of)
    events = log.select("machine_id", F.col("started_at").alias("ts"), F.lit(1).alias("_delta"), F.lit(0).alias("_kind"))
    events = events.unionByName(log.select("machine_id", end.alias("ts"), F.lit(-1).alias("_delta"), F.lit(2).alias("_kind")))
    rows = readings.withColumns({"_delta": F.lit(0), "_kind": F.lit(1)})
    both = rows.unionByName(events, allowMissingColumns=True)
    order = [F.col("ts").asc(), F.col("_kind").asc()]
    counted = running_total(both, ["machine_id"], order, "_delta", hour_bucket(F.col("ts")), "_open")
    return counted.filter(F.col("_kind") == 1).select(*cols, (F.col("_open") > 0).alias("in_intervention"))


def next_intervention(rows: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``intervention_id``: the first intervention on the row's machine at or after its ``ts``; rows without one are left out.

    The as-of join of :func:`latest_before` with time running backwards.  Of
    interventions that start together, the one with the smallest id is the first.
    """
    backwards = lambda ts: -F.unix_micros(ts)
    mark = F.struct(backwards(F.col("started_at")).alias("at"), (-F.col("intervention_id")).alias("id"))
    starts = log.select("machine_id", F.col("started_at").alias("ts"), mark.alias("_mark"), F.lit(0).alias("_is_row"))
    both = rows.withColumn("_is_row", F.lit(1)).unionByName(starts, allowMissingColumns=True)
    order = [F.col("ts").desc(), F.col("_is_row").asc()]
    marked = last_marker_at_or_before(both, ["machine_id"], order, "_mark", -hour_bucket(F.col("ts")), "_next")
    return marked.filter((F.col("_is_row") == 1) & F.col("_next").isNotNull()).select(*rows.columns, (-F.col("_next.id")).alias("intervention_id"))
