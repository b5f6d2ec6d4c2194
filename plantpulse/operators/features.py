"""Lag and slope features shared by training and scoring.

One definition serves both: ``lag_k`` is the value ``k`` positions earlier in
the series (by row position, whatever the time gap), ``slope_1 = value -
lag_1`` and ``slope_3 = (value - lag_3) / 3`` per position.  Scoring fills a
missing lag with the current value; training leaves it NULL and drops the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.timeparse import floor_time, parse_iso_timestamp
from plantpulse.operators.sequence import hour_bucket, lag_of, previous_rows

N_LAGS = 5
LAGS = [f"lag_{k}" for k in range(1, N_LAGS + 1)]
SLOPES = ["slope_1", "slope_3"]
FEATURES = ["value", *LAGS, *SLOPES, "sensor_idx"]
SERIES = ["machine_id", "sensor_type"]
READING_ORDER = ["ts", "msg_partition", "msg_offset"]


def _slopes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "slope_1": F.col("value") - F.col("lag_1"),
            "slope_3": (F.col("value") - F.col("lag_3")) / F.lit(3.0),
        }
    )


def add_lags(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = N_LAGS, bucket: Column | None = None
) -> DataFrame:
    """Add ``lag_1..lag_n`` (NULL when fewer rows precede) over ordered series.

    Series are split by hour of ``ts`` with an exact carry across hours (see
    :mod:`plantpulse.operators.sequence`), so a hot machine is not one task.
    """
    bucket = bucket if bucket is not None else hour_bucket(F.col("ts"))
    prev = previous_rows(df, list(keys), list(order), ["value"], n, bucket)
    return prev.withColumns({f"lag_{k}": lag_of("_prev", "value", k) for k in range(1, n + 1)}).drop("_prev")


def fill_lags(df: DataFrame, n: int = N_LAGS) -> DataFrame:
    """Scoring fill: a missing lag takes the row's own value."""
    return df.withColumns({f"lag_{k}": F.coalesce(F.col(f"lag_{k}"), F.col("value")) for k in range(1, n + 1)})


def series_features(readings: DataFrame) -> DataFrame:
    """Scoring features over the whole history of each (machine, sensor type) series.

    Readings need a time and a machine id; series order is
    ``(ts, msg_partition, msg_offset)``.
    """
    rows = readings.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    lagged = add_lags(rows, SERIES, [F.col(c).asc() for c in READING_ORDER])
    return _slopes(fill_lags(lagged)).select(
        "msg_partition", "msg_offset", *SERIES, "ts", "value", *LAGS, *SLOPES
    )


def batch_scoped_features(readings: DataFrame, batch_seconds: int = 2) -> DataFrame:
    """Features whose lags only see the reading's own micro-batch, as the first live job did.

    The micro-batch of a reading is its ``arrival_ts`` truncated to
    ``batch_seconds`` of epoch time.  Groups are bounded by the batch length,
    so a plain window is enough here.
    """
    rows = readings.filter(F.col("ts").isNotNull()).withColumn(
        "batch_start", floor_time(F.col("arrival_ts"), batch_seconds)
    )
    w = Window.partitionBy("batch_start", *SERIES).orderBy(*READING_ORDER)
    lagged = rows.withColumns({f"lag_{k}": F.lag("value", k).over(w) for k in range(1, N_LAGS + 1)})
    return _slopes(fill_lags(lagged)).select(
        "msg_partition", "msg_offset", "batch_start", *SERIES, "ts", "value", *LAGS, *SLOPES
    )


def training_rows(training: DataFrame) -> DataFrame:
    """Distinct labelled rows with ``ts`` parsed from ``event_time`` (NULL when unparseable)."""
    return training.dropDuplicates().withColumn("ts", parse_iso_timestamp(F.col("event_time")))


def _training_order() -> list[Column]:
    return [F.col("ts").asc(), F.col("value").asc_nulls_first()]


def training_features(training: DataFrame) -> DataFrame:
    """Training rows with unfilled lags and slopes; rows lacking any of them are dropped.

    Rows with a NULL value keep their place, so they also void the lags of the
    next five rows.
    """
    rows = training_rows(training).filter(F.col("ts").isNotNull())
    lagged = _slopes(add_lags(rows, SERIES, _training_order()))
    needed = ["value", *LAGS, *SLOPES]
    complete = F.lit(True)
    for c in needed:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return lagged.filter(complete).select(*SERIES, "ts", "value", *LAGS, *SLOPES, "label")


def lookahead_labels(training: DataFrame, k: int = 5) -> DataFrame:
    """Each timed training row with the label of the row ``k`` places later in its series."""
    rows = training_rows(training).filter(F.col("ts").isNotNull())
    reverse = [F.col("ts").desc(), F.col("value").desc_nulls_last()]
    ahead = previous_rows(rows, SERIES, reverse, ["label"], k, -hour_bucket(F.col("ts")))
    return ahead.select(*SERIES, "ts", "value", "label", lag_of("_prev", "label", k).alias("label_ahead"))
