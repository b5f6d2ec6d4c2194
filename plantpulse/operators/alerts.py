"""From stored anomaly scores to alerts, onsets, episodes and alarms.

The scores table is written at least once, so jobs first count exact repeated
rows once (:func:`distinct_scores`).  Order-dependent operators run through
:mod:`plantpulse.operators.sequence`, split by series and hour, so neither a
hot machine nor the two-valued sensor type partition ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.display import health_level, risk_band, severity_action, severity_level
from plantpulse.operators.joins import broadcast_if_small
from plantpulse.operators.sequence import hour_bucket, lag_of, last_marker_at_or_before, previous_rows, sort_tasks

ALERT_THRESHOLD = 0.7
SCORE_COLUMNS = ["ts", "machine_id", "sensor_type", "value", "prediction", "score", "batch_id"]
SERIES = ["machine_id", "sensor_type"]
# Total order of rows inside a series; exact repeats are removed beforehand.
SERIES_ORDER_FIELDS = ["ts", "value", "score", "prediction", "batch_id"]


def series_order() -> list[Column]:
    return [F.col(c).asc() for c in SERIES_ORDER_FIELDS]


def type_order() -> list[Column]:
    """Order inside a sensor-type partition: machines interleave, NULL machine first."""
    return [F.col("ts").asc(), F.col("machine_id").asc_nulls_first()] + [
        F.col(c).asc() for c in ["value", "score", "prediction", "batch_id"]
    ]


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Exact repeated rows (retried micro-batches) counted once."""
    return scores.select(*SCORE_COLUMNS).dropDuplicates()


def count_score_copies(scores: DataFrame) -> DataFrame:
    """One row per distinct score row with the number of stored copies (NULLs equal)."""
    return scores.groupBy(*SCORE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def recent(df: DataFrame, as_of: Column, lookback: str = "5 minutes") -> DataFrame:
    """Rows with ``ts > as_of - lookback``: strict, and no upper bound."""
    return df.filter(F.col("ts") > as_of - F.expr(f"INTERVAL {lookback}"))


def latest_ts(df: DataFrame) -> Column:
    """The greatest non-NULL ts, as a scalar subquery column."""
    return df.agg(F.max("ts")).scalar()


def alerts(scores: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Rows at or above the threshold."""
    return scores.filter(F.col("score") >= threshold)


def onsets(
    scores: DataFrame,
    by: Sequence[str] = ("sensor_type",),
    order: Sequence[Column] | None = None,
    threshold: float = ALERT_THRESHOLD,
    distinct: bool = False,
) -> DataFrame:
    """Rising edges: score at or above the threshold, previous score absent or below it.

    Partitions are ``by`` (sensor type alone by default, so machines
    interleave); rows without a time are left out.  ``distinct=True`` counts
    exact repeats once within the same shuffle.  Partitions that hold all machines
    are split by minute, since one hour of a large fleet is too much for a task.
    """
    order = list(order) if order is not None else type_order()
    timed = scores.filter(F.col("ts").isNotNull())
    bucket = hour_bucket(F.col("ts"), 3600 if "machine_id" in by else 60)
    prev = previous_rows(timed, list(by), order, ["score"], 1, bucket, distinct=distinct)
    prev_score = lag_of("_prev", "score", 1)
    return prev.filter((F.col("score") >= threshold) & (prev_score.isNull() | (prev_score < threshold))).drop("_prev")


def onset_counts(onset_rows: DataFrame, by: Sequence[str] = ("sensor_type",)) -> DataFrame:
    return onset_rows.groupBy(*by).agg(F.count(F.lit(1)).alias("onsets"))


def with_severity(alert_rows: DataFrame) -> DataFrame:
    return alert_rows.withColumns(
        {"level": severity_level(F.col("score")), "action": severity_action(F.col("score"))}
    )


def with_band(df: DataFrame) -> DataFrame:
    return df.withColumn("band", risk_band(F.col("score")))


def band_counts(scores: DataFrame) -> DataFrame:
    return with_band(scores).groupBy("sensor_type", "band").agg(F.count(F.lit(1)).alias("rows"))


def last_row(df: DataFrame) -> DataFrame:
    """The last timed row in ``(ts, machine_id NULL first, value, score, prediction, batch_id)``; 0 or 1 row."""
    desc = [F.col("ts").desc(), F.col("machine_id").desc_nulls_last()] + [
        F.col(c).desc() for c in ["value", "score", "prediction", "batch_id"]
    ]
    return df.filter(F.col("ts").isNotNull()).orderBy(*desc).limit(1)


def episodes(
    scores: DataFrame, threshold: float = ALERT_THRESHOLD, extra: dict[str, Column] | None = None, distinct: bool = False
) -> DataFrame:
    """Maximal runs of consecutive alert rows per series, with start, end, length and peak.

    A row below the threshold ends a run whatever the time gap.  Each onset
    marks its run with its order key; alert rows, which alone are needed from there
    on, take the latest marker at or before them, then runs are aggregated (partially, map-side).  ``extra``
    adds aggregates over each run's rows.
    """
    timed = scores.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    bucket = hour_bucket(F.col("ts"))
    tasks = sort_tasks(timed) if distinct else None
    prev = previous_rows(timed, SERIES, series_order(), ["score"], 1, bucket, distinct=distinct, tasks=tasks)
    prev_score = lag_of("_prev", "score", 1)
    is_alert = F.col("score") >= threshold
    onset = is_alert & (prev_score.isNull() | (prev_score < threshold))
    marked = prev.filter(is_alert).withColumn("_mark", F.when(onset, F.struct(*[F.col(c) for c in SERIES_ORDER_FIELDS]))).drop("_prev")
    runs = last_marker_at_or_before(marked, SERIES, series_order(), "_mark", bucket, "_run", tasks)
    return (
        runs.groupBy(*SERIES, "_run")
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count(F.lit(1)).alias("rows"),
            F.max("score").alias("peak_score"),
            *[agg.alias(name) for name, agg in (extra or {}).items()],
        )
        .drop("_run")
    )


def top_machines(episode_rows: DataFrame, k: int = 10) -> DataFrame:
    """Machines ranked by episode count, then peak score, then id; the first ``k``."""
    per_machine = episode_rows.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("rows").alias("alert_rows"),
        F.max("peak_score").alias("peak_score"),
    )
    order = [F.col("episodes").desc(), F.col("peak_score").desc(), F.col("machine_id").asc()]
    top = per_machine.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "machine_id", "episodes", "alert_rows", "peak_score"
    )


def m_of_n_alarms(
    scores: DataFrame, m: int = 3, n: int = 5, threshold: float = ALERT_THRESHOLD, distinct: bool = False
) -> DataFrame:
    """Rows where at least ``m`` of the last ``n`` scores (itself included) are strictly above the threshold.

    ``first_of_run`` is true when the previous row of the series was no alarm.
    """
    timed = scores.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    flagged = timed.withColumn("_hit", (F.col("score") > threshold).cast("int"))
    prev = previous_rows(flagged, SERIES, series_order(), ["_hit"], n, hour_bucket(F.col("ts")), distinct=distinct)
    lag = [F.coalesce(lag_of("_prev", "_hit", k), F.lit(0)) for k in range(1, n + 1)]
    hits = F.col("_hit") + sum(lag[: n - 1], F.lit(0))
    prev_exists = F.size("_prev") >= 1
    prev_hits = sum(lag, F.lit(0))
    return prev.filter(hits >= m).select(
        *SERIES,
        "ts",
        "score",
        hits.cast("int").alias("hits"),
        (~(prev_exists & (prev_hits >= m))).alias("first_of_run"),
    )


def _threshold_levels(thresholds: DataFrame) -> dict[str, DataFrame]:
    """Usable threshold rows per scope level, lowest id winning within a level."""
    usable = thresholds.filter(F.col("threshold").isNotNull() & F.col("threshold").between(0.0, 1.0))
    pick = F.min_by("threshold", "id")
    m, t = F.col("machine_id"), F.col("sensor_type")
    return {
        "machine_type": usable.filter(m.isNotNull() & t.isNotNull())
        .groupBy("machine_id", "sensor_type")
        .agg(pick.alias("_t1")),
        "machine": usable.filter(m.isNotNull() & t.isNull()).groupBy("machine_id").agg(pick.alias("_t2")),
        "type": usable.filter(m.isNull() & t.isNotNull()).groupBy("sensor_type").agg(pick.alias("_t3")),
        "global": usable.filter(m.isNull() & t.isNull()).agg(pick.alias("_t4")),
    }


def resolve_thresholds(
    scores: DataFrame, thresholds: DataFrame, default: float = ALERT_THRESHOLD, max_broadcast_rows: int = 1_000_000
) -> DataFrame:
    """Give each score row its threshold: machine and type, machine, type, global, then ``default``.

    Scopes match as exact text.  The scope tables are as small as the fleet;
    each is broadcast after its size is checked, and shuffled otherwise.
    """
    lv = _threshold_levels(thresholds)
    out = scores
    out = out.join(broadcast_if_small(lv["machine_type"], max_broadcast_rows), ["machine_id", "sensor_type"], "left")
    out = out.join(broadcast_if_small(lv["machine"], max_broadcast_rows), ["machine_id"], "left")
    out = out.join(broadcast_if_small(lv["type"], max_broadcast_rows), ["sensor_type"], "left")
    global_t = lv["global"].scalar()
    thr = F.coalesce(F.col("_t1"), F.col("_t2"), F.col("_t3"), global_t, F.lit(default))
    return out.withColumn("threshold", thr).drop("_t1", "_t2", "_t3")


def threshold_onsets(resolved: DataFrame) -> DataFrame:
    """Per-series onsets against each row's own threshold."""
    timed = resolved.filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    prev = previous_rows(timed, SERIES, series_order(), ["score", "threshold"], 1, hour_bucket(F.col("ts")))
    ps, pt = lag_of("_prev", "score", 1), lag_of("_prev", "threshold", 1)
    onset = (F.col("score") >= F.col("threshold")) & (ps.isNull() | (ps < pt))
    return prev.filter(onset).select(*SERIES, "ts", "score", "threshold")


def machine_health(
    scores: DataFrame, registry: DataFrame, as_of: Column, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """One status line per registered machine: latest score, its level, alerts in the last day."""
    timed = scores.filter(F.col("ts").isNotNull())
    order_key = F.struct(*[F.col(c) for c in ["ts", "sensor_type", "value", "score", "prediction", "batch_id"]])
    per_machine = timed.groupBy("machine_id").agg(
        F.max_by(F.struct("ts", "score"), order_key).alias("_last"),
        F.count_if((F.col("score") >= threshold) & (F.col("ts") > as_of - F.expr("INTERVAL 24 HOURS"))).alias(
            "alerts_24h"
        ),
    )
    joined = registry.select("machine_id", "machine_type", "enabled").join(per_machine, "machine_id", "left")
    return joined.select(
        "machine_id",
        "machine_type",
        "enabled",
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.score").alias("last_score"),
        health_level(F.col("_last.score"), threshold).alias("level"),
        F.coalesce(F.col("alerts_24h"), F.lit(0)).cast("bigint").alias("alerts_24h"),
    )


def score_drift(scores: DataFrame, normal_below: float = ALERT_THRESHOLD, rise: float = 0.1) -> DataFrame:
    """Hours whose mean score in normal running exceeds the type's long-run mean by ``rise``."""
    normal = scores.filter(F.col("ts").isNotNull() & (F.col("score") < normal_below))
    baseline = normal.groupBy("sensor_type").agg(F.avg("score").alias("baseline"))
    hourly = normal.groupBy(F.window("ts", "1 hour").alias("w"), "sensor_type").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score")
    )
    return hourly.join(broadcast_if_small(baseline), "sensor_type").select(
        F.col("w.start").alias("window_start"),
        "sensor_type",
        "rows",
        "mean_score",
        "baseline",
        ((F.col("mean_score") - F.col("baseline")) >= rise).alias("drifted"),
    )
