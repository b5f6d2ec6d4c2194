"""Batch jobs over stored anomaly scores: alerts, onsets, episodes, dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions.display import (
    round_half_up,
    severity_action,
    severity_level,
    shortest_decimal,
    two_decimals,
    unit,
)
from plantpulse.functions.timeparse import seconds_between, utc_date
from plantpulse.operators import alerts, quality, transform
from plantpulse.operators.kpi import hourly_quantiles
from plantpulse.session import pin_utc
from plantpulse.sources.sinks import write_snapshot
from plantpulse.sources.tables import read_table

# Fixed limits of the classic alarm on the raw value, compared with the model alert.
FIXED_LIMITS = {"temperature": 120.0, "vibration": 3.0}


def _scores(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return alerts.distinct_scores(read_table(spark, root, "anomaly_scores"))


def _stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows, repeats included, for operators that count repeats once in their own shuffle."""
    pin_utc(spark)
    return read_table(spark, root, "anomaly_scores").select(*alerts.SCORE_COLUMNS)


def repair_duplicate_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct stored score row with its number of copies, written as a new table."""
    pin_utc(spark)
    repaired = alerts.count_score_copies(read_table(spark, root, "anomaly_scores"))
    return write_snapshot(repaired, spark, "scores_repaired")


def recent_scores(spark: SparkSession, root: str, lookback: str = "5 minutes") -> DataFrame:
    """Scores of the last five minutes before the newest score."""
    s = _scores(spark, root)
    return alerts.recent(s, alerts.latest_ts(s), lookback)


def alert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Score rows at or above 0.7, whatever their time."""
    return alerts.alerts(_scores(spark, root))


def alert_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Rising edges of alerts per sensor type (machines interleaved)."""
    return alerts.onsets(_stored_scores(spark, root), distinct=True).select(*alerts.SCORE_COLUMNS)


def onset_counts(spark: SparkSession, root: str, lookback: str = "5 minutes") -> DataFrame:
    """New alerts per sensor type in the last five minutes (onsets among recent rows only)."""
    s = _scores(spark, root)
    return alerts.onset_counts(alerts.onsets(alerts.recent(s, alerts.latest_ts(s), lookback)))


def machine_onset_counts(spark: SparkSession, root: str, lookback: str = "24 hours") -> DataFrame:
    """Onsets per machine and sensor over the last day, found per series."""
    s = _scores(spark, root)
    o = alerts.onsets(alerts.recent(s, alerts.latest_ts(s), lookback), by=["machine_id", "sensor_type"])
    return o.groupBy("machine_id", "sensor_type").agg(
        F.count(F.lit(1)).alias("onsets"), F.max("ts").alias("last_onset")
    )


def series_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Alert onsets per (machine, sensor) series over the whole scores table.

    The batch twin of the streaming onset feed: series order is
    ``(ts, value, score, prediction, batch_id)``; NULL times and machines are left out.
    """
    s = _stored_scores(spark, root).filter(F.col("machine_id").isNotNull())
    o = alerts.onsets(s, by=alerts.SERIES, order=alerts.series_order(), distinct=True)
    return o.select("machine_id", "sensor_type", "ts", "score")


def latest_alert(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored alert, however old; zero or one row."""
    return alerts.last_row(alerts.alerts(_stored_scores(spark, root)))


def latest_score(spark: SparkSession, root: str) -> DataFrame:
    """The newest score with its risk colour band."""
    last = alerts.with_band(alerts.last_row(_stored_scores(spark, root)))
    return last.select("ts", "machine_id", "sensor_type", "score", "band")


def alert_card(latest: DataFrame) -> DataFrame:
    """Display card of an alert row: labels, texts, level and action."""
    value_text = F.concat(
        shortest_decimal(round_half_up(F.col("value"), 2)),
        F.when(F.col("sensor_type") == "temperature", F.lit("°C")).otherwise(F.concat(F.lit(" "), unit(F.col("sensor_type")))),
    )
    return latest.select(
        "machine_id",
        F.upper("sensor_type").alias("sensor_label"),
        value_text.alias("value_text"),
        two_decimals(F.col("score")).alias("score_text"),
        severity_level(F.col("score")).alias("level"),
        severity_action(F.col("score")).alias("action"),
        "ts",
    )


def current_alert_card(spark: SparkSession, root: str) -> DataFrame:
    """The newest alert as a dashboard card."""
    return alert_card(latest_alert(spark, root))


def alert_severity(spark: SparkSession, root: str) -> DataFrame:
    """Every alert row graded with its recommended action."""
    a = alerts.with_severity(alerts.alerts(_scores(spark, root)))
    return a.select("ts", "machine_id", "sensor_type", "value", "score", "batch_id", "level", "action")


def risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Stored scores per sensor type and risk band."""
    return alerts.band_counts(_scores(spark, root))


def score_series(spark: SparkSession, root: str, threshold: float = alerts.ALERT_THRESHOLD) -> DataFrame:
    """Score over time per machine and sensor, beside the threshold line."""
    s = _scores(spark, root).filter(F.col("ts").isNotNull())
    return s.select("ts", "machine_id", "sensor_type", "score", F.lit(float(threshold)).alias("threshold"))


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive alert rows per series."""
    return alerts.episodes(_stored_scores(spark, root), distinct=True).select(
        "machine_id", "sensor_type", "started", "ended", "rows", "peak_score"
    )


def top_alerting_machines(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The machines with the most alert episodes."""
    return alerts.top_machines(alerts.episodes(_stored_scores(spark, root), distinct=True), k)


def m_of_n_alarms(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed 3-of-5 alarms per series."""
    return alerts.m_of_n_alarms(_stored_scores(spark, root), distinct=True)


def resolve_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Each timed score row with its effective threshold and alert flag."""
    s = _scores(spark, root).filter(F.col("ts").isNotNull())
    r = alerts.resolve_thresholds(s, read_table(spark, root, "alert_thresholds"))
    return r.select(
        "ts", "machine_id", "sensor_type", "value", "score", "batch_id", "threshold",
        (F.col("score") >= F.col("threshold")).alias("is_alert"),
    )


def threshold_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Per-series onsets against each machine's and sensor's own threshold."""
    s = _scores(spark, root).filter(F.col("ts").isNotNull())
    return alerts.threshold_onsets(alerts.resolve_thresholds(s, read_table(spark, root, "alert_thresholds")))


def machine_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """One status line per registered machine."""
    s = _scores(spark, root)
    return alerts.machine_health(s, read_table(spark, root, "machine_registry"), alerts.latest_ts(s))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly median, 90th and 99th percentile of scores per sensor type."""
    return hourly_quantiles(_scores(spark, root), "score", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "rows")


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose normal-running mean score rose 0.1 above the type's baseline."""
    return alerts.score_drift(_scores(spark, root))


def alert_lead_time(spark: SparkSession, root: str, limits: dict | None = None) -> DataFrame:
    """Seconds from each alert episode's start to the first fixed-limit breach of the raw value.

    The fixed-limit alarm fires when a reading of the episode exceeds its
    type's limit; episodes where it never fires have a NULL lead.
    """
    limits = limits or FIXED_LIMITS
    limit = F.lit(None).cast("double")
    for name, v in limits.items():
        limit = F.when(F.col("sensor_type") == name, F.lit(v)).otherwise(limit)
    s = _scores(spark, root).withColumn("_breach", F.when(F.col("value") > limit, F.col("ts")))
    e = alerts.episodes(s, extra={"first_breach": F.min("_breach")})
    lead = (F.unix_micros(F.col("first_breach")) - F.unix_micros(F.col("started"))) / F.lit(1_000_000.0)
    return e.select("machine_id", "sensor_type", "started", "ended", "rows", "peak_score", "first_breach",
                    lead.alias("lead_seconds"))


def live_alert_quality(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts against the recorded operating states: hits, false alarms and misses per day and sensor type."""
    scores = _scores(spark, root)
    states = quality.logged_states(read_table(spark, root, "state_log"))
    labelled = transform.label_readings(quality.readings_with_state(scores, states), F.col("state")).filter(F.col("label").isNotNull())
    alert, bad = F.col("score") >= alerts.ALERT_THRESHOLD, F.col("label") == 1
    counts = {"tp": alert & bad, "fp": alert & ~bad, "fn": ~alert & bad, "tn": ~alert & ~bad}
    daily = labelled.groupBy(utc_date(F.col("ts")).alias("day"), "sensor_type").agg(*(F.count_if(c).cast("bigint").alias(n) for n, c in counts.items()))
    share = lambda other: F.try_divide(F.col("tp"), F.col("tp") + F.col(other)).cast("double")
    return daily.select("*", share("fp").alias("precision"), share("fn").alias("recall"))


def detection_delay(spark: SparkSession, root: str) -> DataFrame:
    """For every abnormal period of a machine, its scores and how long the first alert took; missed periods have none."""
    periods = quality.abnormal_periods(read_table(spark, root, "state_log"))
    placed = quality.latest_before(_scores(spark, root), periods, F.struct("started", "ended"), "_period")
    inside = placed.filter(F.col("_period.ended").isNull() & F.col("_period.started").isNotNull() | (F.col("ts") < F.col("_period.ended")))
    alert_ts = F.when(F.col("score") >= alerts.ALERT_THRESHOLD, F.col("ts"))
    found = inside.groupBy("machine_id", F.col("_period.started").alias("started")).agg(F.count("*").alias("scores"), F.min(alert_ts).alias("first_alert_ts"))
    delay = seconds_between(F.col("started"), F.col("first_alert_ts"))
    return periods.join(found, ["machine_id", "started"], "left").select(
        "machine_id", F.col("started").alias("started_at"), F.col("ended").alias("ended_at"), F.coalesce("scores", F.lit(0)).alias("scores"), "first_alert_ts", delay.alias("delay_seconds")
    )


def maintenance_warnings(spark: SparkSession, root: str) -> DataFrame:
    """For every intervention, the alerts of its machine since the one before, and how far ahead the first of them came."""
    log = read_table(spark, root, "maintenance_log")
    found = alerts.alerts(_scores(spark, root)).filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    warned = quality.next_intervention(found, log).groupBy("intervention_id").agg(F.count("*").alias("alerts"), F.min("ts").alias("first_alert_ts"))
    return log.join(warned, "intervention_id", "left").select(
        "intervention_id", "machine_id", "kind", "started_at", F.coalesce("alerts", F.lit(0)).alias("alerts"), "first_alert_ts",
        seconds_between(F.col("first_alert_ts"), F.col("started_at")).alias("warning_seconds"),
    )


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """One status row: machine counts, recent onsets per type, the current alert level and time.

    Every part is a subquery of the same plan, so a failing part fails the job
    instead of reading as zero alerts.
    """
    pin_utc(spark)
    registry = read_table(spark, root, "machine_registry")
    counts = onset_counts(spark, root)
    latest = latest_alert(spark, root)

    def onsets_of(t: str):
        return F.coalesce(counts.filter(F.col("sensor_type") == t).agg(F.sum("onsets")).scalar(), F.lit(0))

    return spark.range(1).select(
        registry.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("registered_machines"),
        registry.agg(F.count_if(F.col("enabled") == F.lit(True))).scalar().cast("bigint").alias("active_machines"),
        onsets_of("temperature").cast("bigint").alias("temperature_onsets"),
        onsets_of("vibration").cast("bigint").alias("vibration_onsets"),
        latest.select(severity_level(F.col("score"))).scalar().alias("alert_level"),
        latest.select("ts").scalar().alias("latest_alert_ts"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.  Tests compare jobs with it.
_DISTINCT_SCORES = "SELECT DISTINCT ts, machine_id, sensor_type, value, prediction, score, batch_id FROM anomaly_scores"
_SERIES_ORDER = "ts, value, score, prediction, batch_id"
_TYPE_ORDER = "ts, machine_id NULLS FIRST, value, score, prediction, batch_id"
_ONSETS = f"""
  SELECT *, LAG(score) OVER (PARTITION BY {{part}} ORDER BY {_TYPE_ORDER}) AS prev FROM {{src}}
"""
_EPISODES = f"""
  WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL AND machine_id IS NOT NULL),
  f AS (SELECT *, SUM(CASE WHEN score < 0.7 THEN 1 ELSE 0 END)
          OVER (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER} ROWS UNBOUNDED PRECEDING) AS grp
        FROM s)
  SELECT machine_id, sensor_type, MIN(ts) AS started, MAX(ts) AS ended, COUNT(*) AS rows, MAX(score) AS peak_score
  FROM f WHERE score >= 0.7 GROUP BY machine_id, sensor_type, grp
"""
_LEVEL = "CASE WHEN score >= 0.95 THEN 'danger' WHEN score >= 0.85 THEN 'critical' ELSE 'warning' END"
_ACTION = (
    "CASE WHEN score >= 0.95 THEN 'Emergency stop, drain immediately' "
    "WHEN score >= 0.85 THEN 'Urgent intervention, reduce the load' "
    "ELSE 'Close watch, prepare an inspection' END"
)
_LAST_DESC = "ts DESC, machine_id DESC NULLS LAST, value DESC, score DESC, prediction DESC, batch_id DESC"
_RESOLVED = f"""
  WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL),
  t AS (SELECT * FROM alert_thresholds WHERE threshold IS NOT NULL AND threshold BETWEEN 0 AND 1),
  l1 AS (SELECT machine_id, sensor_type, arg_min(threshold, id) AS th FROM t
         WHERE machine_id IS NOT NULL AND sensor_type IS NOT NULL GROUP BY machine_id, sensor_type),
  l2 AS (SELECT machine_id, arg_min(threshold, id) AS th FROM t
         WHERE machine_id IS NOT NULL AND sensor_type IS NULL GROUP BY machine_id),
  l3 AS (SELECT sensor_type, arg_min(threshold, id) AS th FROM t
         WHERE machine_id IS NULL AND sensor_type IS NOT NULL GROUP BY sensor_type),
  l4 AS (SELECT arg_min(threshold, id) AS th FROM t WHERE machine_id IS NULL AND sensor_type IS NULL),
  r AS (SELECT s.*, COALESCE(l1.th, l2.th, l3.th, (SELECT th FROM l4), 0.7) AS threshold
        FROM s LEFT JOIN l1 ON s.machine_id = l1.machine_id AND s.sensor_type = l1.sensor_type
        LEFT JOIN l2 ON s.machine_id = l2.machine_id LEFT JOIN l3 ON s.sensor_type = l3.sensor_type)
"""

REPAIR_DUPLICATE_SCORES_SQL = """
SELECT ts, machine_id, sensor_type, value, prediction, score, batch_id, COUNT(*) AS copies
FROM anomaly_scores GROUP BY ALL
"""
RECENT_SCORES_SQL = f"""
WITH s AS ({_DISTINCT_SCORES})
SELECT * FROM s WHERE ts > (SELECT MAX(ts) FROM s) - INTERVAL 5 MINUTE
"""
ALERT_ROWS_SQL = f"SELECT * FROM ({_DISTINCT_SCORES}) WHERE score >= 0.7"
ALERT_ONSETS_SQL = f"""
WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL),
w AS ({_ONSETS.format(part="sensor_type", src="s")})
SELECT ts, machine_id, sensor_type, value, prediction, score, batch_id FROM w
WHERE score >= 0.7 AND (prev IS NULL OR prev < 0.7)
"""
ONSET_COUNTS_SQL = f"""
WITH s AS ({_DISTINCT_SCORES}),
r AS (SELECT * FROM s WHERE ts > (SELECT MAX(ts) FROM s) - INTERVAL 5 MINUTE),
w AS ({_ONSETS.format(part="sensor_type", src="r")})
SELECT sensor_type, COUNT(*) AS onsets FROM w WHERE score >= 0.7 AND (prev IS NULL OR prev < 0.7) GROUP BY sensor_type
"""
MACHINE_ONSET_COUNTS_SQL = f"""
WITH s AS ({_DISTINCT_SCORES}),
r AS (SELECT * FROM s WHERE ts > (SELECT MAX(ts) FROM s) - INTERVAL 24 HOUR),
w AS ({_ONSETS.format(part="machine_id, sensor_type", src="r")})
SELECT machine_id, sensor_type, COUNT(*) AS onsets, MAX(ts) AS last_onset FROM w
WHERE score >= 0.7 AND (prev IS NULL OR prev < 0.7) GROUP BY machine_id, sensor_type
"""
LATEST_ALERT_SQL = f"""
SELECT * FROM ({_DISTINCT_SCORES}) WHERE score >= 0.7 AND ts IS NOT NULL ORDER BY {_LAST_DESC} LIMIT 1
"""
LATEST_SCORE_SQL = f"""
SELECT ts, machine_id, sensor_type, score,
       CASE WHEN score < 0.4 THEN 'green' WHEN score < 0.7 THEN 'yellow' ELSE 'red' END AS band
FROM ({_DISTINCT_SCORES}) WHERE ts IS NOT NULL ORDER BY {_LAST_DESC} LIMIT 1
"""
ALERT_SEVERITY_SQL = f"""
SELECT ts, machine_id, sensor_type, value, score, batch_id, {_LEVEL} AS level, {_ACTION} AS action
FROM ({_DISTINCT_SCORES}) WHERE score >= 0.7
"""
RISK_BANDS_SQL = f"""
SELECT sensor_type, CASE WHEN score < 0.4 THEN 'green' WHEN score < 0.7 THEN 'yellow' ELSE 'red' END AS band,
       COUNT(*) AS rows
FROM ({_DISTINCT_SCORES}) GROUP BY ALL
"""
SCORE_SERIES_SQL = f"""
SELECT ts, machine_id, sensor_type, score, 0.7 AS threshold FROM ({_DISTINCT_SCORES}) WHERE ts IS NOT NULL
"""
ALERT_EPISODES_SQL = _EPISODES
TOP_ALERTING_MACHINES_SQL = f"""
WITH e AS ({_EPISODES}),
m AS (SELECT machine_id, COUNT(*) AS episodes, SUM(rows) AS alert_rows, MAX(peak_score) AS peak_score
      FROM e GROUP BY machine_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY episodes DESC, peak_score DESC, machine_id) AS INTEGER) AS rank,
       machine_id, episodes, alert_rows, peak_score
FROM m ORDER BY episodes DESC, peak_score DESC, machine_id LIMIT 10
"""
M_OF_N_ALARMS_SQL = f"""
WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL AND machine_id IS NOT NULL),
f AS (SELECT *, SUM(CASE WHEN score > 0.7 THEN 1 ELSE 0 END) OVER
        (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS hits
      FROM s),
g AS (SELECT *, LAG(hits) OVER (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER}) AS prev_hits FROM f)
SELECT machine_id, sensor_type, ts, score, CAST(hits AS INTEGER) AS hits,
       (prev_hits IS NULL OR prev_hits < 3) AS first_of_run
FROM g WHERE hits >= 3
"""
RESOLVE_THRESHOLDS_SQL = f"""
{_RESOLVED}
SELECT ts, machine_id, sensor_type, value, score, batch_id, threshold, score >= threshold AS is_alert FROM r
"""
THRESHOLD_ONSETS_SQL = f"""
{_RESOLVED},
w AS (SELECT *, LAG(score) OVER (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER}) AS ps,
             LAG(threshold) OVER (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER}) AS pt
      FROM r WHERE machine_id IS NOT NULL)
SELECT machine_id, sensor_type, ts, score, threshold FROM w WHERE score >= threshold AND (ps IS NULL OR ps < pt)
"""
MACHINE_HEALTH_SUMMARY_SQL = f"""
WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL),
r AS (SELECT machine_id, ts, score, ROW_NUMBER() OVER (PARTITION BY machine_id
        ORDER BY ts DESC, sensor_type DESC, value DESC, score DESC, prediction DESC, batch_id DESC) AS rn FROM s),
c AS (SELECT machine_id, COUNT(*) AS n FROM s
      WHERE score >= 0.7 AND ts > (SELECT MAX(ts) FROM s) - INTERVAL 24 HOUR GROUP BY machine_id)
SELECT m.machine_id, m.machine_type, m.enabled, r.ts AS last_ts, r.score AS last_score,
       CASE WHEN r.score IS NULL THEN NULL WHEN r.score >= 0.95 THEN 'danger' WHEN r.score >= 0.85 THEN 'critical'
            WHEN r.score >= 0.7 THEN 'warning' ELSE 'normal' END AS level,
       COALESCE(c.n, 0) AS alerts_24h
FROM machine_registry m LEFT JOIN r ON r.machine_id = m.machine_id AND r.rn = 1
LEFT JOIN c ON c.machine_id = m.machine_id
"""
SCORE_DRIFT_SQL = f"""
WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL AND score < 0.7),
b AS (SELECT sensor_type, AVG(score) AS baseline FROM s GROUP BY sensor_type),
h AS (SELECT to_timestamp(FLOOR(epoch(ts) / 3600) * 3600) AS window_start, sensor_type,
             COUNT(*) AS rows, AVG(score) AS mean_score FROM s GROUP BY ALL)
SELECT h.window_start, h.sensor_type, h.rows, h.mean_score, b.baseline, h.mean_score - b.baseline >= 0.1 AS drifted
FROM h JOIN b USING (sensor_type)
"""

SERIES_ONSETS_SQL = f"""
WITH s AS ({_DISTINCT_SCORES} WHERE ts IS NOT NULL AND machine_id IS NOT NULL),
w AS (SELECT *, LAG(score) OVER (PARTITION BY machine_id, sensor_type ORDER BY {_SERIES_ORDER}) AS prev FROM s)
SELECT machine_id, sensor_type, ts, score FROM w WHERE score >= 0.7 AND (prev IS NULL OR prev < 0.7)
"""

REFERENCE_SQL = {
    "series_onsets": SERIES_ONSETS_SQL,
    "repair_duplicate_scores": REPAIR_DUPLICATE_SCORES_SQL,
    "recent_scores": RECENT_SCORES_SQL,
    "alert_rows": ALERT_ROWS_SQL,
    "alert_onsets": ALERT_ONSETS_SQL,
    "onset_counts": ONSET_COUNTS_SQL,
    "machine_onset_counts": MACHINE_ONSET_COUNTS_SQL,
    "latest_alert": LATEST_ALERT_SQL,
    "latest_score": LATEST_SCORE_SQL,
    "alert_severity": ALERT_SEVERITY_SQL,
    "risk_bands": RISK_BANDS_SQL,
    "score_series": SCORE_SERIES_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "top_alerting_machines": TOP_ALERTING_MACHINES_SQL,
    "m_of_n_alarms": M_OF_N_ALARMS_SQL,
    "resolve_thresholds": RESOLVE_THRESHOLDS_SQL,
    "threshold_onsets": THRESHOLD_ONSETS_SQL,
    "machine_health_summary": MACHINE_HEALTH_SUMMARY_SQL,
    "score_drift": SCORE_DRIFT_SQL,
}
