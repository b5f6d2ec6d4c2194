"""Lag features, the bucketed ordered-series helper and alert edge cases."""

import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest
from bruteforce import parse_ts
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from plantpulse.operators import alerts, features, sequence
from plantpulse.operators.sequence import lag_of, previous_rows
from plantpulse.plans import training
from plantpulse.schemas import ANOMALY_SCORES

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def test_filled_lags_and_slopes_of_one_series(spark):
    values = [90, 93, 96, 102, 111, 120, 117]
    rows = [(0, i, "m", float(v), T0 + dt.timedelta(seconds=2 * i), "temperature") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset long, machine_id string, value double, ts timestamp, sensor_type string")
    got = [r[5:] for r in spark_rows(features.series_features(df).orderBy("msg_offset"))]
    want = [
        (90, 90, 90, 90, 90, 90, 0, 0), (93, 90, 93, 93, 93, 93, 3, 0), (96, 93, 90, 96, 96, 96, 3, 0),
        (102, 96, 93, 90, 102, 102, 6, 4), (111, 102, 96, 93, 90, 111, 9, 6),
        (120, 111, 102, 96, 93, 90, 9, 8), (117, 120, 111, 102, 96, 93, -3, 5),
    ]
    assert [tuple(float(x) for x in r) for r in got] == [tuple(float(x) for x in r) for r in want]


@pytest.mark.parametrize("bucket_seconds", [1, 7, 3600])
def test_previous_rows_equals_plain_lag_for_any_bucket(spark, bucket_seconds):
    # made-up series: three keys (one NULL), uneven gaps, many bucket boundaries
    rows = []
    for k, key in enumerate(["a", "b", None]):
        t = 0
        for i in range(60):
            t += (i * 7 + k) % 5
            rows.append((key, i, float((i * 13 + k) % 17), T0 + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "k string, i int, v double, ts timestamp")
    bucket = F.floor(F.unix_micros("ts") / F.lit(bucket_seconds * 1_000_000))
    got = previous_rows(df, ["k"], [F.col("ts"), F.col("i")], ["v"], 3, bucket)
    got = got.select("k", "i", *[lag_of("_prev", "v", j).alias(f"l{j}") for j in (1, 2, 3)])
    w = Window.partitionBy("k").orderBy("ts", "i")
    want = df.select("k", "i", *[F.lag("v", j).over(w).alias(f"l{j}") for j in (1, 2, 3)])
    assert_same_rows(spark_rows(got), spark_rows(want))


def _made_up_scores(spark, machines):
    """One hour of scores, every second one an alert, and each row stored twice."""
    rows = [(T0 + dt.timedelta(seconds=i), f"m{i % machines}", "temperature", 1.0, 1.0, 0.9 if i // machines % 2 else 0.1, i) for i in range(3600)]
    return spark.createDataFrame(rows * 2, ANOMALY_SCORES).select(*alerts.SCORE_COLUMNS)


def test_one_hour_of_all_machines_is_shared_by_tasks(spark):
    found = alerts.onsets(_made_up_scores(spark, 1), distinct=True)
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1800 and max(sizes) < 900


def test_more_scores_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "TASK_ROWS", 100)
    scores = _made_up_scores(spark, 40)
    prev = previous_rows(scores, alerts.SERIES, alerts.series_order(), ["score"], 1, sequence.hour_bucket(F.col("ts")), distinct=True)
    sizes = [r["count"] for r in prev.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 3600 and max(sizes) <= 450


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_features_and_lookahead_against_pandas(spark, scale):
    t = pq.read_table(f"{data_dir(scale)}/training_readings.parquet").to_pandas().drop_duplicates()
    t["ts"] = [parse_ts(x) for x in t["event_time"]]
    t = t[t["ts"].notna()].copy()
    t["ts"] = pd.to_datetime(t["ts"])
    t = t.sort_values(["machine_id", "sensor_type", "ts", "value"], na_position="first", kind="mergesort")
    g = t.groupby(["machine_id", "sensor_type"], sort=False)
    for k in range(1, 6):
        t[f"lag_{k}"] = g["value"].shift(k)
    t["slope_1"] = t["value"] - t["lag_1"]
    t["slope_3"] = (t["value"] - t["lag_3"]) / 3
    t["label_ahead"] = g["label"].shift(-5)
    cols = ["machine_id", "sensor_type", "ts", "value", *[f"lag_{k}" for k in range(1, 6)], "slope_1", "slope_3", "label"]
    want = t.dropna(subset=cols)[cols]
    got = spark_rows(training.training_features(spark, data_dir(scale)))
    assert_same_rows(got, [tuple(None if pd.isna(x) else x for x in r) for r in want.itertuples(index=False)])
    la = [(r.machine_id, r.sensor_type, r.ts, r.value, r.label, None if pd.isna(r.label_ahead) else int(r.label_ahead))
          for r in t.itertuples(index=False)]
    la = [tuple(None if (isinstance(x, float) and pd.isna(x)) else x for x in r) for r in la]
    assert_same_rows(spark_rows(training.lookahead_labels(spark, data_dir(scale))), la)


def _scores(spark, values, machines=None, ts=None):
    rows = []
    for i, s in enumerate(values):
        m = machines[i] if machines else "m1"
        t = ts[i] if ts else T0 + dt.timedelta(seconds=2 * i)
        rows.append((t, m, "temperature", 95.0 + i, 1.0 if s > 0.5 else 0.0, s, 1))
    return spark.createDataFrame(rows, ANOMALY_SCORES)


def test_onsets_severity_and_bands(spark):
    s = _scores(spark, [0.70, 0.85, 0.69, 0.95, 0.40, 0.39])
    onset_scores = sorted(r.score for r in alerts.onsets(s).collect())
    assert onset_scores == [0.70, 0.95]
    latest = alerts.last_row(alerts.alerts(s)).collect()
    assert [r.score for r in latest] == [0.95]
    graded = {r.score: (r.level, r.action) for r in alerts.with_severity(alerts.alerts(s)).collect()}
    assert graded[0.70][0] == "warning" and graded[0.85][0] == "critical" and graded[0.95][0] == "danger"
    bands = {r.score: r.band for r in alerts.with_band(s).collect()}
    assert [bands[x] for x in [0.70, 0.85, 0.69, 0.95, 0.40, 0.39]] == ["red", "red", "yellow", "red", "yellow", "green"]
    # a lookback starting exactly at the first row's time excludes it, so the second row becomes an onset
    as_of = F.lit(T0 + dt.timedelta(minutes=5)).cast("timestamp")
    recent = alerts.recent(s, as_of, "5 minutes")
    assert sorted(r.score for r in alerts.onsets(recent).collect()) == [0.85, 0.95]


def test_empty_input_and_interleaved_machines(spark):
    empty = spark.createDataFrame([], ANOMALY_SCORES)
    assert alerts.last_row(alerts.alerts(empty)).count() == 0
    assert alerts.onsets(empty).count() == 0
    same_t = [T0, T0, T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=2)]
    s = _scores(spark, [0.8, 0.1, 0.9, 0.2], machines=["b", "a", "b", "a"], ts=same_t)
    by_type = sorted((r.machine_id, r.score) for r in alerts.onsets(s).collect())
    assert by_type == [("b", 0.8), ("b", 0.9)]
    per_series = sorted((r.machine_id, r.score) for r in alerts.onsets(s, by=["machine_id", "sensor_type"]).collect())
    assert per_series == [("b", 0.8)]


def test_m_of_n_and_episodes(spark):
    s = _scores(spark, [0.8, 0.8, 0.5, 0.8, 0.9, 0.2, 0.1, 0.75, 0.7])
    alarms = [(r.score, r.hits, r.first_of_run) for r in alerts.m_of_n_alarms(s).orderBy("ts").collect()]
    assert alarms == [(0.8, 3, True), (0.9, 4, False), (0.2, 3, False), (0.75, 3, True)]
    eps = sorted((r.rows, r.peak_score) for r in alerts.episodes(s).collect())
    assert eps == [(2, 0.75), (2, 0.8), (2, 0.9)]


def test_alert_card_texts(spark):
    from plantpulse.plans.alerting import alert_card

    rows = [
        (T0, "m1", "temperature", 95.08000183105469, 1.0, 0.7, 1),
        (T0, "m2", "vibration", 1.245, 1.0, 0.955, 1),
        (T0, "m3", "vibration", 2.0, 1.0, 0.85, 1),
    ]
    df = spark.createDataFrame(rows, ANOMALY_SCORES)
    got = {r.machine_id: (r.sensor_label, r.value_text, r.score_text, r.level) for r in alert_card(df).collect()}
    assert got["m1"] == ("TEMPERATURE", "95.08°C", "0.70", "warning")
    assert got["m2"] == ("VIBRATION", "1.25 mm/s", "0.96", "danger")
    assert got["m3"] == ("VIBRATION", "2.0 mm/s", "0.85", "critical")


def test_inside_interventions_against_interval_check(spark):
    from plantpulse.operators.quality import inside_interventions
    from plantpulse.plans.telemetry import clean

    root = data_dir("sf0.1")
    r = clean(spark, root).filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    as_of = r.agg(F.max("ts")).collect()[0][0]
    log = spark.read.parquet(f"{root}/maintenance_log.parquet")
    got = {(a, b): c for a, b, c in spark_rows(inside_interventions(r, log, F.lit(as_of)).select("msg_partition", "msg_offset", "in_intervention"))}
    spans = {}
    for m, s0, s1 in spark_rows(log.select("machine_id", "started_at", F.coalesce("ended_at", F.lit(as_of)))):
        spans.setdefault(m, []).append((s0, s1))
    rows = spark_rows(r.select("msg_partition", "msg_offset", "machine_id", "ts"))
    assert len(got) == len(rows)
    for p, o, m, ts in rows:
        assert got[(p, o)] == any(s0 <= ts <= s1 for s0, s1 in spans.get(m, []))
