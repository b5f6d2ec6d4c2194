"""Message-archive jobs against brute-force Python decoding and DuckDB over the decoded rows."""

import datetime as dt
import json
import math

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from bruteforce import accepted_topic, decode, outcome, parse_payload, valid
from compare import assert_same_rows, frame_rows, rows_of, spark_rows
from conftest import data_dir

from plantpulse.plans import telemetry, training

SCALES = ["sf0.01", "odd"]
_CACHE = {}


def records(scale):
    """Distinct broker records of the archive, decoded by the brute-force rules."""
    if scale not in _CACHE:
        t = pq.read_table(f"{data_dir(scale)}/sensor_messages.parquet").to_pandas()
        t = t.drop_duplicates(["msg_partition", "msg_offset"])
        rows = []
        for r in t.itertuples(index=False):
            payload = bytes(r.payload)
            mid, val, ts, st = decode(payload)
            rows.append(
                {
                    "msg_partition": int(r.msg_partition),
                    "msg_offset": int(r.msg_offset),
                    "topic": r.topic,
                    "payload": payload,
                    "arrival_ts": r.arrival_ts.tz_convert("UTC").tz_localize(None),
                    "accepted": accepted_topic(r.topic),
                    "machine_id": mid,
                    "value": val,
                    "ts": ts,
                    "sensor_type": st,
                    "valid": accepted_topic(r.topic) and valid(st, val),
                    "outcome": outcome(r.topic, payload),
                }
            )
        df = pd.DataFrame(rows)
        df["value"] = pd.Series([x["value"] for x in rows], dtype=object)
        df["ts"] = pd.Series([x["ts"] for x in rows], dtype=object)
        df["machine_id"] = pd.Series([x["machine_id"] for x in rows], dtype=object)
        df["sensor_type"] = pd.Series([x["sensor_type"] for x in rows], dtype=object)
        _CACHE[scale] = df
    return _CACHE[scale]


def readings(scale):
    r = records(scale)
    r = r[r["valid"]][["msg_partition", "msg_offset", "machine_id", "value", "ts", "sensor_type", "arrival_ts"]]
    return r.assign(value=r["value"].astype(float))


def sql(scale, query, **frames):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("r", readings(scale).assign(ts=lambda d: pd.to_datetime(d["ts"])))
    for k, v in frames.items():
        con.register(k, v)
    out = rows_of(con.execute(query).fetchall())
    con.close()
    return out


def py_rows(df, cols):
    return frame_rows(df[cols])


@pytest.mark.parametrize("scale", SCALES)
def test_decode_messages(spark, scale):
    got = spark_rows(telemetry.decode_messages(spark, data_dir(scale)))
    want = py_rows(records(scale), ["msg_partition", "msg_offset", "machine_id", "value", "ts", "sensor_type"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_valid_readings(spark, scale):
    got = spark_rows(telemetry.valid_readings(spark, data_dir(scale)))
    want = py_rows(readings(scale), ["msg_partition", "msg_offset", "machine_id", "value", "ts", "sensor_type"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_filter_topics(spark, scale):
    r = records(scale)
    want = py_rows(r[r["accepted"]], ["msg_partition", "msg_offset", "topic"])
    assert_same_rows(spark_rows(telemetry.filter_topics(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_drop_malformed_payloads(spark, scale):
    r = records(scale)
    ok = r[[parse_payload(p)[0] == "ok" for p in r["payload"]]]
    got = spark_rows(telemetry.drop_malformed_payloads(spark, data_dir(scale)))
    assert_same_rows(got, py_rows(ok, ["msg_partition", "msg_offset", "payload"]))


@pytest.mark.parametrize("scale", SCALES)
def test_validation_report(spark, scale):
    counts = records(scale)["outcome"].value_counts()
    want = [(k, int(v)) for k, v in counts.items()]
    assert_same_rows(spark_rows(telemetry.validation_report(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_rejects(spark, scale):
    r = records(scale)
    bad = r[~r["outcome"].isin(["accepted", "accepted_no_time"])]
    got = spark_rows(telemetry.quarantine_rejects(spark, data_dir(scale)).select("msg_partition", "msg_offset", "reason"))
    assert_same_rows(got, py_rows(bad, ["msg_partition", "msg_offset", "outcome"]))


KPI_SQL = """
SELECT to_timestamp(FLOOR(epoch(ts) / {w}) * {w})::TIMESTAMP AS window_start, sensor_type, AVG(value) AS mean_value,
       {extra} CASE WHEN sensor_type = 'temperature' THEN '°C' ELSE 'mm/s' END AS unit, COUNT(*) AS readings
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("scale", SCALES)
def test_minute_kpis(spark, scale):
    want = sql(scale, KPI_SQL.format(w=60, extra=""))
    assert_same_rows(spark_rows(telemetry.minute_kpis(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_kpis(spark, scale):
    want = sql(scale, KPI_SQL.format(w=3600, extra="MIN(value) AS min_value, MAX(value) AS max_value,"))
    assert_same_rows(spark_rows(telemetry.hourly_kpis(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_machine_minute_kpis(spark, scale):
    q = """SELECT machine_id, to_timestamp(FLOOR(epoch(ts) / 60) * 60)::TIMESTAMP AS window_start, sensor_type,
           AVG(value), CASE WHEN sensor_type = 'temperature' THEN '°C' ELSE 'mm/s' END, COUNT(*)
           FROM r WHERE ts IS NOT NULL GROUP BY ALL"""
    assert_same_rows(spark_rows(telemetry.machine_minute_kpis(spark, data_dir(scale))), sql(scale, q))


@pytest.mark.parametrize("scale", SCALES)
def test_daily_machine_stats(spark, scale):
    q = """SELECT machine_id, CAST(ts AS DATE) AS day, sensor_type, COUNT(*), MIN(value), MAX(value), AVG(value)
           FROM r WHERE ts IS NOT NULL GROUP BY ALL"""
    got = [tuple(x.date() if isinstance(x, dt.datetime) else x for x in row)
           for row in spark_rows(telemetry.daily_machine_stats(spark, data_dir(scale)))]
    want = [tuple(x.date() if isinstance(x, dt.datetime) else x for x in row) for row in sql(scale, q)]
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_reading_duplicates(spark, scale):
    q = """SELECT machine_id, sensor_type, ts, COUNT(*), COUNT(DISTINCT value), MIN(value), MAX(value)
           FROM r WHERE ts IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1"""
    assert_same_rows(spark_rows(telemetry.reading_duplicates(spark, data_dir(scale))), sql(scale, q))


@pytest.mark.parametrize("scale", SCALES)
def test_unregistered_machine_readings(spark, scale):
    reg = pq.read_table(f"{data_dir(scale)}/machine_registry.parquet").to_pandas()
    q = """SELECT machine_id, COUNT(*), MIN(ts), MAX(ts) FROM r
           WHERE machine_id IS NULL OR machine_id NOT IN (SELECT machine_id FROM reg) GROUP BY machine_id"""
    got = spark_rows(telemetry.unregistered_machine_readings(spark, data_dir(scale)))
    assert_same_rows(got, sql(scale, q, reg=reg[["machine_id"]]))


@pytest.mark.parametrize("scale", SCALES)
def test_readings_of_enabled_machines(spark, scale):
    reg = pq.read_table(f"{data_dir(scale)}/machine_registry.parquet").to_pandas()
    q = """SELECT msg_partition, msg_offset, machine_id, value, ts, sensor_type FROM r
           WHERE machine_id IN (SELECT machine_id FROM reg WHERE enabled)"""
    got = spark_rows(telemetry.readings_of_enabled_machines(spark, data_dir(scale)))
    assert_same_rows(got, sql(scale, q, reg=reg[["machine_id", "enabled"]]))


@pytest.mark.parametrize("scale", SCALES)
def test_series_gaps(spark, scale):
    q = """WITH d AS (SELECT DISTINCT machine_id, sensor_type, ts FROM r WHERE ts IS NOT NULL AND machine_id IS NOT NULL),
           l AS (SELECT *, LAG(ts) OVER (PARTITION BY machine_id, sensor_type ORDER BY ts) AS p FROM d)
           SELECT machine_id, sensor_type, p, ts, (epoch_us(ts) - epoch_us(p)) / 1e6 FROM l
           WHERE p IS NOT NULL AND (epoch_us(ts) - epoch_us(p)) / 1e6 > 10"""
    assert_same_rows(spark_rows(telemetry.series_gaps(spark, data_dir(scale))), sql(scale, q))


@pytest.mark.parametrize("scale", SCALES)
def test_series_features(spark, scale):
    q = """WITH b AS (SELECT *, {lags} FROM r WHERE ts IS NOT NULL AND machine_id IS NOT NULL)
           SELECT msg_partition, msg_offset, machine_id, sensor_type, ts, value, {filled},
                  value - COALESCE(l1, value), (value - COALESCE(l3, value)) / 3 FROM b"""
    w = "OVER (PARTITION BY machine_id, sensor_type ORDER BY ts, msg_partition, msg_offset)"
    lags = ", ".join(f"LAG(value, {k}) {w} AS l{k}" for k in range(1, 6))
    filled = ", ".join(f"COALESCE(l{k}, value)" for k in range(1, 6))
    want = sql(scale, q.format(lags=lags, filled=filled))
    assert_same_rows(spark_rows(training.series_features(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_batch_scoped_features(spark, scale):
    w = ("OVER (PARTITION BY to_timestamp(FLOOR(epoch(arrival_ts) / 2) * 2), machine_id, sensor_type "
         "ORDER BY ts, msg_partition, msg_offset)")
    lags = ", ".join(f"LAG(value, {k}) {w} AS l{k}" for k in range(1, 6))
    filled = ", ".join(f"COALESCE(l{k}, value)" for k in range(1, 6))
    q = f"""WITH b AS (SELECT *, {lags} FROM r WHERE ts IS NOT NULL)
            SELECT msg_partition, msg_offset, to_timestamp(FLOOR(epoch(arrival_ts) / 2) * 2)::TIMESTAMP,
                   machine_id, sensor_type, ts, value, {filled},
                   value - COALESCE(l1, value), (value - COALESCE(l3, value)) / 3 FROM b"""
    assert_same_rows(spark_rows(training.batch_scoped_features(spark, data_dir(scale))), sql(scale, q))


@pytest.mark.parametrize("scale", SCALES)
def test_late_readings(spark, scale):
    r = readings(scale)
    r = r[r["ts"].notna()].sort_values(["arrival_ts", "msg_partition", "msg_offset"])
    want, best = [], None
    for row in r.itertuples(index=False):
        ts = pd.Timestamp(row.ts)
        if best is not None:
            wm = best - pd.Timedelta(seconds=30)
            end = ts.floor("min") + pd.Timedelta(minutes=1)
            if end <= wm:
                want.append((row.msg_partition, row.msg_offset, row.machine_id, row.sensor_type,
                             ts.to_pydatetime(), row.arrival_ts.to_pydatetime(), wm.to_pydatetime()))
        best = ts if best is None else max(best, ts)
    assert_same_rows(spark_rows(telemetry.late_readings(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_smoothed_readings(spark, scale):
    reg = pq.read_table(f"{data_dir(scale)}/machine_registry.parquet").to_pandas().set_index("machine_id")
    r = readings(scale)
    r = r[r["ts"].notna() & r["machine_id"].notna()].sort_values(["ts", "msg_partition", "msg_offset"])
    want = []
    for (mid, st), g in r.groupby(["machine_id", "sensor_type"], sort=False):
        col = "alpha_temp" if st == "temperature" else "alpha_vib"
        a = reg[col].get(mid) if mid in reg.index else None
        a = (0.05 if st == "temperature" else 0.2) if a is None or pd.isna(a) else float(a)
        s = None
        for row in g.itertuples(index=False):
            s = row.value if s is None else (1 - a) * s + a * row.value
            want.append((row.msg_partition, row.msg_offset, mid, st, pd.Timestamp(row.ts).to_pydatetime(), row.value, a, s))
    got = spark_rows(telemetry.smoothed_readings(spark, data_dir(scale)))
    assert_same_rows(got, want, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_encode_readings_round_trip(spark, scale):
    enc = {(a, b): (t, p) for a, b, t, p in spark_rows(telemetry.encode_readings(spark, data_dir(scale)))}
    r = readings(scale)
    r = r[r["ts"].notna() & r["machine_id"].notna()]
    assert len(enc) == len(r)
    for row in r.itertuples(index=False):
        topic, payload = enc[(row.msg_partition, row.msg_offset)]
        assert topic == f"plant1/{row.machine_id}/{'temp' if row.sensor_type == 'temperature' else 'vib'}"
        assert list(json.loads(payload)) == ["machine_id", "valeur", "timestamp", "type_capteur"]
        mid, val, ts, st = decode(payload.encode())
        assert (mid, st) == (row.machine_id, row.sensor_type)
        assert ts == pd.Timestamp(row.ts).floor("s").to_pydatetime()
        assert abs(val - row.value) <= 0.005 + 1e-9 and "." in payload.split('"valeur": ')[1].split(",")[0]


@pytest.mark.parametrize("scale", SCALES)
def test_clamp_readings(spark, scale):
    r = records(scale)
    r = r[r["accepted"] & r["sensor_type"].isin(["temperature", "vibration"])]
    want = []
    for row in r.itertuples(index=False):
        lo, hi = (31.0, 149.0) if row.sensor_type == "temperature" else (0.1, 4.9)
        v = row.value
        if v is None:
            nv, c = None, None
        elif math.isnan(v):
            nv, c = hi, True
        else:
            nv = min(max(v, lo), hi)
            c = nv != v
        ts = None if row.ts is None else row.ts
        want.append((row.msg_partition, row.msg_offset, row.machine_id, row.sensor_type, ts, nv, c))
    assert_same_rows(spark_rows(telemetry.clamp_readings(spark, data_dir(scale))), want)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_bounds(spark, scale):
    r = readings(scale)
    r = r[r["ts"].notna()].copy()
    r["h"] = pd.to_datetime(r["ts"]).dt.floor("h")
    got = telemetry.approx_reading_quantiles(spark, data_dir(scale)).toPandas()
    groups = {k: sorted(g["value"]) for k, g in r.groupby(["h", "sensor_type"])}
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        vals = groups[(row.window_start, row.sensor_type)]
        n = len(vals)
        assert row.readings == n
        for q, v in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_approx_reporting_machines(spark, scale):
    q = """SELECT to_timestamp(FLOOR(epoch(ts) / 3600) * 3600)::TIMESTAMP, sensor_type, COUNT(DISTINCT machine_id)
           FROM r WHERE ts IS NOT NULL GROUP BY ALL"""
    want = {(a, b): c for a, b, c in sql(scale, q)}
    got = spark_rows(telemetry.approx_reporting_machines(spark, data_dir(scale)))
    assert len(got) == len(want)
    for a, b, c in got:
        assert abs(c - want[(a, b)]) <= 0.05 * want[(a, b)]


@pytest.mark.parametrize("scale", SCALES)
def test_downsample_history(spark, scale):
    q = """WITH t AS (SELECT * FROM r WHERE ts IS NOT NULL), c AS (SELECT MAX(ts) - INTERVAL 1 DAY AS cut FROM t)
           SELECT machine_id, sensor_type, ts, value, 1 AS readings, TRUE AS raw FROM t, c WHERE ts >= cut
           UNION ALL
           SELECT machine_id, sensor_type, to_timestamp(FLOOR(epoch(ts) / 60) * 60)::TIMESTAMP, AVG(value), COUNT(*), FALSE
           FROM t, c WHERE ts < cut GROUP BY ALL"""
    assert_same_rows(spark_rows(telemetry.downsample_history(spark, data_dir(scale))), sql(scale, q))


@pytest.mark.parametrize("scale", SCALES)
def test_machine_state_intervals(spark, scale):
    import re

    t = pq.read_table(f"{data_dir(scale)}/sensor_messages.parquet").to_pandas()
    t = t.drop_duplicates(["msg_partition", "msg_offset"])
    t = t[[bool(re.match(r"^plant1/[^/]*/status$", x)) and "\n" not in x for x in t["topic"]]]
    rows = []
    for r in t.itertuples(index=False):
        status, obj = parse_payload(bytes(r.payload))
        if status != "ok" or not isinstance(obj, dict):
            continue
        mid, st = obj.get("machine_id"), obj.get("state")
        if isinstance(mid, str) and isinstance(st, str):
            rows.append((mid, r.arrival_ts.tz_convert("UTC").tz_localize(None), r.msg_partition, r.msg_offset, st))
    rows.sort()
    want, current = [], {}
    for mid, at, _, _, st in rows:
        cur = current.get(mid)
        if cur is None or cur[0] != st:
            if cur is not None:
                want.append((mid, cur[0], cur[1], at, (at - cur[1]).total_seconds()))
            current[mid] = (st, at)
    for mid, (st, at) in current.items():
        want.append((mid, st, at, None, None))
    want = [tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in w) for w in want]
    assert_same_rows(spark_rows(telemetry.machine_state_intervals(spark, data_dir(scale))), want, rel=1e-9, abs_=1e-6)


@pytest.mark.parametrize("scale", SCALES)
def test_readings_by_state_matches_asof_merge(spark, scale):
    intervals = telemetry.machine_state_intervals(spark, data_dir(scale)).toPandas()
    r = readings(scale)
    r = r[r["ts"].notna() & r["machine_id"].notna()].copy()
    r["ts"] = pd.to_datetime(r["ts"])
    want = []
    for mid, g in r.groupby("machine_id"):
        iv = intervals[intervals["machine_id"] == mid].sort_values("started")
        starts, states = list(iv["started"]), list(iv["state"])
        for row in g.itertuples(index=False):
            st = None
            for s0, s1 in zip(starts, states):
                if s0 <= row.ts:
                    st = s1
            want.append((row.msg_partition, row.msg_offset, mid, row.sensor_type, row.ts.to_pydatetime(), row.value, st))
    assert_same_rows(spark_rows(telemetry.readings_by_state(spark, data_dir(scale))), want)
