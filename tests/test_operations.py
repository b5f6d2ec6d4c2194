"""Daily operation: registry log, alert quality, published copies, the saved model and the live job over several days."""

import datetime as dt
from collections import defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.operators import model as mdl
from plantpulse.operators import registry as reg
from plantpulse.plans import alerting, publishing, registry, telemetry, training
from plantpulse.streaming import jobs

DAY = dt.datetime(2026, 3, 2)


def at(seconds: float) -> dt.datetime:
    return DAY + dt.timedelta(seconds=seconds)


def save(spark, root, **tables):
    """Store made-up tables, given as rows of (column: value)."""
    for name, rows in tables.items():
        schema = schemas.TABLES[name]
        values = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def replay(machines: dict, requests: list) -> dict:
    """One request after the other, as the service would apply them."""
    state, log = dict(machines), {}
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        m, there = r["machine_id"], r["machine_id"] in state
        outcome = {"add": ("inserted", "updated"), "toggle": ("not found", "toggled"), "delete": ("unchanged", "deleted")}.get(r["action"], ("ignored",) * 2)[there]
        if r["action"] == "add":
            state[m] = True
        elif r["action"] == "toggle" and there:
            state[m] = None if state[m] is None else not state[m]
        elif r["action"] == "delete":
            state.pop(m, None)
        log[r["request_id"]] = outcome, state.get(m)
    return log


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_change_log_equals_replay(spark, folder):
    root = data_dir(folder)
    before, requests = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("machine_registry", "machine_changes"))
    want = replay({r.machine_id: r.enabled for r in before.collect()}, [r.asDict() for r in requests.collect()])
    log = registry.machine_change_log(spark, root).collect()
    assert {r.request_id: (r.outcome, r.enabled_after) for r in log} == want
    grown = sum((r.outcome == "inserted") - (r.outcome == "deleted") for r in log)
    assert registry.apply_machine_changes(spark, root).count() == before.count() + grown


def test_change_log_of_one_busy_machine(spark):
    actions = ["toggle", "add", "toggle", "Toggle", "toggle", "delete", "toggle", "delete", "add", "toggle"] * 30
    rows = [{"request_id": i, "requested_at": at(i // 3), "action": a, "machine_id": "m1" if i % 7 else "m2"} for i, a in enumerate(actions)]
    changes = spark.createDataFrame([tuple(r.get(c) for c in schemas.TABLES["machine_changes"].names) for r in rows], schemas.TABLES["machine_changes"])
    machines = spark.createDataFrame([("m2", None)], "machine_id string, enabled boolean")
    got = {r.request_id: (r.outcome, r.enabled_after) for r in reg.change_log(machines, changes).collect()}
    assert got == replay({"m2": None}, rows)


def score(machine, seconds, value, sensor="temperature", batch=1):
    return {"ts": None if seconds is None else at(seconds), "machine_id": machine, "sensor_type": sensor, "value": 90.0, "prediction": 0.0, "score": value, "batch_id": batch}


def state(number, machine, seconds, name):
    return {"entry_id": number, "machine_id": machine, "state": name, "started_at": at(seconds)}


def test_detection_delay(spark, tmp_path):
    log = [
        state(1, "a", 0, "NORMAL"), state(2, "a", 10, "OVERHEATING"), state(3, "a", 20, " mechanical_wear"), state(4, "a", 30, "normal "),
        state(5, "a", 40, "OVERHEATING"), state(6, "a", 50, None), state(7, "a", 60, "OVERHEATING"), state(8, "a", 60, "NORMAL"),
        state(9, "b", 7_200, "MECHANICAL_WEAR"), state(10, "c", 5, "OVERHEATING"), state(11, "c", 6, "NORMAL"),
    ]
    scores = [
        score("a", 5, 0.9), score("a", 10, 0.2), score("a", 20.5, 0.7), score("a", 20.5, 0.7), score("a", 25, 0.9, "vibration"), score("a", 30, 0.9),
        score("a", 45, 0.69), score("b", 7_199, 0.9), score("b", 90_000, 0.8), score("A", 12, 0.9), score("a", None, 0.9), score(None, 12, 0.9),
    ]
    got = alerting.detection_delay(spark, save(spark, tmp_path, state_log=log, anomaly_scores=scores)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("a", at(10), at(30), 3, at(20.5), 10.5),
        ("a", at(40), at(50), 1, None, None),  # missed
        ("b", at(7_200), None, 1, at(90_000), 82_800.0),  # open
        ("c", at(5), at(6), 0, None, None),  # not scored
    ], key=str)


def test_maintenance_warnings(spark, tmp_path):
    visit = lambda number, machine, seconds, kind="repair": {"intervention_id": number, "machine_id": machine, "kind": kind, "started_at": at(seconds)}
    log = [visit(1, "a", 100), visit(2, "a", 100, "Inspection"), visit(3, "a", 9_000), visit(4, "a", 9_500), visit(5, "b", 50)]
    scores = [
        score("a", 10, 0.7), score("a", 100, 0.9), score("a", 100, 0.9), score("a", 101.25, 0.8, "vibration"), score("a", 9_000, 0.8),
        score("a", 9_200, 0.6), score("a", 9_501, 0.9), score("B", 10, 0.9), score("a", None, 0.9),
    ]
    got = alerting.maintenance_warnings(spark, save(spark, tmp_path, maintenance_log=log, anomaly_scores=scores)).collect()
    assert sorted(map(tuple, got)) == [
        (1, "a", "repair", at(100), 2, at(10), 90.0),
        (2, "a", "Inspection", at(100), 0, None, None),
        (3, "a", "repair", at(9_000), 2, at(101.25), 8_898.75),
        (4, "a", "repair", at(9_500), 0, None, None),
        (5, "b", "repair", at(50), 0, None, None),
    ]


def test_live_alert_quality(spark, tmp_path):
    log = [state(1, "a", 10, "NORMAL"), state(2, "a", 20, "OVERHEATING"), state(3, "a", 86_400, "NORMAL")]
    scores = [
        score("a", 5, 0.9), score("a", 12, 0.9), score("a", 13, 0.1), score("a", 20, 0.7), score("a", 20, 0.7), score("a", 21, 0.2), score("a", 22, 0.2),
        score("b", 22, 0.9), score("a", 86_401, 0.1), score("a", 30, 0.1, "vibration"), score("a", None, 0.9),
    ]
    got = alerting.live_alert_quality(spark, save(spark, tmp_path, state_log=log, anomaly_scores=scores)).collect()
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert sorted(map(tuple, got), key=str) == [
        (first, "temperature", 1, 1, 2, 1, 0.5, 1 / 3), (first, "vibration", 0, 0, 1, 0, None, 0.0), (second, "temperature", 0, 0, 0, 1, None, None),
    ]


@pytest.mark.parametrize("format", ["parquet", "csv", "json", "orc"])
def test_copies_keep_every_value(spark, tmp_path, format):
    rows = [(" padded ", 0.1, at(0.123456), "°C"), ("", 1e-300, None, None), (None, None, at(1), 'a "quoted", text\nover lines'), ("\\N", 2.0, at(2), "\\"), ("", 1e-300, None, None)]
    table = spark.createDataFrame(rows[: 5 if format != "csv" else 3], "name string, value double, ts timestamp, unit string")
    for _ in range(2):
        copy = publishing.publish_table(table, str(tmp_path / "copy"), format)
        assert copy.schema == table.schema and sorted(map(str, copy.collect())) == sorted(map(str, table.collect()))


@pytest.mark.parametrize("format,options", [("csv", {"nullValue": ""}), ("json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX"})])
def test_a_changed_copy_is_an_error(spark, tmp_path, format, options):
    table = spark.createDataFrame([("", at(0.5)), (None, at(1))], "name string, ts timestamp")
    with pytest.raises(ValueError, match="differs from its source"):
        publishing.publish_table(table, str(tmp_path / "copy"), format, options)


def test_published_tables_do_not_depend_on_the_format(spark):
    root = data_dir("odd")
    reports = [sorted(map(tuple, publishing.publish_dashboard_tables(spark, root, f).collect())) for f in ("parquet", "json")]
    assert reports[0] == reports[1]
    assert {r[0]: r[1] for r in reports[0]} == {"readings": telemetry.valid_readings(spark, root).count(), "kpis": telemetry.minute_kpis(spark, root).count(), "scores": alerting.repair_duplicate_scores(spark, root).count()}


def test_auc_equals_all_pairs(spark):
    rows = [(g, round((i * 37 % 11) / 10, 1), int(i * 7 % 5 < 2)) for i in range(200) for g in ("a", "b") if g == "a" or i < 40] + [("one", 0.5, 1), (None, 0.1, 0), (None, 0.1, 1)]
    want = {}
    for group in {r[0] for r in rows}:
        pos, neg = ([s for g, s, label in rows if g == group and label == v] for v in (1, 0))
        won = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        want[group] = len(pos) + len(neg), len(pos), won / (len(pos) * len(neg)) if pos and neg else None
    got = {r[0]: tuple(r)[1:] for r in mdl.auc_by_group(spark.createDataFrame(rows, "g string, score double, label int"), "g").collect()}
    assert got.keys() == want.keys() and all(got[g] == pytest.approx(want[g]) for g in want)


def test_saved_model_serves_without_training(spark, monkeypatch):
    root = data_dir("sf0.01")
    training.train_anomaly_model(spark, root)
    monkeypatch.setattr(mdl, "fit", lambda *a, **k: pytest.fail("a saved model exists"))
    first, second = ({r.sensor_type: tuple(r) for r in training.evaluate_saved_model(spark, root).collect()} for _ in range(2))
    assert first == second and all(0 <= r[3] <= 1 for r in first.values())


def folder_copy(spark, source, target, files=3):
    """The message archive as Spark itself writes tables: a folder of several files."""
    spark.read.parquet(f"{source}/sensor_messages.parquet").repartition(files).write.parquet(f"{target}/sensor_messages.parquet")
    return str(target)


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    root = folder_copy(spark, data_dir("sf0.001"), tmp_path)
    got = sorted(map(str, jobs.clean_readings_stream(spark, root).collect()))
    assert got and got == sorted(map(str, telemetry.valid_readings(spark, root).collect()))
    with pytest.raises(FileNotFoundError):
        jobs.clean_readings_stream(spark, str(tmp_path / "nothing"))


def minute(ts):
    return ts.replace(second=0, microsecond=0)


def test_live_job_over_days(spark, tmp_path):
    root, home = data_dir("sf0.01"), str(tmp_path / "live")
    report = jobs.continue_live_monitoring(spark, root, home).collect()
    readings = telemetry.clean(spark, root, keep_arrival=True).collect()
    newest, waiting, stored = None, {}, defaultdict(int)
    want, means = [], {}
    for day in sorted({r.arrival_ts.date() for r in spark.read.parquet(f"{root}/sensor_messages.parquet").select("arrival_ts").distinct().collect()}):
        new = [r for r in readings if r.arrival_ts.date() == day]
        mark = newest and newest - dt.timedelta(seconds=30)
        for r in new:
            if r.ts and not (mark and minute(r.ts) + dt.timedelta(minutes=1) <= mark):
                waiting.setdefault((minute(r.ts), r.sensor_type), []).append(r.value)
        newest = max([r.ts for r in new if r.ts] + ([newest] if newest else []), default=None)
        closed = [k for k in waiting if k[0] + dt.timedelta(minutes=1) <= newest - dt.timedelta(seconds=30)]
        means |= {k: waiting.pop(k) for k in closed}
        for name, added in (("readings", len(new)), ("kpis", len(closed)), ("scores", sum(r.ts is not None and r.machine_id is not None for r in new))):
            stored[name] += added
            want.append((day, name, added, stored[name]))
    assert [tuple(r) for r in report] == want
    kpis = {(r.window_start, r.sensor_type): (r.readings, r.mean_value) for r in jobs.live_tables(spark, home)["minute_kpis"].collect()}
    assert kpis == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in means.items()}
    again = jobs.continue_live_monitoring(spark, root, home)
    assert again.filter("added_rows != 0").count() == 0 and {r.table_name: r.total_rows for r in again.collect()} == stored


def test_rows_dropped_by_each_watermark(spark):
    root = data_dir("sf0.01")
    readings = [r for r in telemetry.clean(spark, root, keep_arrival=True).collect() if r.ts]
    span = lambda r: r.arrival_ts.replace(hour=r.arrival_ts.hour // 6 * 6, minute=0, second=0, microsecond=0)
    want, newest = set(), None
    for start in sorted({span(r) for r in readings}):
        inside = [r for r in readings if span(r) == start]
        mark = newest and newest - dt.timedelta(seconds=30)
        want |= {(r.msg_partition, r.msg_offset, start, mark) for r in inside if mark and minute(r.ts) + dt.timedelta(minutes=1) <= mark}
        newest = max([r.ts for r in inside] + ([newest] if newest else []))
    got = jobs.stream_kpi_late_rows(spark, root)
    assert want and {(r.msg_partition, r.msg_offset, r.batch_start, r.watermark) for r in got.collect()} == want
    assert got.join(telemetry.late_readings(spark, root), ["msg_partition", "msg_offset"], "left_anti").count() == 0
    assert got.filter(F.col("arrival_ts") < F.col("batch_start")).count() == 0
