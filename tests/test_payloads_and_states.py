"""Odd payloads, sensor-type indexes, and labels from logged machine states, on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import jsontext
from plantpulse.operators import features as feat
from plantpulse.operators import ingest, model, quality, transform

GOOD = '{"machine_id": "m", "valeur": 1.5, "timestamp": "2026-03-02T00:00:00Z", "type_capteur": "temperature"'
PAYLOADS = [
    (GOOD + "}", "object", 1.5),
    (GOOD + ', "diag": {"valeur": "x"}}', "object", 1.5),
    (GOOD + ', "diag": [{"valeur": null}, {"a": {"valeur": "}"}}]}', "object", 1.5),
    ('{"diag": {"valeur": 7}, "machine_id": "m"}', "object", None),
    (GOOD + ', "note": "a ] b"}', "object", 1.5),
    (GOOD + ', "deep": ' + '{"valeur": [' * 12 + "0" + "]}" * 12 + "}", "object", 1.5),
    (GOOD.replace('"m"', '"x:{"') + ', "note": "}"}', "object", 1.5),
    (GOOD.replace('"valeur"', r'"\u0076aleur"') + "}", "object", 1.5),
    (GOOD + r', "note": "\\", "valeur" : "}"}', "object", None),
    (GOOD + ', "valeur": 2}', "object", 2.0),
    (GOOD + ', "valeur": "2"}', "object", None),
    (GOOD + "}]", "malformed", None),
    (GOOD + "}] trailing", "malformed", None),
    (GOOD + "}, {}", "malformed", None),
    ("1],[2", "malformed", None),
    ("[1, 2]", "not_object", None),
    ("42", "not_object", None),
    ("NaN", "not_object", None),
    ("", "malformed", None),
    (GOOD, "malformed", None),
]


def test_payload_is_one_json_value_and_fields_are_its_own(spark):
    rows = [(i, bytearray(p.encode())) for i, (p, _, _) in enumerate(PAYLOADS)]
    got = ingest.with_decoded(spark.createDataFrame(rows, "i int, payload binary")).orderBy("i").collect()
    assert [(r["_shape"], r["value"]) for r in got] == [(shape, value) for _, shape, value in PAYLOADS]


# Texts at the border of what counts as plain, made up for this test; True where one pass reads them.
BORDER = [
    (GOOD + "}", True), (GOOD + ' , "msg_id" : null }\n', True), (GOOD.replace("1.5", "-0.5") + "}", True),
    (GOOD.replace("1.5", '"1.5"') + "}", True), (GOOD.replace("1.5", "true") + "}", True), ('{"machine_id": "", "valeur": 7}', True),
    (GOOD.replace('"m"', '"valeur"') + ', "note": "machine_id"}', True), (GOOD.replace("1.5", "-0") + "}", False),
    (GOOD + ', "valeur": 2}', False), (GOOD + r', "note": "\n"}', False), (GOOD.replace("1.5", "NaN") + "}", False),
    (GOOD.replace("1.5", "01.5") + "}", False), (GOOD.replace("1.5", "1.") + "}", False), (GOOD + ",}", False), (GOOD + "}}", False),
    (GOOD + ', "note": "\t"}', False), ("{}", False), ("\x01a\x01b", False), (GOOD + ', "note": {}}', False),
]


def test_plain_payloads_are_read_as_by_the_full_parse(spark, monkeypatch):
    rows = [(i, bytearray(p.encode())) for i, (p, _) in enumerate(BORDER)]
    table = spark.createDataFrame(rows, "i int, payload binary")
    text, keys = F.col("payload").cast("string"), ["machine_id", "valeur", "timestamp", "type_capteur"]
    found = table.select("i", text.alias("text"), jsontext.plain_values(text, keys).alias("values")).orderBy("i")
    assert [r[0] for r in found.select(jsontext.is_plain(F.col("text"), F.col("values"))).collect()] == [plain for _, plain in BORDER]
    quick = ingest.with_decoded(table).orderBy("i").collect()
    monkeypatch.setattr(ingest, "is_plain", lambda text, values: F.lit(False))
    assert list(map(str, quick)) == list(map(str, ingest.with_decoded(table).orderBy("i").collect()))


def test_status_fields_are_its_own(spark):
    payloads = ['{"machine_id": "m", "state": "online", "last": {"state": 1}}', '{"machine_id": "a:[", "state": "off", "state": ["on"]}', '{"last": {"state": "on"}}']
    rows = [(0, i, "plant1/m/status", bytearray(p.encode()), None) for i, p in enumerate(payloads)]
    table = spark.createDataFrame(rows, "msg_partition int, msg_offset long, topic string, payload binary, arrival_ts timestamp")
    assert [(r.machine_id, r.state) for r in ingest.decode_status(table).orderBy("msg_offset").collect()] == [("m", "online"), ("a:[", None), (None, None)]


def test_no_payload_is_shuffled_for_readings(spark):
    from conftest import data_dir

    from plantpulse.plans import telemetry

    plan = telemetry.valid_readings(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(msg_partition")
    assert "payload" not in plan[:exchange].replace("payload_text", "") and "payload" in plan[exchange:]


def test_long_nested_payload(spark):
    diag = ", ".join(f'"k{i}": [{i}, {{"valeur": "x{i}"}}]' for i in range(2_000))
    payload = bytearray((GOOD + ', "diag": {' + diag + "}}").encode())
    assert ingest.with_decoded(spark.createDataFrame([(payload,)], "payload binary")).first()["value"] == 1.5


def test_labels_follow_the_logged_state(spark):
    t = lambda s: dt.datetime(2026, 3, 1, 0, 0, s)
    log = [(1, "a", "NORMAL", t(10)), (2, "a", " overheating", t(20)), (3, "a", "NORMAL", t(20)), (4, "a", "MECHANICAL_WEAR", t(30)), (5, "b", None, t(1))]
    readings = [("a", t(5)), ("a", t(10)), ("a", t(25)), ("a", t(30)), ("b", t(9)), ("c", t(9))]
    states = quality.logged_states(spark.createDataFrame(log, "entry_id long, machine_id string, state string, started_at timestamp"))
    placed = quality.readings_with_state(spark.createDataFrame(readings, "machine_id string, ts timestamp"), states)
    got = sorted((r.machine_id, r.ts.second, r.label) for r in transform.label_readings(placed, F.col("state")).collect())
    assert got == [("a", 5, None), ("a", 10, 0), ("a", 25, 0), ("a", 30, 1), ("b", 9, None), ("c", 9, None)]


def test_model_indexes_types_like_the_whole_table(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [("m", kind, float(i % 9), (start + dt.timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%SZ"), i % 2) for i in range(60) for kind in ("temperature", "vibration")]
    table = feat.training_features(spark.createDataFrame(rows + rows[-1:], "machine_id string, sensor_type string, value double, event_time string, label long")).cache()
    part = table.where((F.col("sensor_type") == "vibration") | (F.col("label") == 1))
    fitted = model.fit(part, trees=2, depth=2, features=table)
    want = [r.sensor_type for r in model.sensor_type_index(table).orderBy("idx").collect()]
    assert list(fitted.stages[0].labels) == want == ["temperature", "vibration"]


def test_a_cluster_needs_a_shared_folder(spark, monkeypatch):
    from plantpulse import session

    class Cluster:
        class conf:
            get = staticmethod(lambda key, default=None: None)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(lambda: Cluster.conf)

            class _jsc:
                sc = staticmethod(lambda: type("S", (), {"getCheckpointDir": lambda self: type("N", (), {"isDefined": lambda self: False})()})())

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Cluster)
