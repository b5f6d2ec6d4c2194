"""Registry maintenance against a sequential replay and hand-written cases."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir

from plantpulse.operators import registry as reg
from plantpulse.plans import registry
from plantpulse.schemas import ALERT_THRESHOLDS, MACHINE_CHANGES, MACHINE_REGISTRY

NOW = dt.datetime(2026, 3, 5)


def replay(machines: dict, changes: list[dict]) -> dict:
    """Apply requests one at a time, in (requested_at, request_id) order."""
    state = {k: dict(v) for k, v in machines.items()}
    for c in sorted(changes, key=lambda c: (c["requested_at"], c["request_id"])):
        mid, now = c["machine_id"], c["requested_at"]
        if c["action"] == "add":
            if mid in state:
                state[mid].update(target_temp=c["target_temp"], target_vib=c["target_vib"], enabled=True)
            else:
                state[mid] = dict(machine_id=mid, machine_type=c["machine_type"], enabled=True,
                                  target_temp=c["target_temp"], target_vib=c["target_vib"],
                                  alpha_temp=0.05, alpha_vib=0.2, created_at=now, updated_at=now)
        elif c["action"] == "toggle" and mid in state:
            e = state[mid]["enabled"]
            state[mid].update(enabled=None if e is None else not e, updated_at=now)
        elif c["action"] == "delete":
            state.pop(mid, None)
    return state


def _records(path):
    t = pq.read_table(path).to_pylist()
    for r in t:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


COLS = [f.name for f in MACHINE_REGISTRY.fields]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_apply_machine_changes_equals_sequential_replay(spark, scale):
    root = data_dir(scale)
    machines = {r["machine_id"]: r for r in _records(f"{root}/machine_registry.parquet")}
    changes = _records(f"{root}/machine_changes.parquet")
    want = [tuple(m[c] for c in COLS) for m in replay(machines, changes).values()]
    assert_same_rows(spark_rows(registry.apply_machine_changes(spark, root)), want)


def _registry(spark, rows):
    return spark.createDataFrame(rows, MACHINE_REGISTRY)


def _changes(spark, rows):
    return spark.createDataFrame(rows, MACHINE_CHANGES)


T0 = dt.datetime(2026, 1, 1)


def test_upsert_keeps_type_and_times_of_known_machine(spark):
    m = _registry(spark, [("pump-1", "pump", False, 90.0, 1.0, 0.1, 0.3, T0, T0)])
    c = _changes(spark, [(1, T0, "add", "pump-1", "pipe", 99.0, 2.0), (2, T0, "add", "new-1", "generic", 80.0, 1.5)])
    got = spark_rows(reg.upsert_machines(m, c, NOW))
    assert_same_rows(got, [
        ("pump-1", "pump", True, 99.0, 2.0, 0.1, 0.3, T0, T0),
        ("new-1", "generic", True, 80.0, 1.5, 0.05, 0.2, NOW, NOW),
    ])


def test_toggle_parity_null_and_unknown(spark):
    m = _registry(spark, [
        ("a", "pipe", True, 95.0, 1.2, 0.05, 0.2, T0, T0),
        ("b", "pipe", False, 95.0, 1.2, 0.05, 0.2, T0, T0),
        ("c", "pipe", None, 95.0, 1.2, 0.05, 0.2, T0, T0),
        ("d", "pipe", True, 95.0, 1.2, 0.05, 0.2, T0, T0),
    ])
    c = _changes(spark, [(i, T0, "toggle", mid, None, None, None) for i, mid in enumerate(["a", "b", "c", "d", "d", "zz"])])
    got = spark_rows(reg.toggle_machines(m, c, NOW))
    assert_same_rows(got, [
        ("a", "pipe", False, 95.0, 1.2, 0.05, 0.2, T0, NOW),
        ("b", "pipe", True, 95.0, 1.2, 0.05, 0.2, T0, NOW),
        ("c", "pipe", None, 95.0, 1.2, 0.05, 0.2, T0, NOW),
        ("d", "pipe", True, 95.0, 1.2, 0.05, 0.2, T0, NOW),
    ])
    assert spark_rows(reg.unknown_toggle_ids(m, c)) == [("zz", 1, T0)]


def test_replay_delete_then_add_recreates_with_defaults(spark):
    m = _registry(spark, [("a", "pump", False, 90.0, 1.0, 0.1, 0.3, T0, T0)])
    t1, t2, t3 = T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=2), T0 + dt.timedelta(seconds=3)
    c = _changes(spark, [
        (1, t1, "delete", "a", None, None, None),
        (2, t2, "toggle", "a", None, None, None),
        (3, t2, "add", "a", "pipe", 97.0, 1.1),
        (4, t3, "toggle", "a", None, None, None),
        (5, t3, "delete", "ghost", None, None, None),
    ])
    assert_same_rows(spark_rows(reg.apply_changes(m, c)), [("a", "pipe", False, 97.0, 1.1, 0.05, 0.2, t2, t3)])


def test_set_threshold_without_global_row_and_refusal(spark):
    t = spark.createDataFrame([(1, "m", None, 0.6, T0)], ALERT_THRESHOLDS)
    assert spark_rows(reg.set_global_threshold(t, 0.8, NOW)) == [(1, "m", None, 0.6, T0)]
    assert spark_rows(reg.global_threshold(t)) == [(0.7, None)]
    with pytest.raises(ValueError):
        reg.set_global_threshold(t, 1.5, NOW)


def test_seed_is_idempotent(spark):
    m = _registry(spark, [("x", "pump", True, 95.0, 1.2, 0.05, 0.2, T0, T0)])
    t = spark.createDataFrame([(3, "x", None, 0.9, T0)], ALERT_THRESHOLDS)
    once_m, once_t = reg.seed_machines(m, NOW), reg.seed_thresholds(t, NOW)
    twice_m, twice_t = reg.seed_machines(once_m, NOW), reg.seed_thresholds(once_t, NOW)
    assert_same_rows(spark_rows(twice_m), spark_rows(once_m))
    assert_same_rows(spark_rows(twice_t), spark_rows(once_t))
    assert (4, None, None, 0.7, NOW) in spark_rows(once_t)
    assert len(spark_rows(once_m)) == 2
