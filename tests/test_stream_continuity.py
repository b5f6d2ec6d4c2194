"""Streams over several micro-batches and restarts: late records, kept series state, failures."""

import datetime as dt
import json
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantpulse.streaming import jobs

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def add_slice(root, number, table, columns):
    """One more file of a table, as the next slice of its stream."""
    folder = root / f"slice={number}"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{table}.parquet")


def add_messages(root, number, rows):
    """Made-up temperature messages as (partition, offset, hour of arrival)."""
    payloads = [json.dumps({"machine_id": "m1", "valeur": 90.5, "timestamp": "2026-03-02T09:00:00Z", "type_capteur": "temperature"}).encode() for _ in rows]
    add_slice(root, number, "sensor_messages", {
        "msg_offset": pa.array([r[1] for r in rows], pa.int64()),
        "msg_partition": pa.array([r[0] for r in rows], pa.int32()),
        "msg_key": ["m1"] * len(rows),
        "topic": ["plant1/m1/temp"] * len(rows),
        "payload": payloads,
        "arrival_ts": pa.array([DAY + dt.timedelta(hours=r[2]) for r in rows], pa.timestamp("us", "UTC")),
    })


@pytest.mark.parametrize("job", [jobs.clean_readings_stream, jobs.archive_raw_messages, jobs.relay_sensor_messages, jobs.preview_decoded_stream])
def test_lagging_partition_and_copies_over_restarts(spark, tmp_path, job):
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    slices = [[(0, 1, 12)], [(0, 2, 18)], [(1, 1, 3), (0, 1, 12)], [(1, 2, 4), (1, 1, 3)]]
    stored = []
    for number, rows in enumerate(slices):
        add_messages(tmp_path / "in", number, rows)
        found = job(spark, str(tmp_path / "in"), paths=paths).select("msg_partition", "msg_offset").collect()
        stored.append(sorted((r.msg_partition, r.msg_offset) for r in found))
    assert [len(s) for s in stored] == [1, 2, 3, 4]
    assert stored[-1] == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_alarm_stream_keeps_scores_for_late_rows_over_restarts(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for number, hours in enumerate([[60], [61], [2]]):  # the last row is over two days late
        add_slice(tmp_path / "in", number, "anomaly_scores", {
            "ts": pa.array([DAY + dt.timedelta(hours=h) for h in hours], pa.timestamp("us", "UTC")),
            "machine_id": ["m1"], "sensor_type": ["temperature"], "value": [90.0], "prediction": [1.0], "score": [0.9],
            "batch_id": pa.array([number], pa.int64()),
        })
        alarms = jobs.stream_m_of_n_alarms(spark, str(tmp_path / "in"), paths=paths).collect()
    assert [(a.hits, a.first_of_run) for a in alarms] == [(3, True)]


class State:
    """Stands in for the state of one series."""

    hasTimedOut = False
    exists = False

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, ms):
        self.idle = ms


def run(fn, *batches):
    state = State()
    return [pd.concat(list(fn(("m1",), iter([pd.DataFrame(b)]), state))) for b in batches]


def test_failure_of_one_query_stops_the_others(spark, tmp_path):
    def fail(batch, batch_id):
        raise ValueError("no room left")

    def start(name, write):
        source = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
        return source.writeStream.foreachBatch(write).option("checkpointLocation", str(tmp_path / name)).start()

    queries = [start("a", lambda b, i: None), start("b", lambda b, i: None), start("c", fail)]
    began = time.time()
    with pytest.raises(RuntimeError, match="no room left"):
        jobs.await_all(*queries)
    assert time.time() - began < 60 and not any(q.isActive for q in queries)
