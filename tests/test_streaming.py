"""Streaming jobs against their batch twins on one archive."""

from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from plantpulse.operators import alerts
from plantpulse.plans import alerting, telemetry, training
from plantpulse.streaming import jobs

ROOT = "sf0.01"


def test_clean_stream_equals_valid_readings(spark):
    root = data_dir(ROOT)
    assert_same_rows(spark_rows(jobs.clean_readings_stream(spark, root)), spark_rows(telemetry.valid_readings(spark, root)))


def test_restart_from_checkpoint_writes_each_reading_once(spark):
    root = data_dir(ROOT)
    assert_same_rows(spark_rows(jobs.resume_after_restart(spark, root)), spark_rows(telemetry.valid_readings(spark, root)))


def test_replayed_archive_has_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(jobs, "FILE_ROWS", 1_000)
    messages = spark.read.parquet(f"{data_dir(ROOT)}/sensor_messages.parquet")
    folder, files = jobs.stage_slices(spark, messages, 4)
    sizes = [r["count"] for r in spark.read.parquet(f"{folder}/sensor_messages.parquet").groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == messages.count() and max(sizes) <= 2_000 and 1 < files <= jobs.MOST_FILES


def test_stream_kpis_equal_closed_batch_windows(spark):
    root = data_dir(ROOT)
    last = telemetry.clean(spark, root).agg(F.max("ts")).collect()[0][0]
    batch = telemetry.minute_kpis(spark, root).filter(
        F.col("window_start") + F.expr("INTERVAL 1 MINUTE") <= F.lit(last) - F.expr("INTERVAL 30 SECONDS")
    )
    assert_same_rows(spark_rows(jobs.stream_minute_kpis(spark, root)), spark_rows(batch))


def test_relay_and_archive(spark):
    root = data_dir(ROOT)
    relayed = spark_rows(jobs.relay_sensor_messages(spark, root).select("msg_partition", "msg_offset"))
    want = spark_rows(telemetry.drop_malformed_payloads(spark, root).join(
        telemetry.filter_topics(spark, root), ["msg_partition", "msg_offset"]).select("msg_partition", "msg_offset"))
    assert_same_rows(relayed, want)
    archived = jobs.archive_raw_messages(spark, root).select("msg_partition", "msg_offset", "payload")
    deduped = telemetry.dedupe_messages(spark, root).select("msg_partition", "msg_offset", "payload")
    assert_same_rows(spark_rows(archived), spark_rows(deduped))


def test_enabled_stream_equals_batch(spark):
    root = data_dir(ROOT)
    got = spark_rows(jobs.stream_enabled_machine_readings(spark, root))
    assert_same_rows(got, spark_rows(telemetry.readings_of_enabled_machines(spark, root)))


def test_alarm_and_onset_streams_equal_batch(spark):
    root = data_dir(ROOT)
    assert_same_rows(spark_rows(jobs.stream_m_of_n_alarms(spark, root)), spark_rows(alerting.m_of_n_alarms(spark, root)))
    s = alerts.distinct_scores(spark.read.parquet(f"{root}/anomaly_scores.parquet")).filter(F.col("machine_id").isNotNull())
    batch = alerts.onsets(s, by=alerts.SERIES, order=alerts.series_order()).select("machine_id", "sensor_type", "ts", "score")
    assert_same_rows(spark_rows(jobs.stream_onset_alerts(spark, root)), spark_rows(batch))


def test_stream_scores_equal_batch_scores(spark):
    root = data_dir(ROOT)
    got = spark_rows(jobs.stream_scores(spark, root))
    want = spark_rows(training.score_readings(spark, root))
    assert_same_rows(got, want, rel=1e-9, abs_=1e-9)


def test_watermark_drops_late_row_and_withholds_open_window(spark, tmp_path):
    import datetime as dt
    import os

    from plantpulse.schemas import READINGS

    # made-up readings, one file per micro-batch in this order (times are mm:ss after 10:00)
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0)
    batches = [[(10, 90.0), (50, 100.0)], [(100, 110.0)], [(105, 120.0)], [(20, 40.0), (180, 95.0)]]
    src = tmp_path / "readings"
    src.mkdir()
    offset = 0
    for i, rows in enumerate(batches):
        data = []
        for sec, v in rows:
            data.append((0, offset, "m1", v, t0 + dt.timedelta(seconds=sec), "temperature"))
            offset += 1
        folder = tmp_path / f"b{i}"
        spark.createDataFrame(data, READINGS).coalesce(1).write.parquet(str(folder))
        part = [f for f in os.listdir(folder) if f.startswith("part-")][0]
        target = src / f"part-{i}.parquet"
        os.rename(folder / part, target)
        os.utime(target, (1_000_000 + i * 10, 1_000_000 + i * 10))
    stream = spark.readStream.schema(READINGS).option("maxFilesPerTrigger", "1").parquet(str(src))
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    jobs.await_all(jobs._file_sink(jobs.kpi_stream(stream), paths, "watermark_case", None))
    got = sorted((r.window_start.minute, r.mean_value, r.readings) for r in spark.read.parquet(paths.output).collect())
    assert got == [(0, 95.0, 2), (1, 115.0, 2)]
