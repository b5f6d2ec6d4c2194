"""Copies of the dashboard's tables in the storage format that the dashboard reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators import alerts, kpi
from plantpulse.plans.telemetry import clean
from plantpulse.session import pin_utc
from plantpulse.sources.sinks import write_snapshot
from plantpulse.sources.tables import read_table
from plantpulse.sources.versions import address, publish

# Settings under which the text formats keep NULL, empty text, blanks and microseconds.
_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FORMAT_OPTIONS = {
    "csv": {
        "header": "true", "nullValue": "\\N", "emptyValue": "", "quoteAll": "true", "escape": '"', "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "timestampFormat": _MICROS,
    },
    "json": {"ignoreNullFields": "false", "timestampFormat": _MICROS},
}


def fingerprint(df: DataFrame) -> tuple:
    """The number of rows and two sums of row hashes: equal for the same rows in any order, with NULL unlike any value."""
    cells = [c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *sums).first())


def publish_table(df: DataFrame, home: str, format: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write a copy of ``df`` below ``home`` and read it back; a copy that differs from its source is an error and is not put in force."""
    spark = df.sparkSession
    options = FORMAT_OPTIONS.get(format, {}) | (options or {})

    def read(path: str) -> DataFrame:
        return spark.read.format(format).schema(df.schema).options(**options).load(path)

    def write(path: str) -> None:
        df.write.format(format).options(**options).save(path)
        if fingerprint(read(path)) != fingerprint(df):
            raise ValueError(f"the {format} copy in {path} differs from its source")

    return read(publish(spark, home, write))


def publish_dashboard_tables(spark: SparkSession, root: str, format: str = "parquet", options: dict[str, str] | None = None, home: str | None = None) -> DataFrame:
    """Publish the readings, KPI and score tables in ``format``, verify the copies and report the time that each one covers.

    Each table has an address of its own below ``home``, where its newest copy is in force.
    """
    pin_utc(spark)
    home = home or address(spark, f"dashboard/{format}", root)
    readings = write_snapshot(clean(spark, root), spark, "readings")  # decoded once for two tables
    tables = {
        "readings": (readings, "ts"),
        "kpis": (write_snapshot(kpi.window_kpi(readings, "1 minute"), spark, "kpis"), "window_start"),
        "scores": (write_snapshot(alerts.distinct_scores(read_table(spark, root, "anomaly_scores")), spark, "distinct_scores"), "ts"),
    }
    report = None
    for name, (table, time) in tables.items():
        copy = publish_table(table, os.path.join(home, name), format, options)
        row = copy.agg(F.count(F.lit(1)).alias("rows"), F.min(time).alias("first_ts"), F.max(time).alias("last_ts")).select(F.lit(name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report
