"""Writers: table snapshots, idempotent micro-batch appends and JSON Lines exports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.session import run_dir
from plantpulse.sources.versions import file_system, publish


def write_snapshot(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new snapshot folder (never over its input) and read it back.

    Parquet writes commit through the output committer, so a retried task or
    job leaves one copy of each row.
    """
    path = os.path.join(run_dir(spark, "snapshots"), name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def batch_appender(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder.

    The folder is named by the batch id and appears at once, by renaming a finished
    attempt, so streams that read the table never see half a batch.  A batch that runs
    again after a failure or restart finds its folder and writes nothing.  Empty
    batches write nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"batch={batch_id}")
        fs, folder = file_system(batch.sparkSession, target)
        if fs.exists(folder) or batch.isEmpty():
            return
        attempt = os.path.join(path, "_attempts", uuid.uuid4().hex)
        writer = batch.write.partitionBy(*partition_by) if partition_by else batch.write
        writer.parquet(attempt)
        if not fs.rename(file_system(batch.sparkSession, attempt)[1], folder):
            raise OSError(f"cannot rename {attempt} to {target}")

    return write


def append_rows(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Append ``df`` to the table in ``path`` as one more part, complete or not at all; returns the appended rows."""
    part = publish(spark, path, df.write.parquet)
    return spark.read.schema(df.schema).parquet(part)


def distinct_appender(path: str, seen: str, key: list[str], time_column: str, columns: list[str], partition_by: list[str] | None = None):
    """A ``foreachBatch`` function appending the records that no earlier batch has stored, however late they come.

    Copies of a record must agree in ``key`` and ``time_column``.  Stored keys are kept
    in the folder ``seen``, sorted by hour of that time, so a batch is compared with the
    hours that it holds itself, not with the whole table.
    """
    rows, keys = batch_appender(path, partition_by), batch_appender(seen)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.coalesce(F.floor(F.unix_seconds(time_column) / 3600), F.lit(-1)).cast("long")
        fresh = batch.dropDuplicates(key).withColumn("hour", hour).persist()
        known = fresh.select(*key, "hour")
        new = fresh
        if _exists(spark, seen):
            hours = [r["hour"] for r in known.select("hour").distinct().collect()]
            schema = T.StructType([*known.schema.fields, T.StructField("batch", T.LongType())])
            stored = spark.read.schema(schema).parquet(seen).where((F.col("batch") < batch_id) & F.col("hour").isin(hours))
            stored = stored.select(*(F.col(c).alias(f"stored_{c}") for c in known.columns))
            same = [F.col(c).eqNullSafe(F.col(f"stored_{c}")) for c in known.columns]
            new = fresh.join(stored, same, "left_anti")
        rows(new.select(columns), batch_id)
        keys(known.repartitionByRange("hour", *key).sortWithinPartitions("hour"), batch_id)
        fresh.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows appended by :func:`batch_appender`, without the batch column."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    names = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).option("basePath", path).parquet(os.path.join(path, "batch=*")).select(names)


def stream_batches(spark: SparkSession, path: str, schema, max_bytes: int | None = None) -> DataFrame:
    """The table of :func:`batch_appender` as a stream: each appended batch brings new files.

    A micro-batch takes about ``max_bytes``, or all new files where none are given.
    """
    fs, folder = file_system(spark, path)
    fs.mkdirs(folder)
    declared = spark.createDataFrame([], schema).schema
    stored = T.StructType([*declared, T.StructField("batch", T.LongType())])  # known before the first batch comes
    limit = {"maxBytesPerTrigger": str(max_bytes)} if max_bytes else {}
    return spark.readStream.schema(stored).options(**limit).parquet(path).select(declared.names)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, folder = file_system(spark, path)
    return fs.exists(folder) and len(fs.globStatus(file_system(spark, path + "/batch=*")[1])) > 0
