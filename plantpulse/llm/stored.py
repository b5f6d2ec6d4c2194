"""Intermediate results written to the shared folder, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plantpulse.session import run_dir


def stored(df: DataFrame, job: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new folder in the shared folder and read it back.

    ``narrow`` tables hold a few numbers a row; they are written by fewer tasks, each
    of which takes about eight partitions of the last shuffle.
    """
    spark = df.sparkSession
    if narrow:
        df = df.coalesce(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8))
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
