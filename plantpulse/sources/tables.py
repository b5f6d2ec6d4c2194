"""Batch and streaming readers of the stored Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from plantpulse import schemas
from plantpulse.sources.versions import file_system


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (never an inferred one)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, dict[str, str]]:
    """The path and options by which a file stream reads a stored table.

    A table stored as a folder is read from that folder.  A table of single files is
    matched by its name, in ``root`` or in folders of it, as other tables may lie there too.
    """
    path = table_path(root, name)
    fs, place = file_system(spark, path)
    if fs.exists(place) and fs.getFileStatus(place).isDirectory():
        return path, {}
    if not fs.exists(place) and not fs.globStatus(file_system(spark, os.path.join(root, "*", f"{name}.parquet"))[1]):
        raise FileNotFoundError(f"no table {name} in {root}")
    return root, {"pathGlobFilter": f"{name}.parquet"}


def read_table_stream(spark: SparkSession, root: str, name: str, max_bytes: int) -> DataFrame:
    """Read a stored table as a file stream with its declared schema; a micro-batch takes about ``max_bytes``.

    Offline, this stands in for the broker subscription: each new file is one more slice
    of the stream.
    """
    path, options = stream_source(spark, root, name)
    reader = spark.readStream.schema(schemas.TABLES[name]).options(**options)
    return reader.option("maxBytesPerTrigger", str(max_bytes)).parquet(path)
