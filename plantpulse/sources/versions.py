"""Things stored under one stable address, of which the newest complete version is in force.

A new version is written beside the others and appears at once, under the next number.
Processes that share the address find it there; the earlier versions stay for going back.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from plantpulse.session import shared_dir


def address(spark: SparkSession, kind: str, root: str) -> str:
    """The stable folder for ``kind`` made from the tables in ``root``, inside the shared folder."""
    return os.path.join(shared_dir(spark), kind, hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as that system's object."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), name


def _numbers(spark: SparkSession, home: str) -> list[int]:
    fs, pattern = file_system(spark, os.path.join(home, "version-*"))
    return sorted(int(m[1]) for s in fs.globStatus(pattern) or [] if (m := re.fullmatch(r"version-(\d+)", s.getPath().getName())))


def newest(spark: SparkSession, home: str) -> str | None:
    """The folder of the version in force, if there is one."""
    found = _numbers(spark, home)
    return os.path.join(home, f"version-{found[-1]:06}") if found else None


def publish(spark: SparkSession, home: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a folder, then put it in force; returns its final path."""
    attempt = os.path.join(home, "_attempts", uuid.uuid4().hex)
    write(attempt)
    fs, source = file_system(spark, attempt)
    number = (_numbers(spark, home) or [0])[-1] + 1
    target = os.path.join(home, f"version-{number:06}")
    if not fs.rename(source, file_system(spark, target)[1]):
        raise OSError(f"cannot rename {attempt} to {target}")
    return target
