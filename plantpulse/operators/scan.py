"""Running totals and positions inside groups of any size.

A window over a whole group sorts and reads it in one task.  Here rows are dealt in
ranges of (keys, order), so a large group covers several blocks.  Each block is
scanned for itself, and what earlier blocks of the same group hold is added from a
table with one row for each group and block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.sources.sinks import write_snapshot

BLOCK = "_block"


def in_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows of ``df`` with the number of their block; blocks follow (keys, order).

    The result is stored, so that all its readers see the same blocks.  ``order`` must
    not leave very many rows of a group equal, as equal rows stay in one block.
    """
    ranged = df.repartitionByRange(*keys, *order).withColumn(BLOCK, F.spark_partition_id())
    return write_snapshot(ranged, df.sparkSession, "blocks")


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], before: Mapping[str, Column], whole: Mapping[str, Column] | None = None) -> DataFrame:
    """Add, for every name in ``before``, the sum of its column over the earlier rows of the group, and for those in ``whole`` over all its rows.

    ``order`` must decide the place of every row whose values differ.  Groups are told
    apart by ``keys``, of which NULL is a value like any other.
    """
    whole = dict(whole or {})
    columns = df.columns
    placed = in_blocks(df, keys, order)
    sums = placed.groupBy(*keys, BLOCK).agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in [*before.items(), *whole.items()]))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys),
        F.col(BLOCK).alias("_of"),
        *(F.coalesce(F.sum(f"_sum_{n}").over(earlier), F.lit(0)).alias(f"_carry_{n}") for n in before),
        *(F.sum(f"_sum_{n}").over(group).alias(n) for n in whole),
    )
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = placed.select("*", *(F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_in_{n}") for n, c in before.items()))
    same = [F.col(BLOCK) == F.col("_of"), *(F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys)]
    joined = scanned.join(carried, same)
    return joined.select(*columns, *((F.col(f"_in_{n}") + F.col(f"_carry_{n}")).alias(n) for n in before), *whole)


def last_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], marker: Column, out: str) -> DataFrame:
    """Add ``out``: the last ``marker`` that is not NULL among the earlier rows of the group.

    ``order`` names the columns that decide the place of every row.
    """
    columns = df.columns
    placed = in_blocks(df, keys, [F.col(c) for c in order]).withColumn("_marker", marker)
    latest = placed.groupBy(*keys, BLOCK).agg(F.max_by("_marker", F.when(F.col("_marker").isNotNull(), F.struct(*order))).alias("_latest"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*(F.col(k).alias(f"_key_{k}") for k in keys), F.col(BLOCK).alias("_of"), F.last("_latest", ignorenulls=True).over(earlier).alias("_carry"))
    inside = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = placed.withColumn("_in", F.last("_marker", ignorenulls=True).over(inside))
    same = [F.col(BLOCK) == F.col("_of"), *(F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys)]
    return scanned.join(carried, same).select(*columns, F.coalesce("_in", "_carry").alias(out))
