"""Order-dependent operators over long, skewed series, without one-task series.

A window ``partitionBy(series).orderBy(time)`` sorts each series in a single
task, and one machine may send a third of all messages.  These helpers
partition by ``(series, time bucket)`` instead, so a hot series spreads over
many tasks, and repair the first ``n`` rows of each bucket, whose lookback
crosses into earlier buckets.

The repair is exact and small: every row between a bucket's head row and its
``n`` true predecessors is itself among the first or last ``n`` rows of some
bucket.  So a second window over only those *boundary* rows (at most ``2n``
per bucket), partitioned by series and ordered by (bucket, order), gives the
heads their true lookback.  Both branches read the same shuffle of the data.
The bucket must be non-decreasing in the series order (a truncation of its
leading time column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"
# Rows that a task sorts at a time when the number of tasks follows from the row count.
TASK_ROWS = 250_000


def sort_tasks(df: DataFrame) -> int:
    """Tasks that sort about ``TASK_ROWS`` rows of ``df`` each; counts the rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS + 1)


def key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Null-safe, non-null internal key columns: (is-null flag, value or default) per key."""
    cols: dict[str, Column] = {}
    names: list[str] = []
    for i, k in enumerate(keys):
        dtype = dict(df.dtypes)[k]
        default = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        cols[f"_kn{i}"] = F.col(k).isNull()
        cols[f"_kv{i}"] = F.coalesce(F.col(k), default)
        names += [f"_kn{i}", f"_kv{i}"]
    return (df.withColumns(cols) if cols else df), names


def previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    fields: Sequence[str],
    n: int,
    bucket: Column,
    out: str = "_prev",
    distinct: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``out``: the up-to-``n`` rows before each row in its series, oldest first.

    ``out`` is an array of structs of ``fields``; element ``-1`` is the row just
    before.  ``keys`` may be NULL (NULL forms its own series).  To look ahead
    instead, pass the descending order and a bucket that grows along it (for
    example the negated time bucket).  ``distinct=True`` first counts exactly
    repeated rows once, inside the (series, bucket) partitioning the window
    needs, so the data is shuffled once for both.  It takes ``tasks`` tasks, by default
    :func:`sort_tasks` of ``df``, so that more rows make more tasks and not larger ones.
    """
    original = df.columns
    df, kcols = key_columns(df, keys)
    df = df.withColumn(_B, bucket)
    if distinct:
        tasks = tasks or sort_tasks(df)
        df = df.repartition(tasks, *kcols, _B).dropDuplicates([*original, *kcols, _B])
    w = Window.partitionBy(*kcols, _B).orderBy(*order)
    row = F.struct(*[F.col(f) for f in fields])
    main = df.withColumns(
        {
            "_rn": F.row_number().over(w),
            "_cnt": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "_in": F.collect_list(row).over(w.rowsBetween(-n, -1)),
        }
    )
    inner = main.filter(F.col("_rn") > n).withColumn(out, F.col("_in"))
    boundary = main.filter((F.col("_rn") <= n) | (F.col("_rn") > F.col("_cnt") - n))
    wk = Window.partitionBy(*kcols).orderBy(F.col(_B), *order).rowsBetween(-n, -1)
    heads = boundary.withColumn(out, F.collect_list(row).over(wk)).filter(F.col("_rn") <= n)
    return inner.unionByName(heads).drop(*kcols, _B, "_rn", "_cnt", "_in")


def lag_of(prev: str, field: str, k: int) -> Column:
    """Field of the row ``k`` places before, from a :func:`previous_rows` array; NULL if absent."""
    return F.try_element_at(F.col(prev), F.lit(-k))[field]


def hour_bucket(ts: Column, seconds: int = 3600) -> Column:
    """Default bucket: whole multiples of ``seconds`` of UTC epoch time."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))


def running_max_before(df: DataFrame, order: Sequence[Column], value: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over all rows strictly earlier in ``order``.

    One global sequence (no series key), split by ``bucket``: each bucket's
    own maximum is aggregated, the maxima of earlier buckets are combined over
    the small table of buckets, and rows inside a bucket take a running max.
    """
    df = df.withColumn(_B, bucket)
    w = Window.partitionBy(_B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = df.groupBy(_B).agg(F.max(value).alias("_bmax"))
    before = per_bucket.select(
        _B, F.max("_bmax").over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax")
    )
    inner = df.withColumn("_imax", F.max(value).over(w))
    return (
        inner.join(before, on=_B, how="left")
        .withColumn(out, F.greatest("_imax", "_pmax"))
        .drop(_B, "_imax", "_pmax")
    )


def last_marker_at_or_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], marker: str, bucket: Column, out: str, tasks: int | None = None
) -> DataFrame:
    """Add ``out``: the latest non-NULL ``marker`` at or before each row in its series.

    Markers must increase along the series order (for example the start time of
    a run).  Buckets are combined like :func:`running_max_before`, per series.
    ``tasks`` sets how many tasks share the rows.
    """
    df, kcols = key_columns(df, keys)
    df = df.withColumn(_B, bucket)
    part = [*kcols, _B]
    if tasks:
        df = df.repartition(tasks, *part)
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = df.groupBy(*part).agg(F.max(marker).alias("_bmax"))
    before = per_bucket.select(
        *part,
        F.max("_bmax").over(Window.partitionBy(*kcols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_pmax"
        ),
    )
    inner = df.withColumn("_imax", F.max(marker).over(w))
    return (
        inner.join(before, on=part, how="left")
        .withColumn(out, F.coalesce("_imax", "_pmax"))
        .drop(*kcols, _B, "_imax", "_pmax")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, bucket: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the series up to and including each row.

    Per-bucket sums are aggregated, summed over earlier buckets on the small
    table of buckets, and added to the running sum inside each bucket.
    """
    df, kcols = key_columns(df, keys)
    df = df.withColumn(_B, bucket)
    part = [*kcols, _B]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = df.groupBy(*part).agg(F.sum(value).alias("_bsum"))
    before = per_bucket.select(
        *part,
        F.sum("_bsum").over(Window.partitionBy(*kcols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)).alias(
            "_psum"
        ),
    )
    inner = df.withColumn("_isum", F.sum(value).over(w))
    return (
        inner.join(before, on=part, how="left")
        .withColumn(out, F.col("_isum") + F.coalesce(F.col("_psum"), F.lit(0)))
        .drop(*kcols, _B, "_isum", "_psum")
    )
