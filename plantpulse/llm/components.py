"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.stored import stored


def _fingerprint(edges: DataFrame) -> tuple:
    """A value that changes when the set of links does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same components with every node linked to the smallest one that it reaches within its batch."""
    for batch in batches:
        ends = np.stack([c.to_numpy() for c in batch.columns])
        nodes, places = np.unique(ends, return_inverse=True)
        a, b = places.reshape(ends.shape)
        lowest = np.arange(len(nodes))
        while True:
            before = lowest.copy()
            least = np.minimum(lowest[a], lowest[b])
            for end in (a, b, before[a], before[b]):
                np.minimum.at(lowest, end, least)
            lowest = lowest[lowest]
            if (lowest == before).all():
                break
        apart = np.flatnonzero(lowest != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(nodes[lowest[apart]])], names=["u", "v"])


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every linked node (whole numbers): ``node`` and ``component``, its smallest node.

    Each batch of links is first reduced to stars, which leaves short paths only.
    Large-star and small-star steps alternate until the links no longer change; the
    number of rounds grows with the logarithm of the graph's size.  Minima are
    combined before the shuffle, and the joins can split a node with very many
    links.  Self-links, repeated links and NULLs are ignored; no links give no rows.
    """
    whole = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    whole = whole.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
    edges = stored(whole.coalesce(max(1, links.sparkSession.sparkContext.defaultParallelism)).mapInArrow(_stars, "u long, v long").distinct(), "components", narrow=True)
    before = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = stored(
            small.where("v != m").select(F.greatest("v", "m").alias("u"), F.least("v", "m").alias("v")).union(low).distinct(), "components", narrow=True
        )
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
