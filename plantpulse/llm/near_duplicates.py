"""Groups of near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  Table keys are pairs of short keys, one from each
of two small collections: m + m short keys give m * m tables, so the number of
minhashes is about the square root of what separate tables would take.

* Documents with equal sets collapse to one node first.
* In the first turns, each node is compared with a few centres of its table buckets, never with all others.
* A pair is a link only if the full sets confirm it, and links are joined to components.
* What still lies apart in a shared bucket is then compared in full.  Sets that reach
  the threshold share one of their rarest shingles, so these name the pairs to compare.
  Parity bits of both sets then bound what they share, which leaves out nearly all pairs
  below the threshold before any full set is moved.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.batches import offsets_of, slices, texts_of
from plantpulse.llm.components import connected_components
from plantpulse.llm.stored import stored
from plantpulse.llm.words import MULTIPLIER, mixed, shingle_sets

SHORT_KEYS = 8  # short keys in each of the two collections
HASHES = 3  # minhashes in a short key
CENTRES = 3  # centres of a bucket in every turn after the first
PARTNERS = 4  # centres that a node is compared with in such a turn
TURNS = 3  # turns with centres, before the rest is compared in full
SLOTS = 1 << 20  # counters that shingles share by their lowest bits
PARITIES = [f"p{i}" for i in range(16)]  # columns with the parity bits of a set, 64 in each


def _sets(batch: pa.RecordBatch, column: str, words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Shingle sets of the texts (A-Z in lower case), and a hash of each whole set."""
    found = shingle_sets([t.encode().lower() for t in texts_of(batch, column)], words)
    at = offsets_of([len(s) for s in found])
    sums = np.zeros(at[-1] + 1, np.uint64)
    np.cumsum(mixed(np.concatenate(found) + np.uint64(MULTIPLIER)) if at[-1] else [], out=sums[1:], dtype=np.uint64)
    return found, mixed(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64)


def sketches(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Per document: ``doc``, ``n_shingles``, ``node`` (hash of its set) and the short keys ``left`` and ``right``."""
    schema = T.StructType(
        [
            T.StructField("doc", docs.select(id_column).schema[0].dataType),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("node", T.LongType()),
            T.StructField("left", T.ArrayType(T.LongType())),
            T.StructField("right", T.ArrayType(T.LongType())),
        ]
    )
    count = 2 * SHORT_KEYS * HASHES
    factors = mixed(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found, nodes = _sets(batch, text_column, words)
            sizes = np.array([len(s) for s in found])
            full = np.flatnonzero(sizes)
            short = np.zeros((2 * SHORT_KEYS, len(found)), np.uint64)
            if len(full):
                joined, at = np.concatenate(found), offsets_of(sizes[full])[:-1]
                for k in range(count):
                    lowest = np.minimum.reduceat(joined * factors[k], at)
                    short[k // HASHES, full] = mixed(short[k // HASHES, full] ^ lowest)
            keys = [pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * SHORT_KEYS, np.ascontiguousarray(half.T).reshape(-1).view(np.int64)) for half in (short[:SHORT_KEYS], short[SHORT_KEYS:])]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(sizes), pa.array(nodes), *keys], names=[f.name for f in schema])

    return docs.select(id_column, text_column).mapInArrow(sketch, schema)


def node_sets(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """``node`` and its full set of shingles."""
    schema = "node long, shingles array<long>"

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found, nodes = _sets(batch, text_column, words)
            at = offsets_of([len(s) for s in found]).astype(np.int32)
            shingles = pa.ListArray.from_arrays(at, np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), shingles], names=["node", "shingles"])

    return docs.select(id_column, text_column).mapInArrow(sets, schema)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets share at least ``percent`` of their union; only the sets of these pairs are moved."""
    used = sets.join(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), "node", "left_semi")
    left = used.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = used.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    near = pairs.join(left, "a").join(right, "b").where(F.least(F.size("sa"), F.size("sb")) * 100 >= F.greatest(F.size("sa"), F.size("sb")) * percent)
    return near.where(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b")


def with_components(buckets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Bucket members with their ``component``; a node without links is its own."""
    if groups is None:
        return buckets.withColumn("component", F.col("node"))
    return buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def centre_pairs(buckets: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Pairs (``a``, ``b``) of bucket members with a centre of their bucket, one row for each time that they meet.

    Every bucket has centres, and so has every part of it that agrees in one more
    short key, where close neighbours meet however large the bucket is.  Pairs in one
    component already are left out.  Each turn has other centres.
    """
    placed = with_components(buckets, groups)
    out = None
    count = CENTRES if turn else 1
    for level in ("key", "finer"):
        centres = [F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn), F.lit(k))) for k in range(count)]
        several = placed.groupBy(level).agg(F.array_distinct(F.array(*centres)).alias("centres"), F.min("component").alias("c0"), F.max("component").alias("c1"))
        met = placed.join(several.where("c0 < c1").select(level, "centres"), level).select("node", "component", F.explode("centres").alias("centre"))
        met = met.where("component != centre.component").select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
        out = met if out is None else out.union(met)
    return out


def parities(shingles: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Parity bits of every set: each shingle flips one bit, so two sets differ in at least as many shingles as bits."""
    places = shingles.view(np.uint64) >> np.uint64(32)
    flips, columns = np.uint64(1) << (places & np.uint64(63)), (places >> np.uint64(6)) % np.uint64(len(PARITIES))
    return [np.bitwise_xor.reduceat(np.where(columns == i, flips, np.uint64(0)), starts).view(np.int64) for i in range(len(PARITIES))]


def rarest_shingles(sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The leading shingles of every set, rarest first, that a set within the threshold may share as its first.

    ``rest`` counts the shingles from this one on, and so bounds what two sets share.
    ``short`` marks those that suffice where the other set is no smaller.  The parity
    bits are those of the whole set.
    """
    names = ["shingle", "node", "component", "size", "rest", "short", *PARITIES]
    schema = ", ".join(f"{n} {'boolean' if n == 'short' else 'long'}" for n in names)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("shingles")).to_numpy(zero_copy_only=False).astype(np.int64)
            shingles = batch.column("shingles").flatten().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            times = counts[shingles & (SLOTS - 1)]
            order = np.lexsort((shingles, times, owner))
            size = sizes[owner]
            rest = size - np.arange(len(owner)) + offsets_of(sizes)[owner]
            lead = np.flatnonzero((rest * 100 >= size * percent) & (times[order] > 1))
            short = rest[lead] * (100 + percent) >= 2 * percent * size[lead]
            rows = pa.array(owner[lead])
            columns = [pa.array(shingles[order[lead]]), batch.column("node").take(rows), batch.column("component").take(rows), pa.array(size[lead]), pa.array(rest[lead]), pa.array(short)]
            bits = parities(shingles, offsets_of(sizes)[:-1]) if len(sizes) else [sizes] * len(PARITIES)
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(b[owner[lead]]) for b in bits)], names=names)

    return sets.select("node", "component", "shingles").mapInArrow(rarest, schema)


def pairs_apart(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair (``a``, ``b``) that may reach the threshold, among nodes whose buckets hold several components.

    Both nodes are in different components.  Members of the largest component of a
    shingle meet only the others, so a large finished group is not paired with itself.
    """
    placed = with_components(buckets, groups)
    several = placed.groupBy("key").agg(F.min("component").alias("c0"), F.max("component").alias("c1")).where("c0 < c1").select("key")
    apart = placed.join(several, "key").select("node", "component").distinct()
    slots = sets.select(F.explode("shingles").alias("x")).groupBy(F.col("x").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.uint16)
    counts[slots.column("slot").to_numpy()] = np.minimum(slots.column("n").to_numpy(), 65_535)

    leads = stored(rarest_shingles(sets.join(apart, "node"), counts, percent), "near-duplicates")
    sizes = leads.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components")).where("components > 1")
    leads = leads.join(largest.select("shingle", "largest"), "shingle").withColumn("inside", F.col("component") == F.col("largest"))
    sides = F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    one = leads.where("short").select("shingle", F.explode(sides).alias("inside"), F.col("node").alias("a"), F.col("component").alias("ca"), F.col("size").alias("na"), F.col("rest").alias("ra"), *(F.col(p).alias(f"{p}a") for p in PARITIES))
    other = leads.select("shingle", "inside", F.col("node").alias("b"), F.col("component").alias("cb"), F.col("size").alias("nb"), F.col("rest").alias("rb"), *(F.col(p).alias(f"{p}b") for p in PARITIES))
    both = F.col("na") + F.col("nb")
    apart_by = functools.reduce(operator.add, (F.bit_count(F.col(f"{p}a").bitwiseXOR(F.col(f"{p}b"))) for p in PARITIES))
    reach = (F.least("ra", "rb") * (100 + percent) >= both * percent) & ((both - apart_by) * (100 + percent) >= both * 2 * percent)
    return one.join(other, ["shingle", "inside"]).where((F.col("ca") != F.col("cb")) & (F.col("na") <= F.col("nb")) & reach).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: id column, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept`` (it is the document's own id).

    A text with fewer than ``words`` words is one shingle.  NULL, empty and blank
    texts have no shingles and are linked with nothing.  Rows without an id are
    never linked and have a NULL ``component_id``; they are kept.  Repeated rows are
    copies: each gets a row, with the same group.  An empty table gives no rows.
    """
    rows = stored(sketches(docs, id_column, text_column, words), "near-duplicates")
    nodes = stored(
        rows.where("n_shingles > 0 and doc is not null").groupBy("node").agg(F.min("doc").alias("doc"), F.first("left").alias("left"), F.first("right").alias("right")),
        "near-duplicates",
    )
    keys = nodes.select("node", "left", "right", F.posexplode("left").alias("i", "x")).select("node", "left", "i", "x", F.posexplode("right").alias("j", "y"))
    finer = F.xxhash64("i", "x", "j", "y", F.get("left", (F.col("i") + 1) % SHORT_KEYS))
    keys = keys.select("node", F.xxhash64("i", "x", "j", "y").alias("key"), finer.alias("finer")).repartition("key")  # one shuffle serves the count and the join
    shared = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    buckets = stored(keys.join(shared, "key"), "near-duplicates")

    members = buckets.select("node").distinct()
    wanted = nodes.select("node", "doc").join(members, "node").select(F.col("doc").alias(id_column)).distinct()
    sets = stored(docs.join(wanted, id_column, "left_semi").transform(node_sets, id_column, text_column, words).dropDuplicates(["node"]), "near-duplicates")

    groups = None
    for turn in range(TURNS + 1):
        if turn < TURNS:  # each node with the centres that it meets most often
            met = centre_pairs(buckets, groups, turn).groupBy("a", "b").agg(F.count("*").alias("n"))
            often = Window.partitionBy("a").orderBy(F.desc("n"), "b")
            pairs = met.withColumn("place", F.row_number().over(often)).where(F.col("place") <= (PARTNERS if turn else 1))
        else:  # then all that still lies apart
            pairs = pairs_apart(buckets, groups, sets, percent)
        pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-duplicates", narrow=True)
        found = stored(confirmed(pairs, sets, percent), "near-duplicates", narrow=True)
        links = found if groups is None else groups.toDF("a", "b").union(found)
        groups = stored(connected_components(links), "near-duplicates", narrow=True)

    named = nodes.select("node", "doc").join(groups, "node")
    names = named.groupBy("component").agg(F.min("doc").alias("group_doc"))
    grouped = groups.join(names, "component").select("node", "group_doc")
    alone = nodes.select("node", F.col("doc").alias("class_doc"))
    out = rows.select("doc", "n_shingles", "node").join(alone, "node", "left").join(grouped, "node", "left")
    component = F.when(F.col("doc").isNotNull(), F.when(F.col("n_shingles") == 0, F.col("doc")).otherwise(F.coalesce("group_doc", "class_doc")))
    out = out.select(F.col("doc").alias(id_column), "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
