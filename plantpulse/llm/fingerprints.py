"""Groups of near-duplicate documents by SimHash, found through segment popcounts.

A fingerprint of 64 bits has 16 segments of 4 bits.  The numbers of set bits in
its segments are a point in a grid of 16 dimensions, and one differing bit moves
the point by one step.  So the Manhattan distance of two points never exceeds the
number of differing bits, and points at most two steps apart have a grid cell in
common that is at most one step from each: every point enters its own cell and the
cells next to it, and only fingerprints that meet in a cell are compared.

* Documents with equal fingerprints collapse first.
* Two fingerprints alone in a cell are compared bit by bit.
* Fuller cells are never paired out.  Their members are named by all values one
  flipped bit away: two fingerprints share such a value exactly when they differ in
  at most two bits, and no value has more than 65 fingerprints around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.batches import slices, texts_of
from plantpulse.llm.components import connected_components
from plantpulse.llm.stored import stored

RADIUS = 2  # most differing bits of a link; cells and flipped bits serve exactly this radius
SEED = 42
BLANKS = frozenset(b" \t\n\v\f\r")
PIECE = 1 << 20  # bytes of a text whose words are held at once


def shingles(text: bytes, words: int) -> Iterator[list[bytes]]:
    """The word windows of a text, joined by single blanks, in pieces; a text with fewer words is one window."""
    held: list[bytes] = []
    found, at = False, 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and text[end] not in BLANKS:
            end += 1
        held += text[at:end].split()
        at = end
        if len(held) >= words:
            found = True
            yield list(map(b" ".join, zip(*(held[k:] for k in range(words)))))
            held = held[len(held) - words + 1 :]
    if held and not found:
        yield [b" ".join(held)]


def fingerprint(text: bytes, words: int) -> int:
    """The bits set in over half of the hashes of all word windows, repeats included, as a signed number."""
    votes, total = np.zeros(64, np.int64), 0
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    for piece in shingles(text.lower(), words):
        hashes = np.fromiter(map(digest, piece), ">u8", len(piece))
        for part in np.split(hashes, range(8_192, len(hashes), 8_192)):
            votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
        total += len(piece)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5) -> DataFrame:
    """Per document: ``doc`` and ``fingerprint`` (64 bits as a whole number; 0 without words)."""
    schema = T.StructType([T.StructField("doc", docs.select(id_column).schema[0].dataType), T.StructField("fingerprint", T.LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            values = pa.array([fingerprint(t.encode(), words) for t in texts_of(batch, text_column)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(id_column), values], names=["doc", "fingerprint"])

    return docs.select(id_column, text_column).mapInArrow(find, schema)


def segment_counts(value: Column) -> Column:
    """The number of set bits of each 4-bit segment, kept in that segment's place."""
    odd, low = F.lit(0x5555555555555555), F.lit(0x3333333333333333)
    one, other = value.bitwiseAND(odd), F.shiftrightunsigned(value, 1).bitwiseAND(odd)
    # Added by bits, as a sum could leave the range of signed numbers here.
    pairs = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    return pairs.bitwiseAND(low) + F.shiftrightunsigned(pairs, 2).bitwiseAND(low)


def grid_cells(point: Column) -> Column:
    """The cell of a point, and every cell of the grid one step away."""

    def steps(segment: Column) -> Column:
        count = F.call_function("shiftrightunsigned", point, segment * 4).bitwiseAND(F.lit(15))
        step = F.call_function("shiftleft", F.lit(1).cast("long"), segment * 4)
        # Steps are taken by changing bits, as sums could leave the range of 64 bits.
        up, down = count.bitwiseXOR(count + 1), count.bitwiseXOR(count - 1)
        return F.array(F.when(count < 4, point.bitwiseXOR(up * step)), F.when(count > 0, point.bitwiseXOR(down * step)))

    around = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(15)), steps))
    return F.array_compact(F.concat(F.array(point), around))


def close_links(values: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values within the radius, directly or by others of them."""
    cells = values.select("fingerprint", F.explode(grid_cells(segment_counts(F.col("fingerprint")))).alias("cell"))
    met = cells.groupBy("cell").agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    met = stored(met.where("n > 1"), "fingerprints", narrow=True)
    pairs = met.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS)).select("a", "b")

    crowded = cells.join(met.where("n > 2").select("cell"), "cell", "left_semi").select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)))
    near = crowded.select("fingerprint", F.explode(flips).alias("flip")).groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    around = near.agg(F.sort_array(F.collect_list("fingerprint")).alias("all")).where(F.size("all") > 1)
    return pairs.union(around.select(F.get("all", F.lit(0)).alias("a"), F.explode(F.slice("all", 2, 64)).alias("b"))).distinct()


def fingerprint_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5) -> DataFrame:
    """The group of every document: id column, ``fingerprint`` and ``component_id``, the smallest id reachable by links.

    Documents are linked when their fingerprints differ in at most two bits.  A-Z counts
    as lower case.  A text with fewer than ``words`` words is one window; NULL, empty and
    blank texts have the fingerprint 0 and are linked like any other.  Rows without an id
    link nothing and have a NULL ``component_id``.  Repeated rows each get a row, with the
    same group.  An empty table gives no rows.
    """
    rows = stored(fingerprints(docs, id_column, text_column, words), "fingerprints")
    values = stored(rows.where("doc is not null").groupBy("fingerprint").agg(F.min("doc").alias("first_doc")), "fingerprints", narrow=True)
    groups = stored(connected_components(close_links(values)), "fingerprints", narrow=True)
    named = values.join(groups, values.fingerprint == groups.node).select("fingerprint", "first_doc", "component")
    lowest = named.groupBy("component").agg(F.min("first_doc").alias("lowest"))
    grouped = named.join(lowest, "component").select("fingerprint", "lowest")
    places = values.join(grouped, "fingerprint", "left").select("fingerprint", F.coalesce("lowest", "first_doc").alias("lowest"))
    out = rows.join(places, "fingerprint", "left")
    return out.select(F.col("doc").alias(id_column), "fingerprint", F.when(F.col("doc").isNotNull(), F.col("lowest")).alias("component_id"))
