"""Removing passages that already stand in an earlier document, by sorting sampled suffixes.

A passage counts as repeated from 50 bytes on.  Sorting every suffix of a corpus
would move many times its size, so only some suffixes are sorted: in every 50-byte
string, those that begin with its lowest 16-byte gram (by hash).  Equal strings
choose equal suffixes, so no repeat is missed.

1. Splitters taken from a sample deal the suffixes into ranges of their leading gram, of
   what stands around it, and of the document, so a frequent passage fills several
   partitions.  Each partition is sorted and read once; its first and last passages are
   compared across the borders.
2. Where the whole surroundings are in an earlier document, they are removed.
3. Where only the gram is, the surroundings are fetched from the texts, and their strings
   are compared: within the gram's group, or, for a gram with very many different
   surroundings, by an aggregation over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.batches import offsets_of, slices
from plantpulse.llm.stored import stored
from plantpulse.llm.words import INVERSE, MULTIPLIER, byte_values, mixed, powers

LENGTH = 50  # bytes of a repeated string
GRAM = 16  # leading bytes by which suffixes are chosen and grouped
SPREAD = LENGTH - GRAM  # starts of a string before its chosen suffix
GROUP = 20_000  # different surroundings of a gram that one task compares by itself
WHOLE, COMPARE, OPENING, CLOSING = range(4)  # what a partition finds out about a suffix
CODEC = pa.Codec("zstd", compression_level=1)


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` over each value and the ``width - 1`` after it."""
    out, size = values.copy(), 1
    while size < width:
        step = min(size, width - size)
        out[:-step] = best(out[:-step], out[step:])
        size += step
    return out


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values()[data] * powers(MULTIPLIER, len(data)), out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def chosen_suffixes(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of the chosen suffixes, the text each lies in, its gram and a hash of its surroundings."""
    n = len(data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    sums = _prefix_hashes(data)
    grams = np.zeros(n, np.uint64)
    grams[: n - GRAM + 1] = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(INVERSE, n + 1)[: n - GRAM + 1])
    lowest = _sliding(grams, SPREAD + 1, np.minimum)
    past = np.zeros(n + 1, np.int32)  # strings that would leave their text do not count
    np.add.at(past, np.maximum(text_at[1:] - LENGTH + 1, text_at[:-1]), 1)
    np.add.at(past, text_at[1:], -1)
    lowest[np.cumsum(past[:-1]) > 0] = 0
    reach = _sliding(lowest[::-1], SPREAD + 1, np.maximum)[::-1]
    at = np.flatnonzero((reach == grams) & (reach > 0))
    text = np.searchsorted(text_at, at, "right") - 1
    begin, end = np.maximum(at - SPREAD, text_at[text]), np.minimum(at + LENGTH, text_at[text + 1])
    return at, text, grams[at], _hashes(sums, begin, end)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [t.encode() for t in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), offsets_of([len(p) for p in parts])


def compressed(data: bytes) -> bytes:
    return CODEC.compress(data, asbytes=True)


def unpacked(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The compressed texts of a batch."""
    for data, size in zip(batch.column("packed").to_pylist(), batch.column("size").to_pylist()):
        yield CODEC.decompress(data, size, asbytes=True) if size else b""


def split_points(suffixes: DataFrame, parts: int) -> np.ndarray:
    """Up to ``parts - 1`` rows (gram, around, doc) that cut a sample of suffixes into equal ranges."""
    rows = suffixes.select("gram", "around", "doc").orderBy(F.rand(5)).limit(200 * parts).collect()
    ordered = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 3)
    return np.unique(ordered[np.arange(1, parts) * len(ordered) // parts], axis=0) if len(ordered) else ordered


def ranges_of(gram: np.ndarray, around: np.ndarray, doc: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """The range of each suffix: how many split points are not above it."""
    out = np.searchsorted(splits[:, 0], gram)
    for g, a, d in splits[np.isin(splits[:, 0], gram)]:
        out += (gram == g) & ((around > a) | ((around == a) & (doc >= d)))
    return out


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; the first row does."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for c in columns:
        out[1:] |= c[1:] != c[:-1]
    return out


def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a sorted partition once and tell what each repeated suffix needs.

    WHOLE: its surroundings are in an earlier document.  COMPARE: only its gram may be.
    OPENING: the partition begins with it, so the partition before decides.  CLOSING: the
    last passage and its first document, for the partition after.
    """
    names = ["kind", "gram", "around", "doc", "version", "at"]
    last, first, opening = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, around, doc = (batch.column(c).to_numpy() for c in ("gram", "around", "doc"))
        new_gram, new = _changes(gram), _changes(gram, around)
        lowest = doc[new]
        if last == (gram[0], around[0]):
            lowest[0] = first
        elif last is not None:
            opening = False
        run, group = np.cumsum(new) - 1, np.cumsum(new_gram) - 1
        heads = np.flatnonzero(new_gram[new])
        differs = np.minimum.reduceat(lowest, heads) < np.maximum.reduceat(lowest, heads)
        differs[[0, -1]] = True  # the gram may go on in another batch or partition
        kind = np.where(doc > lowest[run], WHOLE, COMPARE)
        if opening:
            kind[(run == 0) & (kind == COMPARE)] = OPENING
        keep = np.flatnonzero((kind != COMPARE) | differs[group])
        rows, kind = batch.take(pa.array(keep)), kind[keep]
        settled = kind == WHOLE
        yield pa.RecordBatch.from_arrays(
            [pa.array(kind, pa.int32()), pa.array(gram[keep], mask=settled), pa.array(around[keep], mask=settled | (kind == COMPARE)), *(rows.column(c) for c in names[3:])], names=names
        )
        opening = opening and len(lowest) == 1
        last, first = (gram[-1], around[-1]), lowest[-1]
    if last is not None:
        values = (CLOSING, *last, first, 0, 0)
        yield pa.RecordBatch.from_arrays([pa.array([int(v)], t) for v, t in zip(values, (pa.int32(), *[pa.int64()] * 4, pa.int32()))], names=names)


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (the last may have fewer) from sorted batches, cut only where ``column`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            cut = int(np.flatnonzero(_changes(table.column(column).to_numpy()))[-1])
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all strings in the surroundings of each gram; return the runs that an earlier document holds."""
    for table in whole_groups(batches, "gram", GROUP):
        around, doc, begin = table.column("bytes").to_pylist(), table.column("doc").to_numpy(), table.column("begin").to_numpy()
        at = offsets_of([len(a) for a in around])
        counts = np.maximum(np.diff(at) - LENGTH + 1, 0)
        if not counts.any():
            continue
        owner = np.repeat(np.arange(len(around)), counts)
        step = np.arange(len(owner)) - offsets_of(counts)[owner]
        starts = at[owner] + step
        strings = _hashes(_prefix_hashes(np.frombuffer(b"".join(around), np.uint8)), starts, starts + LENGTH)
        order = np.argsort(strings)
        new = _changes(strings[order])
        earliest = np.minimum.reduceat(doc[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        found = np.zeros(len(owner), bool)
        found[order] = doc[owner[order]] > earliest
        opens = found & (_changes(owner) | ~np.r_[False, found[:-1]])
        closes = found & np.r_[_changes(owner)[1:] | ~found[1:], True]
        rows = owner[opens]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(table.column("version").to_numpy()[rows]), pa.array((begin[rows] + step[opens]).astype(np.int32)), pa.array((begin[rows] + step[closes] + LENGTH).astype(np.int32))],
            names=["doc", "version", "begin", "end"],
        )


def fields_of(lists: pa.ListArray, *names: str) -> tuple[np.ndarray, ...]:
    """Fields of the structs in lists, one after the other, and where each list begins; a NULL list is empty."""
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    structs = lists.flatten()
    return *(structs.field(n).to_numpy(zero_copy_only=False) for n in names), offsets_of(counts)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", group_rows: int = GROUP) -> DataFrame:
    """Every text without the bytes that are covered by a 50-byte string of a document with a smaller id.

    Columns: the id column (whole numbers), ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes).  Strings are judged on the
    input, may overlap and never cross texts.  NULL and empty texts have 0 bytes.
    Rows with the same id do not count as earlier than each other; rows without an id
    are returned whole and do not count for others.  Every row gives a row.
    A gram with more than ``group_rows`` different surroundings is compared by all tasks together.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"))
    known = texts.where("doc is not null")
    ids = known.groupBy("doc").agg(*[f(F.xxhash64("text")).alias(n) for f, n in ((F.min, "low"), (F.max, "high"))], F.sum(F.octet_length("text").cast("long")).alias("size"))
    size, ambiguous = ids.agg(F.sum("size"), F.max(F.col("low") < F.col("high"))).first()
    # An id names a text; only where an id has several texts, every row carries a hash of its text as well.
    known = known.withColumn("version", F.xxhash64("text") if ambiguous else F.lit(0).cast("long"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def suffixes(rows: DataFrame, splits: np.ndarray) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text", 2_000_000):
                data, text_at = _joined(batch.column("text"))
                at, text, gram, around = chosen_suffixes(data, text_at)
                if len(at):
                    gram, around, owners = gram.view(np.int64), around.view(np.int64), batch.column("doc").take(pa.array(text))
                    part = ranges_of(gram, around, owners.to_numpy(), splits).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part), pa.array(gram), pa.array(around), owners, batch.column("version").take(pa.array(text)), pa.array((at - text_at[text]).astype(np.int32))],
                        names=["part", "gram", "around", "doc", "version", "at"],
                    )

        return rows.mapInArrow(choose, "part int, gram long, around long, doc long, version long, at int")

    splits = split_points(suffixes(known.where(F.rand(7) < 5_000 * parts / (size or 1)), np.zeros((0, 3), np.int64)), parts)
    dealt = suffixes(known, splits).repartitionById(parts, F.col("part")).drop("part").sortWithinPartitions("gram", "around", "doc")
    marks = stored(dealt.mapInArrow(marked, "kind int, gram long, around long, doc long, version long, at int"), "repeated-passages")
    borders = marks.where(F.col("kind") == CLOSING).groupBy("gram", "around").agg(F.min("doc").alias("first"))  # one row a partition at most
    opening = marks.where(F.col("kind") == OPENING).join(F.broadcast(borders), ["gram", "around"], "left").withColumn("later", F.coalesce(F.col("first") < F.col("doc"), F.lit(False)))
    whole = marks.where(F.col("kind") == WHOLE).select("doc", "version", "at").union(opening.where("later").select("doc", "version", "at"))
    compared = marks.where(F.col("kind") == COMPARE).select("gram", "doc", "version", "at").union(opening.where("not later").select("gram", "doc", "version", "at"))
    wide = compared.groupBy("gram").count().where(F.col("count") > group_rows).select("gram")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed"):
            gram, at, edges = fields_of(batch.column("places"), "gram", "at")
            begin, around = np.maximum(at - SPREAD, 0), []
            for data, a, b in zip(unpacked(batch), edges, edges[1:]):
                around += [data[i:j] for i, j in zip(begin[a:b].tolist(), (at[a:b] + LENGTH).tolist())]
            owner = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(edges)))
            yield pa.RecordBatch.from_arrays([pa.array(gram), batch.column("doc").take(owner), batch.column("version").take(owner), pa.array(begin), pa.array(around, pa.binary())], names=["gram", "doc", "version", "begin", "bytes"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A hash of each 50-byte string around the places, and where it begins."""
        for batch in slices(batches, "packed"):
            for data, doc, version, found in zip(unpacked(batch), *(batch.column(c).to_pylist() for c in ("doc", "version", "places"))):
                sums = _prefix_hashes(np.frombuffer(data, np.uint8))
                places = np.array([p["at"] for p in found], np.int64)
                starts = np.unique(places[:, None] - np.arange(SPREAD + 1))
                starts = starts[(starts >= 0) & (starts <= len(data) - LENGTH)]
                for k in range(0, len(starts), 50_000):
                    part = starts[k : k + 50_000]
                    hashes = _hashes(sums, part, part + LENGTH).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(part), doc)), pa.array(np.full(len(part), version)), pa.array(part.astype(np.int32))], names=["string", "doc", "version", "begin"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data = [t.encode() for t in batch.column("text").to_pylist()]
            sizes = pa.array([len(d) for d in data], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("version"), sizes, pa.array([compressed(d) for d in data], pa.binary())], names=["doc", "version", "size", "packed"])

    packed = known.mapInArrow(pack, "doc long, version long, size long, packed binary")
    packed = packed.where("doc is not null and version is not null").repartition("doc", "version")  # shuffled once for all joins

    def beside(places: DataFrame) -> DataFrame:
        """Texts with those of their places that are to be compared."""
        return packed.join(places.groupBy("doc", "version").agg(F.collect_set(F.struct("gram", "at")).alias("places")), ["doc", "version"])

    spans = whole.select("doc", "version", F.greatest(F.col("at") - SPREAD, F.lit(0)).alias("begin"), (F.col("at") + LENGTH).alias("end"))
    narrow = compared
    if not wide.isEmpty():
        narrow = compared.join(wide, "gram", "left_anti")
        pieces = beside(compared.join(wide, "gram", "left_semi")).mapInArrow(strings, "string long, doc long, version long, begin int")
        earliest = pieces.groupBy("string").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("string", "first")
        spans = spans.union(pieces.join(earliest, "string").where("first < doc").select("doc", "version", "begin", (F.col("begin") + LENGTH).alias("end")))
    groups = beside(narrow).mapInArrow(surroundings, "gram long, doc long, version long, begin int, bytes binary").repartition("gram").sortWithinPartitions("gram")
    spans = spans.union(groups.mapInArrow(repeated_runs, "doc long, version long, begin int, end int"))
    spans = spans.groupBy("doc", "version").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "packed"):
            removed, runs, kept, sizes = [], [], [], []
            begins, ends, edges = fields_of(batch.column("spans"), "begin", "end")
            for data, a, b in zip(unpacked(batch), edges, edges[1:]):
                order = np.argsort(begins[a:b])
                begin, reached = begins[a:b][order], np.maximum.accumulate(np.minimum(ends[a:b][order], len(data)))
                opens = np.flatnonzero(np.r_[b > a, begin[1:] > reached[:-1]])
                first, past = begin[opens].tolist(), reached[np.r_[opens[1:] - 1, len(begin) - 1]].tolist() if b > a else []
                kept.append(b"".join(data[i:j] for i, j in zip([0, *past], [*first, len(data)])))
                removed.append(len(data) - len(kept[-1]))
                runs.append(len(first))
                sizes.append(len(data))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(kept, pa.binary())], names=schema.names)

    schema = T.StructType([T.StructField("doc", T.LongType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])
    judged = packed.join(spans, ["doc", "version"], "left").mapInArrow(cut, schema)
    nameless = texts.where("doc is null").select("doc", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"), F.encode("text", "UTF-8").alias("kept"))
    return judged.union(nameless).withColumnRenamed("doc", id_column)
