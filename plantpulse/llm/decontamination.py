"""Finding benchmark items in documents by SimHash windows, with built-in column functions only.

An item is searched for with windows so long that one of the consecutive windows of
a document must lie wholly inside the item, wherever it stands.  All windows of that
length in the item, at every offset, are fingerprinted as well, so an unchanged
stretch has equal fingerprints.  Fingerprints of 56 bits are compared by four
blocks of 14 bits: two that differ in at most three bits agree in at least one
block, so the join on blocks finds every pair within that radius.  The passage around a match is then
compared exactly with the item.  In items of up to eight words any other word lowers the
similarity below 0.8, so these are found by a hash of their whole word sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.stored import stored

#: Window lengths in words, by the least item length that uses them; odd, so that no bit is undecided.
#: From these lengths on, more windows lie wholly inside an item than a similarity of 0.8 lets word changes touch.
WINDOWS = {5: 9, 7: 14, 15: 59}
BITS = 56
BLOCKS = 4
RADIUS = BLOCKS - 1
SHINGLE = 5
#: Rows up to which a table is small enough to be sent to every executor (tens of bytes a row).
SMALL = 300_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def adding(shift: int, mask: Column):
    """Adds the bits of a hash that ``mask`` selects after shifting to packed counters."""
    return lambda total, word: total + F.shiftrightunsigned(word, shift).bitwiseAND(mask)


def simhash(window: Column, length: int) -> Column:
    """The majority, for each of 56 bits, over the hashes in a window.

    Counters are packed into long numbers, four or eight bits each, so a few sums count all bits.
    """
    width = 4 if length < 16 else 8
    ones = sum(1 << k for k in range(0, BITS, width))
    round_up = ones * ((1 << width - 1) - (length + 1) // 2)
    out = None
    for k in range(width):
        count = F.aggregate(window, F.lit(0).cast("long"), adding(k, F.lit(ones)))
        bits = F.shiftleft(F.shiftrightunsigned(count + F.lit(round_up), width - 1).bitwiseAND(F.lit(ones)), k)
        out = bits if out is None else out.bitwiseOR(bits)
    return out


def fingerprints(hashes: Column, length: int, step: int) -> Column:
    """Fingerprints of the windows that begin every ``step`` words: array of (size, start, print)."""
    last = F.size(hashes) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(hashes, s + 1, length).alias("words")))
    return F.transform(windows, lambda w: F.struct(F.lit(length).alias("size"), w["start"].alias("start"), simhash(w["words"], length).alias("print")))


def whole_sequences(hashes: Column, length: int) -> Column:
    """A hash of the ``length`` words from every word on: array of (start, sequence)."""
    last = F.size(hashes) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.xxhash64(F.slice(hashes, s + 1, length)).alias("sequence")))


def with_blocks(prints: DataFrame) -> DataFrame:
    """One row for each 14-bit block of a fingerprint; ``block`` also tells its place and the window length."""
    parts = [F.shiftrightunsigned("print", BITS // BLOCKS * k).bitwiseAND(F.lit((1 << BITS // BLOCKS) - 1)) + (F.col("size") * BLOCKS + k) * 0x10000 for k in range(BLOCKS)]
    return prints.withColumn("block", F.explode(F.array(*parts)))


def shingles(hashes: Column) -> Column:
    """Hashes of the runs of five words; fewer words are one run."""
    count = F.greatest(F.size(hashes) - SHINGLE + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(hashes, i, SHINGLE)))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two arrays whose elements weigh as often as they occur."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def small(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows; a larger one is joined by shuffling."""
    return F.broadcast(df) if df.count() <= SMALL else df


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    least_similarity: float = 0.8,
    least_words: int = 1,
) -> DataFrame:
    """Documents that contain a benchmark item, one row for each such pair.

    Columns: the two id columns, ``similarity`` (of the item and the most similar
    passage of its length, on weighted five-word shingles) and ``first_word``, where that
    passage begins.  Case and punctuation do not count.  Items of fewer than ``least_words``
    words are not searched for; ordinary text holds very short ones too.  NULL and
    empty texts match nothing; rows without an id are not reported; repeated ids are
    reported once.  Empty tables give no rows.
    """
    items = stored(
        benchmark.select(F.col(item_column).alias("item"), word_hashes(F.col(item_text)).alias("item_words"))
        .where("item is not null").withColumn("n", F.size("item_words")).where(F.col("n") >= max(least_words, 1)),
        "decontamination",
    )
    used = [(length, least, most) for (length, least), most in zip(WINDOWS.items(), [*list(WINDOWS.values())[1:], 1 << 30])]
    own = [F.when(F.col("n").between(least, most - 1), fingerprints(F.col("item_words"), length, 1)) for length, least, most in used]
    sought = with_blocks(items.select("item", "n", F.inline(F.coalesce(*own))))
    sought = small(stored(sought.select("block", "item", F.col("start").alias("at"), F.col("print").alias("item_print")), "decontamination"))
    short = items.where(F.col("n") < min(WINDOWS.values()))
    sizes = items.agg(*[F.max(F.col("n").between(least, most - 1)).alias(f"w{length}") for length, least, most in used]).first()

    hashes = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), word_hashes(F.col(text_column)).alias("words"))
    lengths = [length for length, _, _ in used if sizes[f"w{length}"]] or [min(WINDOWS)]
    prints = hashes.select("doc", F.inline(F.concat(*[fingerprints(F.col("words"), length, length) for length in lengths])))
    near = with_blocks(prints).join(sought, "block").where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select("doc", "item", (F.col("start") - F.col("at")).alias("start"))
    counts = sorted(r["n"] for r in short.select("n").distinct().collect())  # at most eight numbers
    if counts:
        sequences = short.select("item", F.xxhash64("item_words").alias("sequence"))
        near = near.union(hashes.select("doc", F.inline(F.concat(*[whole_sequences(F.col("words"), n) for n in counts]))).join(small(sequences), "sequence").select("doc", "item", "start"))
    found = stored(near.distinct(), "decontamination")

    wanted = stored(found.join(small(items), "item").groupBy("doc").agg(F.collect_set(F.struct("item", "start", "n")).alias("places")), "decontamination")
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).join(small(wanted), "doc")
    passages = texts.select("doc", word_hashes(F.col("text")).alias("words"), "places").select("doc", "words", F.inline("places"))
    first = F.greatest("start", F.lit(0))
    passages = passages.select("doc", "item", first.alias("first_word"), F.slice("words", first + 1, F.greatest(F.col("n") + F.least("start", F.lit(0)), F.lit(0))).alias("passage"))
    compared = passages.join(small(items), "item").select("doc", "item", "first_word", shingles(F.col("passage")).alias("a"), shingles(F.col("item_words")).alias("b"))
    scored = compared.withColumn("similarity", weighted_similarity(F.col("a"), F.col("b"))).where(F.col("similarity") >= least_similarity)
    best = scored.groupBy("doc", "item").agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best"))
    return best.select(F.col("doc").alias(id_column), F.col("item").alias(item_column), F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("first_word"))
