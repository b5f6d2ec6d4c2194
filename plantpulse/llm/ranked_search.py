"""Ranked lexical search over posting lists with range-maximum tables.

The documents of a block are numbered by id.  Each query term has a posting list of
its documents and their scores for it, with a sparse table that tells the highest
score of any range of the list at once.  A query searches intervals of documents,
best first: the sum of its terms' range maxima bounds every score inside.  The best
interval is split at the document with the highest single score, which is scored in
full.  The search of a block ends when no interval can still enter the result, so
results are exact, and the best documents of all blocks are merged by Spark.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.llm.batches import offsets_of, slices, texts_of
from plantpulse.llm.stored import stored
from plantpulse.llm.words import Words

#: Bytes that belong to no term: all of ASCII but digits and letters.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BLOCK = 400_000  # postings that one block indexes at once
ITEMS = 5_000  # queries that share one pass over the documents; more are taken in blocks


def term_lists(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (A-Z in lower case), and where each text's terms begin."""
    words = Words([t.encode().lower() for t in texts], BETWEEN)
    return words.hashes, words.first


def postings(docs: DataFrame, terms: np.ndarray, id_column: str, text_column: str) -> DataFrame:
    """Per document: ``doc``, its number of terms ``size``, and ``places`` in ``terms`` with their ``counts`` in the text."""
    schema = T.StructType(
        [
            T.StructField("doc", docs.select(id_column).schema[0].dataType),
            T.StructField("size", T.LongType()),
            T.StructField("places", T.ArrayType(T.IntegerType())),
            T.StructField("counts", T.ArrayType(T.IntegerType())),
        ]
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column, 1_000_000):
            hashes, first = term_lists(texts_of(batch, text_column))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = terms[place] == hashes
            both, counts = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
            at = pa.array(offsets_of(np.bincount(both // len(terms), minlength=batch.num_rows)), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(x.astype(np.int32))) for x in (both % len(terms), counts)]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(np.diff(first)), *lists], names=[f.name for f in schema])

    return docs.select(id_column, text_column).mapInArrow(find, schema)


class RangeMaxima:
    """A posting list: ``docs`` in rising order with their ``scores``, and the place of the highest score of any range."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray):
        self.docs, self.scores = docs.tolist(), scores.tolist()
        self.levels = [np.arange(len(docs))]
        while 2 ** len(self.levels) <= len(docs):
            half, last = 2 ** (len(self.levels) - 1), self.levels[-1]
            left, right = last[:-half], last[half:]
            self.levels.append(np.where(scores[left] >= scores[right], left, right))

    def best(self, a: int, b: int) -> int:
        """The first place of the highest score in [a, b), which is not empty."""
        level = (b - a).bit_length() - 1
        left, right = int(self.levels[level][a]), int(self.levels[level][b - 2**level])
        return left if self.scores[left] >= self.scores[right] else right


def search(lists: list[tuple[RangeMaxima, int]], top: int) -> list[tuple[int, int]]:
    """The ``top`` documents (score, document) by summed scores, each list times its weight; equal scores by rising document."""

    def interval(first: int, ranges: list[tuple[int, int]]) -> None:
        """Enter an interval of documents that starts at ``first``, given by its range of every list."""
        bound, high, split = 0, 0, -1
        for (table, times), (a, b) in zip(lists, ranges):
            if a < b:
                place = table.best(a, b)
                score = table.scores[place] * times
                bound += score
                if score > high:
                    high, split = score, table.docs[place]
        if high and (len(found) < top or (bound, -first) > found[0]):
            heapq.heappush(waiting, (-bound, first, split, ranges))

    found: list[tuple[int, int]] = []  # the worst of the best documents first, as (score, -document)
    waiting: list[tuple] = []
    interval(0, [(0, len(table.docs)) for table, _ in lists])
    while waiting:
        bound, first, split, ranges = heapq.heappop(waiting)
        if len(found) == top and (-bound, -first) <= found[0]:
            break
        left, right, score = [], [], 0
        for (table, times), (a, b) in zip(lists, ranges):
            at = bisect_left(table.docs, split, a, b)
            hit = at < b and table.docs[at] == split
            score += table.scores[at] * times if hit else 0
            left.append((a, at))
            right.append((at + hit, b))
        (heapq.heappush if len(found) < top else heapq.heappushpop)(found, (score, -split))
        interval(first, left)
        interval(split + 1, right)
    return [(score, -doc) for score, doc in found]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches of documents to blocks of about ``BLOCK`` postings."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("places").flatten()) + batch.num_rows
        if size >= BLOCK:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def ranked_search(
    docs: DataFrame, items: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``top`` best documents of every item: item column, ``rank`` from 1, id column and ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; A-Z counts as
    lower case.  A term's weight falls with the number of documents that hold it, and its
    score grows with its occurrences, less so in long documents; an item's repeated terms
    count each time.  Equal scores rank by id.  Documents with a score of 0 are left out, and
    so are rows without an id, though their terms count in the statistics.  Repeated rows are
    documents of their own and rank one after the other.  NULL and empty texts have no terms;
    such items find nothing.  Several texts under one item are searched as one.  Items are
    read in blocks, each with one pass over the documents.
    """
    spark = docs.sparkSession
    found = T.StructType(
        [
            T.StructField(item_column, items.schema[item_column].dataType),
            T.StructField("score", T.LongType()),
            T.StructField(id_column, docs.schema[id_column].dataType),
        ]
    )
    results = spark.createDataFrame([], found)
    queries: list = []

    def results_of(queries: list) -> DataFrame:
        hashes, first = term_lists([q[1] or "" for q in queries])
        terms, places = np.unique(hashes, return_inverse=True)
        if not len(terms):
            return spark.createDataFrame([], found)
        held = stored(postings(docs, terms, id_column, text_column), "ranked-search")
        count, total = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        holders = np.zeros(len(terms), np.int64)
        for place, n in held.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
            holders[place] = n
        weights = np.array([int(np.floor(1000 * np.log((2 * count + 2) / (2 * n + 1)))) for n in holders.tolist()], np.int64)
        asked = [np.unique(places[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
        names = [q[0] for q in queries]

        def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                block = block.sort_by("doc").combine_chunks()
                ids = block.column("doc").combine_chunks()
                lists = block.column("places").combine_chunks()
                sizes = block.column("size").to_numpy()
                owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
                place, counts = lists.flatten().to_numpy(), block.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
                length = 75 + 25 * sizes[owner] * count // total
                scores = weights[place] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(len(terms) + 1))
                tables: dict[int, RangeMaxima] = {}
                rows = []
                for name, (own, times) in zip(names, asked):
                    for t in own.tolist():
                        if t not in tables:
                            at = order[cuts[t] : cuts[t + 1]]
                            tables[t] = RangeMaxima(owner[at], scores[at])
                    hits = search([(tables[t], n) for t, n in zip(own.tolist(), times.tolist()) if len(tables[t].docs)], top)
                    rows += [(name, score, doc) for score, doc in hits]
                if rows:
                    name, score, doc = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(name, ITEM), pa.array(score, pa.int64()), ids.take(pa.array(doc))], names=found.names)

        return held.where("doc is not null and size(places) > 0").mapInArrow(rank, found)

    from pyspark.sql.pandas.types import to_arrow_type

    ITEM = to_arrow_type(items.schema[item_column].dataType)
    whole = items.groupBy(item_column).agg(F.array_join(F.sort_array(F.collect_set(item_text)), " "))
    for row in whole.toLocalIterator():
        queries.append(tuple(row))
        if len(queries) == ITEMS:
            results, queries = results.union(results_of(queries)), []
    if queries:
        results = results.union(results_of(queries))
    place = Window.partitionBy(item_column).orderBy(F.desc("score"), id_column)
    return results.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(item_column, "rank", id_column, "score")
