"""Toxic spans and document scores from a tagger of words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantpulse.llm.batches import offsets_of, slices, texts_of
from plantpulse.llm.crf import ChainCRF, fit_logistic, logistic
from plantpulse.llm.labelled import labelled_sample
from plantpulse.llm.words import Words, mixed

SAMPLE_PART = 250  # texts of the sample that are taken apart at a time, which bounds the driver's memory
SEPARATORS = np.ones(256, bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def split(texts: list[str]) -> Words:
    """Words of letters and digits, A-Z in lower case."""
    return Words([t.encode().lower() for t in texts], SEPARATORS)


def hashes_only(words: Words) -> SimpleNamespace:
    """What fitting needs of some texts' words, without their bytes."""
    return SimpleNamespace(hashes=words.hashes, first=words.first)


@dataclass
class ToxicTagger:
    """``terms`` are sorted hashes of suspicious words, ``strength`` their log odds to stand in a toxic text."""

    terms: np.ndarray
    strength: np.ndarray
    chain: ChainCRF
    weights: np.ndarray

    @staticmethod
    def features(words: Words, terms: np.ndarray, strength: np.ndarray) -> np.ndarray:
        """Per word: 1, its own strength, and its neighbours'."""
        own = np.zeros(len(words.hashes))
        if len(terms):
            at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
            own = np.where(terms[at] == words.hashes, strength[at], 0.0)
        near = np.zeros_like(own)
        near[1:] += own[:-1]
        near[:-1] += own[1:]
        return np.stack([np.ones_like(own), own, near], 1)

    def tag(self, words: Words) -> np.ndarray:
        """The probability that each word is part of a toxic span."""
        return self.chain.marginals(self.features(words, self.terms, self.strength), first_words(words))

    @staticmethod
    def aggregates(p: np.ndarray, words: Words) -> np.ndarray:
        """Per text: log of the expected number of toxic words beyond chance, and 1."""
        total = np.zeros(len(p) + 1)
        np.cumsum(-np.log1p(-np.clip(p, 0, 1 - 1e-9)), out=total[1:])
        found = np.maximum(total[words.first[1:]] - total[words.first[:-1]], 0)
        return np.stack([np.log(found + 1e-3), np.ones(len(found))], 1)

    def scores(self, p: np.ndarray, words: Words) -> np.ndarray:
        """The probability that each text is toxic, from its words' probabilities."""
        return logistic(self.aggregates(p, words) @ self.weights)

    @classmethod
    def fit(cls, texts: list[str], toxic: np.ndarray, shift: float, most_words: int = 150_000) -> ToxicTagger:
        """Label words from document labels, then fit the chain on at most ``most_words`` words and the document score on all texts.

        A word type counts as toxic if it stands in toxic texts so much more often than
        in others that chance does not explain it, given how many types are compared.
        """
        parts = [hashes_only(split(texts[a : a + SAMPLE_PART])) for a in range(0, len(texts), SAMPLE_PART)]
        words = SimpleNamespace(hashes=np.concatenate([w.hashes for w in parts]), first=offsets_of(np.concatenate([np.diff(w.first) for w in parts])))
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        kinds, kind = np.unique(words.hashes, return_inverse=True)
        pairs = np.unique(kind * len(texts) + owner)
        kind_of, text_of = np.divmod(pairs, len(texts))
        inside = np.bincount(kind_of, toxic[text_of], len(kinds))
        total = np.bincount(kind_of, minlength=len(kinds))
        base = toxic.mean()
        share = np.clip(inside / total, 1e-9, 1 - 1e-9)
        evidence = total * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
        chosen = (share > base) & (evidence > np.log(len(kinds)) + 2) & (inside / total > 0.5 * (1 + base))
        strength = np.log((inside + 0.5) / (total - inside + 0.5)) - np.log(base / (1 - base))
        terms, strength = kinds[chosen], strength[chosen]

        features = cls.features(words, terms, strength)
        labels = ((features[:, 1] > 0) & (toxic[owner] == 1)).astype(float)
        order = np.argsort(mixed(np.arange(len(texts), dtype=np.uint64)))
        sizes = np.diff(words.first)[order]
        used = np.isin(owner, order[: max(1, int((np.cumsum(sizes) <= most_words).sum()))])
        chain = ChainCRF.fit(features[used], first_words(words)[used], labels[used], rounds=60)
        model = cls(terms, strength, chain, np.zeros(2))
        model.weights = fit_logistic(np.concatenate([cls.aggregates(model.tag(w), w) for w in parts]), toxic)
        model.weights[-1] += shift
        return model


def first_words(words: Words) -> np.ndarray:
    """Marks the first word of each text."""
    out = np.zeros(len(words.hashes) + 1, bool)
    out[words.first] = True
    return out[:-1]


def fitted_tagger(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> ToxicTagger | None:
    """A tagger fitted on a bounded sample of labelled texts, or None if a class of labels is missing."""
    texts, toxic, shift = labelled_sample(docs, labels, "toxic", id_column, text_column)
    return ToxicTagger.fit(texts, toxic, shift) if len(set(toxic.tolist())) == 2 else None


def without_toxic(docs: DataFrame, labels: DataFrame, least_score: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows whose toxicity score is below ``least_score``, with all their columns."""
    model = fitted_tagger(docs, labels, id_column, text_column)
    if model is None:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            words = split(texts_of(batch, text_column))
            yield batch.filter(pa.array(model.scores(model.tag(words), words) < least_score))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score``, the probability that each text is toxic, and ``spans``, its toxic spans as code-point offsets (end exclusive).

    A linear-chain conditional random field tags words; a span is a run of words of
    probability 0.5 or more, and all words' marginals make up the document score.  The
    tagger is fitted on a bounded sample of ``labels`` (id column, ``toxic`` 0 or 1)
    outside the held-out fold.  NULL and empty texts have no spans and the score of a
    text without toxic words.  If a class of labels is missing, every score is 0.
    Every row gives a row.
    """
    model = fitted_tagger(docs, labels, id_column, text_column)
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([docs.select(id_column).schema[0], T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            words = split(texts_of(batch, text_column))
            if model:
                p = model.tag(words)
                found = model.scores(p, words)
            else:
                p, found = np.zeros(len(words.hashes)), np.zeros(batch.num_rows)
            hit, first = p >= 0.5, first_words(words)
            begin, close = hit.copy(), hit.copy()
            begin[1:] &= ~hit[:-1] | first[1:]
            close[:-1] &= ~hit[1:] | first[1:]
            begin, close = np.flatnonzero(begin), np.flatnonzero(close)
            chars = offsets_of((words.data & 0xC0) != 0x80)
            text = np.searchsorted(words.first, begin, "right") - 1
            origin = chars[words.text_at[text]]
            spans = pa.StructArray.from_arrays([pa.array(chars[words.starts[begin]] - origin), pa.array(chars[words.ends[close]] - origin)], fields=[pa.field("start", pa.int64()), pa.field("end", pa.int64())])
            at = np.searchsorted(begin, words.first).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(found), pa.ListArray.from_arrays(at, spans)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(score, schema)
