"""Document quality from the quality of its lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantpulse.llm.batches import slices, texts_of
from plantpulse.llm.crf import ChainCRF, fit_logistic, log_odds, logistic
from plantpulse.llm.labelled import labelled_sample
from plantpulse.llm.lines import Lines, by_text, fit_line_model


def _aggregates(model: ChainCRF, texts: list[str]) -> np.ndarray:
    """Per text, from its lines' chances to be good weighted by their length: log odds of the mean, size of the bad part, and 1."""
    lines, n = Lines(texts), len(texts)
    p = model.marginals(lines.with_neighbours(), lines.first)
    size = by_text(lines.chars, lines, n)
    bad = by_text((1 - p) * lines.chars, lines, n)
    return np.stack([log_odds(np.where(size > 0, 1 - bad / np.maximum(size, 1), 0.5)), np.log1p(bad), np.ones(n)], 1)


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``score``, the probability that each text is of good quality, next to the id column.

    A linear-chain conditional random field sees the form of each line and of its
    neighbours; the lines' marginal probabilities, weighted by length, are turned into
    a calibrated document score.  It is fitted on a bounded sample of ``labels`` (id
    column, ``quality`` 0 or 1) outside the held-out fold.  NULL, empty and blank texts
    get the score of a text about which nothing is known.  If a class of labels is
    missing, every score is 1.  Every row gives a row.
    """
    texts, quality, shift = labelled_sample(docs, labels, "quality", id_column, text_column)
    model = weights = None
    if len(set(quality.tolist())) == 2:
        sample = Lines.of_sample(texts)
        model = fit_line_model(sample, sample.with_neighbours(), quality)
        weights = fit_logistic(np.concatenate([_aggregates(model, texts[a : a + 250]) for a in range(0, len(texts), 250)]), quality)
        weights[-1] += shift
    schema = T.StructType([docs.select(id_column).schema[0], T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = logistic(_aggregates(model, texts_of(batch, text_column)) @ weights) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(found)], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(score, schema)
