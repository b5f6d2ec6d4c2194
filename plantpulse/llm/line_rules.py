"""Retention rules for web text: counts over whole texts, and lines labelled content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantpulse.llm.batches import slices, sums_between, texts_of
from plantpulse.llm.labelled import labelled_sample
from plantpulse.llm.lines import Lines, by_text, fit_line_model

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"


def retention(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_words: int = 50,
    most_repeated: int = 50,
    least_content: float = 0.7,
) -> DataFrame:
    """Counts of every text, and whether to keep it.

    Columns: the id column; ``n_words``; ``word_chars``, characters in words;
    ``n_symbols``; ``n_dup_lines``, lines equal to an earlier one; ``n_repeat_words``,
    words in three-word windows that occur at least twice; ``base_failed``, fewer than
    ``least_words`` words or more than ``most_repeated`` percent repeated ones;
    ``content_share``, the share of the text in lines labelled content; ``kept``.

    The labels are the likeliest sequence of a linear-chain conditional random field,
    fitted on a bounded sample of ``labels`` (id column, ``quality`` 0 or 1).  A text is
    kept if it passes the counts and ``content_share`` is at least ``least_content``.
    NULL and empty texts have no words and fail.  If a class of labels is missing, all
    lines are content.  Every row gives a row.
    """
    texts, quality, _ = labelled_sample(docs, labels, "quality", id_column, text_column)
    model = None
    if len(set(quality.tolist())) == 2:
        sample = Lines.of_sample(texts)
        model = fit_line_model(sample, sample.features, quality)
    schema = T.StructType(
        [
            docs.select(id_column).schema[0],
            *(T.StructField(c, T.LongType()) for c in COUNTS),
            T.StructField("base_failed", T.BooleanType()),
            T.StructField("content_share", T.DoubleType()),
            T.StructField("kept", T.BooleanType()),
        ]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.zeros(256, bool)
        symbol[list(SYMBOLS)] = True
        for batch in slices(batches, text_column):
            lines = Lines(texts_of(batch, text_column))
            words, n = lines.words, batch.num_rows
            window = lines.in_repeats
            covered = window.copy()
            covered[1:] |= window[:-1]
            covered[2:] |= window[:-2]
            n_words = np.diff(words.first)
            repeated = sums_between(covered, words.first)
            failed = (n_words < least_words) | (100 * repeated > most_repeated * n_words)
            content = model.decode(lines.features, lines.first) if model else np.ones(len(lines.chars), bool)
            share = by_text(content * lines.chars, lines, n) / np.maximum(by_text(lines.chars, lines, n), 1)
            counts = [
                n_words,
                sums_between(words.inside & ((words.data & 0xC0) != 0x80), words.text_at),
                sums_between(symbol[words.data], words.text_at),
                by_text(lines.copied, lines, n).astype(np.int64),
                repeated,
            ]
            columns = [*(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(share), pa.array(~failed & (share >= least_content))]
            yield pa.RecordBatch.from_arrays([batch.column(id_column), *columns], names=schema.names)

    return docs.select(id_column, text_column).mapInArrow(judge, schema)
