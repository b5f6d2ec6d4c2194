"""A bounded sample of labelled texts for fitting small models on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fold of a document that no model learns from.
HELD_OUT_FOLD = 2


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document belongs to the fold kept for testing: crc32 of its id as text, modulo 4."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == HELD_OUT_FOLD, F.lit(False))


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_class: int = 2_500,
    most_chars: int = 20_000,
) -> tuple[list[str], np.ndarray, float]:
    """About ``rows_per_class`` training texts of each class of ``label``, their labels, and the log odds by which the classes are sampled unequally.

    Rows are chosen by a hash of the id, outside the held-out fold.  Only texts of at
    most ``most_chars`` characters are used for fitting, which bounds what reaches the
    driver.  Missing labels and texts are skipped.
    """
    known = labels.select(id_column, F.col(label).cast("int").alias("label")).where(F.col(label).isin(0, 1) & ~held_out(id_column)).dropDuplicates([id_column])
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not sizes:
        return [], np.zeros(0), 0.0
    parts = 1_000_000
    share = F.lit(0)
    for value, count in sizes.items():
        share = F.when(F.col("label") == value, min(parts, int(parts * rows_per_class / count))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64(F.lit(label), id_column), F.lit(parts)) < share)
    texts = docs.select(id_column, F.col(text_column).alias("text")).where(F.length("text") <= most_chars)
    rows = texts.join(F.broadcast(chosen), id_column).select("text", "label").collect()
    rows.sort()
    found = np.array([r["label"] for r in rows])
    share = [(found == value).sum() / sizes.get(value, 1) for value in (0, 1)]
    return [r["text"] for r in rows], found, float(np.log(share[0] / share[1])) if all(share) else 0.0
