"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that the texts of a slice hold about ``most_bytes``; a longer text is a slice alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = text_sizes(batch.column(column))
        part = np.maximum(np.cumsum(sizes) - 1, 0) // most_bytes
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


def text_sizes(column: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; NULL counts as empty."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; NULL becomes the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def offsets_of(lengths) -> np.ndarray:
    """Start offsets of consecutive pieces, closed by their total length."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each [offsets[i], offsets[i + 1]); empty ranges give 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
