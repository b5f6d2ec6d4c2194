"""Hashes of the words, word windows and distinct shingles of whole batches of texts.

Words are runs of characters other than the ASCII blank, tab, line and page
breaks.  All hashes have 64 bits and depend on the bytes alone, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

import functools

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


KEPT = 1 << 20  # powers that a worker keeps between texts


@functools.cache
def _kept_powers(base: int) -> np.ndarray:
    return _powers(base, KEPT)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    return _kept_powers(base)[:n] if n <= KEPT else _powers(base, n)


class Words:
    """The words of some texts: byte offsets ``starts`` and ``ends`` in ``data``, ``hashes``, and ``first``, each text's first word (closed by the total)."""

    def __init__(self, texts: list[bytes], blank: np.ndarray = BLANK):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.text_at = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=self.text_at[1:])
        self.inside = ~blank[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.text_at] = True
        begins = self.inside.copy()
        begins[1:] &= ~self.inside[:-1] | edge[1:-1]
        stops = self.inside.copy()
        stops[:-1] &= ~self.inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.text_at)
        self.hashes = self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span."""
        n = len(self.data)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(n + 1, np.uint64)
            if n:
                np.cumsum(byte_values()[self.data] * powers(MULTIPLIER, n), out=self._sums[1:])
        if not len(starts):
            return np.zeros(0, np.uint64)
        return mixed((self._sums[ends] - self._sums[starts]) * powers(INVERSE, n + 1)[starts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words that begin at each word, and whether they all lie in that word's text."""
        n = len(self.hashes)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out[: n - k] = out[: n - k] * np.uint64(MULTIPLIER) + self.hashes[k:]
        ends = np.repeat(self.first[1:], np.diff(self.first))
        return mixed(out), np.arange(n) + size <= ends


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    words = Words(texts)
    hashes, whole = words.windows(size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            found = np.sort(hashes[a : b - size + 1])
            out.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            short = np.uint64(b - a)
            for h in words.hashes[a:b]:
                short = mixed(np.array([short ^ h], np.uint64))[0]
            out.append(np.array([short] if b > a else [], np.uint64))
    return out
