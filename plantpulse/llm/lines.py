"""Form features of every line of whole texts, and line labels learned from document labels."""

from __future__ import annotations

import numpy as np

from plantpulse.llm.crf import ChainCRF, fit_logistic, logistic
from plantpulse.llm.words import Words, mixed

#: Byte groups whose share in a line tells prose from menus, code and noise.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>", b"|", b"!?", b"{}[]()=_/:;+~^@", b".,"]


class Lines:
    """The non-blank lines of some texts.

    ``features`` has a row for each line, ``chars`` its bytes, ``first`` marks the
    first line of a text and ``text`` is the number of the text it belongs to.
    """

    def __init__(self, texts: list[str]):
        data = [t.encode() for t in texts]
        words = Words(data)
        breaks = np.zeros(len(words.data) + 1, bool)
        breaks[words.text_at] = True
        breaks[1:] |= np.concatenate([words.data == 10])
        cuts = np.flatnonzero(breaks)
        at = np.searchsorted(words.starts, cuts)
        filled = np.flatnonzero(np.diff(at) > 0)
        starts, ends, at_word, past_word = cuts[filled], cuts[filled + 1], at[filled], at[filled + 1]
        n_words = past_word - at_word
        self.text = np.searchsorted(words.text_at, starts, "right") - 1
        self.first = np.ones(len(starts), bool)
        self.first[1:] = self.text[1:] != self.text[:-1]
        self.chars = ends - starts
        self.words = words

        def between(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            total = np.zeros(len(flags) + 1, np.int32)
            np.cumsum(flags, out=total[1:])
            return (total[b] - total[a]).astype(float)

        kind = np.full(256, 255, np.uint8)
        for k, group in enumerate(GROUPS):
            kind[list(group)] = k
        kind = kind[words.data]
        shares = [between(kind == k, starts, ends) / self.chars for k in range(len(GROUPS))]
        windows, whole = words.windows(3)
        owner = np.repeat(np.arange(len(data), dtype=np.uint64), np.diff(words.first))
        seen_before = repeated(windows ^ mixed(owner), whole)
        same = np.zeros(len(words.hashes), bool)
        same[1:] = words.hashes[1:] == words.hashes[:-1]
        unbroken = ends - (words.data[ends - 1] == 10) if len(ends) else ends
        own = mixed(words.span_hashes(starts, unbroken) ^ mixed(self.text.astype(np.uint64)))
        copied = np.zeros(len(own), bool)
        copied[np.setdiff1d(np.arange(len(own)), np.unique(own, return_index=True)[1])] = True
        self.copied, self.in_repeats = copied, seen_before
        letters = between(words.inside, starts, ends)
        self.features = np.stack(
            [
                np.ones(len(starts)),
                *(np.sqrt(s) for s in shares),
                np.log1p(n_words) / 4,
                (n_words < 4).astype(float),
                np.log1p(letters / n_words) / 2,
                between(seen_before, at_word, past_word) / n_words,
                between(same, at_word, past_word) / n_words,
                copied.astype(float),
            ],
            1,
        )

    @classmethod
    def of_sample(cls, texts: list[str], part: int = 250) -> Lines:
        """The lines of many texts, taken apart ``part`` texts at a time to bound memory; without their words."""
        parts = []
        for a in range(0, len(texts), part):
            lines = cls(texts[a : a + part])
            lines.text = lines.text + a
            del lines.words, lines.copied, lines.in_repeats
            parts.append(lines)
        out = parts[0]
        for name in ("text", "first", "chars", "features"):
            setattr(out, name, np.concatenate([getattr(lines, name) for lines in parts]))
        return out

    def with_neighbours(self) -> np.ndarray:
        """Each line's features, then those of the line before and the line after it (0 at the ends of a text)."""
        before, after = np.zeros_like(self.features), np.zeros_like(self.features)
        before[1:] = self.features[:-1] * ~self.first[1:, None]
        after[:-1] = self.features[1:] * ~self.first[1:, None]
        return np.concatenate([self.features, before, after], 1)


def repeated(keys: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice among the valid ones."""
    ordered = np.sort(keys[valid])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return valid & (twice[at] == keys)


def fit_line_model(lines: Lines, features: np.ndarray, good: np.ndarray, turns: int = 2) -> ChainCRF:
    """A model of good lines (label 1) from the labels of whole documents.

    Every line starts with its document's label.  Documents marked bad often hold
    good lines as well, so their lines are labelled anew by a model of single lines,
    which is then fitted again; the worst line of a bad document always stays bad.
    """
    document = good[lines.text].astype(float)
    labels = document.copy()
    for _ in range(turns):
        p = logistic(features @ fit_logistic(features, labels, penalty=1e-5))
        worst = np.full(len(good), 2.0)
        np.minimum.at(worst, lines.text, p)
        labels = np.where(document == 1, 1.0, ((p > 0.95) & (p > worst[lines.text])).astype(float))
    return ChainCRF.fit(features, lines.first, labels, rounds=120)


def by_text(values: np.ndarray, lines: Lines, n: int) -> np.ndarray:
    """Sum of a value over the lines of each of ``n`` texts."""
    return np.bincount(lines.text, values, n)
