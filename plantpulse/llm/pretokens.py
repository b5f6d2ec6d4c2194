"""Splitting texts into the pieces that a byte-level BPE tokenizer encodes independently.

The split is the one of the byte-level tokenizer files: contractions, then runs
of letters, digits or other signs with one leading space, then white space.
Whole batches are split at once with array operations instead of a regular
expression per text.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3
#: Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def char_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[WHITE_SPACE] = SPACE
    return out


def split_points(texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, the byte offsets at which a piece starts, and each text's byte offset (closed by the total)."""
    joined = "".join(texts)
    data = joined.encode("utf-8")
    cps = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n = len(cps)
    text_at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=text_at[1:])
    widths = 1 + (cps >= 0x80).astype(np.int8) + (cps >= 0x800) + (cps >= 0x10000)
    byte_at = np.zeros(n + 1, np.int64)
    np.cumsum(widths, out=byte_at[1:])
    if not n:
        return data, np.zeros(0, np.int64), byte_at[text_at]

    kind = char_classes()[cps]
    first = np.zeros(n + 1, bool)  # first character of a text, or the end
    first[text_at] = True
    before = np.empty(n, np.uint8)
    before[0] = 9
    before[1:] = kind[:-1]
    before[first[:-1]] = 9
    space = kind == SPACE
    start = kind != before
    blank_before = np.zeros(n, bool)
    blank_before[1:] = cps[:-1] == 32
    start &= space | ~(blank_before & (before == SPACE))  # a sign run takes one leading blank along
    followed = np.zeros(n, bool)  # white space with a sign after it in the same text
    followed[:-1] = space[:-1] & ~space[1:] & ~first[1:-1]
    start |= followed

    quotes = np.flatnonzero((cps == 39) & start)
    if len(quotes):
        padded = np.concatenate([cps, np.zeros(3, np.uint32)])
        ends = np.concatenate([first, np.ones(3, bool)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        inside_one = ~ends[quotes + 1]
        inside_two = inside_one & ~ends[quotes + 2]
        short = inside_one & np.isin(one, [ord(c) for c in "stmd"])
        long = inside_two & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l")))
        taken = quotes[short | long]
        start[taken + 1] = False
        after = taken + np.where(short[short | long], 2, 3)
        start[after[after < n]] = True
    return data, byte_at[:-1][start], byte_at[text_at]
