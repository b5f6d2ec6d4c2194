"""SimHash groups against all pairs of small, made-up texts."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from plantpulse.llm.fingerprints import close_links, fingerprint_groups, grid_cells, segment_counts, shingles

SCHEMA = "doc_id long, text string, fingerprint string, node string"


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def simhash(text: str | None, words: int) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = [" ".join(found[i : i + words]) for i in range(len(found) - words + 1)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in windows]
    return signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def differing(a: int, b: int) -> int:
    return ((a ^ b) & ((1 << 64) - 1)).bit_count()


def components(values: list[int]) -> dict[int, int]:
    """The smallest value that each one reaches by steps of at most two bits, by comparing all pairs."""
    group = {v: v for v in values}
    for a in values:
        for b in values:
            if differing(a, b) <= 2:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    return group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeio", k=rng.randint(1, 7))) for _ in range(n))
    long = prose(900)
    texts = [prose(60) for _ in range(15)] + [long + " " + prose(2) for _ in range(25)] + [long, long.upper(), "", None, " \n\t", "one", "ONE", "Two words É", "two\twords É"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, long, "x", "y")]
    got = fingerprint_groups(spark.createDataFrame(rows, SCHEMA).repartition(3), words=3).collect()
    values = {r[0]: simhash(r[1], 3) for r in rows if r[0] is not None}
    group = components(sorted(set(values.values())))
    lowest = {g: min(d for d, v in values.items() if group[v] == g) for g in group.values()}
    want = [(d, simhash(t, 3), None if d is None else lowest[group[values[d]]]) for d, t, *_ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_in_crowded_cells_join_what_all_pairs_join(spark):
    rng = random.Random(6)
    values = {0, -1, 1, -(1 << 63), (1 << 63) - 1}
    for _ in range(12):
        near = rng.getrandbits(64)
        for _ in range(20):
            near ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            values.add(signed(near))
    values = sorted(values)
    links = close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    group = {v: v for v in values}
    for a, b in links:
        assert differing(a, b) <= 2
        low, high = sorted((group[a], group[b]))
        group = {v: low if g == high else g for v, g in group.items()}
    assert group == components(values)


def test_cells_lie_one_step_around_the_segment_counts(spark):
    values = [0, -1, 5, -(1 << 63), 0x0123456789ABCDEF]
    rows = spark.createDataFrame([(v,) for v in values], "v long").select("v", grid_cells(segment_counts(F.col("v")))).collect()
    for value, cells in rows:
        counts = [(value >> 4 * k & 15).bit_count() for k in range(16)]
        near = [counts] + [[c + step * (i == k) for i, c in enumerate(counts)] for k in range(16) for step in (-1, 1)]
        assert sorted(cells) == sorted(sum(c << 4 * k for k, c in enumerate(n)) for n in near if all(0 <= c <= 4 for c in n))


def test_windows_of_a_long_text_cross_its_pieces(monkeypatch):
    monkeypatch.setattr("plantpulse.llm.fingerprints.PIECE", 10)
    words = [str(i).encode() for i in range(300)]
    got = [w for piece in shingles(b"\n".join(words), 3) for w in piece]
    assert got == [b" ".join(words[i : i + 3]) for i in range(298)]
