"""Ranked search against scoring every document, on small, made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from plantpulse.llm import ranked_search as search_module
from plantpulse.llm.ranked_search import ranked_search

SCHEMA = "doc_id long, text string, score string, rank string"


def terms(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", lower)


def brute_force(docs: list[tuple], items: dict, top: int) -> set[tuple]:
    held = [(d, Counter(terms(t))) for d, t, *_ in docs]
    sizes = [sum(c.values()) for _, c in held]
    count, total = sum(n > 0 for n in sizes), sum(sizes)
    holders = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items.items():
        scores = []
        for (doc, found), size in zip(held, sizes):
            score = 0
            for term in terms(text):
                if found[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                    score += weight * (10**9 * found[term] // (1000 * found[term] + 12 * (75 + 25 * size * count // total)))
            if score and doc is not None:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("items_at_once", [5_000, 4])
def test_results_equal_scoring_all(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(search_module, "ITEMS", items_at_once)
    rng = random.Random(7)
    prose = lambda n: " ".join(rng.choices(["the", "The", "wet", "déjà", "vu", "42", "a-b", "x_y", "rare" + str(rng.randrange(9))], k=n))
    docs = [(i, prose(rng.randint(1, 60)), "s", "r") for i in range(150)]
    docs += [(i, docs[3][1], "s", "r") for i in range(150, 190)] + [(200, None, "s", "r"), (201, " -- ", "s", "r"), (3, docs[3][1], "s", "r"), (None, "vu vu", "s", "r")]
    items = {i: prose(rng.randint(1, 12)) for i in range(9)} | {20: docs[3][1], 21: "", 22: None, 23: "unknown words", 24: "VU vu VU"}
    rows = [*items.items(), (24, "VU vu VU")]
    got = ranked_search(spark.createDataFrame(docs, SCHEMA).repartition(4), spark.createDataFrame(rows, "item_id long, text string"), top=7).collect()
    assert {tuple(r) for r in got} == brute_force(docs, items, 7) and len(got) == len(set(got))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs, items).count() == 0
    assert ranked_search(docs, items.limit(0)).count() == 0
