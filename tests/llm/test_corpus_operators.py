"""Corpus operators against brute-force versions on small tables with odd rows."""

import hashlib
import itertools
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.llm.components import connected_components
from plantpulse.llm.crf import ChainCRF
from plantpulse.llm.decontamination import benchmark_matches
from plantpulse.llm.line_quality import quality_scores
from plantpulse.llm.line_rules import retention
from plantpulse.llm.near_duplicates import near_duplicate_groups, node_sets, pairs_apart
from plantpulse.llm.packing import pack_documents
from plantpulse.llm.pretokens import split_points
from plantpulse.llm.repeated_passages import ranges_of, without_repeats
from plantpulse.llm.revisits import canonical_url, resolve_revisits
from plantpulse.llm.token_counts import token_counts
from plantpulse.llm.toxicity import toxicity_scores, without_toxic

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: A table with columns whose names clash with those that the operators use inside.
SCHEMA = "doc_id long, text string, node string, start string, words string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeimnorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def rows() -> list[tuple]:
    """Made-up texts: plain, copied, edited, empty, NULL, very long, in odd scripts, with repeated ids."""
    rng = random.Random(3)
    base = [prose(rng, 80) for _ in range(12)]
    edited = base[0].split()
    edited[40] = "changed"
    texts = [*base, base[0], " ".join(edited), base[1], "", None, " \n\t", "two words", prose(rng, 9_000), "x" * 3_000]
    texts += ["it's we'll 's\n\n 日本語 é😀  <|endoftext|> a", base[2][:200] + " " + base[3][50:260], "ab " * 200]
    out = [(i, t) for i, t in enumerate(texts)]
    out += [(5, base[5]), (5, "another text under a used id " + base[6]), (None, base[7]), (None, None)]
    return [(*r, None, "x", "y") for r in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY)


def test_token_counts_equal_the_tokenizer(docs, empty, tokenizer):
    got = Counter(tuple(r) for r in token_counts(docs, VOCABULARY).collect())
    encode = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    assert got == Counter((r[0], len((r[1] or "").encode()), encode(r[1] or "")) for r in rows())
    assert token_counts(empty, VOCABULARY).count() == 0


def test_pieces_equal_the_split_pattern():
    regex = pytest.importorskip("regex")
    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    rng = random.Random(1)
    for _ in range(2_000):
        texts = ["".join(rng.choice(" '\n\ts1relvdé!?  ") for _ in range(rng.randint(0, 12))) for _ in range(3)]
        data, starts, _ = split_points(texts)
        cuts = [*starts.tolist(), len(data)]
        assert [data[a:b].decode() for a, b in zip(cuts, cuts[1:])] == [p for t in texts for p in pattern.findall(t)]


def test_packing_places_every_token_once(docs, empty, tokenizer):
    packed = pack_documents(docs, VOCABULARY).toPandas()
    want = Counter(tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + (1,) for r in rows())
    assert packed.length.sum() == sum(len(t) * n for t, n in want.items())
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        assert sequence.length.sum() <= sequence.context.iloc[0]
    unique = packed[packed.groupby("doc_id").doc_tokens.transform("nunique") == 1]
    texts = {r[0]: r[1] or "" for r in rows() if r[0] not in (None, 5)}
    for doc, pieces in unique[unique.doc_id.isin(texts)].sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc], add_special_tokens=False).ids + [1]
    assert pack_documents(empty, VOCABULARY).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    sets = []
    for doc, text, *_ in rows():
        w = re.findall(r"[^ \t\n\r\v\f]+", (text or "").lower())
        sets.append((doc, set(zip(w, w[1:], w[2:])) if len(w) >= 3 else {tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for (i, (d, a)), (j, (e, b)) in itertools.combinations(enumerate(sets), 2):
        if a and b and d is not None and e is not None and 100 * len(a & b) >= 85 * len(a | b):
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    lowest = {g: min(d for (d, _), h in zip(sets, group) if h == g) for g in set(group) if all(d is not None for (d, _), h in zip(sets, group) if h == g)}
    want = Counter((d, len(s), lowest.get(g)) for (d, s), g in zip(sets, group))
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, words=3, percent=85).collect())
    assert got == want
    assert near_duplicate_groups(empty).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark):
    """Made-up texts of one template resemble each other at 0.78; only texts 2k and 2k + 1 reach 0.8."""
    rng = random.Random(5)
    template, texts = prose(rng, 150), []
    for k in range(500):
        shared = " ".join(f"s{k}x{i}" for i in range(8))
        texts += [f"{template} {shared} " + " ".join(f"{side}{k}x{i}" for i in range(12)) for side in "ab"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table).collect()}
    assert got == {i: i // 2 * 2 for i in range(1_000)}


def test_texts_just_below_the_threshold_are_not_paired(spark):
    """Made-up texts of one template, each without 6 of its 150 words: many lack a word in common, few reach 0.85."""
    rng = random.Random(8)
    template, texts = [f"w{i}" for i in range(150)], []
    for _ in range(300):
        lacking = set(rng.sample(range(150), 6))
        texts.append(" ".join(w for i, w in enumerate(template) if i not in lacking))
    sets = node_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "doc_id", "text", 3).localCheckpoint()
    members = {r.node: set(r.shingles) for r in sets.collect()}
    near = {(a, b) for a, b in itertools.combinations(sorted(members), 2) if 100 * len(members[a] & members[b]) >= 85 * len(members[a] | members[b])}
    alone = sets.select("node", F.lit(1).alias("key"))
    groups = spark.createDataFrame([], "node long, component long")
    got = [tuple(sorted(r)) for r in pairs_apart(alone, groups, sets, 85).collect()]
    assert near <= set(got)
    assert len(set(got)) < len(near) + 300


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(1, i) for i in range(2, 60)] + [(7, 7), (None, 3), (1, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 60)}}


def test_repeated_strings_equal_a_byte_by_byte_search(docs, empty):
    first: dict[bytes, int] = {}
    texts = [(r[0], (r[1] or "").encode()) for r in rows()]
    for doc, data in texts:
        for i in range(len(data) - 49 if doc is not None else 0):
            first[data[i : i + 50]] = min(doc, first.get(data[i : i + 50], doc))
    want = Counter()
    for doc, data in texts:
        mask = bytearray(len(data))
        for i in range(len(data) - 49 if doc is not None else 0):
            if first[data[i : i + 50]] < doc:
                mask[i : i + 50] = b"\1" * 50
        kept = bytes(b for b, m in zip(data, mask) if not m)
        want[doc, len(data), sum(mask), len([run for run in bytes(mask).split(b"\0") if run]), hashlib.sha256(kept).hexdigest()] += 1
    got = Counter((*r[:4], hashlib.sha256(r.kept).hexdigest()) for r in without_repeats(docs).collect())
    assert got == want
    assert without_repeats(empty).count() == 0


def test_frequent_passages_are_compared_by_all_tasks(docs):
    """With groups of any size sent to all tasks, the result is the same."""
    facts = lambda df: Counter((*r[:4], bytes(r.kept)) for r in df.collect())
    assert facts(without_repeats(docs, group_rows=0)) == facts(without_repeats(docs, group_rows=3)) == facts(without_repeats(docs))


def test_one_passage_in_every_text_spreads_over_partitions(spark):
    """Made-up texts that share one line: its suffixes fill several ranges, and each border is decided."""
    line = "the same made-up line of sixty bytes stands in each of the texts"
    texts = [(i, line if i % 3 else f"{line} {i:>40}") for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    left = {r.doc_id: bytes(r.kept).decode() for r in without_repeats(table).collect()}
    assert left[0] == texts[0][1] and all(left[i] == "" for i in range(600) if i % 3)
    splits = np.array([(5, 1, 100), (5, 1, 200), (5, 2, 0), (9, 0, 0)])
    rows = np.array([(4, 9, 9), (5, 1, 99), (5, 1, 100), (5, 1, 250), (5, 3, 0), (9, 0, 0)])
    assert ranges_of(*rows.T, splits).tolist() == [0, 0, 1, 2, 3, 4]


def test_benchmark_items_with_changed_words_are_found(spark):
    """Made-up items in which as many words are changed as the similarity of 0.8 allows."""
    rng = random.Random(11)
    items = [(i, prose(rng, n)) for i, n in enumerate((58, 72, 190))]
    texts = []
    for i, item in items:
        for k in range(30):
            words = item.split()
            for turn in range((len(words) - 4) // 54):
                at = k % 15 + 5 + 60 * turn
                words[at : at + 2] = ["changed", "words"]
            texts.append((100 * i + k, prose(rng, k) + " " + " ".join(words) + " " + prose(rng, 20)))
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(d, d // 100) for d, _ in texts]


def test_short_benchmark_items_are_found(spark):
    """Made-up items of 2 to 13 words: copied whole, and the longest one also with its first word changed."""
    rng = random.Random(12)
    items = [(n, prose(rng, n)) for n in (2, 5, 8, 9, 12, 13)]
    texts = [(100 * n + k, prose(rng, k) + " " + item + ". " + prose(rng, 20)) for n, item in items for k in range(20)]
    texts += [(2_000 + k, prose(rng, k) + " changed " + items[-1][1].split(" ", 1)[1] + " " + prose(rng, 9)) for k in range(20)]
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = [(d, d // 100 if d < 2_000 else 13) for d, _ in texts]
    assert sorted((r.doc_id, r.item_id) for r in benchmark_matches(*tables).collect()) == sorted(want)
    assert {r.item_id for r in benchmark_matches(*tables, least_words=9).collect()} == {9, 12, 13}


def test_benchmark_items_are_found_whatever_surrounds_them(spark, docs, empty):
    rng = random.Random(9)
    items = [(i, prose(rng, n)) for i, n in enumerate((14, 30, 45, 80, 200))] + [(9, "too short"), (10, None), (None, prose(rng, 30))]
    texts = [(i * 10 + k, prose(rng, k * 3) + " " + item.upper() + ", " + prose(rng, 20)) for i, item in items[:5] for k in range(6)]
    texts += [(900, items[1][1][: len(items[1][1]) // 2]), (901, None), (902, ""), (None, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i * 10 + k, i) for i in range(5) for k in range(6)]
    assert all(r.similarity == 1 and r.first_word == 3 * (r.doc_id % 10) for r in found)
    assert benchmark_matches(docs, benchmark).count() == benchmark_matches(empty, benchmark).count() == 0
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_chain_equals_all_label_sequences():
    rng = np.random.default_rng(1)
    model = ChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(60, 3))
    first = np.arange(60) % 6 == 0
    marginals, labels = model.marginals(features, first), model.decode(features, first)
    for a in range(0, 60, 6):
        total, ones, best = 0.0, np.zeros(6), (-np.inf, None)
        for y in itertools.product((0, 1), repeat=6):
            score = (features[a : a + 6] @ model.weights) @ np.array(y) + sum(model.moves[i, j] for i, j in zip(y, y[1:]))
            total += np.exp(score)
            ones += np.array(y) * np.exp(score)
            best = max(best, (score, y))
        assert np.allclose(marginals[a : a + 6], ones / total)
        assert tuple(labels[a : a + 6].astype(int)) == best[1]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; every fifth text has menu lines (bad quality), every seventh an insult that is made up for this test."""
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        lines = [prose(rng, 12) + "." for _ in range(6)]
        if i % 5 == 0:
            lines[2:] = [" | ".join(prose(rng, 6).split()) + " | ***" for _ in range(4)]
        if i % 7 == 0:
            lines[1] += " zorgblat"
        texts.append((i, "\n".join(lines)))
        labels.append((i, int(i % 5 != 0), int(i % 7 == 0)))
    extra = [(1_000, None), (1_001, ""), (None, "words without an id")]
    return spark.createDataFrame(texts + extra, "doc_id long, text string"), spark.createDataFrame(labels + [(2_000, None, None)], "doc_id long, quality int, toxic int")


def test_quality_scores_on_held_out_rows(labelled, empty):
    scores = {r.doc_id: r.score for r in quality_scores(*labelled).collect()}
    assert len(scores) == 603
    assert np.mean([(scores[i] >= 0.7) == (i % 5 != 0) for i in range(600)]) > 0.97
    assert quality_scores(empty, labelled[1]).count() == 0
    assert {r.score for r in quality_scores(labelled[0], labelled[1].limit(0)).collect()} == {1.0}


def test_toxic_words_are_located(labelled, empty):
    found = {r.doc_id: r for r in toxicity_scores(*labelled).collect()}
    texts = {r.doc_id: r.text for r in labelled[0].collect()}
    assert np.mean([(found[i].score >= 0.3) == (i % 7 == 0) for i in range(600)]) > 0.97
    assert [texts[7][s.start : s.end] for s in found[7].spans] == ["zorgblat"]
    assert found[1_000].spans == found[1_001].spans == []
    left = {r.doc_id for r in without_toxic(*labelled).collect()}
    assert left == {i for i, r in found.items() if r.score < 0.3}
    assert toxicity_scores(empty, labelled[1]).count() == 0


def test_retention_counts_and_labels(labelled, docs, empty):
    for row in retention(docs, labelled[1].limit(0)).collect():
        assert row.kept == (not row.base_failed)
    assert Counter((r.doc_id, r.n_words) for r in retention(docs, labelled[1]).collect()) == Counter((r[0], len((r[1] or "").split())) for r in rows())
    kept = {r.doc_id: r.kept for r in retention(*labelled).collect()}
    assert np.mean([kept[i] == (i % 5 != 0) for i in range(600)]) > 0.97
    assert not kept[1_000] and not kept[1_001]
    assert retention(empty, labelled[1]).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    from pyspark.sql import functions as F

    e1, e2 = {"etag": '"1"', "content-type": "text/html", "date": "a"}, {"etag": 'W/"2"', "date": "b"}
    records = [
        (1, "http://www.a.org/x/?utm_source=f", 10, 200, e1),
        (2, "https://A.org/x#top", 20, 304, {"etag": 'W/"1"', "date": "c", "content-type": "no"}),
        (3, "http://a.org/x", 90_000, 200, e2),
        (4, "http://a.org/x", 200_000, 304, {"etag": '"2"'}),
        (5, "http://a.org/x", 200_001, 304, {"etag": '"1"'}),
        (6, "http://a.org/x", 200_002, 304, None),
        (7, "http://b.org/", 5, 304, e1),
        (8, None, 5, 304, e1),
        (9, "http://a.org/x", 5, 304, e1),
        (9, "http://a.org/x", None, 304, e1),
    ]
    table = spark.createDataFrame(records, "record_id long, url string, at long, status int, headers map<string,string>").withColumn("captured_at", F.timestamp_seconds("at"))
    found = sorted((r.record_id, r.response_id, r.outcome) for r in resolve_revisits(table).collect() if r.record_id != 9)
    assert found == [(2, 1, "resolved"), (4, 3, "resolved"), (5, 3, "changed"), (6, 3, "unverified"), (7, None, "missing"), (8, None, "missing")]
    headers = resolve_revisits(table).where("record_id = 2").select(F.to_json("headers")).first()[0]
    assert json.loads(headers) == {"etag": 'W/"1"', "date": "c", "content-type": "text/html"}
    assert {r.outcome for r in resolve_revisits(table).where("record_id = 9").collect()} == {"missing"}
    assert resolve_revisits(table.limit(0)).count() == 0
    assert spark.range(1).select(canonical_url(F.lit("HTTP://www.A.org:80/b/?ref=1&q=2#z"))).first()[0] == "a.org/b?q=2"
