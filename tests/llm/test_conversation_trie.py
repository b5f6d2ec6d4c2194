"""The conversation trie against a brute-force version on small, made-up conversations."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from plantpulse.llm.conversation_trie import conversation_trie
from plantpulse.llm.radix_tree import Node, insert, walk

SCHEMA = "conv_id long, turn long, role string, text string, p string, first string"


def brute_force(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    out, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves = sum(below[k][0] for k in children[node]) or 1
        saved = sum(below[k][1] for k in children[node]) + (len(members[node]) - 1) * words
        below[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations() -> dict[int, list[tuple]]:
    """Made-up chats that share openings: copies, prefixes of one another, one very long, one with a repeated turn, some silent."""
    rng = random.Random(4)
    said = [("user", "hello  there"), ("assistant", "good day\tto you"), ("user", ""), ("", "x"), ("user", "日本 é")]
    out = {c: [rng.choice(said[: 2 + c % 4]) for _ in range(rng.randint(1, 6))] for c in range(60)}
    long = [(str(i % 7), f"turn {i}") for i in range(150)]
    out |= {100: long, 101: long, 102: long[:149], 103: long[:70] + [("user", "other")], 104: [said[0]] * 9, -5: long[:1]}
    return out | {200: [], 201: []}


@pytest.mark.parametrize("reach,batch", [(64, 10_000), (2, 5)])
def test_trie_equals_brute_force(spark, reach, batch):
    chats = conversations()
    rows = [(c, t, role or None, text or None, "p", "f") for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, None if t == 0 else t, *rest) for c, t, *rest in rows]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", "p", "f")], SCHEMA)
    members = spark.createDataFrame([(c,) for c in [*chats, None]], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = [tuple(r) for r in conversation_trie(turns, members, reach=reach).collect()]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(got) == len(set(got)) and set(got) == brute_force(chats)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_holds_all_keys_in_every_layout():
    rng = random.Random(2)
    keys = sorted({bytes(rng.choices(range(n), k=k)) for n in (3, 20, 60, 256) for k in (1, 2, 4) for _ in range(400)})
    root = Node(b"")
    for number, key in enumerate(keys):
        insert(root, key, number)
    nodes = walk(root)
    paths = [b""]
    for node, depth, parent in nodes[1:]:
        paths.append(paths[parent] + node.edge)
        assert len(paths[-1]) == depth
    assert sorted(path for path, (node, *_) in zip(paths, nodes) if node.key is not None) == keys
    assert {type(node.children).__name__ for node, *_ in nodes} == {"Few", "Some", "All"}
