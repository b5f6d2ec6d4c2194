"""The trie of all conversations: which openings they share, and what sharing them saves.

Every turn gets an id of 16 bytes.  Conversations become keys of whole turns, cut at
``reach`` turns; a later part starts with the address of the node where it goes on.
Equal keys are counted first, so a conversation with many copies is one key.  The
sorted keys are dealt in ranges, and each batch builds an adaptive radix tree of its own.

A node is *closed* when all of its keys lie in one batch; its figures are then final.
The others lie on the path to a batch's first or last key, or to a key that was cut.
These open nodes are added up over the batches, and their subtrees by doubling steps up
the trie, in as many rounds as the logarithm of their depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.batches import offsets_of
from plantpulse.llm.radix_tree import Node, insert, walk
from plantpulse.llm.stored import stored
from plantpulse.operators.scan import running_totals

WIDTH = 16  # bytes of a turn id
IDS = 4_000  # conversation ids in one piece of text
JOB = "conversation-trie"
NODES = "p long, q long, up_p long, up_q long, depth long, n_convs long, first long, parent long, n_children long, n_leaves long, saved_tokens long, words long, n_ends long, only long, open boolean"


def _signed(total: Column) -> Column:
    """A whole number of any size, modulo 2^64, as a signed number of 64 bits."""
    size = F.lit(str(1 << 64)).cast("decimal(38,0)")
    low = F.pmod(total.cast("decimal(38,0)"), size)
    return F.when(low >= F.lit(str(1 << 63)).cast("decimal(38,0)"), low - size).otherwise(low).cast("long")


def parts_of(turns: DataFrame, members: DataFrame, reach: int) -> DataFrame:
    """Each conversation (``conv``) in parts of ``reach`` turns: ``level`` counts them, ``start_p`` and ``start_q`` are the part's address, ``p`` and ``q`` the node where it ends, and ``ends`` marks the last part.

    ``turns`` has ``conv``, ``turn``, the two halves ``a`` and ``b`` of the turn's id, and ``words``.
    """
    order = [F.asc_nulls_first("turn"), F.col("a"), F.col("b"), F.col("copy")]
    placed = running_totals(turns, ["conv"], order, {"place": F.lit(1).cast("long")}, {"total": F.lit(1).cast("long")})
    # An id's place goes into its two hashes, so their sums name a sequence of turns.
    turn = F.struct("place", "a", "b", F.xxhash64("place", "a", "b").alias("p"), F.xxhash64("b", "place", "a").alias("q"), "words")
    parts = placed.groupBy("conv", F.expr(f"place div {reach}").alias("level")).agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.first("total").alias("total"))
    zero = F.lit(0).cast("decimal(38,0)")
    sums = [F.aggregate(F.col("turns")[half], zero, lambda total, x: (total + x).cast("decimal(38,0)")).alias(f"sum_{half}") for half in "pq"]
    parts = stored(parts.select("conv", "level", "turns", (F.col("total") <= (F.col("level") + 1) * reach).alias("ends"), *sums), JOB)

    whole = parts.where("level = 0").withColumns({"before_p": zero, "before_q": zero})
    cut = parts.where("level > 0 or not ends")
    later = running_totals(cut, ["conv"], [F.col("level")], {"before_p": F.col("sum_p"), "before_q": F.col("sum_q")}).where("level > 0")
    silent = members.join(parts.where("level = 0").select("conv"), "conv", "left_anti").select(
        "conv", F.lit(0).cast("long").alias("level"), F.array().cast(parts.schema["turns"].dataType).alias("turns"), F.lit(True).alias("ends"), zero.alias("sum_p"), zero.alias("sum_q"), zero.alias("before_p"), zero.alias("before_q")
    )
    every = whole.unionByName(later.select(whole.columns)).unionByName(silent)
    return every.select(
        "conv", "level", "turns", "ends", _signed(F.col("before_p")).alias("start_p"), _signed(F.col("before_q")).alias("start_q"), _signed(F.col("before_p") + F.col("sum_p")).alias("p"), _signed(F.col("before_q") + F.col("sum_q")).alias("q")
    )


def trie_of(batch: pa.RecordBatch, reach: int) -> pa.RecordBatch:
    """The trie nodes of sorted, distinct keys."""
    turns = batch.column("turns")
    flat = turns.flatten()
    field = lambda name: flat.field(name).to_numpy()
    column = lambda name: batch.column(name).to_numpy()
    size = np.diff(turns.offsets.to_numpy())
    begin = offsets_of(size)
    # Ids and addresses as bytes that order like the signed numbers they come from.
    big = lambda *halves: np.stack([(h.view(np.uint64) ^ np.uint64(1 << 63)).astype(">u8") for h in halves], axis=1).tobytes()
    ids, starts = big(field("a"), field("b")), big(column("start_p"), column("start_q"))
    root = Node(b"")
    for k, (a, b) in enumerate(zip((begin[:-1] * WIDTH).tolist(), (begin[1:] * WIDTH).tolist())):
        insert(root, starts[k * WIDTH : (k + 1) * WIDTH] + ids[a:b], k)

    n, first = column("n").tolist(), column("first").tolist()
    n_ends, only = column("n_ends").tolist(), batch.column("only").to_pylist()
    words, full = field("words").tolist(), (size == reach).tolist()
    nodes = walk(root)
    # Of each tree node: conversations, smallest one, its highest trie nodes, their leaves and savings, a key, whether open.
    held = [[0, None, [], 0, 0, -1, False] for _ in nodes]
    rows: list[list] = []
    for place in range(len(nodes) - 1, 0, -1):
        node, depth, parent = nodes[place]
        state = held[place]
        if node.key is not None:
            k = node.key
            state[0] += n[k]
            state[1] = first[k] if state[1] is None else min(state[1], first[k])
            state[5] = k
            state[6] |= k == 0 or k == len(n) - 1 or full[k]
        top = depth - len(node.edge)
        for at in range(depth // WIDTH, top // WIDTH, -1):
            total, least, below, leaves, saved, k, is_open = state
            turn = int(begin[k]) + at - 2  # the first 16 bytes are the address
            here = node.key is not None and at * WIDTH == depth
            is_open |= at == 1
            row = [k, at - 1, turn, total, least, None, sum(not rows[r][-1] for r in below), leaves, saved, n_ends[node.key] if here else 0, only[node.key] if here else None, is_open]
            if not is_open:
                row[7] = leaves = leaves or 1
                row[8] = saved = saved + (total - 1) * words[turn]
            for r in below:
                rows[r][5] = None if is_open else least
            state[2:] = [[len(rows)], 0 if is_open else leaves, 0 if is_open else saved, k, is_open]
            rows.append(row)
        above = held[parent]
        above[0] += state[0]
        above[1] = state[1] if above[1] is None else min(above[1], state[1])
        above[2] += state[2]
        above[3] += state[3]
        above[4] += state[4]
        above[5] = state[5]
        above[6] |= state[6]

    key, local, turn, total, least, parent, children, leaves, saved, ends, only_end, is_open = (list(x) for x in zip(*rows))
    key, local, turn = np.array(key), np.array(local), np.array(turn)
    level = column("level")[key]
    names = []
    for half in "pq":
        sums = np.zeros(begin[-1] + 1, np.uint64)
        np.cumsum(field(half).view(np.uint64), out=sums[1:])
        start = column(f"start_{half}").view(np.uint64)[key]
        here = start + sums[begin[key] + local] - sums[begin[key]]
        up = start + sums[begin[key] + np.maximum(local - 1, 0)] - sums[begin[key]]
        names.append([pa.array(here.view(np.int64)), pa.array(up.view(np.int64), mask=local == 0)])
    top = local == 0  # counted by the key that leads here, except at the root of all
    inner = top & (level > 0)
    total, least = np.where(inner, 0, total), pa.array(least, pa.int64(), mask=inner)
    said = np.where(top, 0, np.array([0, *words])[np.where(top, 0, turn + 1)])
    values = [names[0][0], names[1][0], names[0][1], names[1][1], level * reach + local, total, least, parent, children, leaves, saved, said, ends, only_end, is_open]
    types = [pa.bool_() if f.endswith("boolean") else pa.int64() for f in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)], names=[f.split()[0] for f in NODES.split(", ")])


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Replace ``n_leaves`` and ``saved_tokens`` of every node by the sums over its subtree; ``up_p`` and ``up_q`` name its parent.

    Each round adds what lies twice as deep as in the round before.
    """
    state = stored(nodes.select("p", "q", "n_leaves", "saved_tokens", F.col("up_p").alias("jump_p"), F.col("up_q").alias("jump_q")), JOB, narrow=True)
    while not state.where("jump_p is not null").isEmpty():
        moving = state.where("jump_p is not null")
        added = moving.groupBy(F.col("jump_p").alias("p"), F.col("jump_q").alias("q")).agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        next_jump = state.where("jump_p is not null").select(F.col("p").alias("jump_p"), F.col("q").alias("jump_q"), F.col("jump_p").alias("next_p"), F.col("jump_q").alias("next_q"))
        grown = state.join(added, ["p", "q"], "left").join(next_jump, ["jump_p", "jump_q"], "left")
        leaves, saved = (F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_leaves", "more_leaves"), ("saved_tokens", "more_saved")))
        state = stored(grown.select("p", "q", leaves.alias("n_leaves"), saved.alias("saved_tokens"), F.col("next_p").alias("jump_p"), F.col("next_q").alias("jump_q")), JOB, narrow=True)
    return nodes.drop("n_leaves", "saved_tokens").join(state.select("p", "q", "n_leaves", "saved_tokens"), ["p", "q"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the rising, comma-joined ``conv`` ids of every node (``p``, ``q``), read as a stream of pieces."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p, q, conv = (batch.column(c).to_numpy() for c in ("p", "q", "conv"))
            cuts = np.flatnonzero((np.diff(p) != 0) | (np.diff(q) != 0)) + 1
            runs = [(a, min(a + IDS, b)) for start, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(p)]) for a in range(start, b, IDS)]
            at = [a for a, _ in runs]
            texts = [",".join(map(str, conv[a:b].tolist())) for a, b in runs]
            yield pa.RecordBatch.from_arrays([pa.array(p[at]), pa.array(q[at]), pa.array(conv[at]), pa.array(texts, pa.string())], names=["p", "q", "conv", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for p, q, ids in zip(*(batch.column(c).to_pylist() for c in ("p", "q", "ids"))):
                if name == (p, q):
                    digest.update(b"," + ids.encode())
                    continue
                if name:
                    out.append((*name, digest.hexdigest()))
                name, digest = (p, q), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("pqd", r)) for r in out], schema=wanted)
        if name:
            yield pa.RecordBatch.from_pylist([dict(zip("pqd", (*name, digest.hexdigest())))], schema=wanted)

    wanted = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("d", pa.string())])
    sorted_ids = ends.repartitionByRange("p", "q", "conv").sortWithinPartitions("p", "q", "conv")
    texts = sorted_ids.mapInArrow(pieces, "p long, q long, conv long, ids string")
    return texts.repartition("p", "q").sortWithinPartitions("p", "q", "conv").mapInArrow(digests, "p long, q long, d string")


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, id_column: str = "conv_id", reach: int = 64) -> DataFrame:
    """One row for each distinct sequence of turns that a conversation starts with, the empty one included.

    ``turns`` has the conversation's whole-number id, ``turn``, ``role`` and ``text``; ``members``
    may name further conversations, without turns.  A node is named by its smallest member
    (``conv_id``) and ``depth``; ``parent_conv_id`` is its parent's smallest member.  ``n_convs``
    counts members, ``n_children`` longer sequences by one turn, ``n_leaves`` the childless nodes
    of the subtree, and ``saved_tokens`` the words that need not be read again where members share
    a turn, summed over the subtree.  ``ends_sha256`` is a digest of the members that end here.

    Turns are ordered by ``turn``, NULL first, equal ones by their content's id.  NULL as role or
    text counts as empty.  Rows without a conversation id are ignored.  Repeated rows are turns of
    their own.  Without any conversation there is no row.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = [F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), text, role).alias("b")]
    said = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    named = turns.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv"), "turn", *ids, said.alias("words"), F.monotonically_increasing_id().alias("copy"))
    narrow = stored(named, JOB)
    members = narrow.select("conv").distinct() if members is None else members.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv")).distinct()
    parts = stored(parts_of(narrow, members, reach), JOB)

    ended = F.when(F.col("ends"), F.col("conv"))
    keys = parts.groupBy("level", "start_p", "start_q", "p", "q").agg(
        F.first("turns").alias("turns"), F.count("*").alias("n"), F.min("conv").alias("first"), F.count(ended).alias("n_ends"), F.min(ended).alias("only")
    )
    keys = stored(keys, JOB)
    order = ["start_p", "start_q", F.transform("turns", lambda t: F.struct(t["a"], t["b"]))]
    sorted_keys = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    nodes = stored(sorted_keys.mapInArrow(lambda batches: (trie_of(b, reach) for b in batches if b.num_rows), NODES), JOB)

    shared = nodes.where("open").groupBy("p", "q").agg(
        *(F.max(c).alias(c) for c in ("up_p", "up_q", "depth", "words", "only")), F.min("first").alias("first"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"))
    )
    shared = stored(shared, JOB, narrow=True)
    below = shared.where("up_p is not null").groupBy(F.col("up_p").alias("p"), F.col("up_q").alias("q")).agg(F.count("*").alias("more"))
    children = F.col("n_children") + F.coalesce("more", F.lit(0))
    counted = shared.join(below, ["p", "q"], "left").withColumn("n_children", children).drop("more")
    own = {"n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")}
    summed = stored(subtree_sums(counted.withColumns(own)), JOB, narrow=True)

    columns = ["p", "q", "up_p", "up_q", "depth", "n_convs", "first", "n_children", "n_leaves", "saved_tokens", "n_ends", "only"]
    closed = nodes.where("not open")
    parents = summed.select(F.col("p").alias("up_p"), F.col("q").alias("up_q"), F.col("first").alias("parent"))
    every = closed.where("parent is not null").select(*columns, "parent").unionByName(
        closed.where("parent is null").select(columns).unionByName(summed.select(columns)).join(parents, ["up_p", "up_q"], "left").select(*columns, "parent")
    )
    many = keys.where("n_ends > 1").select("p", "q")
    digests = stored(id_digests(parts.where("ends").select("p", "q", "conv").join(many, ["p", "q"], "left_semi")), JOB, narrow=True)
    single = F.sha2(F.coalesce(F.col("only").cast("string"), F.lit("")), 256)
    return every.join(digests, ["p", "q"], "left").select(
        F.col("first").alias(id_column), "depth", F.col("parent").alias(f"parent_{id_column}"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("d", single).alias("ends_sha256")
    )
