"""Packing documents into training sequences of several context sizes.

Every document is cut into full windows of the largest context; what is left is
routed to the smallest context that holds it.  Contexts are packed from the
longest to the shortest: a window is opened by the longest waiting piece, its gap
is filled with whole pieces of shorter contexts, best fit first, and the last gap
by cutting one of them.  All windows are therefore full, except for one at the end
of each partition.  Finished sequences are dealt into step groups of equal size
whose attention cost (the sum of squared piece lengths) is balanced.

Each partition packs its own documents, so nothing is shuffled and no task holds
more than a block of tokens and one document.
"""

from __future__ import annotations

import bisect
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantpulse.llm.batches import offsets_of, slices, texts_of
from plantpulse.llm.pretokens import split_points

CONTEXTS = (256, 512, 1024, 2048)


class PieceEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    A byte-level BPE encodes the pieces of a text one by one, so the tokenizer is
    asked only once for each distinct piece, until ``most_pieces`` are remembered.
    """

    def __init__(self, tokenizer_json: str, most_pieces: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core belongs to each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [(token.content, np.uint32(i).tobytes()) for i, token in added.items()]
        self.most_pieces = most_pieces
        self.known: dict[bytes, bytes] = {}

    def _plain(self, texts: list[str]) -> list[bytes]:
        data, starts, text_at = split_points(texts)
        if not len(starts):
            return [b""] * len(texts)
        ends = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.most_pieces:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        for piece, found in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        tokens = [self.known[p] for p in distinct]
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        place = pieces.indices.to_numpy()
        at = offsets_of(sizes[place])
        source = np.repeat(offsets_of(sizes)[place] - at[:-1], sizes[place]) + np.arange(at[-1])
        ids = np.frombuffer(b"".join(tokens), "<u4")[source]
        cuts = at[np.searchsorted(starts, text_at)].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        rare = [i for i, t in enumerate(texts) if any(s in t for s, _ in self.special)]
        out = self._plain(["" if i in set(rare) else t for i, t in enumerate(texts)] if rare else texts)
        for i in rare:
            out[i] = self._with_special(texts[i], 0)
        return out

    def _with_special(self, text: str, k: int) -> bytes:
        if k == len(self.special):
            return self._plain([text])[0]
        string, token = self.special[k]
        return token.join(self._with_special(part, k + 1) for part in text.split(string))


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


#: A piece of a document: (length, row of the document, start of the piece in it).
Piece = tuple[int, int, int]


def pack_block(pieces: list[Piece], contexts: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Sequences as (context, pieces), and the pieces of the window that no more pieces could fill.

    With ``last``, that window is cut into full windows of the contexts too, and only its end is padded.
    """
    done: list[tuple[int, list[Piece]]] = []
    largest, smallest = contexts[-1], contexts[0]
    waiting: list[Piece] = []
    for length, row, start in pieces:
        while length >= largest:
            done.append((largest, [(largest, row, start)]))
            length, start = length - largest, start + largest
        if length:
            waiting.append((length, row, start))
    waiting.sort()
    while waiting:
        window = [waiting.pop()]
        context = next(c for c in contexts if c >= window[0][0])
        gap = context - window[0][0]
        while gap and waiting:
            k = bisect.bisect_right(waiting, (gap, 1 << 62, 0))
            if k:
                piece = waiting.pop(k - 1)
            else:
                length, row, start = waiting.pop(0)
                piece = (gap, row, start)
                bisect.insort(waiting, (length - gap, row, start + gap))
            window.append(piece)
            gap -= piece[0]
        if gap and not last:
            return done, window
        if gap:
            total = sum(p[0] for p in window)
            while total:
                size = next((c for c in reversed(contexts) if c <= total), total)
                part, room = [], size
                while room:
                    length, row, start = window.pop()
                    part.append((min(length, room), row, start))
                    if length > room:
                        window.append((length - room, row, start + room))
                    room -= part[-1][0]
                done.append((max(size, smallest), part))
                total -= size
        else:
            done.append((context, window))
    return done, []


def step_groups(sequences: list[tuple[int, list[Piece]]], group_tokens: int) -> np.ndarray:
    """Group number of each sequence: one context and about ``group_tokens`` tokens a group, attention cost dealt evenly."""
    out = np.zeros(len(sequences), np.int64)
    contexts = np.array([c for c, _ in sequences])
    cost = np.array([sum(p[0] ** 2 for p in pieces) for _, pieces in sequences])
    used = 0
    for context in np.unique(contexts):
        own = np.flatnonzero(contexts == context)
        own = own[np.argsort(-cost[own], kind="stable")]
        groups = -(-len(own) * int(context) // group_tokens)
        turn, place = np.divmod(np.arange(len(own)), groups)
        out[own] = used + np.where(turn % 2, groups - 1 - place, place)
        used += groups
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
    group_tokens: int = 65_536,
) -> DataFrame:
    """Pieces of packed sequences, one row each.

    Columns: the id column, ``start`` and ``length`` of the piece in the document's
    ids, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens`` (with the
    closing ``end_id``), ``sequence_id``, ``offset`` in the sequence, its ``context``
    size and its ``step_group``.  ``contexts`` are ascending powers of two.

    NULL and empty texts are documents of the closing id alone.  Every row is
    packed, repeated ids included; an empty table gives no rows; other columns are
    ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    own_id = docs.select(id_column).schema[0]
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_group")
    schema = T.StructType([own_id, *(T.StructField(c, T.LongType()) for c in longs), T.StructField("ids", T.BinaryType())])
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        sequences = groups = 0
        names, ids, totals, pieces = [], [], [], []

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal sequences, groups, names, ids, totals, pieces
            done, rest = pack_block(pieces, contexts, last)
            group = step_groups(done, group_tokens)
            rows = []
            for k, (context, parts) in enumerate(done):
                offset = 0
                for length, row, start in parts:
                    rows.append((row, start, length, totals[row], base + sequences + k, offset, context, base + groups + int(group[k])))
                    offset += length
            sequences += len(done)
            groups += int(group.max()) + 1 if len(done) else 0
            columns = list(zip(*rows)) or [()] * 8
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([names[r] for r in columns[0]], id_type),
                    *(pa.array(c, pa.int64()) for c in columns[1:]),
                    pa.array([ids[r][4 * s : 4 * (s + n)] for r, s, n in zip(*columns[:3])], pa.binary()),
                ],
                names=[id_column, *longs, "ids"],
            )
            kept = sorted({row for _, row, _ in rest})
            at = {row: k for k, row in enumerate(kept)}
            names, ids, totals = ([x[r] for r in kept] for x in (names, ids, totals))
            pieces = [(length, at[row], start) for length, row, start in rest]
            return out

        id_type = None
        for batch in slices(batches, text_column):
            id_type = batch.column(id_column).type
            for name, found in zip(batch.column(id_column).to_pylist(), encoder(vocabulary.value).encode(texts_of(batch, text_column))):
                pieces.append((len(found) // 4 + 1, len(names), 0))
                names.append(name)
                ids.append(found + end)
                totals.append(len(found) // 4 + 1)
            yield packed(last=False)
        if pieces:
            yield packed(last=True)

    return docs.select(id_column, text_column).mapInArrow(pack, schema)
