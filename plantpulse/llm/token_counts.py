"""Token counts by a finite-state transducer compiled from a byte-level BPE vocabulary.

Reading one more byte changes the token count of a piece by a fixed amount that
depends only on a bounded suffix, so counting needs no tokens: a deterministic
transducer moves from state to state and every transition is annotated with the
tokens it adds (or takes back).  States are compiled when a text first needs
them.  A state lists the places where a token may still be under way: the trie
node reached, the token before it, and the count up to there.

A batch of texts is one byte string cut into equal chunks that advance in step.
What a chunk does to the state it is entered with is a map; at the first piece
boundary inside the chunk that map becomes constant.  The maps are composed in
a scan over the chunks, so that texts of any length and single words longer
than a chunk are counted exactly.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from plantpulse.llm.batches import slices, sums_between, text_sizes, texts_of
from plantpulse.llm.pretokens import split_points

START = 0
UNKNOWN = -1
NONE = -1


def byte_symbols() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files: itself if printable Latin-1, else the next code from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


class CountingTransducer:
    """Transitions of a BPE vocabulary, compiled on demand.

    ``table[state, column]`` holds ``next_state * 256 + change + 128``, where the
    column belongs to a byte value.  When ``most_states`` is reached, the table is
    emptied and compiled anew from the states in use, which bounds memory without
    changing any count.
    """

    def __init__(self, tokenizer_json: str, most_states: int = 250_000):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        symbols = byte_symbols()
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        vocab = model["vocab"]
        self.merge = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(pairs)}
        self.child: dict[int, int] = {}
        self.token_at = [NONE]
        self.inner: set[int] = set()
        for text, token in vocab.items():
            if text in self.special:
                continue
            node = 0
            for c in text:
                key = node << 8 | symbols[c]
                self.inner.add(node)
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.token_at.append(NONE)
                node = self.child[key]
            self.token_at[node] = token
        self.most_states = most_states
        self.column = np.full(256, UNKNOWN, np.int64)
        self.width = 0
        self.table = np.zeros((0, 0), np.int32)
        self._forget()

    def _forget(self) -> None:
        self.states = [((0, NONE, 0),)]
        self.ids = {self.states[0]: START}
        self.table = np.full((1024, max(self.width, 64)), UNKNOWN, np.int32)

    @functools.lru_cache(maxsize=200_000)
    def spine(self, token: int, right: bool) -> tuple[tuple[int, int], ...]:
        """Tokens at one edge of ``token`` while it is merged, each with the rank of the merge that uses it up."""
        out, used = [], 1 << 30
        while True:
            out.append((token, used))
            if token not in self.parts:
                return tuple(out)
            a, b, used = self.parts[token]
            token = b if right else a

    @functools.lru_cache(maxsize=1_000_000)
    def may_follow(self, before: int, token: int) -> bool:
        """Whether BPE leaves the two tokens apart: no merge across the border comes first."""
        for x, x_used in self.spine(before, True):
            for y, y_used in self.spine(token, False):
                rank = self.merge.get((x, y))
                if rank is not None and rank < x_used and rank <= y_used:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> int:
        change = found = None
        alive = []
        for node, before, count in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            token = self.token_at[node]
            if token != NONE and (before == NONE or self.may_follow(before, token)):
                change, found = count + 1, token
            if node in self.inner:
                alive.append((node, before, count))
        new = tuple((node, before, count - change) for node, before, count in alive) + ((0, found, 0),)
        if new not in self.ids:
            self.ids[new] = len(self.states)
            self.states.append(new)
            if len(self.states) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, UNKNOWN)])
        return self.ids[new] * 256 + change + 128

    def columns_of(self, data: np.ndarray) -> np.ndarray:
        """Table columns of the bytes; byte values that are new get the next columns."""
        for b in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.column[b] == UNKNOWN:
                self.column[b] = self.width
                self.width += 1
        if self.width > self.table.shape[1]:
            wider = np.full((len(self.table), 256), UNKNOWN, np.int32)
            wider[:, : self.table.shape[1]] = self.table
            self.table = wider
        self.bytes_of = np.zeros(256, np.int64)
        used = self.column != UNKNOWN
        self.bytes_of[self.column[used]] = np.flatnonzero(used)
        return self.column.astype(np.int32)[data]

    def step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and count changes of many lanes."""
        at = state * np.int64(self.table.shape[1]) + column
        got = self.table.reshape(-1).take(at)
        if got.size and got.min() == UNKNOWN:
            for cell in np.unique(at[got == UNKNOWN]).tolist():
                s, c = divmod(cell, self.table.shape[1])
                value = self._compile(s, int(self.bytes_of[c]))
                self.table[s, c] = value
            got = self.table.reshape(-1).take(at)
        return got >> 8, (got & 255) - 128

    def changes(self, data: np.ndarray, starts: np.ndarray, chunk: int = 512) -> np.ndarray:
        """The change of the token count at each byte, pieces beginning at the offsets ``starts`` (the first one at 0)."""
        n = len(data)
        if len(self.states) > self.most_states:
            self._forget()
        lanes = -(-n // chunk)
        column = np.zeros(lanes * chunk, np.int32)
        column[:n] = self.columns_of(data)
        begins = np.zeros(lanes * chunk, bool)
        begins[starts] = True
        begins[n:] = True
        column, begins = (np.ascontiguousarray(x.reshape(lanes, chunk).T) for x in (column, begins))
        out = np.zeros((chunk, lanes), np.int16)
        known = np.zeros(lanes, bool)  # whether the lane has passed a boundary
        state = np.zeros(lanes, np.int64)
        for t in range(chunk):
            known |= begins[t]
            state[begins[t]] = START
            state, out[t] = self.step(state, column[t])
            if not known.all():
                out[t][~known] = 0
                state[~known] = START
        constant = known.copy()
        first = np.where(known, begins.argmax(0), chunk)
        todo = np.flatnonzero(first > 0)
        entered = np.zeros(lanes, bool)
        while len(todo := todo[~entered[todo]]):
            ready = todo[constant[todo - 1] | entered[todo - 1]]
            lane_state = state[ready - 1].copy()
            for t in range(int(first[ready].max())):
                going = first[ready] > t
                own = ready[going]
                lane_state[going], out[t, own] = self.step(lane_state[going], column[t, own])
            passed = ~constant[ready]
            state[ready[passed]] = lane_state[passed]
            entered[ready] = True
        return out.T.reshape(-1)[:n]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; the vocabulary's special strings count as one token each."""
        extra = np.zeros(len(texts), np.int64)
        owner = None
        if any(s in t for s in self.special for t in texts):
            parts, owner = [], []
            for i, text in enumerate(texts):
                found = [text]
                for s in self.special:
                    found = [p for f in found for p in f.split(s)]
                extra[i] = len(found) - 1
                parts += found
                owner += [i] * len(found)
            texts = parts
        data, starts, text_at = split_points(texts)
        if not data:
            return extra
        counts = sums_between(self.changes(np.frombuffer(data, np.uint8), starts), text_at)
        return counts + extra if owner is None else extra + np.bincount(owner, counts, len(extra)).astype(np.int64)


@functools.lru_cache(maxsize=2)
def transducer(tokenizer_json: str) -> CountingTransducer:
    """The transducer of a vocabulary, compiled once for each Python worker."""
    return CountingTransducer(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: the id column, ``n_bytes`` and ``n_tokens``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library.  The
    counts equal that library's for whole texts, without added special tokens.
    NULL and empty texts have 0 bytes and 0 tokens; every input row gives one row,
    repeated ids included, and other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType([docs.select(id_column).schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            counts = transducer(vocabulary.value).count(texts_of(batch, text_column))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(text_sizes(batch.column(text_column))), pa.array(counts)],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    return docs.select(id_column, text_column).mapInArrow(count, schema)
