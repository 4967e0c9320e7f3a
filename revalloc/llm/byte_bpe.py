"""Byte-level BPE with numpy: encode texts to token ids, and decode ids to bytes.

The distinct pieces of a batch are put into matrices by length, a byte's token in
each column. Every round, each row merges its leftmost pair of the lowest rank; the
pair's rank comes from a hash table, the row closes up, and finished rows leave.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from revalloc.llm.pieces import PieceTable

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer pieces have too many rounds for a matrix; they merge one by one from a queue.
LONGEST_ROW = 256
# Distinct pieces that a task keeps between batches.
KEPT_PIECES = 100_000
NONE = np.int32(np.iinfo(np.int32).max)


class PairTable:
    """Rank of the token that two adjacent tokens make; open addressing in numpy."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([a << 32 | b for a, b in pairs], np.int64)
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NONE)
        ranks, at = np.array(list(pairs.values()), np.int32), self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]  # of several for one slot, the last stays
            placed = self.keys[at] == keys
            self.ranks[at[placed]] = ranks[placed]
            keys, ranks, at = keys[~placed], ranks[~placed], (at[~placed] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank for each pair, NONE where no token is made."""
        keys = a.astype(np.int64).ravel() << 32 | b.astype(np.int64).ravel()
        at = self._slot(keys)
        found, ranks = self.keys[at], self.ranks[at]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        ranks[found != keys] = NONE
        while len(open_):
            at[open_] = (at[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[at[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return ranks.reshape(a.shape)


def _tokens(rank_file: bytes) -> dict[int, bytes]:
    """The byte string of each rank."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


class ByteBpe:
    """A vocabulary of byte strings by rank, as a .tiktoken file lists it."""

    def __init__(self, rank_file: bytes):
        self.ranks = {token: rank for rank, token in _tokens(rank_file).items()}
        get = self.ranks.get
        self.pairs = {
            (get(t[:i]), get(t[i:])): rank
            for t, rank in self.ranks.items() for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self.table = PairTable(self.pairs)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT).findall

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, list[int]]:
        """All pieces' ids in a row, and how many each has."""
        raw = [p.encode() for p in pieces]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        out = [None] * len(raw)
        low = 0
        for high in (4, 8, 12, 16, 24, 32, 64, 128, LONGEST_ROW):
            for at in np.array_split(rows := np.flatnonzero((size > low) & (size <= high)), -(-len(rows) * high // 1_000_000) or 1):
                if len(at):
                    padded = b"".join(raw[i].ljust(high, b"\0") for i in at)
                    ids = self.of_byte[np.frombuffer(padded, np.uint8).reshape(len(at), high)]
                    for i, row in zip(at, self._merge_rows(ids, size[at]), strict=True):
                        out[i] = row
            low = high
        for i in np.flatnonzero(size > LONGEST_ROW):
            out[i] = self._merge_long(raw[i])
        return np.concatenate(out), list(map(len, out))

    def _merge_rows(self, ids: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
        done = [None] * len(ids)
        row, column = np.arange(len(ids)), np.arange(ids.shape[1] - 1)
        rank = self.table(ids[:, :-1], ids[:, 1:])
        rank[column >= size[:, None] - 1] = NONE
        while len(row):
            at = rank.argmin(axis=1)
            every = np.arange(len(row))
            merged = rank[every, at]
            ended = merged == NONE
            if ended.any():
                for i in np.flatnonzero(ended):
                    done[row[i]] = ids[i, : size[i]].copy()
                row, ids, rank, size, at, merged = (x[~ended] for x in (row, ids, rank, size, at, merged))
                every = every[: len(row)]
                if not len(row):
                    break
            # Close the gap behind the merged pair, then look up its two new neighbours.
            ids[every, at] = merged
            ids[:, 1:-1] = np.where(column[:-1] >= at[:, None], ids[:, 2:], ids[:, 1:-1])
            rank[:, :-1] = np.where(column[:-1] >= at[:, None], rank[:, 1:], rank[:, :-1])
            rank[:, -1] = NONE
            size = size - 1
            for left, real in ((at - 1, at > 0), (at, at < size - 1)):
                i, j = every[real], left[real]
                rank[i, j] = self.table(ids[i, j], ids[i, j + 1])
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, in steps of the logarithm of its length."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False)) if (r := self.pairs.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # one of the two has merged since
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = ids[left], ids[after[left]]
                    if (r := self.pairs.get(pair)) is not None:
                        heapq.heappush(queue, (r, left, *pair))
        return np.array([i for i in ids if i >= 0], np.int32)


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBpe:
    """Keeps the tables between the tasks of a Python worker."""
    return ByteBpe(rank_file)


def read_ranks(path: str) -> bytes:
    """The content of a rank file; its size is the vocabulary's, not the data's."""
    with open(path, "rb") as f:
        return f.read()


def _texts(batch: pa.RecordBatch, column: str) -> list[str]:
    return [t or "" for t in batch[column].to_pylist()]


def _encoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    coder = _coder(rank_file)
    # Goes with the task, so that a Python worker doesn't hold its pieces through later stages.
    table = PieceTable(coder.encode_pieces, KEPT_PIECES)
    for whole in batches:
        for i in range(0, len(whole), 512):
            batch = whole.slice(i, 512)
            ids, edges = table(map(coder.split, _texts(batch, "text")))
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], rank_file: bytes) -> Iterator[pa.RecordBatch]:
    token = _tokens(rank_file).__getitem__
    for whole in batches:
        for i in range(0, len(whole), 512):
            batch = whole.slice(i, 512)
            lists = batch["ids"]
            edges, ids = lists.offsets.to_numpy(), lists.values.to_numpy()
            decoded = [b"".join(map(token, ids[a:b].tolist())) for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids array<int>): the ids of every whole text, without special tokens.

    A null or empty text has no ids. Each match of the split pattern is encoded by itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    return docs.select("doc_id", "text").mapInArrow(lambda b: _encoded(b, shared.value), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)
    schema = encoded.select("doc_id", "ids").schema.add("decoded", "binary")
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decoded(b, shared.value), schema)


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """(doc_id, ids, decoded): both steps in one Python worker a task, not in two that each hold the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _decoded(_encoded(b, shared.value), shared.value), "doc_id long, ids array<int>, decoded binary")
