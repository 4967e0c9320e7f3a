"""Near-duplicate documents by SimHash fingerprints and an index in Gray order.

Fingerprints that differ in at most d of 64 bits agree in some blocks of bits
whole, so each fingerprint goes to one bucket for every choice of blocks that may
agree. Within a bucket, fingerprints are sorted by Gray rank, which puts similar
ones side by side, and built into a tree: a node holds the bits that all below it
share and that its parent does not hold yet. A search adds up the differences from
the top down and leaves out a whole group once the sum exceeds d.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.llm.components import connected_components, local_roots
from revalloc.llm.slices import sliced, small_batches
from revalloc.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks beyond the number of bits that may differ: so many agree whole.
SHARED_BLOCKS = 2
FANOUT = 8
# Pairs of a fingerprint and a node that a search holds at a time.
FRONTIER = 1 << 18
_ONE = np.uint64(1)


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 with seed 42 of every shingle, repeats included.

    A to Z are lower-cased; words are what ASCII white space separates.
    Fewer words than a shingle has make one shingle; no words make none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    last = ends[min(words, len(found)) - 1 :].tolist()
    return np.fromiter((digest(line[i:j], 42) for i, j in zip(starts, last, strict=False)), np.uint64, len(last))


def fingerprint(hashes: np.ndarray, step: int = 1 << 16) -> int:
    """64 bits; one is set if it is set in over half the hashes. Without hashes: zero."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), step):
        block = hashes[i : i + step].astype("<u8").view(np.uint8).reshape(-1, 8)
        # Count the values of each byte, then the bits of the values.
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint long) for every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time leaves the batch's Arrow buffers.
            found = (fingerprint(shingle_hashes(t.as_py(), words)) for t in batch["text"])
            bits = np.fromiter(found, np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def gray_rank(bits: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the Gray code's order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Fingerprints of several cells, each cell a tree of its own."""

    def __init__(self, cells: np.ndarray, bits: np.ndarray):
        self.order = np.lexsort((gray_rank(bits), cells))
        cells, pattern = cells[self.order], bits[self.order]
        mask = np.full(len(bits), ~np.uint64(0))
        # From the leaves up; each level: the cell, shared bits, which of them count, and the first child of each node.
        self.levels = [(pattern, mask, None)]
        while True:
            start = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
            place = np.arange(len(cells)) - np.repeat(start, np.diff(np.r_[start, len(cells)]))
            if len(start) == len(cells):
                break
            first = np.flatnonzero(place % FANOUT == 0)
            every = np.bitwise_and.reduceat(pattern & mask, first)
            none = np.bitwise_and.reduceat(~pattern & mask, first)
            # What the parent holds is taken out of its children.
            parent = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(cells)]))
            self.levels[-1] = (pattern, mask & ~(every | none)[parent], self.levels[-1][2])
            pattern, mask, cells = every, every | none, cells[first]
            self.levels.append((pattern, mask, np.r_[first, len(parent)]))
        self.roots = cells

    def within(self, cells: np.ndarray, bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, member) pairs of one cell with at most ``most`` differing bits, in parts."""
        if not len(self.roots) or not len(bits):
            return
        root = np.minimum(np.searchsorted(self.roots, cells), len(self.roots) - 1)
        query = np.flatnonzero(self.roots[root] == cells)
        todo = [(len(self.levels) - 1, query, root[query], np.zeros(len(query), np.uint8))]
        while todo:
            level, query, node, differing = todo.pop()
            if len(query) > FRONTIER // FANOUT and len(query) > 1:
                half = len(query) // 2
                todo += [(level, query[s], node[s], differing[s]) for s in (slice(half), slice(half, None))]
                continue
            pattern, mask, children = self.levels[level]
            differing = differing + np.bitwise_count((bits[query] ^ pattern[node]) & mask[node])
            near = differing <= most
            query, node, differing = query[near], node[near], differing[near]
            if level == 0:
                yield query, self.order[node]
                continue
            count = children[node + 1] - children[node]
            at = np.repeat(children[node] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
            todo.append((level - 1, np.repeat(query, count), at, np.repeat(differing, count)))


def block_keys(bits: str, most: int = MAX_BITS, shared: int = SHARED_BLOCKS):
    """One bucket for every choice of ``shared`` out of ``most + shared`` blocks of the 64 bits."""
    edges = [round(i * 64 / (most + shared)) for i in range(most + shared + 1)]
    masks = [sum(1 << b for b in range(i, j)) for i, j in zip(edges, edges[1:], strict=False)]
    chosen = map(sum, combinations(masks, shared))
    choices = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*(F.xxhash64(F.lit(i), F.col(bits).bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(choices)))


def fingerprint_links(distinct: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints with at most ``most`` differing bits.

    The edges of a cell lead to the smallest fingerprint that it connects, so there are never
    more than members, however close they lie.
    """
    keyed = distinct.select("fingerprint", F.explode(block_keys("fingerprint", most)).alias("bucket"))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        cells, values = cell["cell"].to_numpy(), cell["fingerprint"].to_numpy()
        bits, side = values.view(np.uint64), cell["side"].to_numpy()
        one_sided = ~cell["two_sided"].to_numpy()
        tree, query = np.flatnonzero(side == 0), np.flatnonzero(one_sided | (side == 1))
        index = GrayTree(cells[tree], bits[tree])
        ordered, rank = np.unique(values, return_inverse=True)
        root = np.arange(len(ordered))
        for q, m in index.within(cells[query], bits[query], most):
            a, b = rank[query[q]], rank[tree[m]]
            apart = root[a] != root[b]
            root = local_roots(len(root), np.r_[np.arange(len(root)), a[apart]], np.r_[root, b[apart]])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": ordered[moved], "b": ordered[root[moved]]})

    return (
        sliced(keyed, "bucket", "fingerprint").select("slice", "cell", "side", "two_sided", "fingerprint")
        .groupBy("slice").applyInPandas(link, "a long, b long").distinct()
    )


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint and component_id.

    component_id is the smallest doc_id that links of at most ``most`` differing bits
    reach, the document itself included. Equal fingerprints are compared once, so exact
    copies cost nothing beyond their own row. Null and empty texts share the fingerprint zero.
    """
    with small_batches(docs.sparkSession):
        prints = materialize(fingerprints(docs, words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")))
    members = connected_components(fingerprint_links(distinct.select("fingerprint"), most))
    component = F.coalesce("component", "fingerprint")
    grouped = distinct.join(members, F.col("fingerprint") == F.col("node"), "left").withColumn("component", component)
    first = materialize(grouped.groupBy("component").agg(F.min("first_doc").alias("component_id")))
    named = materialize(grouped.join(first, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
