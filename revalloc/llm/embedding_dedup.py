"""Near-duplicate embeddings by cross-polytope hashing, each candidate pair verified.

A fast Hadamard transform with random signs, three times over, rotates a vector;
its hash is the nearest of the 2 d unit vectors along the axes. A table joins a few
such hashes into one bucket, and a vector enters also the buckets that it misses
most narrowly. Pairs that meet in a bucket link if their cosine is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.llm.components import connected_components, local_roots
from revalloc.llm.slices import sliced
from revalloc.llm.vectors import keyed_vectors, matrix
from revalloc.session import materialize

# Six tables of three hashes, with four buckets each, find 99.9 % of pairs with cosine 0.95.
TABLES, HASHES, PROBES = 6, 3, 4
CHOICES = 3
MIN_COSINE = 0.95
# Rows of a bucket that one task compares with as many others.
BUCKET_ROWS = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, h = *x.shape, 1
    while h < width:
        x = x.reshape(n, -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        h *= 2
    return x.reshape(n, width) / np.sqrt(width)


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Per vector and table its own bucket and then the nearest others, as one row of codes."""
    n, width = vectors.shape
    size = max(4, 1 << (width - 1).bit_length())
    unit = np.zeros((n, size))
    unit[:, :width] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    combos = np.array(list(product(range(CHOICES), repeat=hashes)))
    codes = np.empty((n, tables, probes), np.int64)
    for table in range(tables):
        code, loss = np.full((n, len(combos)), table * 1_000 + 1, np.int64), np.zeros((n, len(combos)))
        for h in range(hashes):
            signs, x = np.random.default_rng([table, h, size]), unit
            for _ in range(3):
                x = hadamard(x * signs.choice([-1.0, 1.0], size))
            axis = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :CHOICES]
            value = np.take_along_axis(x, axis, 1)
            loss += ((np.abs(value[:, :1]) - np.abs(value)) ** 2)[:, combos[:, h]]
            code = code * (2 * size) + (2 * axis + (value < 0))[:, combos[:, h]]
        codes[:, table] = np.take_along_axis(code, np.argsort(loss, axis=1, kind="stable")[:, :probes], 1)
    return codes.reshape(n, -1)


def _met_first(codes: np.ndarray, a: np.ndarray, b: np.ndarray, bucket: int) -> np.ndarray:
    """Which of the pairs (a, b) that share ``bucket`` share none before it."""
    if not len(a):
        return np.arange(0)
    codes = codes.reshape(len(codes), TABLES, PROBES)
    own = int(np.argmax((codes[a[0]] == bucket).any(axis=1)))
    left = np.arange(len(a))
    for table in range(own + 1):
        x, y = codes[a[left], table], codes[b[left], table]
        shared = (x[:, :, None] == y[:, None, :]).any(axis=2)
        if table == own:
            shared &= x < bucket
        left = left[~shared.any(axis=1)]
    return left


def _compare(slice_: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of the cells of a slice: per vector their number, and edges to the smallest that it reaches."""
    slice_ = slice_.sort_values("cell", kind="stable", ignore_index=True)
    x, width = matrix(slice_["embedding"]), slice_["embedding"].map(len).to_numpy()
    norm = np.linalg.norm(x, axis=1)
    ids, rank = np.unique(slice_["vec_id"].to_numpy(), return_inverse=True)
    copies, side = slice_["copies"].to_numpy(), slice_["side"].to_numpy()
    two_sided, bucket = slice_["two_sided"].to_numpy(), slice_["bucket"].to_numpy()
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    edges = np.flatnonzero(np.r_[True, np.diff(slice_["cell"].to_numpy()) != 0, True])

    def close_pairs(start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = np.arange(start, end)
        left = rows[side[rows] == 0]
        right = rows[side[rows] == 1] if two_sided[start] else left
        for i in range(0, len(left), 512):
            part = left[i : i + 512]
            a, b = np.nonzero((x[part] @ x[right].T) / (norm[part, None] * norm[right]) >= min_cosine)
            a, b = part[a], right[b]
            real = (width[a] == width[b]) & (two_sided[start] | (a < b))
            yield a[real], b[real]

    # Most rows that share a bucket link with none: only those that do are hashed again, each vector once.
    linked, cells = np.zeros(len(ids), bool), []
    for start, end in zip(edges, edges[1:], strict=False):
        met = [np.unique(np.r_[a, b]) for a, b in close_pairs(start, end) if len(a)]
        if met:
            cells.append((start, end))
            linked[rank[np.concatenate(met)]] = True
    codes, first = np.zeros((len(ids), TABLES * PROBES), np.int64), np.zeros(len(ids), np.int64)
    first[rank] = np.arange(len(rank))
    for size in np.unique(width[first[linked]]):
        these = np.flatnonzero(linked & (width[first] == size))
        codes[these] = buckets(x[first[these], :size])
    for start, end in cells:
        for a, b in close_pairs(start, end):
            # A pair may meet in several buckets; the first of them counts it.
            for j in range(0, len(a), 100_000):
                p, q = a[j : j + 100_000], b[j : j + 100_000]
                new = _met_first(codes, rank[p], rank[q], bucket[start])
                p, q = p[new], q[new]
                links += np.bincount(rank[p], copies[q], len(ids)).astype(np.int64)
                links += np.bincount(rank[q], copies[p], len(ids)).astype(np.int64)
                apart = root[rank[p]] != root[rank[q]]
                if apart.any():
                    root = local_roots(len(ids), np.r_[np.arange(len(ids)), rank[p][apart]], np.r_[root, rank[q][apart]])
    found = links > 0
    return pd.DataFrame({"a": ids[found], "b": ids[root[found]], "links": links[found]})


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept (whether it is its component's smallest).

    n_links counts the other vectors with a cosine of at least ``min_cosine`` that
    share a bucket. Equal vectors link without being compared: one stands for all.
    Vectors that are null, zero, or have a null or non-finite component link with
    none, nor do vectors of different length. Rows that repeat a vec_id must repeat its vector.
    """
    rows = materialize(keyed_vectors(vectors))
    distinct = materialize(
        rows.where("key is not null").groupBy("key")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
    )

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                codes = buckets(matrix(same["embedding"]))
                yield pd.DataFrame({"vec_id": same["vec_id"].repeat(codes.shape[1]), "bucket": codes.ravel()})

    members = distinct.select("vec_id", "embedding").mapInPandas(hashed, "vec_id long, bucket long")
    met = sliced(members, "bucket", "vec_id", BUCKET_ROWS).join(distinct.drop("key"), "vec_id")
    links = materialize(
        met.select("slice", "cell", "side", "two_sided", "bucket", "vec_id", "copies", "embedding")
        .groupBy("slice").applyInPandas(lambda s: _compare(s, min_cosine), "a long, b long, links long")
    )
    components = connected_components(links.select("a", "b"))
    counted = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("others"))
    groups = materialize(
        distinct.join(counted, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
        .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
