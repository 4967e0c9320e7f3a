"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the graph of nearest neighbours is cut into parts of equal
size with few edges between them, and a small classifier learns which parts hold a
vector's neighbours. Every vector is stored in its likeliest part; a query visits
as many of its likeliest parts as the sample's neighbours call for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.llm.vectors import keyed_vectors, matrix
from revalloc.session import materialize

# Vectors that the partition is fitted on, at most.
FIT_ROWS = 8192
# Parts for a small table, and rows for which a larger one gets another part, as far as the sample can tell them apart.
PARTS, PART_ROWS, PART_SAMPLE = 16, 8192, 64
# Share of the sample's true neighbours that the visited parts must hold.
COVERAGE = 0.95
GRAPH_NEIGHBOURS = 10
# Vectors of a part, and queries, that one task compares at a time.
BLOCK_ROWS = 16_384


class Router(NamedTuple):
    """Weights of the classifier, and how many of its parts a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, likeliest first."""
        return np.argsort(-_logits(vectors, self.weights), axis=1, kind="stable")


def _logits(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    width = len(weights) - 1
    unit = np.pad(unit, ((0, 0), (0, max(0, width - unit.shape[1]))))[:, :width]
    return unit @ weights[:-1] + weights[-1]


def nearest(vectors: np.ndarray, k: int, step: int = 1024) -> np.ndarray:
    """The k nearest other rows of each row by cosine."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = []
    for i in range(0, len(unit), step):
        near = unit[i : i + step] @ unit.T
        near[np.arange(len(near)), np.arange(i, i + len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a neighbour graph into equal parts with few edges between them.

    Each round every node moves where most of its neighbours are, those with the
    clearest wish first, as far as the parts have room.
    """
    n, part = len(graph), start
    room = -(-n // parts)
    source = np.repeat(np.arange(n), graph.shape[1])
    for _ in range(rounds):
        wish = np.zeros((n, parts))
        np.add.at(wish, (source, part[graph.ravel()]), 1.0)
        np.add.at(wish, (graph.ravel(), part[source]), 1.0)
        wish[np.arange(n), part] += 0.5
        before, part, free = part, np.full(n, -1), np.full(parts, room)
        for choice in np.argsort(-wish, axis=None, kind="stable"):
            node, to = divmod(int(choice), parts)
            if part[node] < 0 and free[to]:
                part[node], free[to] = to, free[to] - 1
        if (part == before).all():
            break
    return part


def fit_router(sample: np.ndarray, parts: int = PARTS, coverage: float = COVERAGE, steps: int = 300) -> Router:
    """Partition the sample's neighbour graph and learn to route vectors to its parts."""
    n = len(sample)
    parts = max(1, min(parts, n // PART_SAMPLE))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    graph = nearest(sample, min(GRAPH_NEIGHBOURS, n - 1))
    rng = np.random.default_rng(0)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    start = np.argmax(unit @ rng.normal(size=(sample.shape[1], parts)), axis=1)
    part = balanced_parts(graph, start, parts)
    # A vector's target: how its neighbours and itself spread over the parts.
    target = np.zeros((n, parts))
    np.add.at(target, (np.repeat(np.arange(n), graph.shape[1]), part[graph.ravel()]), 1.0)
    target[np.arange(n), part] += 1.0
    target /= target.sum(1, keepdims=True)
    data = np.c_[unit, np.ones(n)]
    weights, mean, square = np.zeros((data.shape[1], parts)), 0.0, 0.0
    for step in range(1, steps + 1):
        logits = data @ weights
        odds = np.exp(logits - logits.max(1, keepdims=True))
        slope = data.T @ (odds / odds.sum(1, keepdims=True) - target) / n + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    order = np.argsort(-(data @ weights), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    stored = order[:, 0]
    needed = np.sort(place[np.repeat(np.arange(n), graph.shape[1]), stored[graph.ravel()]])
    return Router(weights, int(needed[min(len(needed) - 1, int(coverage * len(needed)))]) + 1)


def _closest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of one block for each query of one block."""
    columns = ["query_id", "vec_id", "score"]
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    out = []
    for width, these in rows.groupby(rows["embedding"].map(len)):
        asking = queries[queries["embedding"].map(len) == width]
        x, ids = matrix(these["embedding"]), these["vec_ids"].to_numpy()
        norm = np.linalg.norm(x, axis=1)
        # One vector may be the query's own, so one more than k is looked at.
        most = min(k + 1, len(x))
        for i in range(0, len(asking), 256):
            part = asking.iloc[i : i + 256]
            q = matrix(part["embedding"])
            length = np.linalg.norm(q, axis=1)
            near = (q @ x.T) / (length[:, None] * norm)
            last = np.partition(near, -most, axis=1)[:, -most]
            for query, v, size, row, least in zip(part["query_id"], q, length, near, last, strict=True):
                # All that tie with the last place stay, up to rounding.
                found = np.flatnonzero(row >= least - 1e-12)
                scores = (v * x[found]).sum(-1) / (size * norm[found])
                best = sorted((-s, i) for s, j in zip(scores, found, strict=True) for i in ids[j] if i != query)
                out += [(query, i, -s) for s, i in best[:k]]
    return pd.DataFrame(out, columns=columns).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _each_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row of ``queries``.

    Both tables have vec_id and embedding; the score is the cosine in double
    precision, ties go to the smaller vec_id, and a query is not its own neighbour.
    Vectors that are null, zero, or have a null or non-finite component take no part.
    Repeated query rows count once. ``parts`` grows with the table unless it is given.
    Equal vectors are stored once with their k + 1 smallest ids, all that a result can name.
    """
    keyed = materialize(keyed_vectors(vectors).where("key is not null"))
    sample = keyed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toPandas()["embedding"]
    parts = parts or max(PARTS, keyed.count() // PART_ROWS)
    router = fit_router(matrix(sample), parts) if len(sample) else Router(np.zeros((1, 1)), 1)
    smallest = Window.partitionBy("key").orderBy("vec_id")
    distinct = (
        keyed.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
        .groupBy("key").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids"), F.first("embedding").alias("embedding"))
    )

    def routed(visits: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(parts=list(router.ranked(matrix(batch["embedding"]))[:, :visits].astype(np.int32)))

        return run

    stored = materialize(distinct.select("vec_ids", "embedding").mapInPandas(
        routed(1), "vec_ids array<long>, embedding array<float>, parts array<int>"))
    asked = materialize(
        keyed_vectors(queries).where("key is not null").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
        .mapInPandas(routed(router.visits), "query_id long, embedding array<float>, parts array<int>")
    )
    # Blocks of rows meet blocks of queries, so that a cell keeps its size whatever the input's.
    row_blocks = max(1, -(-stored.count() // (BLOCK_ROWS * router.weights.shape[1])))
    query_blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    stored = (
        stored.withColumn("part", F.get("parts", F.lit(0)))
        .withColumn("row_block", F.pmod(F.xxhash64(F.lit("row"), F.get("vec_ids", F.lit(0))), F.lit(row_blocks)).cast("int"))
        .withColumn("query_block", _each_block(query_blocks))
    )
    asked = (
        asked.withColumn("query_block", F.pmod(F.xxhash64(F.lit("query"), "query_id"), F.lit(query_blocks)).cast("int"))
        .withColumn("part", F.explode("parts")).withColumn("row_block", _each_block(row_blocks))
    )
    cell = ["part", "row_block", "query_block"]
    found = (
        stored.select(*cell, "vec_ids", "embedding").groupBy(*cell)
        .cogroup(asked.select(*cell, "query_id", "embedding").groupBy(*cell))
        .applyInPandas(lambda rows, asking: _closest(rows, asking, k), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
