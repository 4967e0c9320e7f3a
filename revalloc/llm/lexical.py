"""Rank documents by their words, through an index in strata of equal length normalisers.

How much a term that occurs tf times adds to a score depends only on tf and on the
document's normaliser m. Documents with one m form a stratum; within it postings are
ordered by term and tf, and the impact of each tf is computed once. The largest tf of
every term bounds what a stratum can add to a query's best documents: strata are visited
from the highest bound down, and one that cannot reach a query's k best is left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revalloc.llm.slices import small_batches
from revalloc.session import materialize

# Terms hold letters, digits and whatever is beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Queries, and rows of their terms, that are searched for in one pass over the documents.
PASS_QUERIES, PASS_TERMS = 256, 50_000
# Documents of a stratum that are scored at a time.
BLOCK = 1024
# Scores are sums of whole numbers; doubles hold them exactly below this.
EXACT = 2**53


def terms_of(text: str | None) -> list[str]:
    """All terms of a text in order, A to Z lower-cased; none for a null text."""
    # Lower-casing bytes touches nothing but A to Z.
    return TERM.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


class Queries(NamedTuple):
    """Queries as a matrix: what one occurrence of a term weighs, times how often the query has it."""

    ids: np.ndarray
    weights: np.ndarray


def term_counts(docs: DataFrame, wanted: dict[str, int]) -> DataFrame:
    """Per document with terms: doc_id, its number of terms, and the ``wanted`` ones' numbers with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                found = terms_of(text.as_py())
                if found:
                    known = [(number[t], n) for t, n in Counter(found).items() if t in number]
                    out.append((doc_id, len(found), [t for t, _ in known], [n for _, n in known]))
            columns = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names, types = ["doc_id", "length", "terms", "counts"], [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document that has it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Best:
    """The k highest-scoring documents so far of each query; equal scores go to the smaller doc_id."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries)
        self.query, self.score, self.doc = (np.empty(0, t) for t in (np.int64, np.float64, np.int64))

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = np.r_[self.query, query], np.r_[self.score, score], np.r_[self.doc, doc]
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        first = np.searchsorted(query, query)
        kept = np.arange(len(query)) - first < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        full = np.flatnonzero(np.arange(len(query)) - first == self.k - 1)
        self.floor[query[full]] = score[full]


def visit(rows: pd.DataFrame, queries: Queries, best: Best) -> None:
    """Score the documents of some strata, the most promising stratum first."""
    sizes = rows["terms"].map(len).to_numpy()
    postings = pd.DataFrame({
        "m": np.repeat(rows["m"].to_numpy(), sizes), "doc": np.repeat(np.arange(len(rows)), sizes),
        "term": np.concatenate([*rows["terms"], np.empty(0, np.int32)]), "tf": np.concatenate([*rows["counts"], np.empty(0, np.int32)]),
    }).astype(np.int64).sort_values(["m", "term", "tf"], kind="stable", ignore_index=True)
    if postings.empty:
        return
    m, term, tf = (postings[c].to_numpy() for c in ("m", "term", "tf"))
    new = np.r_[True, (np.diff(m) != 0) | (np.diff(term) != 0) | (np.diff(tf) != 0)]
    value = impact(tf[new], m[new])[np.cumsum(new) - 1].astype(queries.weights.dtype)
    start = np.flatnonzero(np.r_[True, np.diff(m) != 0])
    strata = []
    for a, b in zip(start, np.r_[start[1:], len(m)], strict=True):
        # The last posting of a term has its largest tf.
        peak = a + np.flatnonzero(np.r_[np.diff(term[a:b]) != 0, True])
        strata.append((value[peak] @ queries.weights[term[peak]], a, b))
    strata.sort(key=lambda s: -s[0].max())
    doc_ids, doc = rows["doc_id"].to_numpy(), postings["doc"].to_numpy()
    for bound, a, b in strata:
        open_ = np.flatnonzero(bound >= best.floor)
        if not len(open_):
            continue
        of, place = np.unique(doc[a:b], return_inverse=True)
        terms, column = np.unique(term[a:b], return_inverse=True)
        weights = queries.weights[np.ix_(terms, open_)]
        for i in range(0, len(of), BLOCK):
            here = (place >= i) & (place < i + BLOCK)
            matrix = np.zeros((min(BLOCK, len(of) - i), len(terms)), value.dtype)
            matrix[place[here] - i, column[here]] = value[a:b][here]
            score = matrix @ weights
            d, q = np.nonzero(score >= best.floor[open_])
            if len(d):
                best.add(open_[q], score[d, q], doc_ids[of[i + d]])


def _search(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """The k best documents for each of a bounded number of queries (item_id, term, times)."""
    spark = docs.sparkSession
    terms = sorted(set(items["term"]))
    number = {t: i for i, t in enumerate(terms)}
    with small_batches(spark):
        counted = materialize(term_counts(docs, number))
    n, total = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    found = np.zeros(len(terms))
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in found])
    ids, query = np.unique(items["item_id"].to_numpy(), return_inverse=True)
    weights = np.zeros((len(terms), len(ids)))
    np.add.at(weights, (items["term"].map(number).to_numpy(), query), items["times"])
    weights *= weight[:, None]
    # No impact exceeds a million.
    exact = np.float64 if weights.sum(axis=0).max() * 1e6 < EXACT else np.int64
    shared = spark.sparkContext.broadcast(Queries(ids, weights.astype(exact)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = shared.value
        best = Best(len(queries.ids), k)
        for batch in batches:
            visit(batch, queries, best)
        yield pd.DataFrame({"item_id": queries.ids[best.query], "doc_id": best.doc, "score": best.score.astype(np.int64)})

    normaliser = F.lit(100 - 75) + F.expr(f"(75 * length * {n}L) div {total or 1}L")
    strata = counted.where("doc_id is not null and size(terms) > 0").withColumn("m", normaliser)
    return (
        strata.repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m")
        .mapInPandas(run, "item_id long, doc_id long, score long")
    )


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): for each row of ``items`` (item_id, text) its k best documents with a score above 0.

    Ranks are unique and start from 1; equal scores go to the smaller doc_id. Null and
    empty texts have no terms: such a document is never found and doesn't count, and such
    a query finds nothing. A document without doc_id counts but is never found, and a
    query without item_id is left out. Rows of one item_id are one query. Rows of ``docs`` are
    documents of their own, also if they share a doc_id. Queries are searched for in
    passes of a bounded number, so that their terms fit every task.
    """
    split = F.udf(terms_of, "array<string>", useArrow=False)
    asked = materialize(
        items.where("item_id is not null").select("item_id", F.explode(split("text")).alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))
    )
    rows, queries = asked.agg(F.count(F.lit(1)), F.count_distinct("item_id")).first()
    passes = max(-(-rows // PASS_TERMS), -(-queries // PASS_QUERIES))
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for i in range(passes):
        some = asked.where(part == i).toPandas()
        if len(some):
            best = best.unionByName(_search(docs, some, k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
