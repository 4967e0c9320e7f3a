"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null or zero, every component a finite number."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def vector_key(embedding: Column) -> Column:
    """128 bits that equal vectors share."""
    return F.struct(*(F.xxhash64(F.lit(seed), embedding).alias(f"h{seed}") for seed in range(2)))


def keyed_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding, key); the key is null for vectors without a direction."""
    return vectors.select(
        "vec_id", "embedding", F.when(comparable(F.col("embedding")), vector_key(F.col("embedding"))).alias("key")
    )


def matrix(embeddings: pd.Series) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones are filled up with zeros."""
    width = max(map(len, embeddings), default=0)
    out = np.zeros((len(embeddings), width))
    for row, v in zip(out, embeddings, strict=True):
        row[: len(v)] = v
    return out
