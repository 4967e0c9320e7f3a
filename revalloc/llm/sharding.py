"""Place documents on shards by weighted draws down a region / rack / shard tree."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Shard(NamedTuple):
    """One leaf of the tree; a node above it weighs as much as its leaves together."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards 0..n-1, filled rack by rack and region by region."""
    return [
        Shard(s // (racks_per_region * shards_per_rack), s // shards_per_rack, s) for s in range(shards)
    ]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No existing node changes its weight, so rows move only into the new shard.
    """
    return [*tree, Shard(*(1 + max(node[level] for node in tree) for level in range(3)), weight)]


def _children(tree: list[Shard], level: int) -> Column:
    """Map from a node above ``level`` to its children as (id, weight)."""
    weights: dict[int, dict[int, float]] = {}
    for node in tree:
        below = weights.setdefault(node[level - 1] if level else 0, {})
        below[node[level]] = below.get(node[level], 0.0) + node.weight
    entries = []
    for parent, below in sorted(weights.items()):
        children = [
            F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in sorted(below.items()) if w > 0
        ]
        if children:
            entries += [F.lit(parent), F.array(*children)]
    return F.create_map(*entries)


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard for ``key``: at each level the child with the smallest draw wins.

    A child's draw is -ln(u) / weight, with u in (0, 1] from a hash of key, level
    and child. A draw depends on that child alone, so a changed weight moves rows
    only into or out of the subtree that changed. A null key is a key like others.
    Nodes without weight get nothing; a rack id belongs to one region only.
    """
    if not any(node.weight > 0 for node in tree):
        raise ValueError("the tree has no shard with a positive weight")
    node = F.lit(0)
    for level in range(3):
        node = F.array_min(F.transform(F.element_at(_children(tree, level), node), _draw(key, level)))["id"]
    return node


def _draw(key: Column, level: int):
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["id"]), 11)
        return F.struct((-F.ln((bits + 1) / F.lit(2.0**53)) / child["weight"]).alias("draw"), child["id"].alias("id"))

    return draw


def assign_shards(docs: DataFrame, tree: list[Shard], next_tree: list[Shard] | None = None) -> DataFrame:
    """Per document: doc_id, size, text_crc32, shard, and next_shard under ``next_tree``.

    size is the text's UTF-8 length plus one, and a null text counts as empty.
    Only doc_id decides the shard; equal rows go to the same one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"),
        (place(F.col("doc_id"), next_tree) if next_tree else F.lit(None).cast("int")).alias("next_shard"),
    )
