"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Every group is numbered in this many independent pieces.
PIECES = 1024


def number_within(df: DataFrame, group: str, spread: Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``.

    A group is cut into pieces by a hash of ``spread``; pieces are counted with
    map-side aggregation, and each row gets the size of the pieces before its
    own plus its rank within it. No task sorts a whole group, however large.
    Rows equal in every ``order`` column are interchangeable.
    """
    pieces = df.withColumn("_piece", F.pmod(F.xxhash64(spread), F.lit(PIECES)).cast("int"))
    before = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        pieces.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col(group).alias("_group"), F.col("_piece").alias("_of"),
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        )
    )
    rank = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order)) - 1
    return (
        pieces.withColumn("_rank", rank)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_rank"))
        .drop("_piece", "_group", "_of", "_start", "_rank")
    )
