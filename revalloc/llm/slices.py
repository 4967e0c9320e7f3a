"""Deal keyed rows to tasks in slices of even size, hot keys included."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revalloc.session import materialize

# Rows that one slice holds on average, and rows of a key beyond which it is split.
SLICE_ROWS = 40_000
SPLIT_ROWS = 8_192


# Session setting: rows of a table that go to a Python worker at a time.
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Hand whole texts to Python in small batches for the jobs that run within; the session's setting returns after."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def sliced(members: DataFrame, key: str, row_id: str, split_rows: int = SPLIT_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Keep rows that share ``key`` with others and add ``cell``, ``side`` and ``slice``.

    Any two rows of a key meet in exactly one cell: either in one where both have
    side 0, or in one where they have sides 0 and 1; rows of one side of such a
    two-sided cell needn't be compared there. A key with more than ``split_rows``
    rows is dealt to several cells, so that no task gets all of it. Group by
    ``slice`` to process many cells at a time.
    """
    members = materialize(members)
    sizes = materialize(members.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    slices = max(1, -(-(sizes.agg(F.sum("_n")).first()[0] or 0) // slice_rows))
    parts = F.ceil(F.col("_n") / split_rows).cast("int")
    own, other = F.col("_own"), F.col("_other")
    return (
        members.join(sizes, key)
        .withColumn("_own", F.pmod(F.xxhash64(F.lit("part"), row_id), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("cell", F.xxhash64(key, F.least(own, other), F.greatest(own, other)))
        .withColumn("side", (own > other).cast("int"))
        .withColumn("slice", F.pmod("cell", F.lit(slices)).cast("int"))
        .withColumn("two_sided", own != other)
        .drop("_n", "_own", "_other")
    )
