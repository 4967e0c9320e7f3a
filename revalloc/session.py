"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate results and run outputs go to the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local session
may go without one: a private folder is then created and registered.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Rule tables up to this many rows are broadcast to every task; larger ones
# are left to the planner, which then shuffles them.
BROADCAST_ROW_LIMIT = 200_000
# Tables of up to this many rows are left to the planner, which may broadcast them.
FEW_ROWS = 1_000_000
# Rows that a shuffle partition looks up by hash at most, about 100 MB; more are sorted, which can spill.
HASHED_ROWS = 500_000


def is_local(master: str) -> bool:
    """Whether the executors run inside the driver's process and see its folders."""
    return re.fullmatch(r"local(\[[^\]]*\])?", master) is not None


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not is_local(sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors of the cluster share")
        root = tempfile.mkdtemp(prefix="revalloc-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once (an RDD checkpoint evaluates it a second time to write it), and
    the re-read table gives the planner exact sizes for later joins. Losing an
    executor afterwards does not recompute the upstream scans and shuffles.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "cut")
    df.write.parquet(path)
    return spark.read.parquet(path)


def looked_up(table: DataFrame, few: int = FEW_ROWS) -> bool:
    """Whether to find this table's rows by hash in a join: not where they are few enough to broadcast or too many for memory.

    Sorting both sides instead is slow on account numbers, which mostly begin alike.
    """
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return few < table.count() <= HASHED_ROWS * partitions
