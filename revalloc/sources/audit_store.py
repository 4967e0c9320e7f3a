"""Published audit tables and the invoices that each run moved, partitioned by run group.

Layout under a target folder:

* ``<table>/group_id=<g>/`` for the headers (``batches``) and the five detail
  outputs; a write replaces the whole partition of its group, so a retried or
  resumed run never duplicates rows and other groups stay untouched.
* ``invoice_groups/group_id=<g>/``: the invoices that run ``g`` moved, to its own group
  or to the parked one; what a run writes here follows the invoices it took.
* ``quarantine/group_id=<g>/`` and ``run_summary/group_id=<g>/``.

Headers are written last and are the commit marker of a run: readers use only
groups that have headers, and an invoice's current group is the one that the
highest such group moved it to. ``superseded/group_id=<g>/`` names the headers that rerun
``g`` replaces; it takes effect with the headers of ``g``, so that readers never
see both or neither. Headers that nothing replaces are named under their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from revalloc.session import looked_up
from revalloc.sources.schemas import INPUT_SCHEMAS, OUTPUT_SCHEMAS

MOVES_SCHEMA = T.StructType([
    T.StructField("account_num", T.StringType()), T.StructField("bill_seq", T.LongType()),
    T.StructField("moved_to", T.IntegerType()), T.StructField("group_id", T.IntegerType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("group_id", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("row_json", T.StringType()), T.StructField("group_id", T.IntegerType()),
])


SUPERSEDED_SCHEMA = T.StructType([
    T.StructField("old_group", T.IntegerType()), T.StructField("extraction_seq", T.StringType()),
    T.StructField("group_id", T.IntegerType()),
])


def carry_groups(invoices: DataFrame, moved: DataFrame) -> DataFrame:
    """Give invoices the groups that runs moved them to; others keep the group they came with.

    Invoices are known by account and bill number, so one that is sent again or corrected
    after its extraction is not billed a second time.
    """
    to = moved.select("account_num", "bill_seq", "moved_to")
    return invoices.join(to, ["account_num", "bill_seq"], "left").select(
        *[(F.coalesce("moved_to", "group_id").alias(c) if c == "group_id" else F.col(c)) for c in INPUT_SCHEMAS["invoices"].names])


class AuditStore:
    """Reader and writer of one target folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ------------------------------------------------------------ reading
    def stored(self, table: str, schema: T.StructType) -> DataFrame | None:
        """What a folder of the store holds, in all groups; None if nothing was written yet."""
        try:
            return self.spark.read.schema(schema).option("basePath", self.path(table)) \
                .parquet(self.path(table))
        except AnalysisException:
            return None

    def raw(self, table: str) -> DataFrame | None:
        """Every row written to an output table, committed or not."""
        schema = {"run_summary": SUMMARY_SCHEMA, "quarantine": QUARANTINE_SCHEMA}.get(table) \
            or OUTPUT_SCHEMAS[table]
        return self.stored(table, schema)

    def headers(self) -> DataFrame | None:
        """All headers; those that a committed rerun supersedes read as INVALID."""
        stored, old = self.raw("batches"), self.stored("superseded", SUPERSEDED_SCHEMA)
        if stored is None or old is None:
            return stored
        old = old.join(self.committed_groups(), "group_id", "left_semi").select(
            F.col("old_group").alias("group_id"), "extraction_seq", F.lit("INVALID").alias("_status")).distinct()
        return stored.join(old, ["group_id", "extraction_seq"], "left") \
            .withColumn("status", F.coalesce("_status", "status")).select(*stored.columns)

    def committed_groups(self) -> DataFrame | None:
        h = self.raw("batches")
        return None if h is None else h.select("group_id").distinct()

    def published(self, table: str) -> DataFrame | None:
        """Rows of an output table that belong to groups with headers."""
        df = self.raw(table)
        groups = self.committed_groups()
        if df is None or groups is None:
            return None
        return df.join(groups, "group_id", "left_semi").select(*df.columns)

    def moved_invoices(self, but: int | None = None) -> DataFrame | None:
        """The group that the latest committed run moved each invoice to; run ``but`` does not count."""
        moves, groups = self.stored("invoice_groups", MOVES_SCHEMA), self.committed_groups()
        if moves is None or groups is None:
            return None
        if but is not None:
            groups = groups.filter(F.col("group_id") != but)
        latest = moves.join(groups, "group_id", "left_semi").groupBy("account_num", "bill_seq").agg(
            F.max_by("moved_to", "group_id").alias("moved_to"))
        return latest.hint("shuffle_hash") if looked_up(moves) else latest

    def current_invoices(self, source_invoices: DataFrame, but: int | None = None) -> DataFrame:
        """The source invoices with the groups that committed runs gave them; new ones keep their own."""
        moved = self.moved_invoices(but)
        return source_invoices if moved is None else carry_groups(source_invoices, moved)

    # ------------------------------------------------------------ writing
    def withdraw(self, headers: DataFrame, group: int) -> None:
        """Make headers of ``group`` INVALID at once, without others in their place; repeating it is harmless."""
        headers.select(F.col("group_id").alias("old_group"), "extraction_seq") \
            .write.mode("append").parquet(f"{self.path('superseded')}/group_id={group}")

    def write_group(self, table: str, df: DataFrame, group: int) -> None:
        """Replace the partition of ``group`` in ``table`` with ``df`` (which may be empty)."""
        cols = [c for c in df.columns if c != "group_id"]
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path(table)}/group_id={group}")

    def write_groups(self, table: str, df: DataFrame) -> None:
        """Replace the partitions of all groups that ``df`` has, in one job; other groups stay."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("group_id").parquet(self.path(table))
