"""A general-ledger journal: each publication's effect on the successful ledger, in entries that never change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revalloc.plans.exports import period_ledger
from revalloc.sources.audit_store import AuditStore

BALANCE_KEY = ["company_id", "period", "code_id", "region"]
JOURNAL_SCHEMA = T.StructType([
    T.StructField("group_id", T.IntegerType()), T.StructField("company_id", T.IntegerType()),
    T.StructField("period", T.StringType()), T.StructField("code_id", T.IntegerType()),
    T.StructField("region", T.StringType()), T.StructField("amount", T.LongType()),
])
BOOKED_SCHEMA = T.StructType([T.StructField("entries", T.LongType()), T.StructField("group_id", T.IntegerType())])


def journal(store: AuditStore) -> DataFrame:
    """All entries of completed bookings."""
    entries, booked = store.stored("journal", JOURNAL_SCHEMA), store.stored("journal_booked", BOOKED_SCHEMA)
    if entries is None or booked is None:
        return store.spark.createDataFrame([], JOURNAL_SCHEMA)
    return entries.join(booked.select("group_id").distinct(), "group_id", "left_semi").select(*JOURNAL_SCHEMA.names)


def book_publication(store: AuditStore, group: int) -> None:
    """Book what changed in the successful ledger since the last booking, as entries of ``group``.

    Call it after each run or rerun, with the group that it published. Each balance that differs
    from the sum of its entries gets one entry with the difference; one that vanished is booked
    back to 0. The entries are written first and a mark that they are complete last. A booking
    that stopped midway is thus replaced when retried, and a complete one is left alone.
    """
    booked = store.stored("journal_booked", BOOKED_SCHEMA)
    if booked is not None and not booked.filter(F.col("group_id") == group).isEmpty():
        return
    earlier = journal(store).withColumn("amount", -F.col("amount"))
    changes = (
        period_ledger(store).select(*BALANCE_KEY, "amount").unionByName(earlier.select(*BALANCE_KEY, "amount"))
        .groupBy(*BALANCE_KEY).agg(F.sum("amount").cast("long").alias("amount")).filter(F.col("amount") != 0)
    )
    store.write_group("journal", changes, group)
    written = store.stored("journal", JOURNAL_SCHEMA).filter(F.col("group_id") == group)
    store.write_group("journal_booked", written.agg(F.count(F.lit(1)).alias("entries")), group)
