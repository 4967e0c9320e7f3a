"""Invoices that are sent again, some of them corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.functions.regions import bill_class
from revalloc.operators.batching import BILL_KEY
from revalloc.settings import RunOptions
from revalloc.sources.schemas import BATCH_KEY

CONTENTS = ["vat_date", "company_name", "invoice_type"]


def merge_delivery(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The stored invoices with delivered rows in place of those with the same bill key.

    A replaced invoice keeps its stored group; a new one has the group it comes with.
    Repeated rows stay repeated.
    """
    groups = stored.groupBy(*BILL_KEY).agg(F.max("group_id").alias("_group"))
    taken = delivered.join(groups, BILL_KEY, "left").withColumn("group_id", F.coalesce("_group", "group_id"))
    kept = stored.join(delivered.select(*BILL_KEY).distinct(), BILL_KEY, "left_anti")
    return kept.select(*stored.columns).unionByName(taken.select(*stored.columns))


def changed_invoices(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Old and new contents of the invoices that a delivery changes, with their stored group.

    An invoice sent again as it was does not appear; one that is now repeated more or less often does.
    """
    before = stored.join(delivered.select(*BILL_KEY).distinct(), BILL_KEY, "left_semi")
    both = before.select(*BILL_KEY, *CONTENTS, F.lit(1).alias("n")).unionByName(
        delivered.select(*BILL_KEY, *CONTENTS, F.lit(-1).alias("n")))
    groups = before.groupBy(*BILL_KEY).agg(F.max("group_id").alias("group_id"))
    differing = both.groupBy(*BILL_KEY, *CONTENTS).agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    return differing.drop("n").join(groups, BILL_KEY)


def touched_batches(changed: DataFrame, bills: DataFrame, companies: DataFrame, opts: RunOptions) -> DataFrame:
    """Keys of the source group's batches that a changed invoice left or joined."""
    classed = bills.select(*BILL_KEY, bill_class(F.col("bill_type_id"), opts.bill_classes).alias("bill_class")) \
        .filter(F.col("bill_class").isNotNull())
    return (
        changed.filter((F.col("group_id") == opts.source_group) & (F.col("invoice_type") == opts.invoice_type))
        .join(companies.select("company_id", "company_name"), "company_name")
        .join(classed, BILL_KEY).select(*BATCH_KEY).distinct()
    )
