"""All past groups at once: their audit tables, and what their batches would bill today.

A run extracts one source group. Here every invoice keeps its own group, which becomes
part of its batch's bill class while batches are computed. Batches of different groups
thus never meet, and one job does what would else take a run per group.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.operators import batching as B
from revalloc.plans.extraction import Extraction
from revalloc.settings import RunOptions
from revalloc.sources.audit_store import AuditStore
from revalloc.sources.billing import BillingTables
from revalloc.sources.schemas import DETAIL_OUTPUTS, HEADER_COLUMNS


class GroupedExtraction(Extraction):
    """An extraction of every group that its invoices have, each group as if it ran alone.

    Batches carry a grouped bill class; :func:`~revalloc.operators.batching.split_group` undoes it.
    """

    @cached_property
    def invoices(self) -> DataFrame:
        kind = F.col("invoice_type")
        return self.tables["invoices"].filter((F.col("group_id") > 0) & (kind.isNull() | (kind == self.opts.invoice_type)))

    def invoice_tags(self) -> DataFrame:
        return B.invoice_tags(self.invoices, self.tables["bills"], self.small("companies"), self.opts, all_groups=True)

    @cached_property
    def numbered(self) -> DataFrame:
        group = F.split("bill_class", "/", 2)[0]
        return B.number_batches(self.batches, self.opts, self.history, first=(group,))

    @cached_property
    def open_headers(self) -> DataFrame:
        return self.cut(B.open_batches(self.numbered, F.split("bill_class", "/", 2)[0]))


def backfill_past_groups(tables: BillingTables, target: str, opts: RunOptions) -> DataFrame:
    """Build the audit tables of every past group that has no headers yet; returns the new headers.

    The result is that of one run per group, in ascending order, with the group as both its
    source and its new group: batch numbers continue from group to group. Each group's rows
    go to its own partitions, and the headers are written last, for all groups at once, so
    that a job that stopped midway can simply start again. Invoices of group 0 stay unprocessed.
    """
    store = AuditStore(tables.spark, target)
    history = store.headers()
    if history is not None:
        done = history.select("group_id").distinct()
        tables = tables.replace(invoices=tables["invoices"].join(done, "group_id", "left_anti").select(tables["invoices"].columns))
    past = GroupedExtraction(tables, opts, history)
    headers = B.split_group(past.headers).select(*HEADER_COLUMNS)
    if not headers.isEmpty():
        outputs = past.outputs()
        for name in DETAIL_OUTPUTS:
            store.write_groups(name, outputs[name])
        store.write_groups("batches", headers)
    return headers


def audit_published_totals(tables: BillingTables, store: AuditStore, opts: RunOptions) -> DataFrame:
    """Per published batch and code, its published amount beside what the billing tables give now.

    All groups are recomputed in one job. Superseded headers are left out, since their
    invoices have moved on. An amount missing on one side is 0. Nothing published changes.
    """
    headers = store.headers().filter(F.col("status") != "INVALID")
    invoices = store.current_invoices(tables["invoices"])
    invoices = invoices.join(headers.select("group_id").distinct(), "group_id", "left_semi").select(invoices.columns)
    today = B.split_group(GroupedExtraction(tables.replace(invoices=invoices), opts, by_region=False).code_totals)
    batch = ["group_id", "company_id", "bill_class", "vat_date"]
    now = today.join(headers.select(*batch, "extraction_seq"), batch)
    published = store.raw("batch_revenue").join(headers, ["group_id", "extraction_seq"], "left_semi")
    none = F.lit(0).cast("long")
    both = published.select("group_id", "extraction_seq", "code_id", F.col("amount").alias("published_amount"), none.alias("current_amount")) \
        .unionByName(now.select("group_id", "extraction_seq", "code_id", none.alias("published_amount"), F.col("amount").alias("current_amount")))
    return both.groupBy("group_id", "extraction_seq", "code_id").agg(
        F.sum("published_amount").alias("published_amount"), F.sum("current_amount").alias("current_amount")
    ).withColumn("change", F.col("current_amount") - F.col("published_amount"))
