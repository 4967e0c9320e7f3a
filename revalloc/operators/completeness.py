"""Where every bill line ended up: published in a successful batch, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.functions.codes import numeric_code
from revalloc.functions.regions import bill_class
from revalloc.operators import batching as B
from revalloc.operators.batching import BILL_KEY
from revalloc.settings import RunOptions


def bill_fates(invoices: DataFrame, bills: DataFrame, companies: DataFrame, headers: DataFrame,
               opts: RunOptions) -> DataFrame:
    """Per invoiced bill: its invoice's columns, how often it repeats, and how many successful headers count it.

    Rows with one bill key are taken as copies of each other.
    """
    columns = ["vat_date", "company_name", "invoice_type", "group_id"]
    invoiced = invoices.groupBy(*BILL_KEY).agg(F.min(F.struct(*columns)).alias("i"), F.count(F.lit(1)).alias("copies")) \
        .select(*BILL_KEY, "copies", "i.*")
    billed = bills.groupBy(*BILL_KEY).agg(
        F.max(bill_class(F.col("bill_type_id"), opts.bill_classes)).alias("bill_class"), F.count(F.lit(1)).alias("bill_rows"))
    named = companies.select("company_name", F.lit(True).alias("known_company")).distinct()
    counting = (
        headers.filter(F.col("status") == "SUCCESS").join(companies.select("company_id", "company_name"), "company_id")
        .groupBy("group_id", "company_name", "bill_class", "vat_date").agg(F.count(F.lit(1)).alias("headers"))
    )
    return (
        invoiced.join(billed, BILL_KEY, "left").join(named, "company_name", "left")
        .join(counting, ["group_id", "company_name", "bill_class", "vat_date"], "left")
    )


def revenue_completeness(bill_lines: DataFrame, fates: DataFrame, revenue_codes: DataFrame, group: int,
                         opts: RunOptions) -> DataFrame:
    """Lines and amounts per outcome, company name and VAT date, for the run that published ``group``.

    Every line counts once, under the first outcome that applies to it. ``published_amount`` is what
    the lines add to the totals of successful headers, in which repeated invoices count again. Lines
    are shuffled once, to meet the invoices of their bills, very long bills in several pieces.
    """
    regular = F.coalesce(F.col("feed_id") == opts.regular_feed, F.lit(False))
    lines = bill_lines.select(F.when(regular, F.col("code_text")).alias("code_text"), *BILL_KEY, regular.alias("regular"),
                              F.coalesce("amount", F.lit(0)).alias("amount"))
    codes = revenue_codes.select("code_id", F.lit(True).alias("known_code")).distinct()
    traced = B.in_pieces(lines, fates, how="left").withColumn("code_id", numeric_code(F.col("code_text"))).join(codes, "code_id", "left")
    outcome = (
        F.when(~F.col("regular"), "OTHER_FEED")
        .when(F.col("copies").isNull(), "NO_INVOICE")
        .when(F.col("bill_rows").isNull(), "NO_BILL")
        .when(F.col("bill_class").isNull(), "OTHER_BILL_TYPE")
        .when(~F.col("invoice_type").eqNullSafe(opts.invoice_type), "NOT_INVOICE")
        .when(~F.col("group_id").eqNullSafe(group), "OTHER_GROUP")
        .when(F.col("vat_date").isNull(), "NO_VAT_DATE")
        .when(F.col("known_company").isNull(), "UNKNOWN_COMPANY")
        .when(F.col("known_code").isNull(), "UNKNOWN_CODE")
        .when(F.col("headers").isNull(), "FAILED")
        .otherwise("PUBLISHED")
    )
    counted = F.when(F.col("outcome") == "PUBLISHED", F.col("amount") * F.col("copies") * F.col("bill_rows") * F.col("headers")).otherwise(0)
    return traced.withColumn("outcome", outcome).groupBy("company_name", "vat_date", "outcome").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount"),
        F.sum(counted).cast("long").alias("published_amount"))
