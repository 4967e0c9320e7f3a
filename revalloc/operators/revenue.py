"""Batch revenue: code totals, control totals, rule lookup and regional sums.

Everything below the first two functions works on batch-grain data (batches x
codes x regions), whose size follows the rule tables, not the billing volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revalloc.functions.codes import numeric_code, plain_code_text
from revalloc.functions.regions import name_suffix
from revalloc.session import looked_up
from revalloc.sources.schemas import BATCH_KEY


def revenue_by_code(text_totals: DataFrame, revenue_codes: DataFrame) -> DataFrame:
    """Sum each batch's lines per revenue code, matching the code text numerically.

    Text that is no number, NULL text and numbers that are no code drop out.
    A code whose every line amount is NULL totals 0.
    """
    return (
        text_totals.withColumn("code_id", numeric_code(F.col("code_text")))
        .filter(F.col("code_id").isNotNull())
        .join(revenue_codes.select("code_id", "code_name"), "code_id")
        .groupBy(*BATCH_KEY, "code_id", "code_name")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount"))
    )


def batch_control_total(batches: DataFrame, code_totals: DataFrame) -> DataFrame:
    """Net total of every code of each batch, discounts included; 0 without lines."""
    sums = code_totals.groupBy(*BATCH_KEY).agg(F.sum("amount").alias("total"))
    return (
        batches.select(*BATCH_KEY)
        .join(sums, [batches[k].eqNullSafe(sums[k]) for k in BATCH_KEY], "left")
        .select(*[batches[k] for k in BATCH_KEY],
                F.coalesce(sums["total"], F.lit(0)).cast("long").alias("total_amount"))
    )


def rule_per_code(revenue_criteria: DataFrame) -> DataFrame:
    """One rule row per (company, code): smallest criteria, then type, then ratio flag; NULLs come last."""
    order = [c for name in ("criteria", "revenue_type", "in_ratio")
             for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))]
    return (
        revenue_criteria.groupBy("company_id", "code_id")
        .agg(F.min(F.struct(*order)).alias("r"))
        .select("company_id", "code_id", "r.criteria", "r.in_ratio", "r.revenue_type")
    )


def classify_revenue(code_totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach criteria, ratio flag and revenue type by (company, code); NULL without a rule."""
    return code_totals.join(rules, ["company_id", "code_id"], "left").select(
        *BATCH_KEY, "code_id", "code_name", "amount", "criteria", "in_ratio", "revenue_type"
    )


def region_ratio_base(batch_revenue: DataFrame) -> DataFrame:
    """Pro-rata weights: ratio-flagged codes of any type summed by the region ending their name."""
    return (
        batch_revenue.filter(F.col("in_ratio") == "Y")
        .groupBy(*BATCH_KEY, name_suffix(F.col("code_name")).alias("region"))
        .agg(F.sum("amount").cast("long").alias("region_amount"))
    )


def account_region_texts(revenue_criteria: DataFrame) -> DataFrame:
    """Code ids in plain digits of every criteria-3 code: the only texts the regional sums match."""
    return (
        revenue_criteria.filter((F.col("criteria") == 3) & F.col("revenue_type").isin("RE", "DS"))
        .select(plain_code_text(F.col("code_id")).alias("code_text"))
        .distinct()
    )


LINE_SUMS = ("in_amount", "in_lines", "any_amount", "any_lines")


def area_periods(account_areas: DataFrame) -> DataFrame:
    """Each account's areas with their first day and the first day of the next (``until``, NULL for the last).

    Of several rows for one day the smallest region that is not NULL holds.
    """
    daily = account_areas.groupBy("account_num", "valid_from").agg(F.min("source_region").alias("area"))
    return daily.withColumn("until", F.lead("valid_from").over(Window.partitionBy("account_num").orderBy("valid_from")))


def bill_regions(tags: DataFrame, accounts: DataFrame) -> DataFrame:
    """Invoice tags with the source region of their account; ``located`` tells whether it has an attribute row."""
    regions = accounts.select("account_num", "source_region", F.lit(True).alias("_found"))
    if looked_up(accounts):
        regions = regions.hint("shuffle_hash")
    return tags.join(regions, "account_num", "left").withColumn("located", F.coalesce("_found", F.lit(False))).drop("_found")


def sums_by_region(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines that carry their account's region, summed per batch, code text and region.

    Only code texts among ``texts`` are split by region; the sums of others are not ``located``.
    The result equals :func:`by_source_region` of sums by account, but no account reaches a shuffle.
    """
    regional = F.coalesce("_regional", F.lit(False))
    return (
        lines.join(texts.withColumn("_regional", F.lit(True)), "code_text", "left")
        .groupBy(*BATCH_KEY, "code_text", F.when(regional, F.col("source_region")).alias("source_region"),
                 (regional & F.col("located")).alias("located"))
        .agg(*[F.sum(c).alias(c) for c in LINE_SUMS])
    )


def by_source_region(account_sums: DataFrame, accounts: DataFrame, account_areas: DataFrame | None = None) -> DataFrame:
    """Replace the account of line sums by its source region and sum again.

    ``located`` tells sums of accounts with an attribute row (whose region may be
    NULL) from those without one and from sums that were not split by account. With
    ``account_areas`` an account has the region it had on the batch's VAT date, if known.
    """
    regions = accounts.select("account_num", "source_region", F.lit(True).alias("_found"))
    placed = account_sums.join(regions, "account_num", "left")
    if account_areas is not None:
        held = area_periods(account_areas).withColumnRenamed("account_num", "_account")
        on_the_day = (F.col("account_num") == F.col("_account")) & (F.col("vat_date") >= F.col("valid_from")) \
            & (F.col("until").isNull() | (F.col("vat_date") < F.col("until")))
        placed = placed.join(held, on_the_day, "left").withColumn(
            "source_region", F.when(F.col("_account").isNull(), F.col("source_region")).otherwise(F.col("area")))
    return (
        placed.groupBy(*BATCH_KEY, "code_text", "source_region", F.coalesce("_found", F.lit(False)).alias("located"))
        .agg(*[F.sum(c).alias(c) for c in LINE_SUMS])
    )


def revenue_by_account_region(regional_lines: DataFrame, batch_revenue: DataFrame) -> DataFrame:
    """Per batch criteria-3 code (RE or DS), its line sums by account source region."""
    codes = batch_revenue.filter(
        (F.col("criteria") == 3) & F.col("revenue_type").isin("RE", "DS")
    ).select(*BATCH_KEY, "code_id", plain_code_text(F.col("code_id")).alias("code_text"))
    return regional_lines.join(codes, [*BATCH_KEY, "code_text"]).select(
        *BATCH_KEY, "code_id", "source_region",
        F.coalesce(F.col("amount"), F.lit(0)).cast("long").alias("amount"),
    )


def map_ledger_region(regional: DataFrame, region_map: DataFrame) -> DataFrame:
    """Add the ledger region of each (company, source region); smallest wins, NULL when unmapped."""
    mapping = region_map.groupBy("company_id", "source_region").agg(F.min("region").alias("region"))
    return regional.join(mapping, ["company_id", "source_region"], "left").select(
        *BATCH_KEY, "code_id", "source_region", "region", "amount"
    )
