"""Revenue allocation: each rule turns routed revenue rows into postings.

A posting is (batch, code_id, region, amount). Postings are merged into ledger
cells additively; a new cell starts with its three balances equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.functions.money import share
from revalloc.functions.regions import name_suffix, pad2
from revalloc.operators import routing as R
from revalloc.settings import RunOptions
from revalloc.sources.schemas import BATCH_KEY

POSTING_COLUMNS = [*BATCH_KEY, "code_id", "region", "amount"]
CELL_KEY = [*BATCH_KEY, "code_id", "region"]
LEDGER_COLUMNS = [*CELL_KEY, "orig", "post_specific", "post_general"]


def _rule(routed: DataFrame, rule: str) -> DataFrame:
    return routed.filter(F.col("rule") == rule)


def allocate_by_name_suffix(routed: DataFrame) -> DataFrame:
    """Criteria 1: the whole amount to the region named by the code name's last two characters."""
    return _rule(routed, R.NAME_SUFFIX).select(
        *BATCH_KEY, "code_id", name_suffix(F.col("code_name")).alias("region"), "amount"
    )


def ratio_totals(region_ratio: DataFrame) -> DataFrame:
    return region_ratio.groupBy(*BATCH_KEY).agg(F.sum("region_amount").alias("ratio_total"))


def allocate_pro_rata(routed: DataFrame, region_ratio: DataFrame, opts: RunOptions) -> DataFrame:
    """Criteria 2: spread over the batch's ratio regions, share(weight, total, amount).

    Negative weights take part. Batches without ratio rows, or whose weights
    sum to 0, get no posting here.
    """
    totals = ratio_totals(region_ratio).filter(F.col("ratio_total") != 0)
    return (
        _rule(routed, R.PRO_RATA).select(*BATCH_KEY, "code_id", "amount")
        .join(totals, BATCH_KEY)
        .join(region_ratio, BATCH_KEY)
        .select(
            *BATCH_KEY, "code_id", "region",
            share(F.col("region_amount"), F.col("ratio_total"), F.col("amount"), opts.rounding)
            .alias("amount"),
        )
    )


def allocate_default_region(routed: DataFrame, region_ratio: DataFrame, defaults: DataFrame) -> DataFrame:
    """Criteria 2 without ratio rows: the whole amount to the company's default region."""
    return (
        _rule(routed, R.PRO_RATA)
        .join(region_ratio.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti")
        .join(defaults.filter(F.col("default_region").isNotNull()), "company_id")
        .select(*BATCH_KEY, "code_id", pad2(F.col("default_region")).alias("region"), "amount")
    )


def allocate_by_account_region(routed: DataFrame, mapped: DataFrame) -> DataFrame:
    """Criteria 3: the actual line sums per ledger region of the billed accounts."""
    return (
        _rule(routed, R.ACCOUNT_REGION).select(*BATCH_KEY, "code_id")
        .join(mapped.filter(F.col("region").isNotNull()), [*BATCH_KEY, "code_id"])
        .groupBy(*BATCH_KEY, "code_id", "region")
        .agg(F.sum("amount").cast("long").alias("amount"))
    )


def allocate_unassigned(routed: DataFrame, opts: RunOptions) -> DataFrame:
    """Criteria 4: the whole amount to the unassigned region '00'."""
    return _rule(routed, R.UNASSIGNED).select(
        *BATCH_KEY, "code_id", F.lit(opts.unassigned_region).alias("region"), "amount"
    )


def fixed_regions(criteria_regions: DataFrame) -> DataFrame:
    """Region per (company, criteria) for revenue; the smallest of several."""
    return (
        criteria_regions.filter(F.col("revenue_type") == "RE")
        .groupBy("company_id", "criteria")
        .agg(F.min("region").alias("fixed_region"))
    )


def allocate_fixed_region(routed: DataFrame, fixed: DataFrame, opts: RunOptions) -> DataFrame:
    """Criteria above 5: the region fixed per company and criteria, else '0'."""
    return (
        _rule(routed, R.FIXED_REGION)
        .join(fixed, ["company_id", "criteria"], "left")
        .select(
            *BATCH_KEY, "code_id",
            F.coalesce(F.col("fixed_region"), F.lit(opts.fixed_region_fallback)).alias("region"),
            "amount",
        )
    )


def all_postings(
    routed: DataFrame, region_ratio: DataFrame, defaults: DataFrame, mapped: DataFrame,
    fixed: DataFrame, opts: RunOptions,
) -> DataFrame:
    parts = [
        allocate_by_name_suffix(routed),
        allocate_pro_rata(routed, region_ratio, opts),
        allocate_default_region(routed, region_ratio, defaults),
        allocate_by_account_region(routed, mapped),
        allocate_unassigned(routed, opts),
        allocate_fixed_region(routed, fixed, opts),
    ]
    out = parts[0].select(*POSTING_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*POSTING_COLUMNS))
    return out


def cells_from_postings(postings: DataFrame) -> DataFrame:
    """Postings summed per cell; all three balances equal the sum (zero cells kept)."""
    return (
        postings.groupBy(*CELL_KEY)
        .agg(F.sum("amount").cast("long").alias("orig"))
        .withColumn("post_specific", F.col("orig"))
        .withColumn("post_general", F.col("orig"))
    )


def upsert_ledger(ledger: DataFrame, postings: DataFrame) -> DataFrame:
    """Additive merge of postings into cells keyed by batch, code and region.

    A matched cell gets old orig + posted in all three balances (the old
    discounted balances are discarded); an unmatched posting creates a cell;
    cells without postings are unchanged.
    """
    posted = postings.groupBy(*CELL_KEY).agg(F.sum("amount").alias("_posted"))
    merged = ledger.join(posted, CELL_KEY, "full_outer")
    hit = F.col("_posted").isNotNull()
    new_value = F.coalesce(F.col("orig"), F.lit(0)) + F.col("_posted")
    return merged.select(
        *CELL_KEY,
        *[F.when(hit, new_value).otherwise(F.col(c)).cast("long").alias(c)
          for c in ("orig", "post_specific", "post_general")],
    )


RATIO_KEY = [*BATCH_KEY, "region"]


def upsert_ratio(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replacing merge of ratio rows keyed by batch and region."""
    cols = [*RATIO_KEY, "region_amount"]
    return existing.select(*cols).join(fresh.select(*RATIO_KEY), RATIO_KEY, "left_anti") \
        .unionByName(fresh.select(*cols))
