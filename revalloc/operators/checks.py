"""Data-quality checks. Each returns findings; an ERROR fails its own batch only.

Findings are rows (batch key, severity, kind, code_id, region, amount), so a
bad code in one batch never stops the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revalloc.functions.codes import is_number
from revalloc.functions.regions import name_suffix
from revalloc.operators import routing as R
from revalloc.sources.schemas import BATCH_KEY

FINDING_COLUMNS = [*BATCH_KEY, "severity", "kind", "code_id", "region", "amount"]


def finding(df: DataFrame, severity: str, kind: str, code_id: Column | None = None,
            region: Column | None = None, amount: Column | None = None) -> DataFrame:
    return df.select(
        *BATCH_KEY,
        F.lit(severity).alias("severity"), F.lit(kind).alias("kind"),
        (code_id if code_id is not None else F.lit(None)).cast("int").alias("code_id"),
        (region if region is not None else F.lit(None)).cast("string").alias("region"),
        (amount if amount is not None else F.lit(None)).cast("long").alias("amount"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unknown_company(headers: DataFrame, companies: DataFrame) -> DataFrame:
    """UNKNOWN_COMPANY per header whose company id has no company row."""
    return headers.join(companies.select("company_id"), "company_id", "left_anti").select(
        "extraction_seq", "company_id",
        F.lit("ERROR").alias("severity"), F.lit("UNKNOWN_COMPANY").alias("kind"),
        F.lit(None).cast("int").alias("code_id"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("long").alias("amount"),
    )


def check_missing_criteria(batch_revenue: DataFrame, text_totals: DataFrame) -> DataFrame:
    """MISSING_CRITERIA per billed code without a rule; BAD_CODE_TEXT per batch with non-numeric code text."""
    missing = finding(batch_revenue.filter(F.col("criteria").isNull()), "ERROR", "MISSING_CRITERIA",
                      F.col("code_id"), None, F.col("amount"))
    bad = (
        text_totals.filter(F.col("code_text").isNotNull() & ~is_number(F.col("code_text")))
        .groupBy(*BATCH_KEY).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    return missing.unionByName(finding(bad, "ERROR", "BAD_CODE_TEXT", None, None, F.col("amount")))


def check_region_coded_names(batch_revenue: DataFrame, ledger_regions: DataFrame) -> DataFrame:
    """BAD_REGION_NAME per ratio or name-suffix code whose name is not 'ET' + 10 characters ending in a company region."""
    rows = batch_revenue.filter(
        (F.col("in_ratio") == "Y") | ((F.col("criteria") == 1) & (F.col("revenue_type") == "RE"))
    ).withColumn("_suffix", name_suffix(F.col("code_name")))
    regions = ledger_regions.select("company_id", F.col("region").alias("_suffix"),
                                    F.lit(True).alias("_known")).distinct()
    checked = rows.join(regions, ["company_id", "_suffix"], "left")
    wrong = (
        (F.length("code_name") != 12)
        | ~F.col("code_name").startswith("ET")
        | F.col("_known").isNull()
    )
    return finding(checked.filter(wrong), "ERROR", "BAD_REGION_NAME",
                   F.col("code_id"), F.col("_suffix"), F.col("amount"))


def check_ambiguous_discounts(batch_revenue: DataFrame, charges: DataFrame) -> DataFrame:
    """AMBIGUOUS_DISCOUNT per direct discount with more than one non-NULL charge rule (repeats count)."""
    direct = batch_revenue.filter((F.col("criteria") == 3) & (F.col("revenue_type") == "DS"))
    many = charges.filter(F.col("rule_rows") > 1).select(
        "company_id", F.col("discount_code_id").alias("code_id"))
    return finding(direct.join(many, ["company_id", "code_id"], "left_semi"), "ERROR",
                   "AMBIGUOUS_DISCOUNT", F.col("code_id"), None, F.col("amount"))


def check_unknown_rule(routed: DataFrame) -> DataFrame:
    """UNKNOWN_RULE per code whose (criteria, type) pair no handler takes."""
    return finding(routed.filter(F.col("rule") == R.UNKNOWN_RULE), "ERROR", "UNKNOWN_RULE",
                   F.col("code_id"), None, F.col("amount"))


def check_allocation_inputs(routed: DataFrame, region_ratio: DataFrame, regional: DataFrame,
                            mapped: DataFrame, defaults: DataFrame) -> DataFrame:
    """ZERO_RATIO_TOTAL, MISSING_DEFAULT_REGION, NO_REGIONAL_LINES and UNMAPPED_REGION."""
    totals = region_ratio.groupBy(*BATCH_KEY).agg(F.sum("region_amount").alias("_t"))
    pro = routed.filter(F.col("rule") == R.PRO_RATA)
    zero = pro.join(totals.filter(F.col("_t") == 0), BATCH_KEY, "left_semi")
    no_ratio = pro.join(totals, BATCH_KEY, "left_anti")
    no_default = no_ratio.join(defaults.filter(F.col("default_region").isNotNull()),
                               "company_id", "left_anti")
    needs_lines = routed.filter(F.col("rule").isin(R.ACCOUNT_REGION, R.DIRECT_DISCOUNT))
    no_lines = needs_lines.join(regional.select(*BATCH_KEY, "code_id").distinct(),
                                [*BATCH_KEY, "code_id"], "left_anti")
    unmapped = mapped.filter(F.col("region").isNull())
    return union_all([
        finding(zero, "ERROR", "ZERO_RATIO_TOTAL", F.col("code_id"), None, F.col("amount")),
        finding(no_default, "ERROR", "MISSING_DEFAULT_REGION", F.col("code_id"), None, F.col("amount")),
        finding(no_lines, "ERROR", "NO_REGIONAL_LINES", F.col("code_id"), None, F.col("amount")),
        finding(unmapped, "ERROR", "UNMAPPED_REGION", F.col("code_id"), F.col("source_region"),
                F.col("amount")),
    ])


def check_discount_rules(routed: DataFrame, charges: DataFrame, adjustment_valid: bool) -> DataFrame:
    """MISSING_DISCOUNT_RULE for direct discounts without a charge rule; BAD_ADJUSTMENT_PARAMETER
    for every spread discount when the adjustment pair is absent or has no comma."""
    direct = routed.filter(F.col("rule") == R.DIRECT_DISCOUNT)
    no_rule = direct.join(
        charges.select("company_id", F.col("discount_code_id").alias("code_id")),
        ["company_id", "code_id"], "left_anti")
    spreads = routed.filter((F.col("rule") == R.SPREAD_DISCOUNT) & F.lit(not adjustment_valid))
    return finding(no_rule, "ERROR", "MISSING_DISCOUNT_RULE", F.col("code_id"), None, F.col("amount")) \
        .unionByName(finding(spreads, "ERROR", "BAD_ADJUSTMENT_PARAMETER", F.col("code_id"),
                             None, F.col("amount")))
