"""Rule dispatch: which handler a batch code goes to, and in which order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revalloc.sources.schemas import BATCH_KEY

NAME_SUFFIX = "NAME_SUFFIX"
PRO_RATA = "PRO_RATA"
ACCOUNT_REGION = "ACCOUNT_REGION"
UNASSIGNED = "UNASSIGNED"
FIXED_REGION = "FIXED_REGION"
DIRECT_DISCOUNT = "DIRECT_DISCOUNT"
SPREAD_DISCOUNT = "SPREAD_DISCOUNT"
UNKNOWN_RULE = "UNKNOWN_RULE"


def rule_of(criteria, revenue_type):
    """Handler of a (criteria, revenue type) pair; any other pair is UNKNOWN_RULE."""
    c, t = criteria, revenue_type
    return (
        F.when((c == 1) & (t == "RE"), F.lit(NAME_SUFFIX))
        .when((c == 2) & (t == "RE"), F.lit(PRO_RATA))
        .when((c == 3) & (t == "RE"), F.lit(ACCOUNT_REGION))
        .when((c == 4) & (t == "RE"), F.lit(UNASSIGNED))
        .when((c > 5) & (t == "RE"), F.lit(FIXED_REGION))
        .when((c == 3) & (t == "DS"), F.lit(DIRECT_DISCOUNT))
        .when((c == 5) & t.isin("DS", "DG"), F.lit(SPREAD_DISCOUNT))
        .otherwise(F.lit(UNKNOWN_RULE))
    )


def route_rules(batch_revenue: DataFrame) -> DataFrame:
    """Rule and step of every batch code that has a rule.

    Steps run within a batch: revenue type descending as text (RE, DS, DG),
    then criteria, then code id, so revenue is allocated before specific and
    general discounts, and equal discounts apply in code order.
    """
    w = Window.partitionBy(*BATCH_KEY).orderBy(
        F.col("revenue_type").desc(), F.col("criteria").asc(), F.col("code_id").asc()
    )
    return (
        batch_revenue.filter(F.col("criteria").isNotNull())
        .withColumn("rule", rule_of(F.col("criteria"), F.col("revenue_type")))
        .withColumn("step", F.row_number().over(w))
    )


ROUTE_COLUMNS = [*BATCH_KEY, "code_id", "criteria", "revenue_type", "amount", "rule", "step"]
