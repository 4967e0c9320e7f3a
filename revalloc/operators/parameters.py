"""Effective-dated settings: default regions, residual cells and the adjustment pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revalloc.settings import RunOptions, run_instant


def effective_parameters(run_variables: DataFrame, opts: RunOptions) -> DataFrame:
    """Settings of the module in force at ``run_ts``, one row per name.

    A row is in force when effective_ts <= run_ts and expired_ts is NULL or
    >= run_ts (both ends inclusive). Of several, the latest effective_ts wins,
    then the smallest int_value, then the smallest str_value.
    """
    ts = run_instant(opts)
    live = run_variables.filter(
        (F.col("module") == opts.module)
        & (F.col("effective_ts") <= ts)
        & (F.col("expired_ts").isNull() | (F.col("expired_ts") >= ts))
    )
    w = Window.partitionBy("name").orderBy(
        F.col("effective_ts").desc(), F.col("int_value").asc_nulls_last(),
        F.col("str_value").asc_nulls_last(),
    )
    return (
        live.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select("name", "int_value", "str_value")
    )


def company_defaults(company_ids: DataFrame, params: DataFrame, opts: RunOptions) -> DataFrame:
    """Per company: default region, residual code and residual region, NULL when not in force.

    Setting names are the prefix followed by the company id in plain digits,
    matched exactly.
    """
    ids = company_ids.select("company_id").distinct()
    out = ids
    for prefix, column in (
        (opts.default_region_prefix, "default_region"),
        (opts.residual_code_prefix, "residual_code"),
        (opts.residual_region_prefix, "residual_region"),
    ):
        vals = params.select(F.col("name").alias(f"_{column}_name"), F.col("int_value").alias(column))
        out = out.join(
            vals,
            F.concat(F.lit(prefix), out["company_id"].cast("string")) == vals[f"_{column}_name"],
            "left",
        ).drop(f"_{column}_name")
    return out


def adjustment_pair(run_variables: DataFrame, opts: RunOptions) -> tuple[bool, int | None, int | None]:
    """The adjustment pair 'from,to' as (valid, from_code, to_code); validity dates are ignored.

    Of several rows, the one with the latest effective_ts. The text is split at
    its first comma; from and to are the leading integers of the two parts
    (leading blanks skipped, anything after the digits ignored). ``valid`` is
    false when the setting is absent or has no comma. This is one setting
    value, read once per run.
    """
    rows = run_variables.filter((F.col("module") == opts.module) & (F.col("name") == opts.adjustment_name))
    w = Window.partitionBy("name").orderBy(F.col("effective_ts").desc(), F.col("str_value").asc_nulls_last())
    v = F.col("str_value")
    comma = F.instr(v, ",")
    first = F.when(comma > 0, F.substring_index(v, ",", 1))
    second = F.when(comma > 0, F.expr("substring(str_value, instr(str_value, ',') + 1)"))

    def leading_int(c):
        return F.regexp_extract(c, r"^ *([0-9]+)", 1).try_cast("int")

    row = (
        rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
        .select(F.coalesce(comma > 0, F.lit(False)).alias("valid"),
                leading_int(first).alias("from_code"), leading_int(second).alias("to_code"))
        .first()
    )
    if row is None:
        return False, None, None
    return bool(row["valid"]), row["from_code"], row["to_code"]


def adjustment_rules(batch_revenue: DataFrame, pair: tuple[bool, int | None, int | None]) -> DataFrame:
    """Criteria-5 discounts (DS or DG) whose code is the adjustment 'from' code, with the target."""
    valid, from_code, to_code = pair
    hit = F.lit(bool(valid) and from_code is not None) & (F.col("code_id") == F.lit(from_code))
    return (
        batch_revenue.filter((F.col("criteria") == 5) & F.col("revenue_type").isin("DS", "DG") & hit)
        .select("company_id", "bill_class", "vat_date", "code_id",
                F.lit(to_code).cast("int").alias("target_code_id"), "amount")
    )
