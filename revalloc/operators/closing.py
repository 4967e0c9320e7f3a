"""Reconciliation and batch closing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.functions.regions import pad2
from revalloc.operators.allocation import CELL_KEY, LEDGER_COLUMNS
from revalloc.operators.checks import finding
from revalloc.settings import RunOptions
from revalloc.sources.schemas import BATCH_KEY, HEADER_COLUMNS


def reconcile_batches(totals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Residual per batch: control total minus the sum of final general balances, no tolerance."""
    sums = ledger.groupBy(*BATCH_KEY).agg(F.sum("post_general").alias("_ledger"))
    return totals.join(sums, BATCH_KEY, "left").select(
        *BATCH_KEY, "total_amount",
        F.coalesce(F.col("_ledger"), F.lit(0)).cast("long").alias("ledger_amount"),
        (F.col("total_amount") - F.coalesce(F.col("_ledger"), F.lit(0))).cast("long").alias("residual"),
    )


def residual_targets(residuals: DataFrame, defaults: DataFrame) -> DataFrame:
    """Non-zero residuals with the company's residual cell (NULL parts when a setting is missing)."""
    return (
        residuals.filter(F.col("residual") != 0)
        .join(defaults.select("company_id", "residual_code", "residual_region"), "company_id", "left")
        .select(*BATCH_KEY, "residual",
                F.col("residual_code").try_cast("int").alias("code_id"),
                pad2(F.col("residual_region")).alias("region"))
    )


def post_residual(ledger: DataFrame, residuals: DataFrame, defaults: DataFrame, opts: RunOptions):
    """Post each non-zero residual to the company's residual cell, in all three balances.

    Returns (ledger, findings, posted). A missing setting is the error
    MISSING_RESIDUAL_DEFAULT; a missing cell is the warning RESIDUAL_UNPOSTED
    (``on_missing_cell="skip"``) or a new cell (``"insert"``). ``posted`` lists
    the batches whose residual landed in a cell.
    """
    targets = residual_targets(residuals, defaults)
    no_setting = targets.filter(F.col("code_id").isNull() | F.col("region").isNull())
    placed = targets.filter(F.col("code_id").isNotNull() & F.col("region").isNotNull())
    cells = ledger.select(*CELL_KEY)
    found = placed.join(cells, CELL_KEY, "left_semi")
    absent = placed.join(cells, CELL_KEY, "left_anti")
    add = F.coalesce(F.col("residual"), F.lit(0))
    updated = ledger.join(found.select(*CELL_KEY, "residual"), CELL_KEY, "left").select(
        *CELL_KEY, *[(F.col(c) + add).cast("long").alias(c)
                     for c in ("orig", "post_specific", "post_general")])
    findings = finding(no_setting, "ERROR", "MISSING_RESIDUAL_DEFAULT", None, None, F.col("residual"))
    posted = found.select(*BATCH_KEY)
    if opts.on_missing_cell == "insert":
        new_cells = absent.select(*CELL_KEY, *[F.col("residual").cast("long").alias(c)
                                               for c in ("orig", "post_specific", "post_general")])
        updated = updated.unionByName(new_cells)
        posted = posted.unionByName(absent.select(*BATCH_KEY))
    elif opts.on_missing_cell == "skip":
        findings = findings.unionByName(
            finding(absent, "WARNING", "RESIDUAL_UNPOSTED", None, None, F.col("residual")))
    else:
        raise ValueError(f"unknown on_missing_cell {opts.on_missing_cell!r}")
    return updated.select(*LEDGER_COLUMNS), findings, posted


def close_batches(headers: DataFrame, totals: DataFrame, findings: DataFrame, opts: RunOptions) -> DataFrame:
    """Set extraction date, control total and status; any ERROR fails the batch, warnings never do.

    A header already FAILED stays FAILED.
    """
    failed = findings.filter(F.col("severity") == "ERROR").select("extraction_seq").distinct() \
        .withColumn("_failed", F.lit(True))
    t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in BATCH_KEY], "total_amount")
    joined = headers.drop("total_amount").join(
        t, [headers[k].eqNullSafe(t[f"_t_{k}"]) for k in BATCH_KEY], "left"
    ).join(failed, "extraction_seq", "left")
    status = F.when(F.col("_failed") | (F.col("status") == "FAILED"), F.lit("FAILED")) \
        .otherwise(F.lit("SUCCESS"))
    return joined.select(
        "group_id", "extraction_seq", "company_id", "vat_date", "bill_class", "invoice_count",
        F.lit(opts.run_date).cast("date").alias("extraction_date"),
        F.coalesce(F.col("total_amount"), F.lit(0)).cast("long").alias("total_amount"),
        status.alias("status"),
    ).select(*HEADER_COLUMNS)
