"""Named queries: each takes (spark, source folder) and returns a DataFrame.

They read the twelve billing inputs from the folder and run with the default
options: source group 0, run instant 2026-01-15 00:00, module REVPOST, and a
new group chosen as the highest group in use plus one. Queries that publish
(runs, reruns) write into a fresh folder under the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revalloc.operators import allocation as A
from revalloc.operators import batching as B
from revalloc.operators import checks as C
from revalloc.operators import completeness
from revalloc.operators import discounts as D
from revalloc.operators import reports as Rp
from revalloc.plans import past_groups, restatement, runs
from revalloc.plans.extraction import Extraction
from revalloc.session import fresh_dir
from revalloc.settings import DEFAULT_OPTIONS, RunOptions
from revalloc.sources.audit_store import AuditStore
from revalloc.sources.billing import BillingTables, read_input, scan_billing_tables, write_quarantine
from revalloc.sources.schemas import BATCH_KEY, HEADER_COLUMNS, OUTPUT_SCHEMAS

OPTS = DEFAULT_OPTIONS


def tables_of(spark: SparkSession, source: str) -> BillingTables:
    return scan_billing_tables(spark, source)


def extraction(spark: SparkSession, source: str) -> Extraction:
    """A run's operators on the loaded tables, non-invoices parked first as in every run."""
    return Extraction(tables_of(spark, source), OPTS)


def code_totals_only(spark: SparkSession, source: str) -> Extraction:
    """The same for queries that need no totals by account region."""
    return Extraction(tables_of(spark, source), OPTS, by_region=False)


def _cols(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*names)


# ------------------------------------------------------------------ sources

def load_billing_tables(spark: SparkSession, source: str) -> DataFrame:
    """Per input table: rows read, kept and rejected; rejected rows go to a quarantine folder."""
    tables = tables_of(spark, source)
    write_quarantine(tables, fresh_dir(spark, "quarantine"))
    return tables.load_report()


# ------------------------------------------------------------------ batching

def park_non_invoices(spark, source):
    """Source-group rows that are not invoices moved to the parked group; every row returned."""
    return B.park_non_invoices(tables_of(spark, source)["invoices"], OPTS)


def stamp_invoices(spark, source):
    """Source-group invoices moved to the new run's group, whatever their batch's outcome."""
    t = tables_of(spark, source)
    group = B.next_group_id(t["invoices"]).first()["group_id"]
    return B.stamp_invoices(t["invoices"], OPTS, group)


def next_group_id(spark, source):
    """The next run's group: highest group in use plus one, at least 1."""
    return B.next_group_id(tables_of(spark, source)["invoices"])


def discover_batches(spark, source):
    """Batches of unprocessed invoices (company, bill class, VAT date) with invoice counts."""
    return code_totals_only(spark, source).batches


def number_batches(spark, source):
    """Discovered batches with their numbers YY-NNNNNNN."""
    return _cols(code_totals_only(spark, source).numbered,
                 "company_id", "bill_class", "vat_date", "invoice_count", "extraction_seq")


def open_batches(spark, source):
    """Pending headers for the numbered batches of a new run."""
    return code_totals_only(spark, source).open_headers.select(*HEADER_COLUMNS)


def batch_lines(spark, source):
    """Every regular bill line tagged with its batch, once per matching invoice row."""
    t = tables_of(spark, source)
    return B.batch_lines(t["bill_lines"], t["invoices"], t["bills"], t.small("companies"), OPTS)


# ------------------------------------------------------------------ revenue

def revenue_by_code(spark, source):
    """Each batch's regular lines summed per revenue code, code text matched numerically."""
    return code_totals_only(spark, source).code_totals


def batch_control_total(spark, source):
    """Each batch's control total: the net of all its codes, 0 without lines."""
    return code_totals_only(spark, source).control_totals


def classify_revenue(spark, source):
    """Batch codes with their allocation rule, revenue type and ratio flag."""
    return code_totals_only(spark, source).batch_revenue


def region_ratio_base(spark, source):
    """Pro-rata weights per batch and region from ratio-flagged codes."""
    return code_totals_only(spark, source).region_ratio


def revenue_by_account_region(spark, source):
    """Criteria-3 code sums per batch by the billed accounts' source regions."""
    return extraction(spark, source).regional


def map_ledger_region(spark, source):
    """Account-region sums with the company's ledger region of each source region."""
    return extraction(spark, source).mapped


def effective_parameters(spark, source):
    """Settings in force at the run instant, one per name."""
    return extraction(spark, source).params


def adjustment_rules(spark, source):
    """Batch discounts the adjustment setting applies to, with their target code."""
    return code_totals_only(spark, source).adjustments


def route_rules(spark, source):
    """Each batch code's handler and its step in the batch's rule order."""
    return code_totals_only(spark, source).route_view()


# ------------------------------------------------------------------ allocation

def allocate_by_name_suffix(spark, source):
    """Criteria 1 postings: whole amount to the region ending the code name."""
    return A.allocate_by_name_suffix(code_totals_only(spark, source).routed)


def allocate_pro_rata(spark, source):
    """Criteria 2 postings: shares over the ratio regions with the ledger's rounding."""
    x = code_totals_only(spark, source)
    return A.allocate_pro_rata(x.routed, x.region_ratio, OPTS)


def allocate_pro_rata_exact(spark, source):
    """Criteria 2 postings with exact integer rounding."""
    x = code_totals_only(spark, source)
    return A.allocate_pro_rata(x.routed, x.region_ratio, OPTS.with_(rounding="exact"))


def allocate_default_region(spark, source):
    """Criteria 2 postings of batches without weights: whole amount to the default region."""
    x = code_totals_only(spark, source)
    return A.allocate_default_region(x.routed, x.region_ratio, x.defaults)


def allocate_by_account_region(spark, source):
    """Criteria 3 postings: line sums per ledger region of the billed accounts."""
    x = extraction(spark, source)
    return A.allocate_by_account_region(x.routed, x.mapped)


def allocate_unassigned(spark, source):
    """Criteria 4 postings: whole amount to region '00'."""
    return A.allocate_unassigned(code_totals_only(spark, source).routed, OPTS)


def allocate_fixed_region(spark, source):
    """Postings above criteria 5: the company's fixed region, or '0'."""
    x = code_totals_only(spark, source)
    return A.allocate_fixed_region(x.routed, x.fixed, OPTS)


def allocate_revenue(spark, source):
    """The ledger before discounts: every rule's postings merged into cells."""
    return extraction(spark, source).ledger_allocated.select(*A.LEDGER_COLUMNS)


# ------------------------------------------------------------------ discounts

def offset_regional_discount(spark, source):
    """The ledger after all direct (criteria-3) discounts."""
    return extraction(spark, source).ledger_offset


def discount_base(spark, source):
    """Per batch and spread discount: target cells and the positive base it prorates over."""
    x = extraction(spark, source)
    return D.discount_base(x.ledger_offset, x.spreads)


def spread_specific_discount(spark, source):
    """The ledger after each batch's first specific spread discount alone."""
    x = extraction(spark, source)
    return D.fold_discounts(x.ledger_offset, D.first_spread(x.spreads, "DS"), OPTS)[0]


def spread_general_discount(spark, source):
    """The ledger after each batch's first general spread discount alone."""
    x = extraction(spark, source)
    return D.fold_discounts(x.ledger_offset, D.first_spread(x.spreads, "DG"), OPTS)[0]


def seed_adjustment_target(spark, source):
    """Zero cells created so the adjustment discount has a target."""
    x = extraction(spark, source)
    return D.seed_adjustment_target(x.ledger_offset, x.adjustments, OPTS)


def apply_adjustment_discount(spark, source):
    """The adjustment discounts alone over the offset ledger (seeded), as the targeted cells after it."""
    x = extraction(spark, source)
    adj = x.spreads.filter(F.col("is_adjustment"))
    ledger = D.fold_discounts(x.ledger_offset, adj, OPTS)[0]
    targets = adj.select(*BATCH_KEY, F.explode("charges").alias("code_id")).distinct()
    return ledger.join(targets, [*BATCH_KEY, "code_id"], "left_semi")


def discount_cascade(spark, source):
    """The ledger after every spread discount of every batch, in rule order."""
    return extraction(spark, source).ledger_cascade


def discount_trail(spark, source):
    """Every discount application: discount, charge code, region and amount."""
    return extraction(spark, source).discount_trail


# ------------------------------------------------------------------ checks

def check_missing_criteria(spark, source):
    """Errors for billed codes without a rule and for non-numeric code text."""
    x = code_totals_only(spark, source)
    return C.check_missing_criteria(x.batch_revenue, x.text_totals)


def check_region_coded_names(spark, source):
    """Errors for ratio or name-suffix codes whose names are not region-coded."""
    x = code_totals_only(spark, source)
    return C.check_region_coded_names(x.batch_revenue, x.small("ledger_regions"))


def check_ambiguous_discounts(spark, source):
    """Errors for direct discounts with more than one charge rule."""
    x = code_totals_only(spark, source)
    return C.check_ambiguous_discounts(x.batch_revenue, x.direct_charges)


def check_allocation_inputs(spark, source):
    """Errors for pro-rata and account-region allocations lacking their data."""
    return extraction(spark, source).allocation_findings


def check_discount_inputs(spark, source):
    """Errors for discounts lacking a rule, a valid setting, a target or a base."""
    return extraction(spark, source).discount_input_findings


def discount_warnings(spark, source):
    """Warnings for negative balances, unoffset discounts and skipped cells."""
    return extraction(spark, source).discount_warnings


def batch_findings(spark, source):
    """Every error and warning of a run, per batch."""
    return extraction(spark, source).findings


# ------------------------------------------------------------------ closing and runs

def reconcile_batches(spark, source):
    """Each batch's residual: control total minus its final general balances."""
    return extraction(spark, source).residuals


def post_residual(spark, source):
    """The final ledger, with each non-zero residual posted to the residual cell."""
    return extraction(spark, source).ledger_final


def close_batches(spark, source):
    """The run's headers closed with date, control total and status."""
    return extraction(spark, source).headers


def dry_run_extraction(spark, source):
    """The headers a run would write, without writing or moving invoices."""
    return runs.dry_run_extraction(tables_of(spark, source), OPTS)


def run_extraction(spark, source):
    """One incremental run written to a fresh folder; returns its committed headers."""
    return runs.run_extraction(tables_of(spark, source), fresh_dir(spark, "run"), OPTS)


def run_summary(spark, source):
    """A run's counts and failure flag as (metric, value) rows."""
    target = fresh_dir(spark, "run")
    runs.run_extraction(tables_of(spark, source), target, OPTS)
    return AuditStore(spark, target).raw("run_summary").select("metric", "value")


def rerun_group(spark, source):
    """History: a run of source group 105 at 2024-07-05 stored as group 105; then group 105 is redone."""
    tables = tables_of(spark, source)
    target = fresh_dir(spark, "rerun")
    runs.run_extraction(tables, target, OPTS.with_(source_group=105, new_group=105,
                                                  run_ts=dt.datetime(2024, 7, 5)))
    return runs.rerun_group(tables, target, 105, OPTS)


def backfill_past_groups(spark, source):
    """The audit tables of every past group, written by one job into a fresh store; returns all headers."""
    target = fresh_dir(spark, "backfill")
    past_groups.backfill_past_groups(tables_of(spark, source), target, OPTS)
    return AuditStore(spark, target).headers().select(*HEADER_COLUMNS)


def invoice_register(spark, source):
    """A run, then every invoice with the number and status of the header that counts it."""
    tables = tables_of(spark, source)
    target = fresh_dir(spark, "register")
    headers = runs.run_extraction(tables, target, OPTS)
    invoices = AuditStore(spark, target).current_invoices(tables["invoices"])
    return Rp.invoice_register(invoices, headers, tables["bills"], tables.small("companies"), OPTS)


def revenue_completeness(spark, source):
    """Every bill line's outcome after a run: published, or the reason why not."""
    x = extraction(spark, source)
    t, invoices = x.tables, B.stamp_invoices(x.invoices, OPTS, x.new_group)
    fates = completeness.bill_fates(invoices, t["bills"], t.small("companies"), x.headers, OPTS)
    return completeness.revenue_completeness(t["bill_lines"], fates, t.small("revenue_codes"), x.new_group, OPTS)


def restate_account_moves(spark, source):
    """The successful ledger by present account areas beside the one by the areas of each VAT date."""
    areas = read_input(spark, source, "account_areas")
    return restatement.restate_account_moves(tables_of(spark, source), areas, OPTS)


def current_ledger(spark, source):
    """A run (new group), then a rerun of that group: readers see only the rerun's successful cells."""
    tables = tables_of(spark, source)
    target = fresh_dir(spark, "published")
    first = runs.run_extraction(tables, target, OPTS).first()["group_id"]
    runs.rerun_group(tables, target, first, OPTS)
    return runs.current_ledger(AuditStore(spark, target)).select(
        "group_id", "extraction_seq", "code_id", "region", "orig", "post_specific", "post_general")


# ------------------------------------------------------------------ reports

def approx_distinct_accounts_per_batch(spark, source):
    """Estimated distinct accounts per batch."""
    return Rp.approx_distinct_accounts_per_batch(code_totals_only(spark, source).tags)


def line_amount_quantiles(spark, source):
    """Per revenue code: line count and approximate p50, p90 and p99 amounts."""
    t = tables_of(spark, source)
    lines = B.batch_lines(t["bill_lines"], t["invoices"], t["bills"], t.small("companies"), OPTS)
    return Rp.line_amount_quantiles(lines, t.small("revenue_codes"))


def top_accounts_per_batch(spark, source):
    """The five accounts with the largest line sums per batch, with their share."""
    return Rp.top_accounts_per_batch(code_totals_only(spark, source).dated_code_lines)


def period_close_status(spark, source):
    """Per company and VAT month: batches, failures, successful total, error kinds."""
    x = extraction(spark, source)
    return Rp.period_close_status(x.headers, x.findings)


def orphan_bill_lines(spark, source):
    """Bill keys in the lines without an invoice, a bill, or either."""
    t = tables_of(spark, source)
    return Rp.orphan_bill_lines(t["bill_lines"], t["invoices"], t["bills"])


def unmatched_invoices(spark, source):
    """Unprocessed invoice keys that cannot contribute revenue, with the reason."""
    t = tables_of(spark, source)
    return Rp.unmatched_invoices(t["invoices"], t["bills"], t["bill_lines"], OPTS)


def duplicate_invoices(spark, source):
    """Invoice keys delivered more than once."""
    return Rp.duplicate_invoices(tables_of(spark, source)["invoices"])


def code_text_profile(spark, source):
    """Lines and amount per way of writing the revenue code."""
    t = tables_of(spark, source)
    return Rp.code_text_profile(t["bill_lines"], t.small("revenue_codes"))


def unmapped_accounts(spark, source):
    """Billed accounts whose revenue cannot reach a ledger region."""
    x = code_totals_only(spark, source)
    return Rp.unmapped_accounts(x.dated_code_lines, x.tables["accounts"], x.small("region_map"))


def late_invoices(spark, source):
    """Unprocessed invoices of VAT months already extracted."""
    t = tables_of(spark, source)
    return Rp.late_invoices(t["invoices"], t.small("companies"), OPTS)


def parked_invoice_report(spark, source):
    """Parked rows per company name and type, and how many moved now."""
    return Rp.parked_invoice_report(tables_of(spark, source)["invoices"], OPTS)


def rule_table_audit(spark, source):
    """Rule-table rows that make lookups ambiguous or rules unreachable."""
    t = tables_of(spark, source)
    return Rp.rule_table_audit(t["companies"], t["revenue_criteria"], t["region_map"],
                               t["criteria_regions"], t["discount_rules"])


def parameter_validity_audit(spark, source):
    """Per setting: rows, rows in force, the winning row, overlaps."""
    return Rp.parameter_validity_audit(tables_of(spark, source)["run_variables"], OPTS)


def _published(spark, source):
    x = extraction(spark, source)
    outputs = x.outputs()
    return x, x.headers, outputs


def batch_trial_balance(spark, source):
    """Per successful batch: control total against ledger and trail sums."""
    x, headers, out = _published(spark, source)
    return Rp.batch_trial_balance(headers, out["ledger"], out["discount_trail"])


def region_revenue_summary(spark, source):
    """Published balances per company, VAT month and region."""
    x, headers, out = _published(spark, source)
    return Rp.region_revenue_summary(headers, out["ledger"])


def code_revenue_trend(spark, source):
    """Per company and code: monthly amount and change from the previous month."""
    return Rp.code_revenue_trend(code_totals_only(spark, source).batch_revenue)


def residual_report(spark, source):
    """Per header: residual, its share of the total, and whether it was posted."""
    x = extraction(spark, source)
    return Rp.residual_report(x.headers, x.residuals, x.residual_posted)


def region_ratio_drift(spark, source):
    """Each region's share of a batch's pro-rata weights beside its share in the batch before."""
    return Rp.region_ratio_drift(code_totals_only(spark, source).region_ratio)


def discount_rule_coverage(spark, source):
    """Billed discounts per company: how many of their batches bill none of their charge codes."""
    x = code_totals_only(spark, source)
    return Rp.discount_rule_coverage(x.batch_revenue, x.routed, D.spread_charge_codes(x.small("discount_rules")))


def discount_effectiveness(spark, source):
    """Per successful batch and discount: billed against applied."""
    x, headers, out = _published(spark, source)
    return Rp.discount_effectiveness(headers, out["batch_revenue"], out["discount_trail"])


# ------------------------------------------------------------------ streams
