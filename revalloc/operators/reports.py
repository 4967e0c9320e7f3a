"""Reports on the billing data and on the published results.

Each report is one Spark job over whole tables. Grouped reports aggregate
before they shuffle; the per-batch top-k ranks within hashed slices of each
batch first, so no single batch is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revalloc.functions.codes import numeric_code, text_class
from revalloc.functions.regions import bill_class
from revalloc.operators.batching import BILL_KEY, PIECE_LINES, bill_bucket, long_buckets, regular_lines
from revalloc.operators.routing import rule_of, UNKNOWN_RULE
from revalloc.settings import RunOptions, run_instant
from revalloc.sources.schemas import BATCH_KEY, HEADER_COLUMNS

# Slices per batch for the two-stage top-k: each slice is ranked on its own.
TOP_K_SLICES = 256


def approx_distinct_accounts_per_batch(tags: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per batch (eligible invoice rows only)."""
    return (
        tags.filter(F.col("in_rows") > 0)
        .groupBy(*BATCH_KEY)
        .agg(F.approx_count_distinct("account_num", rsd=rsd).cast("double").alias("accounts_estimate"))
    )


def line_amount_quantiles(lines: DataFrame, revenue_codes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per revenue code: exact count of line amounts and approximate p50, p90 and p99.

    ``lines`` are batch lines (one row per line per matching invoice row). The
    sketch keeps memory per code bounded; rank error is about n / accuracy.
    """
    coded = (
        lines.filter(F.col("amount").isNotNull())
        .withColumn("code_id", numeric_code(F.col("code_text")))
        .join(revenue_codes.select("code_id"), "code_id", "left_semi")
    )
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return coded.groupBy("code_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "code_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def top_accounts_per_batch(code_lines: DataFrame, k: int = 5) -> DataFrame:
    """The k accounts with the largest line sums per batch, with their share of the batch sum.

    Ties go to the smaller account number. Accounts are first ranked within
    hashed slices of their batch, keeping k per slice, and the final ranking
    runs over those few candidates; a batch of any size is never sorted whole.
    """
    per_account = (
        code_lines.filter(F.col("in_lines") > 0)
        .groupBy(*BATCH_KEY, "account_num")
        .agg(F.sum("in_amount").alias("amount"))
        .filter(F.col("amount").isNotNull())
    )
    order = [F.col("amount").desc(), F.col("account_num").asc()]
    sliced = per_account.withColumn("_slice", F.pmod(F.hash("account_num"), F.lit(TOP_K_SLICES)))
    local = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*BATCH_KEY, "_slice").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(*BATCH_KEY).orderBy(*order))) \
        .filter(F.col("rank") <= k)
    totals = per_account.groupBy(*BATCH_KEY).agg(F.sum("amount").alias("_total"))
    return ranked.join(totals, BATCH_KEY).select(
        *BATCH_KEY, F.col("rank").cast("int").alias("rank"), "account_num", "amount",
        F.when(F.col("_total") != 0, F.col("amount") / F.col("_total")).alias("share"))


def period_close_status(headers: DataFrame, findings: DataFrame) -> DataFrame:
    """Per company and VAT month: batches, failed ones, successful total and distinct error kinds."""
    h = headers.filter(F.col("vat_date").isNotNull())
    errors = findings.filter(F.col("severity") == "ERROR").select("extraction_seq", "kind").distinct()
    kinds = h.select("extraction_seq", "company_id", "vat_date").join(errors, "extraction_seq") \
        .groupBy("company_id", "vat_date").agg(F.array_sort(F.collect_set("kind")).alias("errors"))
    counts = h.groupBy("company_id", "vat_date").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("total_amount"))), F.lit(0))
        .cast("long").alias("total_amount"),
    )
    return counts.join(kinds, ["company_id", "vat_date"], "left").select(
        "company_id", "vat_date", "batches", "failed", "total_amount",
        F.coalesce(F.col("errors"), F.array().cast("array<string>")).alias("errors"))


def orphan_bill_lines(bill_lines: DataFrame, invoices: DataFrame, bills: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Bill keys present in the lines without an invoice row, a bill row, or either."""
    # Bills are grouped only after the shuffle, where a task has its share of them; before it, a
    # task would hold nearly every bill of its files. Only very long bills are summed before.
    lines = bill_lines.select(*BILL_KEY, F.lit(1).cast("long").alias("lines"), "amount")
    long = long_buckets(lines, piece_lines)
    if not long.isEmpty():
        long, bucketed = F.broadcast(long.select("_bucket")), lines.withColumn("_bucket", bill_bucket())
        lines = bucketed.join(long, "_bucket", "left_anti").select(lines.columns).unionByName(
            bucketed.join(long, "_bucket", "left_semi").groupBy(*BILL_KEY).agg(
                F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    none, yes = F.lit(None), F.lit(True)
    keys = [t.select(*BILL_KEY, none.cast("long").alias("lines"), none.cast("long").alias("amount"), i.cast("boolean").alias("_inv"),
                     b.cast("boolean").alias("_bill")).dropna(subset=BILL_KEY) for t, i, b in ((invoices, yes, none), (bills, none, yes))]
    every = lines.withColumns({"_inv": none.cast("boolean"), "_bill": none.cast("boolean")}).unionByName(keys[0]).unionByName(keys[1])
    j = every.repartition(*BILL_KEY).groupBy(*BILL_KEY).agg(
        *[F.sum(c).alias(c) for c in ("lines", "amount")], *[F.max(c).alias(c) for c in ("_inv", "_bill")]).filter(F.col("lines") > 0)
    reason = (F.when(F.col("_inv").isNull() & F.col("_bill").isNull(), F.lit("NEITHER"))
              .when(F.col("_inv").isNull(), F.lit("NO_INVOICE"))
              .when(F.col("_bill").isNull(), F.lit("NO_BILL")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        *BILL_KEY, "reason", "lines", "amount")


def unmatched_invoices(invoices: DataFrame, bills: DataFrame, bill_lines: DataFrame,
                       opts: RunOptions) -> DataFrame:
    """Unprocessed invoice keys that cannot contribute revenue, with the first reason found."""
    keys = invoices.filter((F.col("group_id") == opts.source_group)
                           & (F.col("invoice_type") == opts.invoice_type)).select(*BILL_KEY).distinct()
    covered = [t for _, types in opts.bill_classes for t in types]
    bill_ok = bills.groupBy(*BILL_KEY).agg(
        F.max(F.coalesce(F.col("bill_type_id").isin(covered), F.lit(False))).alias("_ok"))
    lines = regular_lines(bill_lines, opts).select(*BILL_KEY).distinct().withColumn("_lines", F.lit(True))
    j = keys.join(bill_ok, BILL_KEY, "left").join(lines, BILL_KEY, "left")
    reason = (F.when(F.col("_ok").isNull(), F.lit("NO_BILL"))
              .when(~F.col("_ok"), F.lit("IGNORED_TYPE"))
              .when(F.col("_lines").isNull(), F.lit("NO_LINES")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*BILL_KEY, "reason")


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Invoice keys delivered more than once: copies, whether all copies agree, smallest group."""
    others = [c for c in invoices.columns if c not in BILL_KEY]
    agree = [
        (F.count(c) == 0) | ((F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c)))
        for c in others
    ]
    same = agree[0]
    for a in agree[1:]:
        same = same & a
    return (
        invoices.groupBy(*BILL_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), same.alias("identical"),
             F.min("group_id").alias("group_id"))
        .filter(F.col("copies") > 1)
    )


def code_text_profile(bill_lines: DataFrame, revenue_codes: DataFrame) -> DataFrame:
    """Lines and amount per way of writing the revenue code (NULL, NOT_NUMERIC, ..., PLAIN)."""
    codes = revenue_codes.select(F.col("code_id").alias("_code"), F.lit(True).alias("_known"))
    classed = bill_lines.select("code_text", "amount", numeric_code(F.col("code_text")).alias("_code")) \
        .join(codes, "_code", "left")
    return classed.groupBy(text_class(F.col("code_text"), F.col("_known")).alias("text_class")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))


def unmapped_accounts(code_lines: DataFrame, accounts: DataFrame, region_map: DataFrame) -> DataFrame:
    """Billed accounts whose revenue cannot reach a ledger region, with their lines and amount."""
    per_account = code_lines.filter(F.col("in_lines") > 0).groupBy("company_id", "account_num").agg(
        F.sum("in_lines").alias("lines"), F.sum("in_amount").alias("amount"))
    acc = accounts.select("account_num", "source_region", F.lit(True).alias("_acc"))
    mapped = region_map.select("company_id", "source_region").distinct().withColumn("_map", F.lit(True))
    j = per_account.join(acc, "account_num", "left").join(mapped, ["company_id", "source_region"], "left")
    reason = (F.when(F.col("_acc").isNull(), F.lit("NO_ACCOUNT"))
              .when(F.col("source_region").isNull(), F.lit("NULL_REGION"))
              .when(F.col("_map").isNull(), F.lit("UNMAPPED_REGION")))
    return j.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "company_id", "account_num", "reason", "source_region", F.col("lines").cast("long"),
        F.col("amount").cast("long"))


def late_invoices(invoices: DataFrame, companies: DataFrame, opts: RunOptions) -> DataFrame:
    """Unprocessed invoices dated on or before their company's latest processed VAT date."""
    inv = invoices.join(companies.select("company_id", "company_name"), "company_name")
    cutoff = inv.filter(F.col("group_id") > 0).groupBy("company_id").agg(F.max("vat_date").alias("_cut"))
    return (
        inv.filter((F.col("group_id") == opts.source_group) & (F.col("invoice_type") == opts.invoice_type)
                   & F.col("vat_date").isNotNull())
        .join(cutoff, "company_id")
        .filter(F.col("vat_date") <= F.col("_cut"))
        .groupBy("company_id", "vat_date").agg(F.count(F.lit(1)).alias("late_invoices"))
    )


def parked_invoice_report(invoices: DataFrame, opts: RunOptions) -> DataFrame:
    """Rows in the parked group after parking, per company name and type, and how many moved now."""
    g, t = F.col("group_id"), F.col("invoice_type")
    moved = (g == opts.source_group) & t.isNotNull() & (t != opts.invoice_type)
    after = F.when(moved, F.lit(opts.parked_group)).otherwise(g)
    return (
        invoices.withColumn("_moved", moved).withColumn("_after", after)
        .filter(F.col("_after") == opts.parked_group)
        .groupBy("company_name", "invoice_type")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_moved")).alias("newly_parked"))
    )


def rule_table_audit(companies: DataFrame, revenue_criteria: DataFrame, region_map: DataFrame,
                     criteria_regions: DataFrame, discount_rules: DataFrame) -> DataFrame:
    """Rule-table rows that make lookups ambiguous or rules unreachable."""
    def issue(df, kind, key_text):
        return df.select(F.lit(kind).alias("kind"), "company_id", key_text.alias("key_text"),
                         F.col("rows").cast("long"))

    crit = revenue_criteria
    multiple = crit.groupBy("company_id", "code_id").agg(F.count(F.lit(1)).alias("rows")) \
        .filter(F.col("rows") > 1)
    bad_flag = crit.filter(~F.coalesce(F.col("in_ratio").isin("Y", "N"), F.lit(False))) \
        .groupBy("company_id", "code_id").agg(F.count(F.lit(1)).alias("rows"))
    no_rule = crit.filter(rule_of(F.col("criteria"), F.col("revenue_type")) == UNKNOWN_RULE) \
        .groupBy("company_id", "criteria", "revenue_type").agg(F.count(F.lit(1)).alias("rows"))
    multi_map = region_map.groupBy("company_id", "source_region").agg(
        F.count_distinct("region").alias("_regions"), F.count(F.lit(1)).alias("rows")) \
        .filter(F.col("_regions") > 1)
    multi_fixed = criteria_regions.groupBy("company_id", "criteria", "revenue_type").agg(
        F.count_distinct("region").alias("_regions"), F.count(F.lit(1)).alias("rows")) \
        .filter(F.col("_regions") > 1)
    repeated = discount_rules.groupBy("company_id", "discount_code_id", "charge_code_id") \
        .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    known = companies.select("company_id")
    unknown = None
    for name, df in (("revenue_criteria", crit), ("region_map", region_map),
                     ("criteria_regions", criteria_regions), ("discount_rules", discount_rules)):
        part = df.join(known, "company_id", "left_anti").groupBy("company_id") \
            .agg(F.count(F.lit(1)).alias("rows")).withColumn("_table", F.lit(name))
        unknown = part if unknown is None else unknown.unionByName(part)
    parts = [
        issue(multiple, "MULTIPLE_CRITERIA", F.col("code_id").cast("string")),
        issue(bad_flag, "BAD_RATIO_FLAG", F.col("code_id").cast("string")),
        issue(no_rule, "NO_RULE", F.concat_ws("/", F.col("criteria").cast("string"), F.col("revenue_type"))),
        issue(multi_map, "MULTIPLE_MAP", F.col("source_region")),
        issue(multi_fixed, "MULTIPLE_FIXED_REGION", F.col("criteria").cast("string")),
        issue(repeated, "REPEATED_RULE", F.concat_ws("/", F.col("discount_code_id").cast("string"),
                                                      F.coalesce(F.col("charge_code_id").cast("string"),
                                                                 F.lit("NULL")))),
        issue(unknown, "UNKNOWN_COMPANY", F.col("_table")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parameter_validity_audit(run_variables: DataFrame, opts: RunOptions) -> DataFrame:
    """Per (module, name): rows, rows in force at run_ts, the winning row, and overlaps."""
    ts = run_instant(opts)
    live = (F.col("effective_ts") <= ts) & (F.col("expired_ts").isNull() | (F.col("expired_ts") >= ts))
    counts = run_variables.groupBy("module", "name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(live).alias("effective_rows"))
    w = Window.partitionBy("module", "name").orderBy(
        F.col("effective_ts").desc(), F.col("int_value").asc_nulls_last(), F.col("str_value").asc_nulls_last())
    chosen = run_variables.filter(live).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1) \
        .select("module", "name", F.col("effective_ts").alias("chosen_effective_ts"),
                F.col("int_value").alias("chosen_int_value"), F.col("str_value").alias("chosen_str_value"))
    keys = [counts["module"].eqNullSafe(chosen["module"]), counts["name"].eqNullSafe(chosen["name"])]
    return counts.join(chosen, keys, "left").select(
        counts["module"], counts["name"], "total_rows", "effective_rows", "chosen_effective_ts",
        "chosen_int_value", "chosen_str_value", (F.col("effective_rows") > 1).alias("overlapping"))


def batch_trial_balance(headers: DataFrame, ledger: DataFrame, trail: DataFrame) -> DataFrame:
    """Per successful header: control total against ledger balances and the trail's sum."""
    ok = headers.filter(F.col("status") == "SUCCESS").select("group_id", "extraction_seq", "total_amount")
    sums = ledger.groupBy("group_id", "extraction_seq").agg(
        *[F.sum(c).alias(c) for c in ("orig", "post_specific", "post_general")])
    t = trail.groupBy("group_id", "extraction_seq").agg(F.sum("amount").alias("trail_amount"))
    j = ok.join(sums, ["group_id", "extraction_seq"], "left").join(t, ["group_id", "extraction_seq"], "left")
    z = F.lit(0)
    return j.select(
        "extraction_seq", "total_amount",
        *[F.coalesce(F.col(c), z).cast("long").alias(c) for c in ("orig", "post_specific", "post_general",
                                                                    "trail_amount")],
        (F.coalesce(F.col("post_general"), z) == F.col("total_amount")).alias("balanced"))


def region_revenue_summary(headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Published balances per company, VAT month and region over successful batches."""
    ok = headers.filter(F.col("status") == "SUCCESS").select(
        "group_id", "extraction_seq", "company_id", "vat_date")
    return ledger.join(ok, ["group_id", "extraction_seq"]).groupBy("company_id", "vat_date", "region").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("orig", "post_specific", "post_general")],
        F.count_distinct("group_id", "extraction_seq").alias("batches"))


def code_revenue_trend(batch_revenue: DataFrame) -> DataFrame:
    """Per company and code: the billed amount of each VAT month and the change from the previous one."""
    monthly = batch_revenue.filter(F.col("vat_date").isNotNull()).groupBy(
        "company_id", "code_id", "vat_date").agg(F.sum("amount").cast("long").alias("amount"))
    prev = F.lag("amount").over(Window.partitionBy("company_id", "code_id").orderBy("vat_date"))
    return monthly.withColumn("prev_amount", prev).withColumn(
        "change", F.col("amount") - F.col("prev_amount"))


def residual_report(headers: DataFrame, residuals: DataFrame, posted: DataFrame) -> DataFrame:
    """Per header: the reconciliation residual, its share of the total, and whether it was posted."""
    h = headers.select(*HEADER_COLUMNS)
    r = residuals.select(*[F.col(k).alias(f"_{k}") for k in BATCH_KEY], "residual")
    p = posted.select(*[F.col(k).alias(f"_p_{k}") for k in BATCH_KEY]).distinct().withColumn("_posted", F.lit(True))
    j = h.join(r, [h[k].eqNullSafe(r[f"_{k}"]) for k in BATCH_KEY], "left") \
        .join(p, [h[k].eqNullSafe(p[f"_p_{k}"]) for k in BATCH_KEY], "left")
    residual = F.coalesce(F.col("residual"), F.lit(0)).cast("long")
    return j.select(
        "extraction_seq", "status", "total_amount", residual.alias("residual"),
        F.when(F.col("total_amount") != 0, residual / F.col("total_amount")).alias("residual_share"),
        F.coalesce(F.col("_posted"), F.lit(False)).alias("posted"))


def discount_effectiveness(headers: DataFrame, batch_revenue: DataFrame, trail: DataFrame) -> DataFrame:
    """Per successful batch and discount code: billed against applied in the trail."""
    ok = headers.filter(F.col("status") == "SUCCESS").select("group_id", "extraction_seq")
    disc = batch_revenue.filter(F.col("revenue_type").isin("DS", "DG")) \
        .join(ok, ["group_id", "extraction_seq"], "left_semi")
    applied = trail.groupBy("group_id", "extraction_seq", F.col("discount_code_id").alias("code_id")).agg(
        F.sum("amount").alias("applied"), F.count(F.lit(1)).alias("trail_rows"))
    j = disc.join(applied, ["group_id", "extraction_seq", "code_id"], "left")
    a = F.coalesce(F.col("applied"), F.lit(0)).cast("long")
    return j.select("extraction_seq", "code_id", "revenue_type", F.col("amount").alias("billed"),
                    a.alias("applied"), (F.col("amount") - a).alias("gap"),
                    F.coalesce(F.col("trail_rows"), F.lit(0)).cast("long").alias("trail_rows"))


def invoice_register(invoices: DataFrame, headers: DataFrame, bills: DataFrame, companies: DataFrame,
                     opts: RunOptions) -> DataFrame:
    """Every invoice row with the number and status of the header that counts it, NULL where none does.

    Repeated rows are kept. If companies share a name, an invoice has one row per header that counts it.
    """
    counting = headers.join(companies.select("company_id", "company_name"), "company_id").select(
        F.col("group_id").alias("_group"), F.col("company_name").alias("_name"), F.col("bill_class").alias("_class"),
        F.col("vat_date").alias("_vat"), "extraction_seq", "status")
    classed = bills.select(*BILL_KEY, bill_class(F.col("bill_type_id"), opts.bill_classes).alias("bill_class")) \
        .filter(F.col("bill_class").isNotNull()).distinct()
    rows = invoices.join(classed, BILL_KEY, "left")
    same = [rows["group_id"] == F.col("_group"), rows["company_name"] == F.col("_name"), rows["bill_class"] == F.col("_class"),
            rows["vat_date"].eqNullSafe(F.col("_vat")), rows["invoice_type"] == opts.invoice_type]
    return rows.join(counting, same, "left").select(*invoices.columns, "extraction_seq", "status")


def region_ratio_drift(region_ratio: DataFrame) -> DataFrame:
    """How each region's share of a batch's pro-rata weights differs from its share one batch earlier.

    The earlier batch has the same company and bill class and the latest VAT date before.
    A region found in only one of the two has weight 0 in the other. A share is NULL where
    a batch's weights add up to 0.
    """
    series, weights = ["company_id", "bill_class"], region_ratio.filter(F.col("vat_date").isNotNull())
    batches = weights.groupBy(*BATCH_KEY).agg(F.sum("region_amount").alias("total"))
    along = Window.partitionBy(*series).orderBy("vat_date")
    batches = batches.withColumn("prev_vat_date", F.lag("vat_date").over(along)).withColumn("prev_total", F.lag("total").over(along))
    here = weights.select(*BATCH_KEY, "region", F.col("region_amount").alias("now"), F.lit(None).cast("long").alias("before"))
    earlier = weights.withColumnRenamed("vat_date", "prev_vat_date").join(
        batches.select(*BATCH_KEY, "prev_vat_date"), [*series, "prev_vat_date"]
    ).select(*BATCH_KEY, "region", F.lit(None).cast("long").alias("now"), F.col("region_amount").alias("before"))
    both = here.unionByName(earlier).groupBy(*BATCH_KEY, "region").agg(
        F.coalesce(F.sum("now"), F.lit(0)).alias("region_amount"), F.coalesce(F.sum("before"), F.lit(0)).alias("before"))

    def share(amount: str, total: str):
        return F.when(F.col(total) != 0, F.col(amount).cast("double") / F.col(total))

    return (
        both.join(batches, BATCH_KEY)
        .withColumn("share", share("region_amount", "total")).withColumn("prev_share", share("before", "prev_total"))
        .select(*BATCH_KEY, "region", "region_amount", "share", "prev_vat_date", "prev_share",
                (F.col("share") - F.col("prev_share")).alias("drift"))
    )


def discount_rule_coverage(batch_revenue: DataFrame, routed: DataFrame, charges: DataFrame) -> DataFrame:
    """Per company and billed discount, the batches that bill none of its charge codes.

    ``charges`` holds each discount's charge codes as an array. A discount without any is
    uncovered in all its batches. ``missing_charge_codes`` are those none of its batches bills.
    """
    billed = batch_revenue.groupBy(*BATCH_KEY).agg(F.collect_set("code_id").alias("codes"))
    rules = routed.select("company_id", "code_id", "rule").distinct()
    discounts = (
        batch_revenue.filter(F.col("revenue_type").isin("DS", "DG")).select(*BATCH_KEY, "code_id", "amount")
        .join(charges.withColumnRenamed("discount_code_id", "code_id"), ["company_id", "code_id"], "left")
        .join(billed, BATCH_KEY)
        .withColumn("charges", F.coalesce("charges", F.array().cast("array<int>")))
        .withColumn("met", F.array_intersect("charges", "codes"))
    )
    uncovered = F.size("met") == 0
    return (
        discounts.groupBy("company_id", "code_id", "charges")
        .agg(F.count(F.lit(1)).alias("batches"), F.count_if(uncovered).alias("uncovered_batches"),
             F.coalesce(F.sum(F.when(uncovered, F.col("amount"))), F.lit(0)).cast("long").alias("uncovered_amount"),
             F.array_distinct(F.flatten(F.collect_set("met"))).alias("met"))
        .join(rules, ["company_id", "code_id"], "left")
        .select("company_id", "code_id", "rule", "batches", "uncovered_batches", "uncovered_amount",
                F.array_sort(F.array_except("charges", "met")).alias("missing_charge_codes"))
    )
