"""Discounts: direct offsets by account region, then the ordered cascade of spreads.

Direct (criteria 3) discounts only add to ``post_specific`` and copy it to
``post_general``, so all of them are applied with one aggregate and one join.

Criteria-5 discounts are sequential within a batch: each sees the balances the
previous one left, and rounding keeps them from collapsing into one formula.
They are applied as a fold: per batch, the ordered list of its discounts is
folded with ``aggregate`` over the batch's array of ledger cells. A batch's
cells are bounded by its codes times their regions (rule-table sizes, not
billing volume), every batch folds in parallel in one pass, and the fold
carries the audit trail and the findings along with the balances. No driver
loop, no per-round job, and no lineage growing with the number of discounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revalloc.functions.money import share
from revalloc.operators import routing as R
from revalloc.operators.allocation import CELL_KEY, LEDGER_COLUMNS
from revalloc.settings import RunOptions
from revalloc.sources.schemas import BATCH_KEY

CELL_TYPE = "struct<code_id:int,region:string,orig:bigint,post_specific:bigint,post_general:bigint>"
TRAIL_TYPE = ("struct<discount_code_id:int,charge_code_id:int,region:string,"
              "amount:bigint,revenue_type:string>")
NOTE_TYPE = "struct<severity:string,kind:string,code_id:int,region:string,amount:bigint>"
TRAIL_COLUMNS = [*BATCH_KEY, "discount_code_id", "charge_code_id", "region", "amount", "revenue_type"]
NOTE_COLUMNS = [*BATCH_KEY, "severity", "kind", "code_id", "region", "amount"]


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"array<{type_ddl}>")


# ---------------------------------------------------------------- rule lookups

def direct_charge_codes(discount_rules: DataFrame) -> DataFrame:
    """Charge code of each direct discount: the smallest non-NULL one, and how many rules exist."""
    return (
        discount_rules.filter(F.col("charge_code_id").isNotNull())
        .groupBy("company_id", "discount_code_id")
        .agg(F.min("charge_code_id").alias("charge_code_id"), F.count(F.lit(1)).alias("rule_rows"))
    )


def spread_charge_codes(discount_rules: DataFrame) -> DataFrame:
    """Distinct non-NULL charge codes of each discount, as a sorted array."""
    return (
        discount_rules.filter(F.col("charge_code_id").isNotNull())
        .groupBy("company_id", "discount_code_id")
        .agg(F.array_sort(F.collect_set("charge_code_id")).alias("charges"))
    )


# ---------------------------------------------------------------- direct offsets

def direct_applications(routed: DataFrame, mapped: DataFrame, charges: DataFrame) -> DataFrame:
    """One application per (direct discount, source region with a ledger region)."""
    d = routed.filter(F.col("rule") == R.DIRECT_DISCOUNT).select(*BATCH_KEY, "code_id", "step")
    return (
        d.join(charges.withColumnRenamed("discount_code_id", "code_id"), ["company_id", "code_id"])
        .join(mapped.filter(F.col("region").isNotNull()), [*BATCH_KEY, "code_id"])
        .select(*BATCH_KEY, F.col("code_id").alias("discount_code_id"), "charge_code_id",
                "source_region", "region", "amount", "step")
    )


def offset_regional_discount(ledger: DataFrame, applications: DataFrame) -> DataFrame:
    """Add each region's direct discount to post_specific of its charge cell; copy it to post_general.

    Applications whose cell does not exist change nothing; orig never changes.
    """
    per_cell = applications.groupBy(
        *BATCH_KEY, F.col("charge_code_id").alias("code_id"), "region"
    ).agg(F.sum("amount").alias("_direct"))
    hit = F.col("_direct").isNotNull()
    new_ps = F.col("post_specific") + F.coalesce(F.col("_direct"), F.lit(0))
    return ledger.join(per_cell, CELL_KEY, "left").select(
        *CELL_KEY, "orig",
        new_ps.cast("long").alias("post_specific"),
        F.when(hit, new_ps).otherwise(F.col("post_general")).cast("long").alias("post_general"),
    )


def direct_trail(applications: DataFrame) -> DataFrame:
    """One trail row per direct application, offset or not."""
    return applications.select(
        *BATCH_KEY, "discount_code_id", "charge_code_id", "region", "amount",
        F.lit("DS").alias("revenue_type"),
    )


def direct_warnings(ledger: DataFrame, applications: DataFrame) -> DataFrame:
    """OVER_DISCOUNT after an application leaving post_specific below 0; NOT_OFFSET without a cell.

    Applications to one cell run in discount order, then source region order.
    """
    cells = ledger.select(*BATCH_KEY, F.col("code_id").alias("charge_code_id"), "region",
                          F.col("post_specific").alias("_before"))
    w = (Window.partitionBy(*BATCH_KEY, "charge_code_id", "region")
         .orderBy("step", "source_region").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    a = applications.join(cells, [*BATCH_KEY, "charge_code_id", "region"], "left")
    after = F.col("_before") + F.sum("amount").over(w)
    a = a.withColumn("_after", after)
    over = a.filter(F.col("_before").isNotNull() & (F.col("_after") < 0)).select(
        *BATCH_KEY, F.lit("WARNING").alias("severity"), F.lit("OVER_DISCOUNT").alias("kind"),
        F.col("discount_code_id").alias("code_id"), "region", F.col("_after").alias("amount"))
    missing = a.filter(F.col("_before").isNull()).select(
        *BATCH_KEY, F.lit("WARNING").alias("severity"), F.lit("NOT_OFFSET").alias("kind"),
        F.col("discount_code_id").alias("code_id"), "region", "amount")
    return over.unionByName(missing)


# ---------------------------------------------------------------- spreads

def spread_discounts(routed: DataFrame, charges: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Criteria-5 discounts of every batch with their charge codes and adjustment target."""
    s = routed.filter(F.col("rule") == R.SPREAD_DISCOUNT).select(
        *BATCH_KEY, "code_id", "revenue_type", "amount", "step")
    adj = adjustments.select(*BATCH_KEY, "code_id", "target_code_id",
                             F.lit(True).alias("is_adjustment"))
    return (
        s.join(charges.withColumnRenamed("discount_code_id", "code_id"), ["company_id", "code_id"], "left")
        .join(adj, [*BATCH_KEY, "code_id"], "left")
        .select(
            *BATCH_KEY, "step", "code_id", "revenue_type", "amount",
            F.coalesce(F.col("is_adjustment"), F.lit(False)).alias("is_adjustment"),
            "target_code_id",
            F.coalesce(F.col("charges"), F.array().cast("array<int>")).alias("charges"),
        )
    )


def _cell(code_id, region, orig, ps, pg) -> Column:
    return F.struct(
        code_id.cast("int").alias("code_id"), region.cast("string").alias("region"),
        orig.cast("long").alias("orig"), ps.cast("long").alias("post_specific"),
        pg.cast("long").alias("post_general"),
    )


def _note(severity: str, kind: str, code_id, region, amount) -> Column:
    return F.struct(
        F.lit(severity).alias("severity"), F.lit(kind).alias("kind"),
        code_id.cast("int").alias("code_id"), region.cast("string").alias("region"),
        amount.cast("long").alias("amount"),
    )


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a lambda has no local variables)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _apply_one(opts: RunOptions):
    """The fold step: apply discount ``d`` to the state (cells, trail, notes).

    Per-step values (the seeded cells, the base, whether the discount applies)
    and per-cell values (target, skipped, change) are each computed once.
    """

    def step(acc: Column, d: Column) -> Column:
        is_adj = d["is_adjustment"]
        is_ds = d["revenue_type"] == F.lit("DS")
        amount = d["amount"]
        target_code = d["target_code_id"]

        def balance(c):
            return F.when(is_ds, c["post_specific"]).otherwise(c["post_general"])

        cells0 = acc["cells"]
        seed = F.array(_cell(target_code, F.lit(opts.seed_region), F.lit(0), F.lit(0), F.lit(0)))
        need_seed = is_adj & target_code.isNotNull() & ~F.exists(
            cells0, lambda c: c["code_id"] == target_code)
        seeded = F.when(need_seed, F.concat(cells0, seed)).otherwise(cells0)

        def marked_cells(cells1):
            return F.transform(cells1, lambda c: F.struct(
                c.alias("cell"),
                F.array_contains(d["charges"], c["code_id"]).alias("target"),
                (~is_adj & is_ds & ((c["post_specific"] < 0) | (c["post_general"] < 0))).alias("skip"),
                (F.array_contains(d["charges"], c["code_id"])
                 & (c["post_specific"] > 0) & (c["post_general"] > 0)).alias("in_base"),
            ))

        def with_base(m):
            targets = F.filter(m, lambda x: x["target"])
            return F.struct(
                m.alias("marked"),
                F.size(targets).alias("n_targets"),
                F.aggregate(F.filter(m, lambda x: x["in_base"]), F.lit(0).cast("long"),
                            lambda s, x: s + balance(x["cell"])).alias("base"),
                (~is_adj & F.exists(targets, lambda x: ~x["skip"])).alias("needs_share"),
            )

        def finish(st):
            marked, n_targets, base = st["marked"], st["n_targets"], st["base"]
            zero_base = st["needs_share"] & (base == 0)
            applied = (n_targets > 0) & ~zero_base

            def change(c):
                return F.when(is_adj, amount).otherwise(share(balance(c), base, amount, opts.rounding))

            def with_change(ms):
                return F.transform(ms, lambda x: F.struct(
                    x["cell"].alias("cell"), x["target"].alias("target"), x["skip"].alias("skip"),
                    F.when(x["target"] & ~x["skip"], change(x["cell"])).cast("long").alias("change"),
                ))

            def apply(ch):
                def updated(x):
                    c, delta = x["cell"], x["change"]
                    after = balance(c) + delta
                    return _cell(c["code_id"], c["region"], c["orig"],
                                 F.when(is_ds, after).otherwise(c["post_specific"]),
                                 F.when(is_ds, after).otherwise(c["post_general"] + delta))

                hit = F.filter(ch, lambda x: x["target"] & ~x["skip"])
                cells2 = F.transform(ch, lambda x: F.when(
                    applied & x["target"] & ~x["skip"], updated(x)).otherwise(x["cell"]))
                trail_add = F.transform(hit, lambda x: F.struct(
                    d["code_id"].cast("int").alias("discount_code_id"),
                    x["cell"]["code_id"].cast("int").alias("charge_code_id"),
                    x["cell"]["region"].alias("region"),
                    x["change"].alias("amount"),
                    d["revenue_type"].alias("revenue_type"),
                ))
                none = _empty(NOTE_TYPE)
                notes_add = F.concat(
                    F.when(n_targets == 0, F.array(_note(
                        "ERROR", "NO_DISCOUNT_TARGET", d["code_id"], F.lit(None), amount))).otherwise(none),
                    F.when((n_targets > 0) & zero_base, F.array(_note(
                        "ERROR", "ZERO_DISCOUNT_BASE", d["code_id"], F.lit(None), amount))).otherwise(none),
                    F.when(applied, F.transform(
                        F.filter(ch, lambda x: x["target"] & x["skip"]),
                        lambda x: _note("WARNING", "SKIPPED_NEGATIVE", d["code_id"], x["cell"]["region"],
                                        x["cell"]["post_specific"]))).otherwise(none),
                    F.when(applied, F.transform(
                        F.filter(hit, lambda x: balance(x["cell"]) + x["change"] < 0),
                        lambda x: _note("WARNING", "OVER_DISCOUNT", d["code_id"], x["cell"]["region"],
                                        balance(x["cell"]) + x["change"]))).otherwise(none),
                )
                return F.struct(
                    cells2.alias("cells"),
                    F.when(applied, F.concat(acc["trail"], trail_add)).otherwise(acc["trail"]).alias("trail"),
                    F.concat(acc["notes"], notes_add).alias("notes"),
                )

            return _let(with_change(marked), apply)

        return _let(_let(marked_cells(seeded), with_base), finish)

    return step


def fold_discounts(ledger: DataFrame, discounts: DataFrame, opts: RunOptions, keep=None):
    """Apply each batch's discounts in step order to its cells.

    Returns (ledger, trail, notes). Batches without discounts keep their cells.
    ``keep`` may materialize the folded state, which the three results share.
    """
    cells = ledger.groupBy(*BATCH_KEY).agg(
        F.collect_list(_cell(F.col("code_id"), F.col("region"), F.col("orig"),
                             F.col("post_specific"), F.col("post_general"))).alias("cells"))
    discs = discounts.groupBy(*BATCH_KEY).agg(F.array_sort(F.collect_list(F.struct(
        "step", "code_id", "revenue_type", "amount", "is_adjustment", "target_code_id", "charges",
    ))).alias("discounts"))
    start = F.struct(
        F.coalesce(F.col("cells"), _empty(CELL_TYPE)).alias("cells"),
        _empty(TRAIL_TYPE).alias("trail"),
        _empty(NOTE_TYPE).alias("notes"),
    )
    folded = (
        discs.join(cells, BATCH_KEY, "left")
        .select(*BATCH_KEY, F.aggregate("discounts", start, _apply_one(opts)).alias("state"))
    )
    if keep is not None:
        folded = keep(folded)
    touched = (
        folded.select(*BATCH_KEY, F.explode("state.cells").alias("c"))
        .select(*BATCH_KEY, "c.*")
    )
    untouched = ledger.join(discounts.select(*BATCH_KEY).distinct(), BATCH_KEY, "left_anti")
    new_ledger = untouched.select(*LEDGER_COLUMNS).unionByName(touched.select(*LEDGER_COLUMNS))
    trail = folded.select(*BATCH_KEY, F.explode("state.trail").alias("t")).select(*BATCH_KEY, "t.*")
    notes = folded.select(*BATCH_KEY, F.explode("state.notes").alias("n")).select(*BATCH_KEY, "n.*")
    return new_ledger, trail, notes


def first_spread(discounts: DataFrame, revenue_type: str) -> DataFrame:
    """The first spread discount of the given type per batch by step, the adjustment discount excepted."""
    d = discounts.filter((F.col("revenue_type") == revenue_type) & ~F.col("is_adjustment"))
    w = Window.partitionBy(*BATCH_KEY).orderBy("step")
    return (
        d.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")
        .withColumn("is_adjustment", F.lit(False))
    )


def discount_base(ledger: DataFrame, discounts: DataFrame) -> DataFrame:
    """Per batch and spread discount over ``ledger``: its target cells and the base it prorates over.

    Targets are the cells of the discount's charge codes; the base sums the
    balance (post_specific for DS, post_general for DG) over targets whose two
    discounted balances are both above 0.
    """
    targets = discounts.select(*BATCH_KEY, "code_id", "revenue_type",
                               F.explode("charges").alias("charge_code_id"))
    cells = ledger.select(*BATCH_KEY, F.col("code_id").alias("charge_code_id"),
                          "post_specific", "post_general")
    hit = targets.join(cells, [*BATCH_KEY, "charge_code_id"])
    balance = F.when(F.col("revenue_type") == "DS", F.col("post_specific")).otherwise(F.col("post_general"))
    positive = (F.col("post_specific") > 0) & (F.col("post_general") > 0)
    sums = hit.groupBy(*BATCH_KEY, "code_id").agg(
        F.count(F.lit(1)).alias("target_cells"),
        F.sum(F.when(positive, balance).otherwise(0)).alias("base"),
    )
    return (
        discounts.select(*BATCH_KEY, "code_id").distinct()
        .join(sums, [*BATCH_KEY, "code_id"], "left")
        .select(*BATCH_KEY, "code_id",
                F.coalesce("target_cells", F.lit(0)).cast("long").alias("target_cells"),
                F.coalesce("base", F.lit(0)).cast("long").alias("base"))
    )


def seed_adjustment_target(ledger: DataFrame, adjustments: DataFrame, opts: RunOptions) -> DataFrame:
    """New zero cells (target code, region '01') for batches lacking any cell of the target code."""
    have = ledger.select(*BATCH_KEY, F.col("code_id").alias("target_code_id")).distinct()
    return (
        adjustments.filter(F.col("target_code_id").isNotNull())
        .select(*BATCH_KEY, "target_code_id").distinct()
        .join(have, [*BATCH_KEY, "target_code_id"], "left_anti")
        .select(*BATCH_KEY, F.col("target_code_id").alias("code_id"),
                F.lit(opts.seed_region).alias("region"),
                F.lit(0).cast("long").alias("orig"), F.lit(0).cast("long").alias("post_specific"),
                F.lit(0).cast("long").alias("post_general"))
    )
