"""One extraction over all batches of a source group, composed from the operators.

:class:`Extraction` builds every intermediate as a lazy DataFrame, on first
use. Only three scalars ever reach the driver: the new group id, the year and
suffix marks of earlier batch numbers, and the adjustment setting.

The heavy part is the join of bill lines with invoices and bills; it is shared
by the code totals and the account-region totals. With checkpoints on (the
default), its batch-grain results are computed in one job and written to the
shared folder, and so are a few later results that many others read, so no
later step rescans the bill lines or re-plans the whole run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.operators import allocation as A
from revalloc.operators import batching as B
from revalloc.operators import checks as C
from revalloc.operators import closing as K
from revalloc.operators import discounts as D
from revalloc.operators import parameters as P
from revalloc.operators import revenue as V
from revalloc.operators.routing import ROUTE_COLUMNS, route_rules
from revalloc.session import materialize
from revalloc.settings import RunOptions
from revalloc.sources.billing import BillingTables
from revalloc.sources.schemas import BATCH_KEY, OUTPUT_SCHEMAS

class Extraction:
    """All results of one run, as lazy DataFrames keyed by batch.

    Without ``by_region`` only code totals and what follows from them are to be had;
    the accounts are then never read.
    """

    def __init__(self, tables: BillingTables, opts: RunOptions, history: DataFrame | None = None,
                 park: bool = True, checkpoints: bool = True, by_region: bool = True):
        self.tables = tables
        self.opts = opts
        self.history = history
        self.park = park
        self.checkpoints = checkpoints
        self.by_region = by_region

    def cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a batch-grain result that several later results read.

        Cutting here keeps every later plan small: it starts from a few
        materialized tables instead of re-planning the whole run.
        """
        return materialize(df) if self.checkpoints else df

    # ------------------------------------------------------------ inputs
    @cached_property
    def invoices(self) -> DataFrame:
        inv = self.tables["invoices"]
        return B.park_non_invoices(inv, self.opts) if self.park else inv

    @cached_property
    def new_group(self) -> int:
        if self.opts.new_group is not None:
            return self.opts.new_group
        return B.next_group_id(self.invoices, self.history).first()["group_id"]

    def small(self, name: str) -> DataFrame:
        return self.tables.small(name)

    # ------------------------------------------------------------ batching
    def invoice_tags(self) -> DataFrame:
        taken = self.invoices.filter(F.col("group_id") == self.opts.source_group)
        bills = B.bills_of(taken, self.tables["bills"]) if self.checkpoints else self.tables["bills"]
        return B.invoice_tags(taken, bills, self.small("companies"), self.opts)

    @cached_property
    def tags(self) -> DataFrame:
        """The invoice tags, written once: batches are counted from them and bill lines joined with them.

        Their known size lets a run over few invoices send them to the lines instead of shuffling those.
        They learn their accounts' regions before lines meet them, since there are far fewer bills than lines.
        """
        tags = self.invoice_tags()
        return self.cut(V.bill_regions(tags, self.tables["accounts"]) if self.by_region else tags)

    @cached_property
    def numbered(self) -> DataFrame:
        return B.number_batches(self.batches, self.opts, self.history)

    @cached_property
    def open_headers(self) -> DataFrame:
        return self.cut(B.open_batches(self.numbered, self.new_group))

    @cached_property
    def batch_ids(self) -> DataFrame:
        """Batch key to (group_id, extraction_seq)."""
        return self.open_headers.select(*BATCH_KEY, "group_id", "extraction_seq")

    # ------------------------------------------------------------ line totals
    @cached_property
    def code_lines(self) -> DataFrame:
        return B.bill_code_lines(self.tables["bill_lines"], self.tags, self.opts)

    @cached_property
    def dated_code_lines(self) -> DataFrame:
        """Line sums of batches: lines of invoices without a VAT date belong to no batch."""
        return self.code_lines.filter(F.col("vat_date").isNotNull())

    @cached_property
    def region_sums(self) -> DataFrame:
        """Line sums per batch, code text and account region, from one pass over the bill lines."""
        return V.sums_by_region(self.dated_code_lines, V.account_region_texts(self.small("revenue_criteria")))

    @cached_property
    def _dated_lines(self) -> DataFrame:
        """Line sums per batch, code text and account region.

        The size of what is written follows batches, codes and regions, not the number of accounts.
        """
        if not self.by_region:
            return self.cut(self.dated_code_lines.groupBy(*BATCH_KEY, "code_text").agg(
                *[F.sum(c).alias(c) for c in V.LINE_SUMS]))
        return self.cut(self.region_sums)

    @cached_property
    def batches(self) -> DataFrame:
        return self.cut(B.discover_batches(self.tags))

    @cached_property
    def text_totals(self) -> DataFrame:
        return (
            self._dated_lines.groupBy(*BATCH_KEY, "code_text")
            .agg(F.sum("in_amount").alias("amount"), F.sum("in_lines").alias("lines"))
            .filter(F.col("lines") > 0)
        )

    @cached_property
    def regional_lines(self) -> DataFrame:
        if not self.by_region:
            raise ValueError("totals by account region need by_region=True")
        return self._dated_lines.filter("located").select(
            *BATCH_KEY, "code_text", "source_region", F.col("any_amount").alias("amount"))

    # ------------------------------------------------------------ revenue
    @cached_property
    def code_totals(self) -> DataFrame:
        return V.revenue_by_code(self.text_totals, self.small("revenue_codes"))

    @cached_property
    def control_totals(self) -> DataFrame:
        return V.batch_control_total(self.batches, self.code_totals)

    @cached_property
    def _classified(self) -> DataFrame:
        """Classified codes with their rule and step, written once for everything after."""
        classified = V.classify_revenue(
            self.code_totals, V.rule_per_code(self.small("revenue_criteria")))
        steps = route_rules(classified).select(*BATCH_KEY, "code_id", "rule", "step")
        return self.cut(classified.join(steps, [*BATCH_KEY, "code_id"], "left"))

    @cached_property
    def batch_revenue(self) -> DataFrame:
        return self._classified.select(
            *BATCH_KEY, "code_id", "code_name", "amount", "criteria", "in_ratio", "revenue_type")

    @cached_property
    def region_ratio(self) -> DataFrame:
        return V.region_ratio_base(self.batch_revenue)

    @cached_property
    def regional(self) -> DataFrame:
        return V.revenue_by_account_region(self.regional_lines, self.batch_revenue)

    @cached_property
    def mapped(self) -> DataFrame:
        return self.cut(V.map_ledger_region(self.regional, self.small("region_map")))

    @cached_property
    def params(self) -> DataFrame:
        return P.effective_parameters(self.small("run_variables"), self.opts)

    @cached_property
    def defaults(self) -> DataFrame:
        return P.company_defaults(self.batches, self.params, self.opts)

    @cached_property
    def adjustment_pair(self):
        return P.adjustment_pair(self.small("run_variables"), self.opts)

    @cached_property
    def adjustments(self) -> DataFrame:
        return P.adjustment_rules(self.batch_revenue, self.adjustment_pair)

    @cached_property
    def routed(self) -> DataFrame:
        return self._classified.filter(F.col("criteria").isNotNull())

    # ------------------------------------------------------------ allocation
    @cached_property
    def fixed(self) -> DataFrame:
        return A.fixed_regions(self.small("criteria_regions"))

    @cached_property
    def postings(self) -> DataFrame:
        return A.all_postings(self.routed, self.region_ratio, self.defaults, self.mapped,
                              self.fixed, self.opts)

    @cached_property
    def ledger_allocated(self) -> DataFrame:
        return self.cut(A.cells_from_postings(self.postings))

    # ------------------------------------------------------------ discounts
    @cached_property
    def direct_charges(self) -> DataFrame:
        return D.direct_charge_codes(self.small("discount_rules"))

    @cached_property
    def direct_applications(self) -> DataFrame:
        return D.direct_applications(self.routed, self.mapped, self.direct_charges)

    @cached_property
    def ledger_offset(self) -> DataFrame:
        return D.offset_regional_discount(self.ledger_allocated, self.direct_applications)

    @cached_property
    def spreads(self) -> DataFrame:
        return D.spread_discounts(self.routed, D.spread_charge_codes(self.small("discount_rules")),
                                  self.adjustments)

    @cached_property
    def _cascade(self):
        return D.fold_discounts(self.cut(self.ledger_offset), self.spreads, self.opts, keep=self.cut)

    @property
    def ledger_cascade(self) -> DataFrame:
        return self._cascade[0]

    @property
    def spread_trail(self) -> DataFrame:
        return self._cascade[1]

    @property
    def spread_notes(self) -> DataFrame:
        return self._cascade[2]

    @cached_property
    def discount_trail(self) -> DataFrame:
        return D.direct_trail(self.direct_applications).select(*D.TRAIL_COLUMNS) \
            .unionByName(self.spread_trail.select(*D.TRAIL_COLUMNS))

    # ------------------------------------------------------------ closing
    @cached_property
    def residuals(self) -> DataFrame:
        return K.reconcile_batches(self.control_totals, self.ledger_cascade)

    @cached_property
    def _posted(self):
        ledger, findings, posted = K.post_residual(self.ledger_cascade, self.residuals, self.defaults,
                                                   self.opts)
        return self.cut(ledger), findings, posted

    @property
    def ledger_final(self) -> DataFrame:
        return self._posted[0]

    @property
    def residual_findings(self) -> DataFrame:
        return self._posted[1]

    @property
    def residual_posted(self) -> DataFrame:
        return self._posted[2]

    @cached_property
    def allocation_findings(self) -> DataFrame:
        return C.check_allocation_inputs(self.routed, self.region_ratio, self.regional, self.mapped,
                                         self.defaults)

    @cached_property
    def discount_input_findings(self) -> DataFrame:
        spread_errors = self.spread_notes.filter(F.col("severity") == "ERROR")
        return C.check_discount_rules(self.routed, self.direct_charges, self.adjustment_pair[0]) \
            .unionByName(spread_errors.select(*C.FINDING_COLUMNS))

    @cached_property
    def discount_warnings(self) -> DataFrame:
        spread_warnings = self.spread_notes.filter(F.col("severity") == "WARNING")
        return D.direct_warnings(self.ledger_allocated, self.direct_applications) \
            .unionByName(spread_warnings.select(*C.FINDING_COLUMNS))

    @cached_property
    def batch_key_findings(self) -> DataFrame:
        """Every check of every batch, keyed by batch."""
        return C.union_all([
            C.check_missing_criteria(self.batch_revenue, self.text_totals),
            C.check_region_coded_names(self.batch_revenue, self.small("ledger_regions")),
            C.check_ambiguous_discounts(self.batch_revenue, self.direct_charges),
            C.check_unknown_rule(self.routed),
            self.allocation_findings,
            self.discount_input_findings,
            self.discount_warnings,
            self.residual_findings,
        ]).select(*C.FINDING_COLUMNS)

    @cached_property
    def findings(self) -> DataFrame:
        """Findings with the batch's group and number instead of its key."""
        keyed = self.batch_key_findings.join(self.batch_ids, BATCH_KEY).select(
            "group_id", "extraction_seq", "severity", "kind", "code_id", "region", "amount")
        groups = self.open_headers.select("group_id", "extraction_seq")
        company = C.check_unknown_company(self.open_headers, self.small("companies")).join(groups, "extraction_seq").select(
            "group_id", "extraction_seq", "severity", "kind", "code_id", "region", "amount")
        return self.cut(keyed.unionByName(company))

    @cached_property
    def headers(self) -> DataFrame:
        """Closed headers of this run."""
        return self.cut(K.close_batches(self.open_headers, self.control_totals, self.findings, self.opts))

    # ------------------------------------------------------------ published rows
    def _with_ids(self, df: DataFrame, name: str, success_only: bool) -> DataFrame:
        ids = self.headers.select(*BATCH_KEY, "group_id", "extraction_seq", "status")
        if success_only:
            ids = ids.filter(F.col("status") == "SUCCESS")
        cols = [f.name for f in OUTPUT_SCHEMAS[name].fields]
        out = df.join(ids.drop("status"), BATCH_KEY)
        return out.select(*[F.col(c).cast(OUTPUT_SCHEMAS[name][c].dataType) for c in cols])

    def outputs(self) -> dict[str, DataFrame]:
        """The five detail outputs as published: failed batches keep only revenue rows and findings."""
        return {
            "batch_revenue": self._with_ids(self.batch_revenue, "batch_revenue", False),
            "region_ratio": self._with_ids(self.region_ratio, "region_ratio", True),
            "ledger": self._with_ids(self.ledger_final, "ledger", True),
            "discount_trail": self._with_ids(self.discount_trail, "discount_trail", True),
            "findings": self.findings.select(
                *[F.col(f.name).cast(f.dataType) for f in OUTPUT_SCHEMAS["findings"].fields]),
        }

    def route_view(self) -> DataFrame:
        return self.routed.select(*ROUTE_COLUMNS)
