"""What a run would have published had each account's revenue gone to its area on the VAT date."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.operators import revenue as V
from revalloc.plans.extraction import Extraction
from revalloc.session import materialize
from revalloc.settings import RunOptions
from revalloc.sources.billing import BillingTables
from revalloc.sources.schemas import BATCH_KEY


class ByAccount(Extraction):
    """An extraction that keeps line sums by account, so that accounts can be placed in more than one way."""

    @cached_property
    def tags(self) -> DataFrame:
        return self.cut(self.invoice_tags())

    @cached_property
    def account_sums(self) -> DataFrame:
        """Line sums per batch, code text and account, written once.

        Only code texts that the account-region totals need are split by account.
        """
        texts = V.account_region_texts(self.small("revenue_criteria")).withColumn("_regional", F.lit(True))
        lines = self.dated_code_lines.join(texts, "code_text", "left")
        return materialize(lines.groupBy(
            *BATCH_KEY, "code_text",
            F.when(F.col("_regional"), F.col("account_num")).alias("account_num"),
        ).agg(*[F.sum(c).alias(c) for c in V.LINE_SUMS]))

    @cached_property
    def region_sums(self) -> DataFrame:
        return V.by_source_region(self.account_sums, self.tables["accounts"])


class DatedAreas(ByAccount):
    """The extraction ``usual`` again, with accounts placed by their area on each batch's VAT date.

    What does not depend on areas is taken over, so that the bill lines are read only once.
    """

    SHARED = ("new_group", "batches", "open_headers", "account_sums", "text_totals", "code_totals", "_classified")

    def __init__(self, usual: ByAccount, account_areas: DataFrame):
        super().__init__(usual.tables, usual.opts, usual.history, usual.park)
        self.account_areas = account_areas
        for name in self.SHARED:
            setattr(self, name, getattr(usual, name))

    @cached_property
    def region_sums(self) -> DataFrame:
        return V.by_source_region(self.account_sums, self.tables["accounts"], self.account_areas)


def restate_account_moves(tables: BillingTables, account_areas: DataFrame, opts: RunOptions) -> DataFrame:
    """Every cell of either run's successful ledger: its general balance by present areas, by dated areas, and the change.

    A balance is NULL where that run has no such cell, and then counts as 0 in the change.
    """
    usual = ByAccount(tables, opts)
    none = F.lit(None).cast("long")

    def cells(run: Extraction, old, new) -> DataFrame:
        succeeded = run.headers.filter(F.col("status") == "SUCCESS")
        return run.ledger_final.join(succeeded, BATCH_KEY, "left_semi").select(
            *BATCH_KEY, "code_id", "region", old.alias("old_post_general"), new.alias("new_post_general"))

    balance = F.col("post_general")
    both = cells(usual, balance, none).unionByName(cells(DatedAreas(usual, account_areas), none, balance))
    return both.groupBy(*BATCH_KEY, "code_id", "region").agg(
        F.max("old_post_general").alias("old_post_general"), F.max("new_post_general").alias("new_post_general")
    ).withColumn("change", F.coalesce("new_post_general", F.lit(0)) - F.coalesce("old_post_general", F.lit(0)))
