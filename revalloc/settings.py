"""Run options: every literal the allocation rules depend on, with its default.

The clock is never read inside the library; a run always receives ``run_ts``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RunOptions:
    """Options of one extraction run.

    ``bill_classes`` maps a bill class to the bill types it covers; bills of
    other types are ignored. ``rounding`` is ``"legacy"`` (the ledger's
    historical floating-point rounding) or ``"exact"``. ``on_missing_cell``
    decides what happens to a residual whose default cell does not exist:
    ``"skip"`` leaves it unposted with a warning, ``"insert"`` creates the cell.
    """

    run_ts: dt.datetime = dt.datetime(2026, 1, 15)
    source_group: int = 0
    new_group: int | None = None
    module: str = "REVPOST"
    bill_classes: tuple[tuple[str, tuple[int, ...]], ...] = (
        ("PERIODIC", (1, 3)),
        ("TERMINATION", (4, 7)),
    )
    invoice_type: str = "IN"
    regular_feed: int = -1
    parked_group: int = -1
    unassigned_region: str = "00"
    fixed_region_fallback: str = "0"
    seed_region: str = "01"
    default_region_prefix: str = "DEFAULT_REGION_"
    residual_code_prefix: str = "RESIDUAL_CODE_"
    residual_region_prefix: str = "RESIDUAL_REGION_"
    adjustment_name: str = "DISC_ADJ_REVENUE"
    rounding: str = "legacy"
    on_missing_cell: str = "skip"

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    @property
    def run_year2(self) -> int:
        return self.run_ts.year % 100

    def with_(self, **changes) -> "RunOptions":
        return replace(self, **changes)


DEFAULT_OPTIONS = RunOptions()


def run_instant(opts: RunOptions):
    """The run instant as a TIMESTAMP_NTZ literal, independent of any time zone setting."""
    from pyspark.sql import functions as F

    return F.lit(opts.run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
