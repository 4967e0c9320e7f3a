"""Incremental runs, reruns and what readers of the published tables see.

A run (``run_extraction``):

1. reads the inputs with fixed schemas and quarantines rejected rows;
2. gives every invoice the group that earlier runs moved it to;
3. parks non-invoices of the source group, discovers and numbers batches;
4. computes every batch at once (:class:`Extraction`);
5. writes the detail partitions of the new group, then the invoices that it
   moved, then the headers, which commit the run.

A run that stops midway leaves detail partitions without headers; readers
ignore them, and restarting with the same inputs recomputes the same group id
and overwrites those partitions. Pending headers of other groups are reported
(``STALE_PENDING``) and left alone, never processed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revalloc.operators import batching as B
from revalloc.operators import corrections as R
from revalloc.plans.extraction import Extraction
from revalloc.session import materialize
from revalloc.settings import RunOptions
from revalloc.sources.audit_store import AuditStore
from revalloc.sources.billing import BillingTables
from revalloc.sources.schemas import BATCH_KEY, DETAIL_OUTPUTS, HEADER_COLUMNS, OUTPUT_SCHEMAS


def stale_pending(history: DataFrame | None, new_group: int) -> DataFrame | None:
    """One STALE_PENDING warning per earlier header still pending, tagged with the new group."""
    if history is None:
        return None
    return history.filter(F.col("extraction_date").isNull() & (F.col("group_id") != new_group)).select(
        F.lit(new_group).cast("int").alias("group_id"), "extraction_seq",
        F.lit("WARNING").alias("severity"), F.lit("STALE_PENDING").alias("kind"),
        F.lit(None).cast("int").alias("code_id"), F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("long").alias("amount"),
    )


def plan_run(tables: BillingTables, store: AuditStore | None, opts: RunOptions) -> Extraction:
    """The extraction a run would perform against the store's current state.

    Invoices carry the groups that earlier runs gave them. What an earlier attempt at the
    same new group left behind does not count as history.
    """
    history = store.headers() if store is not None else None
    if history is not None:
        if opts.new_group is not None:
            history = history.filter(F.col("group_id") != opts.new_group)
        history = materialize(history)
        # Written once, since a run reads its invoices several times.
        tables = tables.replace(invoices=materialize(store.current_invoices(tables["invoices"], but=opts.new_group)))
    return Extraction(tables, opts, history=history, park=True)


def _metric(df: DataFrame, name: str, value) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("metric"), "value")


def run_summary(ext: Extraction, outputs: dict[str, DataFrame], headers: DataFrame,
                findings: DataFrame) -> DataFrame:
    """Counts of one run as (metric, value) rows, with a failure flag instead of an exit code."""
    inv = ext.tables["invoices"]
    src, new, kind = ext.opts.source_group, ext.new_group, ext.opts.invoice_type
    failed = F.count_if(F.col("status") == "FAILED")
    parts = [
        _metric(headers, "batches", F.count(F.lit(1))),
        _metric(headers, "batches_failed", failed),
        *[_metric(outputs[n].filter(F.col("group_id") == new), f"{n}_rows", F.count(F.lit(1)))
          for n in ("batch_revenue", "region_ratio", "ledger", "discount_trail")],
        _metric(findings, "findings_errors", F.count_if(F.col("severity") == "ERROR")),
        _metric(findings, "findings_warnings", F.count_if(F.col("severity") == "WARNING")),
        _metric(inv, "invoices_parked", F.count_if(
            (F.col("group_id") == src) & F.col("invoice_type").isNotNull() & (F.col("invoice_type") != kind))),
        _metric(inv, "invoices_stamped", F.count_if((F.col("group_id") == src) & (F.col("invoice_type") == kind))),
        _metric(headers, "any_failed", F.when(failed > 0, 1).otherwise(0)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _closed_findings(ext: Extraction, history: DataFrame | None) -> DataFrame:
    findings = ext.findings
    stale = stale_pending(history, ext.new_group)
    return findings if stale is None else findings.unionByName(stale)


def dry_run_extraction(tables: BillingTables, opts: RunOptions, store: AuditStore | None = None) -> DataFrame:
    """The headers a run would write; nothing is written and no invoice moves."""
    return plan_run(tables, store, opts).headers


def run_extraction(tables: BillingTables, target: str, opts: RunOptions,
                   supersedes: DataFrame | None = None, only: DataFrame | None = None) -> DataFrame:
    """Run one incremental extraction into ``target``; returns the headers it committed.

    ``supersedes`` holds earlier headers that those of this run replace. With ``only``
    the run is limited to the batches of these headers.
    """
    spark = tables.spark
    store = AuditStore(spark, target)
    ext = plan_run(tables, store, opts)
    if only is not None:
        # Written once too: finding them takes a join with all bills.
        chosen = materialize(B.invoices_of_batches(
            ext.tables["invoices"], ext.tables["bills"], ext.tables["companies"], only, opts))
        ext = Extraction(ext.tables.replace(invoices=chosen), opts.with_(new_group=ext.new_group),
                         history=ext.history, park=True)
    headers = ext.headers
    if headers.isEmpty():
        return headers
    group = ext.new_group
    outputs = ext.outputs()
    outputs["findings"] = _closed_findings(ext, ext.history)
    store.write_group("quarantine", tables.rejected(), group)
    store.write_group("run_summary", run_summary(ext, outputs, headers, outputs["findings"]), group)
    publish(store, outputs, headers, group, supersedes=supersedes,
            moved=B.moved_invoices(ext.tables["invoices"], ext.opts, group))
    # The headers as committed; a materialized copy, so a later rewrite of the
    # group's partition (an invalidation) does not change what was returned.
    return headers.select(*HEADER_COLUMNS)


def publish(store: AuditStore, outputs: dict[str, DataFrame], headers: DataFrame, group: int,
            moved: DataFrame | None = None, supersedes: DataFrame | None = None) -> None:
    """Write one group's outputs: detail partitions, then the moved invoices, then the headers.

    Each write replaces that group's partition, so repeating it is harmless.
    """
    for name in DETAIL_OUTPUTS:
        store.write_group(name, outputs[name], group)
    if moved is not None:
        store.write_group("invoice_groups", moved, group)
    if supersedes is not None:
        store.write_group("superseded", supersedes.select(F.col("group_id").alias("old_group"), "extraction_seq"), group)
    store.write_group("batches", headers, group)


def table_counts(store: AuditStore) -> DataFrame:
    """Rows read back per output table and group (tables a group left empty have no row)."""
    parts = []
    for name in ("batches", *DETAIL_OUTPUTS):
        df = store.raw(name)
        if df is not None:
            parts.append(df.groupBy("group_id").agg(F.count(F.lit(1)).alias("rows_read"))
                         .select(F.lit(name).alias("table_name"), "group_id", "rows_read"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_diff(store: AuditStore, old_group: int, new_group: int) -> DataFrame:
    """Cell by cell, how the successful ledger of ``new_group`` differs from that of ``old_group``.

    Cells are matched by batch key (company, bill class, VAT date), code and
    region, since batch numbers change between runs.
    """
    key = [*BATCH_KEY, "code_id", "region"]

    def side(group: int, label: str) -> DataFrame:
        # A group publishes ledger rows only for batches that succeeded when it ran,
        # so its whole ledger partition is its successful ledger, even once invalidated.
        ok = store.headers().filter(F.col("group_id") == group) \
            .select("group_id", "extraction_seq", *BATCH_KEY)
        return store.raw("ledger").join(ok, ["group_id", "extraction_seq"]) \
            .select(*key, F.col("post_general").alias(label))

    old, new = side(old_group, "old_post_general"), side(new_group, "new_post_general")
    j = old.join(new, [old[k].eqNullSafe(new[k]) for k in key], "full_outer")
    return j.select(
        *[F.coalesce(old[k], new[k]).alias(k) for k in key],
        "old_post_general", "new_post_general",
        (F.coalesce(F.col("new_post_general"), F.lit(0)) - F.coalesce(F.col("old_post_general"), F.lit(0)))
        .alias("change"))


def rerun_group(tables: BillingTables, target: str, group: int, opts: RunOptions) -> DataFrame:
    """Redo every batch of a past group under a new group, whose headers supersede the old ones.

    Returns every header after the rerun. Without anything to redo nothing changes.
    """
    store = AuditStore(tables.spark, target)
    old = store.headers().filter(F.col("group_id") == group)
    run_extraction(tables, target, opts.with_(source_group=group, new_group=None), supersedes=old)
    return materialize(store.headers().select(*HEADER_COLUMNS))


def rerun_failed_batches(tables: BillingTables, target: str, group: int, opts: RunOptions) -> DataFrame:
    """Redo only the FAILED batches of a group under a new group; returns every header afterwards.

    Successful batches keep their headers, their audit rows and their invoices.
    """
    store = AuditStore(tables.spark, target)
    failed = materialize(store.headers().filter((F.col("group_id") == group) & (F.col("status") == "FAILED")))
    if not failed.isEmpty():
        run_extraction(tables, target, opts.with_(source_group=group, new_group=None), supersedes=failed, only=failed)
    return materialize(store.headers().select(*HEADER_COLUMNS))


def apply_corrections(tables: BillingTables, delivered: DataFrame, target: str, group: int, opts: RunOptions) -> DataFrame:
    """Take in invoices sent again and redo only those batches of ``group`` that their corrections touch.

    Touched are batches that a changed invoice left or joined. Their headers are superseded by those
    of a new group, and only their invoices move there; a batch without invoices left gets no new
    header. Applying a delivery again changes nothing. Later runs expect the corrected invoices
    among their inputs (:func:`~revalloc.operators.corrections.merge_delivery`). Returns every header.
    """
    store, redo = AuditStore(tables.spark, target), opts.with_(source_group=group, new_group=None)
    changed = R.changed_invoices(materialize(store.current_invoices(tables["invoices"])), delivered)
    touched = materialize(R.touched_batches(changed, tables["bills"], tables.small("companies"), redo))
    if not touched.isEmpty():
        old = store.headers().filter((F.col("group_id") == group) & (F.col("status") != "INVALID"))
        old = materialize(old.join(touched, [old[k].eqNullSafe(touched[k]) for k in BATCH_KEY], "left_semi"))
        merged = tables.replace(invoices=R.merge_delivery(tables["invoices"], delivered))
        if run_extraction(merged, target, redo, supersedes=old, only=touched).isEmpty():
            store.withdraw(old, group)
    return materialize(store.headers().select(*HEADER_COLUMNS))


def current_ledger(store: AuditStore) -> DataFrame:
    """Published ledger rows whose header succeeded; superseded, failed and pending groups drop out."""
    ledger, headers = store.raw("ledger"), store.headers()
    ok = headers.filter(F.col("status") == "SUCCESS").select("group_id", "extraction_seq")
    cols = [f.name for f in OUTPUT_SCHEMAS["ledger"].fields]
    return ledger.join(ok, ["group_id", "extraction_seq"], "left_semi").select(*cols)
