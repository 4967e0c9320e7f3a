"""Runs write, commit and rerun as a data team relies on."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revalloc.plans import queries as Q
from revalloc.plans import runs
from revalloc.operators.revenue import rule_per_code
from revalloc.plans.extraction import Extraction
from revalloc.session import fresh_dir, is_local
from revalloc.sources.audit_store import AuditStore, carry_groups


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_run_commits_and_second_run_opens_nothing(spark, source):
    tables = Q.tables_of(spark, source)
    target = fresh_dir(spark, "test-run")
    first = runs.run_extraction(tables, target, Q.OPTS)
    assert first.count() > 0
    group = first.first().group_id
    store = AuditStore(spark, target)
    # invoices of the run moved to its group
    snap = store.current_invoices(tables["invoices"])
    assert snap.filter((F.col("group_id") == 0) & (F.col("invoice_type") == "IN")).count() == 0
    assert snap.filter(F.col("group_id") == group).count() > 0
    # balanced batches: posted residuals make post_general equal the control total
    ledger = store.published("ledger").groupBy("extraction_seq").agg(F.sum("post_general").alias("pg"))
    ok = first.filter(F.col("status") == "SUCCESS").join(ledger, "extraction_seq", "left")
    residual = store.published("findings").filter(F.col("kind") == "RESIDUAL_UNPOSTED") \
        .select("extraction_seq").distinct()
    unbalanced = ok.join(residual, "extraction_seq", "left_anti") \
        .filter(F.coalesce(F.col("pg"), F.lit(0)) != F.col("total_amount"))
    assert unbalanced.count() == 0
    second = runs.run_extraction(tables, target, Q.OPTS)
    assert second.count() == 0


def test_dry_run_equals_run_and_writes_nothing(spark, source):
    tables = Q.tables_of(spark, source)
    dry = runs.dry_run_extraction(tables, Q.OPTS)
    target = fresh_dir(spark, "test-dry")
    real = runs.run_extraction(tables, target, Q.OPTS)
    cols = [c for c in real.columns]
    assert sorted(dry.select(*cols).collect()) == sorted(real.select(*cols).collect())


def test_rerun_reproduces_amounts_and_invalidates(spark, source):
    tables = Q.tables_of(spark, source)
    target = fresh_dir(spark, "test-rerun")
    first = runs.run_extraction(tables, target, Q.OPTS)
    old = first.first().group_id
    headers = runs.rerun_group(tables, target, old, Q.OPTS)
    assert {r.status for r in headers.filter(F.col("group_id") == old).collect()} == {"INVALID"}
    new = headers.agg(F.max("group_id")).first()[0]
    assert new == old + 1
    key = ["company_id", "bill_class", "vat_date", "invoice_count", "total_amount"]
    before = sorted(first.select(*key).collect(), key=str)
    after = sorted(headers.filter(F.col("group_id") == new).select(*key).collect(), key=str)
    assert before == after
    # Cells may move only between a criteria-3 code and the residual cell (account-region
    # sums count invoices of any type, and only invoice-type rows move to the new group);
    # per batch the ledger still sums to the same amount.
    diff = runs.ledger_diff(AuditStore(spark, target), old, new)
    per_batch = diff.groupBy("company_id", "bill_class", "vat_date").agg(F.sum("change").alias("net"))
    assert per_batch.filter(F.col("net") != 0).count() == 0
    current = runs.current_ledger(AuditStore(spark, target))
    assert {r.group_id for r in current.select("group_id").distinct().collect()} == {new}


def test_restart_after_partial_write_has_no_duplicates(spark, source):
    tables = Q.tables_of(spark, source)
    target = fresh_dir(spark, "test-resume")
    store = AuditStore(spark, target)
    planned = runs.plan_run(tables, store, Q.OPTS)
    partial = planned.outputs()
    store.write_group("ledger", partial["ledger"], planned.new_group)
    assert store.published("ledger") is None  # no headers yet: nothing visible
    headers = runs.run_extraction(tables, target, Q.OPTS)
    clean_target = fresh_dir(spark, "test-clean")
    clean = runs.run_extraction(tables, clean_target, Q.OPTS)
    assert sorted(headers.collect()) == sorted(clean.collect())
    got = store.raw("ledger").drop("group_id").collect()
    want = AuditStore(spark, clean_target).raw("ledger").drop("group_id").collect()
    assert sorted(got) == sorted(want)


def test_each_cycle_takes_only_new_invoices(spark, source):
    tables, store = Q.tables_of(spark, source), AuditStore(spark, fresh_dir(spark, "test-cycles"))
    first = (F.col("vat_date") <= dt.date(2025, 6, 30)) & (F.col("bill_seq") % 4 != 0)
    early = tables.replace(invoices=tables["invoices"].filter(first))
    for given, when in ((early, (2025, 7, 15)), (tables, (2026, 1, 15)), (tables, (2026, 2, 15))):
        runs.run_extraction(given, store.root, Q.OPTS.with_(run_ts=dt.datetime(*when)))
    headers = store.headers()
    counts = {r.group_id: r.n for r in headers.groupBy("group_id").agg(F.sum("invoice_count").alias("n")).collect()}
    at_once = Q.discover_batches(spark, source).agg(F.sum("invoice_count")).first()[0]
    assert set(counts) == {109, 110}  # the third run finds nothing new
    assert sum(counts.values()) == at_once


def test_an_invoice_sent_again_or_corrected_keeps_its_group(spark):
    columns = "account_num string, bill_seq long, vat_date date, company_name string, invoice_type string, group_id int"
    moved = spark.createDataFrame([("A1", 1, 109)], "account_num string, bill_seq long, moved_to int")
    sent = spark.createDataFrame([("A1", 1, None, "C", "IN", 0), ("A1", 1, None, "Corrected", "IN", 0), ("A1", 2, None, "C", "IN", 0),
                                  ("A2", 1, None, "C", "IN", 101)], columns)
    assert sorted((r.account_num, r.bill_seq, r.group_id) for r in carry_groups(sent, moved).collect()) == [
        ("A1", 1, 109), ("A1", 1, 109), ("A1", 2, 0), ("A2", 1, 101)]


def test_a_run_stores_only_the_invoices_that_it_moves(spark, source):
    tables = Q.tables_of(spark, source)
    store = AuditStore(spark, fresh_dir(spark, "test-moves"))
    late = F.col("bill_seq") % 4 == 0
    for invoices in (tables["invoices"].filter(~late), tables["invoices"]):
        runs.run_extraction(tables.replace(invoices=invoices), store.root, Q.OPTS)
    new = tables["invoices"].filter(late & (F.col("group_id") == 0) & F.col("invoice_type").isNotNull())
    written = spark.read.parquet(f"{store.root}/invoice_groups").filter("group_id = 110")
    assert written.count() == new.select("account_num", "bill_seq").distinct().count() > 0


def test_rerun_without_invoices_changes_nothing(spark, source):
    target = fresh_dir(spark, "test-empty-rerun")
    first = runs.run_extraction(Q.tables_of(spark, source), target, Q.OPTS)
    tables = Q.tables_of(spark, source)
    tables = tables.replace(companies=tables["companies"].limit(0))
    after = runs.rerun_group(tables, target, 109, Q.OPTS)
    assert sorted(after.collect(), key=str) == sorted(first.collect(), key=str)


def batch_key(row):
    return row.company_id, row.bill_class, row.vat_date


def test_only_failed_batches_are_redone(spark, source):
    tables, target = Q.tables_of(spark, source), fresh_dir(spark, "test-failed")
    runs.run_extraction(tables, target, Q.OPTS)
    rows = runs.rerun_failed_batches(tables, target, 109, Q.OPTS).collect()
    replaced = sorted((batch_key(r) for r in rows if r.status == "INVALID"), key=str)
    assert replaced and replaced == sorted((batch_key(r) for r in rows if r.group_id == 110), key=str)
    assert len({batch_key(r) for r in rows}) == sum(r.status != "INVALID" for r in rows)


def test_missing_rule_values_come_last(spark):
    rules = spark.createDataFrame(
        [(2, 3002, None, None, "RE"), (2, 3002, None, 4, None), (2, 3002, "Y", 4, "RE")],
        "company_id int, code_id int, in_ratio string, criteria int, revenue_type string")
    row = rule_per_code(rules).first()
    assert (row.criteria, row.revenue_type, row.in_ratio) == (4, "RE", "Y")


def test_batching_does_not_read_bill_lines(spark, source):
    plan = Extraction(Q.tables_of(spark, source), Q.OPTS, checkpoints=False).batches._jdf.queryExecution().toString()
    assert "invoices.parquet" in plan and "bill_lines.parquet" not in plan


def test_only_local_sessions_go_without_a_shared_folder():
    assert is_local("local") and is_local("local[4]")
    assert not is_local("local-cluster[3,2,3000]") and not is_local("yarn") and not is_local("spark://host:7077")
