"""Past groups, late lines, the invoice register and exports, on a small made-up billing world."""

import datetime as dt
import re

import pytest

from revalloc.operators import batching, reports
from revalloc.plans import past_groups, runs
from revalloc.plans.extraction import Extraction
from revalloc.session import fresh_dir
from revalloc.settings import RunOptions
from revalloc.sources.audit_store import AuditStore
from revalloc.sources.schemas import DETAIL_OUTPUTS, HEADER_COLUMNS

from example_tables import RUN_TS, VAT, base_rows, make_tables

OPTS = RunOptions(run_ts=RUN_TS)
MARCH = dt.date(2024, 3, 31)


@pytest.fixture(scope="module")
def rows():
    """Accounts of groups 3, 5 and 0; one bill repeats, one invoice is a credit note, one has no bill."""
    rows = base_rows()
    rows["invoices"] = [
        ("A1", 1, VAT, "CO_2", "IN", 3), ("A2", 1, VAT, "CO_2", "IN", 5), ("A2", 1, VAT, "CO_2", "IN", 5),
        ("A3", 1, MARCH, "CO_2", "IN", 5), ("A3", 2, MARCH, "CO_2", "CN", 5), ("A1", 2, VAT, "CO_2", "IN", 0), ("A9", 1, VAT, "CO_2", "IN", 3),
    ]
    rows["bills"] += [("A3", 2, 1), ("A1", 2, 4)]
    rows["bill_lines"] += [("A3", 2, -1, "300", 77), ("A1", 2, -1, "400", 500)]
    return rows


def test_backfill_equals_one_run_per_group(spark, rows):
    tables = make_tables(spark, rows)
    at_once, in_turn = (AuditStore(spark, fresh_dir(spark, name)) for name in ("at-once", "in-turn"))
    past_groups.backfill_past_groups(tables, at_once.root, OPTS)
    for group in (3, 5):
        runs.run_extraction(tables, in_turn.root, OPTS.with_(source_group=group, new_group=group))
    headers = sorted(at_once.headers().select(*HEADER_COLUMNS).collect())
    assert [(h.group_id, h.extraction_seq, h.vat_date, h.invoice_count) for h in headers] == [
        (3, "24-0000001", VAT, 1), (5, "24-0000002", VAT, 2), (5, "24-0000003", MARCH, 1)]
    assert headers == sorted(in_turn.headers().select(*HEADER_COLUMNS).collect())
    for name in DETAIL_OUTPUTS:
        assert sorted(at_once.raw(name).collect(), key=str) == sorted(in_turn.raw(name).collect(), key=str), name
    assert past_groups.backfill_past_groups(tables, at_once.root, OPTS).count() == 0


def test_late_lines_show_in_the_audit_and_change_nothing_published(spark, rows):
    late = dict(rows, bill_lines=[*rows["bill_lines"], ("A1", 1, -1, "400", 11), ("A1", 1, -1, "600", 5), ("A2", 1, -1, "600", 7)])
    store = AuditStore(spark, fresh_dir(spark, "audited"))
    past_groups.backfill_past_groups(make_tables(spark, rows), store.root, OPTS)
    before = sorted(store.raw("batch_revenue").collect())
    unchanged = past_groups.audit_published_totals(make_tables(spark, rows), store, OPTS).collect()
    assert len(unchanged) == len(before) and not any(r.change for r in unchanged)
    found = past_groups.audit_published_totals(make_tables(spark, late), store, OPTS).filter("change != 0").collect()
    # The second batch has the invoice of A2 twice.
    assert sorted((r.extraction_seq, r.code_id, r.published_amount, r.current_amount) for r in found) == [
        ("24-0000001", 400, 7000, 7011), ("24-0000001", 600, 0, 5), ("24-0000002", 600, 10000, 10014)]
    assert sorted(store.raw("batch_revenue").collect()) == before


def test_register_names_the_header_of_each_invoice(spark, rows):
    tables, store = make_tables(spark, rows), AuditStore(spark, fresh_dir(spark, "registered"))
    headers = past_groups.backfill_past_groups(tables, store.root, OPTS)
    found = reports.invoice_register(tables["invoices"], headers, tables["bills"], tables["companies"], OPTS).collect()
    assert sorted((r.account_num, r.bill_seq, r.extraction_seq) for r in found) == sorted([
        ("A1", 1, "24-0000001"), ("A2", 1, "24-0000002"), ("A2", 1, "24-0000002"), ("A3", 1, "24-0000003"),
        ("A3", 2, None), ("A1", 2, None), ("A9", 1, None)])


def test_drift_of_regions_that_appear_and_vanish(spark):
    day = [dt.date(2024, m, 28) for m in (1, 2, 3)]
    weights = spark.createDataFrame(
        [(2, "PERIODIC", day[0], "01", 30), (2, "PERIODIC", day[0], "02", 10), (2, "PERIODIC", day[1], "01", 50), (2, "PERIODIC", day[1], "03", 50),
         (2, "PERIODIC", day[2], "01", 5), (2, "PERIODIC", day[2], "02", -5), (2, "PERIODIC", None, "01", 9), (3, "PERIODIC", day[1], "01", 1)],
        "company_id int, bill_class string, vat_date date, region string, region_amount long")
    found = {(r.company_id, r.vat_date, r.region): (r.region_amount, r.share, r.prev_vat_date, r.prev_share, r.drift)
             for r in reports.region_ratio_drift(weights).collect()}
    assert found == {
        (2, day[0], "01"): (30, 0.75, None, None, None), (2, day[0], "02"): (10, 0.25, None, None, None),
        (2, day[1], "01"): (50, 0.5, day[0], 0.75, -0.25), (2, day[1], "02"): (0, 0.0, day[0], 0.25, -0.25),
        (2, day[1], "03"): (50, 0.5, day[0], 0.0, 0.5),
        (2, day[2], "01"): (5, None, day[1], 0.5, None), (2, day[2], "02"): (-5, None, day[1], 0.0, None),
        (2, day[2], "03"): (0, None, day[1], 0.5, None), (3, day[1], "01"): (1, 1.0, None, None, None)}


def test_coverage_of_discounts_by_billed_charge_codes(spark):
    key, other = (2, "PERIODIC", VAT), (2, "PERIODIC", MARCH)
    revenue = spark.createDataFrame(
        [(*key, 150, -10, "DS"), (*key, 200, 5, "RE"), (*other, 150, -7, "DS"), (*other, 300, 5, "RE"), (*other, 161, -3, "DG")],
        "company_id int, bill_class string, vat_date date, code_id int, amount long, revenue_type string")
    routed = spark.createDataFrame([(2, 150, "SPREAD_DISCOUNT")], "company_id int, code_id int, rule string")
    charges = spark.createDataFrame([(2, 150, [200, 431]), (3, 161, [300])], "company_id int, discount_code_id int, charges array<int>")
    assert sorted(map(tuple, reports.discount_rule_coverage(revenue, routed, charges).collect())) == [
        (2, 150, "SPREAD_DISCOUNT", 2, 1, -7, [431]), (2, 161, None, 1, 1, -3, [])]


def test_credit_notes_take_no_part_in_regional_sums(spark):
    rows = base_rows()
    rows["invoices"] += [("A1", 5, VAT, "CO_2", "CN", 0), ("A1", 6, VAT, "CO_2", None, 0)]
    rows["bills"] += [("A1", 5, 1), ("A1", 6, 1)]
    rows["bill_lines"] += [("A1", 5, -1, "300", 999), ("A1", 6, -1, "300", 1)]
    found = {(r.code_id, r.source_region): r.amount for r in Extraction(make_tables(spark, rows), OPTS).regional.collect()}
    assert found[300, "N1"] == 30001 and found[300, "N2"] == 20000


def test_code_totals_do_not_read_accounts(spark):
    x = Extraction(make_tables(spark), OPTS, checkpoints=False, by_region=False)
    assert "source_region" not in x.code_totals._jdf.queryExecution().optimizedPlan().toString()
    with pytest.raises(ValueError):
        x.regional_lines


def test_a_very_long_bill_is_joined_in_pieces(spark):
    rows = base_rows()
    rows["bill_lines"] += [("A1", 1, -1, str(i % 9), i % 90) for i in range(2000)]
    rows["invoices"] += [("A2", 1, VAT, "CO_2", "IN", 0)]
    t = make_tables(spark, rows)
    found = [sorted(map(str, batching.batch_lines(t["bill_lines"], t["invoices"], t["bills"], t["companies"], OPTS, most).collect()))
             for most in (100, 10**6)]
    assert found[0] == found[1] and len(found[0]) == len(rows["bill_lines"]) + 4
    pieces = batching.in_pieces(t["bill_lines"], t["bills"], 100).groupBy("account_num", "bill_seq", "piece").count()
    assert max(r["count"] for r in pieces.collect()) < 400


def test_lines_of_other_bills_are_left_out_before_the_join(spark):
    lines = spark.range(2000).selectExpr("concat('A', id) account_num", "1L bill_seq", "'1' code_text", "id amount")
    kept = {r.amount for r in batching.marked_lines(lines, lines.filter("amount < 100")).collect()}
    assert set(range(100)) <= kept and len(kept) < 300
    assert batching.marked_lines(lines, lines.limit(0)).isEmpty()


def test_bills_go_to_tasks_of_bounded_size(spark, monkeypatch):
    t = make_tables(spark, dict(base_rows(), bills=[(f"A{i}", 1, 1) for i in range(90)]))
    monkeypatch.setattr(batching, "TASK_BILLS", 10)
    tags = batching.invoice_tags(t["invoices"], t["bills"], t["companies"], OPTS)
    assert tags.count() == 3
    assert re.search(r"hashpartitioning\(account_num#\d+, bill_seq#\d+L?, 9\)", tags._jdf.queryExecution().toString())


def test_bills_of_few_invoices_are_found_before_the_join(spark):
    bills = spark.range(2000).selectExpr("concat('A', id) account_num", "1L bill_seq", "int(id) bill_type_id")
    found = {r.bill_type_id for r in batching.bills_of(bills.filter("bill_type_id < 100"), bills).collect()}
    assert set(range(100)) <= found and len(found) < 300
    assert batching.bills_of(bills.limit(0), bills).isEmpty()
    assert batching.bills_of(bills.filter("bill_type_id < 1000"), bills).count() == 2000


def test_only_invoices_of_redone_companies_and_days_meet_their_bills(spark, monkeypatch):
    met = []
    monkeypatch.setattr(batching, "bills_of", lambda invoices, bills: met.append(invoices) or bills)
    rows = base_rows()
    later = VAT + dt.timedelta(days=29)
    rows["invoices"] += [("A1", 2, later, "CO_2", "IN", 0), ("A1", 3, VAT, "CO_3", "IN", 0), ("A1", 4, None, "CO_2", "IN", 0),
                         ("A1", 5, VAT, "CO_2", "IN", 7), ("A1", 6, VAT, "CO_2", "IN", 0)]
    rows["bills"] += [("A1", n, 1) for n in (2, 3, 4, 5)] + [("A1", 6, 4)]
    t = make_tables(spark, rows)
    headers = spark.createDataFrame([(2, "PERIODIC", VAT), (2, "PERIODIC", None)], "company_id int, bill_class string, vat_date date")
    chosen = batching.invoices_of_batches(t["invoices"], t["bills"], t["companies"], headers, OPTS)
    assert chosen.columns == t["invoices"].columns
    assert sorted((r.account_num, r.bill_seq) for r in chosen.collect()) == [("A1", 1), ("A1", 4), ("A2", 1), ("A3", 1)]
    assert met[0].count() == 5


def test_orphans_of_a_very_long_bill_are_counted_once(spark):
    rows = base_rows()
    rows["bill_lines"] += [("Z9", 1, -1, "1", 2)] * 300
    t = make_tables(spark, rows)
    for most in (100, 10**6):
        found = reports.orphan_bill_lines(t["bill_lines"], t["invoices"], t["bills"], most).filter("account_num = 'Z9'").collect()
        assert [tuple(r) for r in found] == [("Z9", 1, "NEITHER", 300, 600)]
