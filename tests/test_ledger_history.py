"""Corrected invoices, the ledger journal, moved accounts and the fate of every line, on a small made-up billing world."""

import datetime as dt
from collections import Counter

import pytest

from revalloc.operators import batching, completeness, revenue
from revalloc.operators.revenue import by_source_region
from revalloc.plans import journal, restatement, runs
from revalloc.plans.extraction import Extraction
from revalloc.session import fresh_dir
from revalloc.settings import RunOptions
from revalloc.sources import audit_store
from revalloc.sources.audit_store import AuditStore
from revalloc.sources.schemas import INPUT_SCHEMAS

from example_tables import RUN_TS, VAT, base_rows, make_tables

OPTS = RunOptions(run_ts=RUN_TS)
FEBRUARY, MARCH = dt.date(2024, 2, 29), dt.date(2024, 3, 31)


# ---------------------------------------------------------------- corrected invoices

@pytest.fixture(scope="module")
def rows():
    """Batches of January, February and March; one February invoice is repeated."""
    rows = base_rows()
    rows["invoices"] += [("A1", 2, FEBRUARY, "CO_2", "IN", 0), ("A2", 2, FEBRUARY, "CO_2", "IN", 0), ("A2", 2, FEBRUARY, "CO_2", "IN", 0),
                         ("A3", 3, MARCH, "CO_2", "IN", 0)]
    rows["bills"] += [("A1", 2, 1), ("A2", 2, 1), ("A3", 3, 1)]
    rows["bill_lines"] += [("A1", 2, -1, "400", 500), ("A2", 2, -1, "400", 70), ("A3", 3, -1, "431", 9000)]
    return rows


def correct(spark, rows, delivered):
    """Run, take in the delivery twice, and return the headers after the run and after each delivery."""
    tables, store = make_tables(spark, rows), AuditStore(spark, fresh_dir(spark, "corrected"))
    first = runs.run_extraction(tables, store.root, OPTS).collect()
    sent = spark.createDataFrame(delivered, INPUT_SCHEMAS["invoices"])
    return first, *(runs.apply_corrections(tables, sent, store.root, 1, OPTS).collect() for _ in range(2))


def valid(headers):
    return Counter((h.vat_date, h.bill_class, h.invoice_count, h.total_amount, h.status) for h in headers if h.status != "INVALID")


def test_only_batches_that_a_correction_touches_are_redone(spark, rows):
    moved = [("A2", 2, MARCH, "CO_2", "IN", 0)] * 2
    first, after, again = correct(spark, rows, [*moved, ("A1", 1, VAT, "CO_2", "IN", 0)])
    assert {(h.group_id, h.vat_date, h.status == "INVALID") for h in after} == {
        (1, VAT, False), (1, FEBRUARY, True), (1, MARCH, True), (2, FEBRUARY, False), (2, MARCH, False)}
    assert sorted(h.extraction_seq for h in after if h.group_id == 2) == ["24-0000004", "24-0000005"]
    corrected = [r for r in rows["invoices"] if r[:2] != ("A2", 2)] + moved
    clean = runs.run_extraction(make_tables(spark, dict(rows, invoices=corrected)), fresh_dir(spark, "clean"), OPTS)
    assert valid(after) == valid(clean.collect()) != valid(first)
    assert sorted(again, key=str) == sorted(after, key=str)


def test_a_batch_that_loses_all_invoices_gets_no_new_header(spark, rows):
    first, after, again = correct(spark, rows, [("A3", 3, MARCH, "CO_2", "CN", 0)])
    assert {(h.group_id, h.vat_date, h.status == "INVALID") for h in after} == {(1, VAT, False), (1, FEBRUARY, False), (1, MARCH, True)}
    assert sorted(again, key=str) == sorted(after, key=str)


def test_invoices_sent_again_unchanged_do_nothing(spark, rows):
    first, after, _ = correct(spark, rows, [r for r in rows["invoices"] if r[1] == 2])
    assert sorted(after, key=str) == sorted(first, key=str)


def test_invoices_of_redone_batches_are_found_once(spark, monkeypatch):
    """Every step of a limited run reads them from where they were written, without joining them again."""
    given = []

    class Planned(Exception):
        pass

    def extraction(tables, *args, **options):
        given.append(tables)
        if len(given) == 2:
            raise Planned
        return Extraction(tables, *args, **options)

    monkeypatch.setattr(runs, "Extraction", extraction)
    january = spark.createDataFrame([(2, "PERIODIC", VAT)], "company_id int, bill_class string, vat_date date")
    with pytest.raises(Planned):
        runs.run_extraction(make_tables(spark), fresh_dir(spark, "limited"), OPTS, only=january)
    chosen = given[1]["invoices"]
    assert chosen.count() > 0 and "Join" not in chosen._jdf.queryExecution().optimizedPlan().toString()


# ---------------------------------------------------------------- journal

def entries(store):
    return Counter({tuple(r): 1 for r in journal.journal(store).collect()})


# ---------------------------------------------------------------- moved accounts

def test_area_of_an_account_on_a_day(spark):
    day = dt.date(2024, 1, 31)
    areas = spark.createDataFrame(
        [("A", dt.date(2023, 1, 1), "old"), ("A", day, "S"), ("A", day, "N"), ("A", day, None), ("A", dt.date(2024, 2, 1), "later"),
         ("B", dt.date(2024, 2, 1), "later"), ("C", dt.date(2023, 5, 5), None), ("D", dt.date(2023, 5, 5), "X")],
        "account_num string, valid_from date, source_region string")
    accounts = spark.createDataFrame([("A", "now"), ("B", "now B"), ("C", "now C")], INPUT_SCHEMAS["accounts"])
    sums = spark.createDataFrame(
        [(2, "PERIODIC", day, "300", a, n, 1, n, 1) for a, n in (("A", 1), ("B", 2), ("C", 4), ("D", 8), (None, 16))],
        "company_id int, bill_class string, vat_date date, code_text string, account_num string, "
        "in_amount long, in_lines long, any_amount long, any_lines long")
    found = {(r.source_region, r.located): r.in_amount for r in by_source_region(sums, accounts, areas.unionByName(areas)).collect()}
    assert {k: v for k, v in found.items() if k[1]} == {("N", True): 1, ("now B", True): 2, (None, True): 4}
    assert sum(v for k, v in found.items() if not k[1]) == 24


def test_restated_ledger_equals_a_run_with_the_area_of_the_day(spark):
    tables = make_tables(spark)
    areas = spark.createDataFrame([("A2", dt.date(2024, 1, 15), "S1"), ("A2", dt.date(2024, 2, 5), "N2")],
                                  "account_num string, valid_from date, source_region string")
    cells = restatement.restate_account_moves(tables, areas, OPTS).collect()

    def ledger(area):
        rows = dict(base_rows(), accounts=[("A1", "N1"), ("A2", area), ("A3", "S1")])
        return {(r.code_id, r.region): r.post_general for r in Extraction(make_tables(spark, rows), OPTS).ledger_final.collect()}

    assert {(r.code_id, r.region): r.old_post_general for r in cells} == ledger("N2")
    assert {(r.code_id, r.region): r.new_post_general for r in cells} == ledger("S1")
    assert sum(r.change for r in cells) == 0 and any(r.change for r in cells)


def test_lines_with_their_bill_s_region_sum_up_like_sums_by_account(spark):
    rows = base_rows()
    rows["accounts"] = [("A1", "N1"), ("A2", None)]  # A3 has no attributes
    x = Extraction(make_tables(spark, rows), OPTS)
    found = sorted(x.region_sums.collect(), key=str)
    by_account = restatement.ByAccount(x.tables, OPTS).region_sums.select(*x.region_sums.columns)
    assert found == sorted(by_account.collect(), key=str)
    assert {(r.source_region, r.located) for r in found} == {("N1", True), (None, True), (None, False)}
    # Few rows reach the shuffle of sums: their keys hold no account.
    assert "account_num" not in x.region_sums.columns and "source_region" in x.tags.columns


@pytest.mark.parametrize("piece_lines", [2, 1000])
def test_tags_found_by_hash_give_the_same_lines(spark, monkeypatch, piece_lines):
    tables = make_tables(spark)
    tags = batching.invoice_tags(tables["invoices"], tables["bills"], tables["companies"], OPTS)
    sorted_join = batching.bill_code_lines(tables["bill_lines"], tags, OPTS, piece_lines).collect()
    monkeypatch.setattr(batching, "FEW_TAGS", 0)
    hashed = batching.bill_code_lines(tables["bill_lines"], tags, OPTS, piece_lines)
    assert "ShuffledHashJoin" in hashed._jdf.queryExecution().toString()
    assert sorted(hashed.collect(), key=str) == sorted(sorted_join, key=str) != []


def test_bills_accounts_and_moves_are_found_by_hash_where_they_are_many(spark, tmp_path, monkeypatch):
    tables = make_tables(spark)
    store = AuditStore(spark, str(tmp_path))
    runs.run_extraction(tables, store.root, OPTS)

    def results():
        tags = batching.invoice_tags(tables["invoices"], tables["bills"], tables["companies"], OPTS)
        return [tags, revenue.bill_regions(tags, tables["accounts"]), store.current_invoices(tables["invoices"])]

    before = [sorted(df.collect(), key=str) for df in results()]
    monkeypatch.setattr(batching, "FEW_TAGS", 0)
    for module in (revenue, audit_store):
        monkeypatch.setattr(module, "looked_up", lambda table: True)
    for df, rows, joins in zip(results(), before, (1, 2, 1), strict=True):
        assert df._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") >= joins
        assert sorted(df.collect(), key=str) == rows != []


# ---------------------------------------------------------------- every line's fate

def test_every_line_has_the_first_outcome_that_applies(spark):
    rows = base_rows()
    published = [r for r in rows["bill_lines"]]
    rows["invoices"] += [
        ("A2", 1, VAT, "CO_2", "IN", 0), ("A1", 3, VAT, "CO_2", "IN", 0), ("A1", 4, VAT, "CO_2", "IN", 0), ("A1", 5, VAT, "CO_2", "CN", 0),
        ("A1", 6, VAT, "CO_2", "IN", 3), ("A1", 7, None, "CO_2", "IN", 0), ("A1", 8, VAT, "CO_9", "IN", 0), ("A1", 9, VAT, "CO_4", "IN", 0)]
    rows["bills"] += [("A1", 4, 9), *[("A1", n, 1) for n in (5, 6, 7, 8, 9)]]
    rows["bill_lines"] += [
        ("A1", 1, 5, "400", 1), ("A1", 1, None, "400", 2), ("A1", 2, -1, "400", 3), ("A1", 2, -1, "400", 3), ("A1", 3, -1, "400", 4),
        ("A1", 4, -1, "400", 5), ("A1", 5, -1, "400", 6), ("A1", 6, -1, "400", 7), ("A1", 7, -1, "400", 8), ("A1", 8, -1, "400", 9),
        ("A1", 1, -1, "999", None), ("A1", 9, -1, "text", 10), ("A1", 9, -1, "400", 11)]
    tables, opts = make_tables(spark, rows), OPTS.with_(new_group=8)
    headers = Extraction(tables, opts).headers
    invoices = batching.stamp_invoices(batching.park_non_invoices(tables["invoices"], opts), opts, 8)
    fates = completeness.bill_fates(invoices, tables["bills"], tables["companies"], headers, opts)
    found = completeness.revenue_completeness(tables["bill_lines"], fates, tables["revenue_codes"], 8, opts).collect()
    once = sum(r[4] for r in published)
    total = once + sum(r[4] for r in published if r[0] == "A2")
    assert {(r.company_name, r.vat_date, r.outcome): (r.lines, r.amount, r.published_amount) for r in found} == {
        ("CO_2", VAT, "PUBLISHED"): (len(published), once, total),
        ("CO_2", VAT, "OTHER_FEED"): (2, 3, 0), (None, None, "NO_INVOICE"): (2, 6, 0), ("CO_2", VAT, "NO_BILL"): (1, 4, 0),
        ("CO_2", VAT, "OTHER_BILL_TYPE"): (1, 5, 0), ("CO_2", VAT, "NOT_INVOICE"): (1, 6, 0), ("CO_2", VAT, "OTHER_GROUP"): (1, 7, 0),
        ("CO_2", None, "NO_VAT_DATE"): (1, 8, 0), ("CO_9", VAT, "UNKNOWN_COMPANY"): (1, 9, 0), ("CO_2", VAT, "UNKNOWN_CODE"): (1, 0, 0),
        ("CO_4", VAT, "UNKNOWN_CODE"): (1, 10, 0), ("CO_4", VAT, "FAILED"): (1, 11, 0)}
    assert sum(h.total_amount for h in headers.collect() if h.status == "SUCCESS") == total
