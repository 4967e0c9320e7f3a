"""Single changes to the example batch and the finding or amount each one must give."""

import datetime as dt

from revalloc.plans.extraction import Extraction
from revalloc.settings import RunOptions

from example_tables import RUN_TS, base_rows, make_tables

OPTS = RunOptions(run_ts=RUN_TS, new_group=8)


def _lines(rows, account):
    return [r for r in rows["bill_lines"] if r[0] == account]


def change_rule(rows, code, criteria, typ):
    rows["revenue_criteria"] = [(c, k, y, criteria, typ) if k == code else (c, k, y, cr, t)
                                for c, k, y, cr, t in rows["revenue_criteria"]]


def drop_lines(rows, pred):
    rows["bill_lines"] = [r for r in rows["bill_lines"] if not pred(r)]


def set_line(rows, account, code, amount):
    rows["bill_lines"] = [(a, s, f, c, amount if (a == account and c == str(code)) else m)
                          for a, s, f, c, m in rows["bill_lines"]]


def run(spark, rows):
    return Extraction(make_tables(spark, rows), OPTS)


def kinds(x):
    return {(r.severity, r.kind) for r in x.findings.collect()}


def test_unknown_rule(spark):
    rows = base_rows()
    change_rule(rows, 400, 5, "RE")
    x = run(spark, rows)
    assert ("ERROR", "UNKNOWN_RULE") in kinds(x)
    assert x.headers.first().status == "FAILED"


def test_zero_ratio_total(spark):
    rows = base_rows()
    set_line(rows, "A3", 432, -200000)
    assert ("ERROR", "ZERO_RATIO_TOTAL") in kinds(run(spark, rows))


def test_default_region_and_seeded_adjustment_target(spark):
    rows = base_rows()
    drop_lines(rows, lambda r: r[3] in ("431", "432"))
    x = run(spark, rows)
    cells = {(r.code_id, r.region) for r in x.ledger_allocated.collect()}
    assert (200, "01") in cells  # whole amount to the default region 1
    final = {(r.code_id, r.region): r for r in x.ledger_cascade.collect()}
    assert (431, "01") in final  # seeded for the adjustment discount
    assert final[(431, "01")].orig == 0


def test_missing_default_region(spark):
    rows = base_rows()
    drop_lines(rows, lambda r: r[3] in ("431", "432"))
    rows["run_variables"] = [v for v in rows["run_variables"] if v[1] != "DEFAULT_REGION_2"]
    assert ("ERROR", "MISSING_DEFAULT_REGION") in kinds(run(spark, rows))


def test_unmapped_region(spark):
    rows = base_rows()
    rows["region_map"] = [m for m in rows["region_map"] if not (m[0] == 2 and m[1] == "S1")]
    assert ("ERROR", "UNMAPPED_REGION") in kinds(run(spark, rows))


def test_padded_code_has_no_regional_lines(spark):
    rows = base_rows()
    rows["bill_lines"] = [(a, s, f, "0300" if c == "300" else c, m) for a, s, f, c, m in rows["bill_lines"]]
    assert ("ERROR", "NO_REGIONAL_LINES") in kinds(run(spark, rows))


def test_not_offset_keeps_trail_row(spark):
    rows = base_rows()
    drop_lines(rows, lambda r: r[0] == "A3" and r[3] == "300")
    x = run(spark, rows)
    assert ("WARNING", "NOT_OFFSET") in kinds(x)
    trail = [r for r in x.discount_trail.collect() if r.discount_code_id == 130 and r.region == "02"]
    assert [t.amount for t in trail] == [-4000]
    assert x.headers.first().status == "SUCCESS"


def test_over_discount_then_skip_then_opposite_share(spark):
    rows = base_rows()
    set_line(rows, "A3", 130, -50000)
    x = run(spark, rows)
    k = kinds(x)
    assert ("WARNING", "OVER_DISCOUNT") in k and ("WARNING", "SKIPPED_NEGATIVE") in k
    trail = {(r.discount_code_id, r.charge_code_id, r.region): r.amount for r in x.discount_trail.collect()}
    assert (151, 300, "02") not in trail
    assert trail[(160, 300, "02")] > 0


def test_adjustment_applies_full_amount_to_each_target(spark):
    rows = base_rows()
    rows["discount_rules"] += [(2, 152, 432)]
    x = run(spark, rows)
    trail = [(r.charge_code_id, r.amount) for r in x.discount_trail.collect() if r.discount_code_id == 152]
    assert sorted(trail) == [(431, -1000), (432, -1000)]
    balanced = x.residuals.first()
    assert balanced.residual != 0


def test_residual_cell_missing_is_a_warning(spark):
    rows = base_rows()
    rows["run_variables"] = [(m, n, 435 if n == "RESIDUAL_CODE_2" and v == 431 else v, s, e, x)
                             for m, n, v, s, e, x in rows["run_variables"]]
    x = run(spark, rows)
    assert ("WARNING", "RESIDUAL_UNPOSTED") in kinds(x)
    assert x.headers.first().status == "SUCCESS"


def test_missing_residual_setting_fails(spark):
    rows = base_rows()
    rows["run_variables"] = [v for v in rows["run_variables"] if not v[1].startswith("RESIDUAL_")]
    x = run(spark, rows)
    assert ("ERROR", "MISSING_RESIDUAL_DEFAULT") in kinds(x)
    assert x.headers.first().status == "FAILED"


def test_bad_code_text(spark):
    rows = base_rows()
    rows["bill_lines"].append(("A1", 1, -1, "x", 10))  # made-up junk code text
    assert ("ERROR", "BAD_CODE_TEXT") in kinds(run(spark, rows))


def test_numbering_continues_history(spark):
    rows = base_rows()
    rows["invoices"] += [("B1", 1, dt.date(2024, 2, 29), "CO_2", "IN", 0),
                         ("B2", 1, dt.date(2024, 1, 31), "CO_3", "IN", 0)]
    rows["bills"] += [("B1", 1, 1), ("B2", 1, 1)]
    history = spark.createDataFrame([(7, "23-0000041")], "group_id int, extraction_seq string")
    x = Extraction(make_tables(spark, rows), OPTS, history=history)
    assert sorted(r.extraction_seq for r in x.numbered.collect()) == ["24-0000001", "24-0000042", "24-0000043"]
