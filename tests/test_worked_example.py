"""One batch through every allocation rule, the discount cascade and the residual."""

import pytest
from pyspark.sql import functions as F

from revalloc.plans.extraction import Extraction
from revalloc.settings import RunOptions

from example_tables import RUN_TS, make_tables

OPTS = RunOptions(run_ts=RUN_TS, new_group=8)

EXPECTED_LEDGER = {
    (200, "01"): (66670, 62450, 59790),
    (200, "02"): (33330, 31230, 29900),
    (300, "01"): (50000, 43240, 41400),
    (300, "02"): (40000, 34590, 33120),
    (400, "00"): (7000, 7000, 6700),
    (431, "01"): (199990, 193990, 185740),
    (432, "02"): (100000, 97500, 93350),
    (600, "02"): (5000, 5000, 5000),
    (700, "0"): (3000, 3000, 3000),
}

EXPECTED_TRAIL = sorted([
    (130, 300, "01", -5000), (130, 300, "02", -4000),
    (150, 200, "01", -1670), (150, 200, "02", -830), (150, 431, "01", -5000), (150, 432, "02", -2500),
    (151, 200, "01", -2550), (151, 200, "02", -1270), (151, 300, "01", -1760), (151, 300, "02", -1410),
    (152, 431, "01", -1000),
    (160, 200, "01", -2660), (160, 200, "02", -1330), (160, 300, "01", -1840), (160, 300, "02", -1470),
    (160, 400, "00", -300), (160, 431, "01", -8250), (160, 432, "02", -4150),
])


@pytest.fixture(scope="module")
def x(spark):
    return Extraction(make_tables(spark), OPTS)


def test_header(x):
    rows = x.headers.collect()
    assert len(rows) == 1
    h = rows[0]
    assert (h.extraction_seq, h.bill_class, h.invoice_count, h.total_amount, h.status) == \
        ("24-0000001", "PERIODIC", 3, 458000, "SUCCESS")


def test_ratio(x):
    got = {(r.region, r.region_amount) for r in x.region_ratio.collect()}
    assert got == {("01", 200000), ("02", 100000)}


def test_ledger_after_residual(x):
    got = {(r.code_id, r.region): (r.orig, r.post_specific, r.post_general)
           for r in x.ledger_final.collect()}
    assert got == EXPECTED_LEDGER


def test_residual_is_minus_ten(x):
    r = x.residuals.collect()[0]
    assert r.residual == -10 and r.total_amount == 458000


def test_trail(x):
    got = sorted((r.discount_code_id, r.charge_code_id, r.region, r.amount)
                 for r in x.discount_trail.collect())
    assert got == EXPECTED_TRAIL


def test_clean_batch_has_no_findings(x):
    assert x.findings.filter(F.col("severity") == "ERROR").count() == 0
