"""Approximate reports against exact answers, and the two-stage top-k against a plain ranking."""

import os

import pytest
from pyspark.sql import functions as F

from revalloc.functions.codes import numeric_code
from revalloc.plans import queries as Q


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_distinct_accounts_within_bounds(spark, data_dir, data_set):
    source = os.path.join(data_dir, data_set)
    est = Q.approx_distinct_accounts_per_batch(spark, source)
    x = Q.extraction(spark, source)
    exact = x.tags.filter(F.col("in_rows") > 0).groupBy("company_id", "bill_class", "vat_date") \
        .agg(F.countDistinct("account_num").alias("n"))
    keys = ["company_id", "bill_class", "vat_date"]
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys]).collect()
    assert len(j) == exact.count()
    for r in j:
        assert abs(r.accounts_estimate - r.n) <= (2 if r.n < 40 else 0.05 * r.n)


@pytest.mark.parametrize("data_set", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, data_dir, data_set):
    source = os.path.join(data_dir, data_set)
    got = {r.code_id: r for r in Q.line_amount_quantiles(spark, source).collect()}
    lines = Q.batch_lines(spark, source).filter(F.col("amount").isNotNull()) \
        .withColumn("code_id", numeric_code(F.col("code_text")))
    amounts = {}
    for r in lines.select("code_id", "amount").collect():
        if r.code_id is not None:
            amounts.setdefault(r.code_id, []).append(r.amount)
    for code, row in got.items():
        values = sorted(amounts[code])
        n = len(values)
        assert row.lines == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_top_accounts_match_plain_ranking(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    got = sorted(Q.top_accounts_per_batch(spark, source).collect(), key=str)
    lines = Q.batch_lines(spark, source)
    per = lines.groupBy("company_id", "bill_class", "vat_date", "account_num") \
        .agg(F.sum("amount").alias("amount")).filter(F.col("amount").isNotNull()).collect()
    by_batch = {}
    for r in per:
        by_batch.setdefault((r.company_id, r.bill_class, r.vat_date), []).append((r.account_num, r.amount))
    want = []
    for key, accts in by_batch.items():
        total = sum(a for _, a in accts)
        ranked = sorted(accts, key=lambda t: (-t[1], t[0]))[:5]
        for i, (acc, amt) in enumerate(ranked, 1):
            want.append((*key, i, acc, amt, amt / total if total else None))
    got_t = sorted([(r.company_id, r.bill_class, r.vat_date, r.rank, r.account_num, r.amount,
                     r.share) for r in got], key=str)
    want = sorted(want, key=str)
    assert [g[:6] for g in got_t] == [w[:6] for w in want]
    for g, w in zip(got_t, want):
        assert (g[6] is None and w[6] is None) or abs(g[6] - w[6]) < 1e-12
