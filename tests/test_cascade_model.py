"""The Spark discount fold equals a plain-Python cascade over whole input tables."""

import os
from collections import Counter, defaultdict

import pytest

from revalloc.plans import queries as Q

from cascade_model import cascade

KEY = ("company_id", "bill_class", "vat_date")


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_fold_matches_model(spark, data_dir, data_set):
    source = os.path.join(data_dir, data_set)
    x = Q.extraction(spark, source)
    ledger = defaultdict(dict)
    for r in x.ledger_offset.collect():
        ledger[tuple(r[k] for k in KEY)][(r.code_id, r.region)] = [r.orig, r.post_specific, r.post_general]
    discounts = defaultdict(list)
    for r in x.spreads.collect():
        discounts[tuple(r[k] for k in KEY)].append(r.asDict())
    want_cells, want_trail, want_notes = Counter(), Counter(), Counter()
    for batch in set(ledger) | set(discounts):
        steps = sorted(discounts.get(batch, []), key=lambda d: d["step"])
        cells, trail, notes = cascade(ledger.get(batch, {}), steps)
        want_cells.update((batch, k, tuple(v)) for k, v in cells.items())
        want_trail.update((batch, *t) for t in trail)
        want_notes.update((batch, *n) for n in notes)
    got_cells = Counter((tuple(r[k] for k in KEY), (r.code_id, r.region),
                         (r.orig, r.post_specific, r.post_general)) for r in x.ledger_cascade.collect())
    got_trail = Counter((tuple(r[k] for k in KEY), r.discount_code_id, r.charge_code_id, r.region, r.amount,
                         r.revenue_type) for r in x.spread_trail.collect())
    got_notes = Counter((tuple(r[k] for k in KEY), r.severity, r.kind, r.code_id, r.region, r.amount)
                        for r in x.spread_notes.collect())
    assert got_cells == want_cells
    assert got_trail == want_trail
    assert got_notes == want_notes
    assert sum(want_trail.values()) > 0
