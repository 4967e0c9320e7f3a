"""Each query with reference SQL matches DuckDB over the same files, as a multiset of rows."""

import os

import pytest

from revalloc.plans import queries as Q
from revalloc.plans.reference_sql import reference_sql

from reference_compare import compare

SETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("data_set", SETS)
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_dir, data_set, name):
    source = os.path.join(data_dir, data_set)
    if not os.path.isdir(source):
        pytest.skip(f"{data_set} not present")
    ok, message = compare(getattr(Q, name)(spark, source), source, reference_sql()[name])
    assert ok, message
