"""The two share roundings on known vectors and against a plain-Python model."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from revalloc.functions.money import share_exact, share_legacy

from cascade_model import legacy_share

# (weight, total, amount, legacy, exact)
VECTORS = [
    (1, 3, 100000, 33330, 33330),
    (2, 3, 100000, 66670, 66670),
    (1, 1, 100114, 100110, 100110),
    (1, 2, 29, 20, 20),
    (1, 1, -15, -10, -10),
    (1, 1, 14, 20, 10),
    (1, 1, 2010, 2009, 2010),
    (1, 1, -2010, -2009, -2010),
]


def exact_model(w, t, a):
    v = Fraction(w * a, t)
    f = (v / 10).__floor__() * 10
    return f + 10 if v - f > 4 else f


def _shares(spark, rows):
    df = spark.createDataFrame(rows, "w long, t long, a long")
    out = df.select(share_legacy(F.col("w"), F.col("t"), F.col("a")).alias("legacy"),
                    share_exact(F.col("w"), F.col("t"), F.col("a")).alias("exact"))
    return [(r.legacy, r.exact) for r in out.collect()]


def test_known_vectors(spark):
    got = _shares(spark, [v[:3] for v in VECTORS])
    assert got == [(v[3], v[4]) for v in VECTORS]


def test_zero_total_gives_null(spark):
    assert _shares(spark, [(1, 0, 100)]) == [(None, None)]


def test_random_inputs_match_models(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        t = rng.choice([1, -1]) * rng.randint(1, 10**9)
        w = rng.randint(-10**9, 10**9)
        a = rng.randint(-10**9, 10**9)
        rows.append((w, t, a))
    got = _shares(spark, rows)
    assert got == [(legacy_share(w, t, a), exact_model(w, t, a)) for w, t, a in rows]


@pytest.mark.parametrize("text,code", [("01101", 1101), (" 1101", 1101), ("1101.0", 1101), ("1101 ", 1101),
                                       ("1101.5", None), ("N/A", None), ("#REF", None), (None, None),
                                       ("+1101", 1101), (".5", None)])
def test_numeric_code_reading(spark, text, code):
    from revalloc.functions.codes import numeric_code
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(numeric_code(F.col("t")).alias("c")).first().c == code
