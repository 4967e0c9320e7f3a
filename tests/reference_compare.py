"""Compare a Spark query with its reference SQL run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from revalloc.sources.schemas import INPUT_SCHEMAS


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def compare(spark_df, source: str, sql: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(source, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} sql {cols}"
    got = Counter(tuple(_norm(v) for v in row) for row in spark_df.collect())
    want = Counter(tuple(_norm(v) for v in row) for row in expected)
    if got == want:
        return True, f"{sum(want.values())} rows"
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
                   f"missing {missing}; extra {extra}")
