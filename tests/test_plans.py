"""Physical plans: no Python in the hot path, pruned scans, aggregation before the shuffle."""

import contextlib
import io
import os

from revalloc.plans import queries as Q
from revalloc.plans.extraction import Extraction


def _explain(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_line_totals_plan(spark, data_dir):
    tables = Q.tables_of(spark, os.path.join(data_dir, "sf0.001"))
    x = Extraction(tables, Q.OPTS, checkpoints=False)
    text = _explain(x.text_totals)
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    scan = text[text.index("bill_lines.parquet"):]
    assert "EqualTo(feed_id,-1)" in scan.split("ReadSchema")[0]
    read_schema = scan.split("ReadSchema: ")[1].splitlines()[0]
    assert read_schema == "struct<account_num:string,bill_seq:bigint,feed_id:int,code_text:string,amount:bigint>"
    assert "partial_sum" in text


def test_cascade_has_no_python(spark, data_dir):
    x = Q.extraction(spark, os.path.join(data_dir, "sf0.001"))
    text = _explain(x.ledger_cascade)
    assert "PythonUDF" not in text and "EvalPython" not in text


def test_rule_tables_are_broadcast(spark, data_dir):
    tables = Q.tables_of(spark, os.path.join(data_dir, "sf0.001"))
    x = Extraction(tables, Q.OPTS, checkpoints=False)
    text = _explain(x.code_totals)
    assert "BroadcastHashJoin" in text
