"""Loading refuses files of another schema and quarantines rows that would disable a check."""

import os

import pytest
from pyspark.sql import functions as F

from revalloc.session import fresh_dir
from revalloc.sources.billing import SchemaMismatch, read_input, scan_billing_tables, write_quarantine
from revalloc.sources.schemas import INPUT_SCHEMAS


def test_wrong_type_is_refused(spark):
    folder = fresh_dir(spark, "test-schema")
    # amount written as text instead of a long: made-up rows for the test
    spark.createDataFrame([("A", 1, -1, "1101", "12")],
                          "account_num string, bill_seq long, feed_id int, code_text string, amount string") \
        .write.parquet(f"{folder}/bill_lines.parquet")
    with pytest.raises(SchemaMismatch):
        read_input(spark, folder, "bill_lines")


def test_one_deviating_part_file_is_refused(spark):
    # made-up lines; the second part has its amounts as text, the third one column more
    columns = "account_num string, bill_seq long, feed_id int, code_text string, amount"
    for extra in (f"{columns} string", f"{columns} long, note string"):
        folder = fresh_dir(spark, "test-parts")
        for schema in (f"{columns} long", extra):
            spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{folder}/bill_lines.parquet")
            if schema != extra:
                assert read_input(spark, folder, "bill_lines").count() == 0
        with pytest.raises(SchemaMismatch):
            read_input(spark, folder, "bill_lines")


def test_null_names_and_regions_are_quarantined(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    tables = scan_billing_tables(spark, source)
    report = {r.table_name: r for r in tables.load_report().collect()}
    assert set(report) == set(INPUT_SCHEMAS)
    for r in report.values():
        assert r.rows_read == r.rows_kept + r.rows_rejected
    assert report["revenue_codes"].rows_rejected >= 1
    assert report["ledger_regions"].rows_rejected >= 1
    assert report["bill_lines"].rows_rejected == 0
    target = fresh_dir(spark, "test-quarantine")
    write_quarantine(tables, target)
    q = spark.read.parquet(f"{target}/quarantine")
    reasons = {(r.table_name, r.reason) for r in q.select("table_name", "reason").distinct().collect()}
    assert reasons == {("revenue_codes", "NULL_CODE_NAME"), ("ledger_regions", "NULL_REGION")}
    assert q.filter(F.col("row_json").isNull()).count() == 0
    assert tables["revenue_codes"].filter(F.col("code_name").isNull()).count() == 0
