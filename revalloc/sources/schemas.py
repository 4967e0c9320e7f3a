"""Fixed schemas of the billing inputs and of the audit outputs.

Every input is read with exactly these column names and types; a file that
differs is refused rather than coerced, because a silently re-typed money or
key column would change amounts without any error.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
TS_NTZ = T.TimestampNTZType()

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "invoices": _schema(
        ("account_num", S), ("bill_seq", L), ("vat_date", D),
        ("company_name", S), ("invoice_type", S), ("group_id", I),
    ),
    "bills": _schema(("account_num", S), ("bill_seq", L), ("bill_type_id", I)),
    "bill_lines": _schema(
        ("account_num", S), ("bill_seq", L), ("feed_id", I),
        ("code_text", S), ("amount", L),
    ),
    "accounts": _schema(("account_num", S), ("source_region", S)),
    "companies": _schema(("company_id", I), ("company_name", S)),
    "revenue_codes": _schema(("code_id", I), ("code_name", S)),
    "revenue_criteria": _schema(
        ("company_id", I), ("code_id", I), ("in_ratio", S),
        ("criteria", I), ("revenue_type", S),
    ),
    "ledger_regions": _schema(("company_id", I), ("region", S)),
    "region_map": _schema(("company_id", I), ("source_region", S), ("region", S)),
    "criteria_regions": _schema(
        ("company_id", I), ("criteria", I), ("revenue_type", S), ("region", S),
    ),
    "discount_rules": _schema(
        ("company_id", I), ("discount_code_id", I), ("charge_code_id", I),
    ),
    "run_variables": _schema(
        ("module", S), ("name", S), ("int_value", L), ("str_value", S),
        ("effective_ts", TS_NTZ), ("expired_ts", TS_NTZ),
    ),
}

# Inputs that only some jobs read.
FURTHER_INPUTS: dict[str, T.StructType] = {
    "account_areas": _schema(("account_num", S), ("valid_from", D), ("source_region", S)),
}

# Inputs whose row count grows with the billing volume; the others are rule
# tables of bounded size that may be broadcast after a size check.
GROWING_INPUTS = ("invoices", "bills", "bill_lines", "accounts")

BATCH_KEY = ["company_id", "bill_class", "vat_date"]

HEADER_COLUMNS = [
    "group_id", "extraction_seq", "company_id", "vat_date", "bill_class",
    "invoice_count", "extraction_date", "total_amount", "status",
]

OUTPUT_SCHEMAS: dict[str, T.StructType] = {
    "batches": _schema(
        ("group_id", I), ("extraction_seq", S), ("company_id", I), ("vat_date", D),
        ("bill_class", S), ("invoice_count", L), ("extraction_date", D),
        ("total_amount", L), ("status", S),
    ),
    "batch_revenue": _schema(
        ("group_id", I), ("extraction_seq", S), ("code_id", I), ("code_name", S),
        ("amount", L), ("criteria", I), ("in_ratio", S), ("revenue_type", S),
    ),
    "region_ratio": _schema(
        ("group_id", I), ("extraction_seq", S), ("region", S), ("region_amount", L),
    ),
    "ledger": _schema(
        ("group_id", I), ("extraction_seq", S), ("code_id", I), ("region", S),
        ("orig", L), ("post_specific", L), ("post_general", L),
    ),
    "discount_trail": _schema(
        ("group_id", I), ("extraction_seq", S), ("discount_code_id", I),
        ("charge_code_id", I), ("region", S), ("amount", L), ("revenue_type", S),
    ),
    "findings": _schema(
        ("group_id", I), ("extraction_seq", S), ("severity", S), ("kind", S),
        ("code_id", I), ("region", S), ("amount", L),
    ),
}

# Detail outputs are written first; the headers (``batches``) go last and act
# as the commit marker of a run.
DETAIL_OUTPUTS = ("batch_revenue", "region_ratio", "ledger", "discount_trail", "findings")

FINDING_COLUMNS = ["severity", "kind", "code_id", "region", "amount"]
