"""A small billing world for tests: one company's batch with every rule in use.

All names, accounts and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from revalloc.sources.billing import BillingTables
from revalloc.sources.schemas import INPUT_SCHEMAS

COMPANIES = [2, 3, 4]
RATIO_CODES = [431, 432, 433, 434, 435]
RULES = (
    [(c, "Y", 1, "RE") for c in RATIO_CODES]
    + [(200, "N", 2, "RE"), (300, "N", 3, "RE"), (400, "N", 4, "RE"), (600, "N", 6, "RE"),
       (700, "N", 7, "RE"), (130, "N", 3, "DS"), (150, "N", 5, "DS"), (151, "N", 5, "DS"),
       (152, "N", 5, "DS"), (160, "N", 5, "DG"), (161, "N", 5, "DG")]
)
CHARGES = {
    130: [300],
    150: RATIO_CODES + [200],
    151: [200, 300],
    152: [431],
    160: RATIO_CODES + [200, 300, 400],
    161: [300, 400],
}
VAT = dt.date(2024, 1, 31)
RUN_TS = dt.datetime(2024, 2, 1)
LINES = {
    "A1": [(431, 100000), (200, 100000), (300, 30000), (400, 7000), (130, -5000), (150, -10000),
           (152, -1000)],
    "A2": [(431, 100000), (300, 20000), (600, 5000), (151, -7000)],
    "A3": [(432, 100000), (300, 40000), (700, 3000), (130, -4000), (160, -20000)],
}
ACCOUNT_AREAS = {"A1": "N1", "A2": "N2", "A3": "S1"}
AREA_REGIONS = {"N1": "01", "N2": "01", "S1": "02"}


def code_name(code: int) -> str:
    return f"ETVOICE_000{code - 430}" if code in RATIO_CODES else f"CODE_{code}"


def base_rows() -> dict[str, list[tuple]]:
    codes = sorted({c for c, *_ in RULES})
    since = dt.datetime(2000, 1, 1)
    variables = []
    for company in COMPANIES:
        for name, value in (("DEFAULT_REGION_", 1), ("RESIDUAL_CODE_", 431), ("RESIDUAL_REGION_", 1)):
            variables.append(("REVPOST", f"{name}{company}", value, None, since, None))
            variables.append(("REVPOST", f"{name}{company}", 9, None, dt.datetime(1999, 1, 1),
                              dt.datetime(1999, 12, 31)))
            variables.append(("REVPOST", f"{name}{company}", 8, None, dt.datetime(2030, 1, 1), None))
    variables.append(("REVPOST", "DISC_ADJ_REVENUE", None, "152,431", since, None))
    return {
        "invoices": [(a, 1, VAT, "CO_2", "IN", 0) for a in LINES],
        "bills": [(a, 1, 1) for a in LINES],
        "bill_lines": [(a, 1, -1, str(code), amount) for a, lines in LINES.items()
                       for code, amount in lines],
        "accounts": list(ACCOUNT_AREAS.items()),
        "companies": [(c, f"CO_{c}") for c in COMPANIES],
        "revenue_codes": [(c, code_name(c)) for c in codes],
        "revenue_criteria": [(co, code, ratio, crit, typ) for co in COMPANIES
                             for code, ratio, crit, typ in RULES],
        "ledger_regions": [(co, f"0{r}") for co in COMPANIES for r in range(1, 6)],
        "region_map": [(co, area, region) for co in COMPANIES for area, region in AREA_REGIONS.items()],
        "criteria_regions": [(co, 6, "RE", "02") for co in COMPANIES],
        "discount_rules": [(co, d, c) for co in COMPANIES for d, cs in CHARGES.items() for c in cs],
        "run_variables": variables,
    }


def make_tables(spark, rows: dict[str, list[tuple]] | None = None) -> BillingTables:
    rows = rows or base_rows()
    kept = {name: spark.createDataFrame(rows[name], INPUT_SCHEMAS[name]) for name in INPUT_SCHEMAS}
    return BillingTables(spark, dict(kept), kept)
