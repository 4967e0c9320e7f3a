"""Reference SQL (DuckDB) for the queries whose result plain SQL can state.

The input tables are registered as views under their own names. Each constant
is one query, built from the shared definitions below, and written directly
from what the query returns rather than from the Spark code, so tests can
compare the two. The discount cascade and everything after it are sequential
per batch and are tested against a worked example and a brute-force model
instead.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2026-01-15 00:00:00'"

# Kept input rows (rows the loader rejects are left out), bill classes and batches.
_BASE = f"""
codes_kept AS (SELECT * FROM revenue_codes WHERE code_name IS NOT NULL),
regions_kept AS (SELECT * FROM ledger_regions WHERE region IS NOT NULL),
bills_classed AS (
  SELECT account_num, bill_seq,
         CASE WHEN bill_type_id IN (1, 3) THEN 'PERIODIC'
              WHEN bill_type_id IN (4, 7) THEN 'TERMINATION' END AS bill_class
  FROM bills),
eligible AS (
  SELECT i.account_num, i.bill_seq, i.vat_date, c.company_id, b.bill_class
  FROM invoices i
  JOIN companies c ON c.company_name = i.company_name
  JOIN bills_classed b ON b.account_num = i.account_num AND b.bill_seq = i.bill_seq
  WHERE i.group_id = 0 AND i.invoice_type = 'IN' AND b.bill_class IS NOT NULL),
batches AS (
  SELECT company_id, bill_class, vat_date, CAST(count(vat_date) AS BIGINT) AS invoice_count
  FROM eligible GROUP BY company_id, bill_class, vat_date),
batch_lines AS (
  SELECT e.company_id, e.bill_class, e.vat_date, l.account_num, l.bill_seq, l.code_text, l.amount
  FROM bill_lines l
  JOIN eligible e ON e.account_num = l.account_num AND e.bill_seq = l.bill_seq
  WHERE l.feed_id = -1 AND e.vat_date IS NOT NULL),
numeric_lines AS (
  SELECT *, CASE WHEN regexp_full_match(trim(code_text), '[+-]?[0-9]+([.][0-9]+)?')
                 THEN TRY_CAST(trim(code_text) AS DECIMAL(38, 9)) END AS code_value
  FROM batch_lines),
code_totals AS (
  SELECT n.company_id, n.bill_class, n.vat_date, r.code_id, r.code_name,
         CAST(coalesce(sum(n.amount), 0) AS BIGINT) AS amount
  FROM numeric_lines n JOIN codes_kept r ON n.code_value = r.code_id
  GROUP BY n.company_id, n.bill_class, n.vat_date, r.code_id, r.code_name),
rules AS (
  SELECT company_id, code_id, criteria, in_ratio, revenue_type FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id, code_id
             ORDER BY criteria NULLS LAST, revenue_type NULLS LAST, in_ratio NULLS LAST) AS rn
    FROM revenue_criteria) WHERE rn = 1),
batch_revenue AS (
  SELECT t.company_id, t.bill_class, t.vat_date, t.code_id, t.code_name, t.amount,
         r.criteria, r.in_ratio, r.revenue_type
  FROM code_totals t LEFT JOIN rules r ON r.company_id = t.company_id AND r.code_id = t.code_id),
region_ratio AS (
  SELECT company_id, bill_class, vat_date, right(code_name, 2) AS region,
         CAST(sum(amount) AS BIGINT) AS region_amount
  FROM batch_revenue WHERE in_ratio = 'Y'
  GROUP BY company_id, bill_class, vat_date, right(code_name, 2)),
ratio_totals AS (
  SELECT company_id, bill_class, vat_date, sum(region_amount) AS t
  FROM region_ratio GROUP BY company_id, bill_class, vat_date),
routed AS (
  SELECT *,
    CASE WHEN criteria = 1 AND revenue_type = 'RE' THEN 'NAME_SUFFIX'
         WHEN criteria = 2 AND revenue_type = 'RE' THEN 'PRO_RATA'
         WHEN criteria = 3 AND revenue_type = 'RE' THEN 'ACCOUNT_REGION'
         WHEN criteria = 4 AND revenue_type = 'RE' THEN 'UNASSIGNED'
         WHEN criteria > 5 AND revenue_type = 'RE' THEN 'FIXED_REGION'
         WHEN criteria = 3 AND revenue_type = 'DS' THEN 'DIRECT_DISCOUNT'
         WHEN criteria = 5 AND revenue_type IN ('DS', 'DG') THEN 'SPREAD_DISCOUNT'
         ELSE 'UNKNOWN_RULE' END AS rule,
    CAST(row_number() OVER (PARTITION BY company_id, bill_class, vat_date
         ORDER BY revenue_type DESC NULLS LAST, criteria, code_id) AS INTEGER) AS step
  FROM batch_revenue WHERE criteria IS NOT NULL),
any_invoices AS (
  SELECT i.account_num, i.bill_seq, i.vat_date, c.company_id
  FROM invoices i JOIN companies c ON c.company_name = i.company_name
  WHERE i.group_id = 0 AND i.vat_date IS NOT NULL AND (i.invoice_type = 'IN' OR i.invoice_type IS NULL)),
regional AS (
  SELECT br.company_id, br.bill_class, br.vat_date, br.code_id, a.source_region,
         CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS amount
  FROM batch_revenue br
  JOIN any_invoices i ON i.company_id = br.company_id AND i.vat_date = br.vat_date
  JOIN bill_lines l ON l.account_num = i.account_num AND l.bill_seq = i.bill_seq
       AND l.feed_id = -1 AND l.code_text = CAST(br.code_id AS VARCHAR)
  JOIN accounts a ON a.account_num = l.account_num
  WHERE br.criteria = 3 AND br.revenue_type IN ('RE', 'DS')
    AND EXISTS (SELECT 1 FROM bills_classed b WHERE b.account_num = l.account_num
                AND b.bill_seq = l.bill_seq AND b.bill_class = br.bill_class)
  GROUP BY br.company_id, br.bill_class, br.vat_date, br.code_id, a.source_region),
mapping AS (
  SELECT company_id, source_region, min(region) AS region FROM region_map
  GROUP BY company_id, source_region),
mapped AS (
  SELECT r.company_id, r.bill_class, r.vat_date, r.code_id, r.source_region, m.region, r.amount
  FROM regional r LEFT JOIN mapping m
    ON m.company_id = r.company_id AND m.source_region = r.source_region),
params AS (
  SELECT name, int_value, str_value FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY effective_ts DESC,
             int_value ASC NULLS LAST, str_value ASC NULLS LAST) AS rn
    FROM run_variables
    WHERE module = 'REVPOST' AND effective_ts <= {RUN_TS}
      AND (expired_ts IS NULL OR expired_ts >= {RUN_TS})) WHERE rn = 1),
pro_rata AS (
  SELECT r.company_id, r.bill_class, r.vat_date, r.code_id, q.region,
         q.region_amount AS w, tt.t AS t, r.amount AS a
  FROM routed r
  JOIN ratio_totals tt ON tt.company_id = r.company_id AND tt.bill_class = r.bill_class
       AND tt.vat_date = r.vat_date
  JOIN region_ratio q ON q.company_id = r.company_id AND q.bill_class = r.bill_class
       AND q.vat_date = r.vat_date
  WHERE r.rule = 'PRO_RATA' AND tt.t <> 0),
legacy_shares AS (
  SELECT company_id, bill_class, vat_date, code_id, region,
         CAST(trunc((CASE WHEN h * 10.0 - floor(h) * 10.0 > 4.0 THEN ceil(h) / 100.0
                          ELSE floor(h) * 10.0 / 1000.0 END) * 1000.0) AS BIGINT) AS amount
  FROM (SELECT *, ((CAST(w AS DOUBLE) / CAST(t AS DOUBLE)) * CAST(a AS DOUBLE)) / 1000.0 * 100.0 AS h
        FROM pro_rata)),
default_region AS (
  SELECT r.company_id, r.bill_class, r.vat_date, r.code_id, printf('%02d', p.int_value) AS region, r.amount
  FROM routed r
  JOIN params p ON p.name = 'DEFAULT_REGION_' || CAST(r.company_id AS VARCHAR)
  WHERE r.rule = 'PRO_RATA' AND p.int_value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM region_ratio q WHERE q.company_id = r.company_id
                    AND q.bill_class = r.bill_class AND q.vat_date = r.vat_date)),
name_suffix AS (
  SELECT company_id, bill_class, vat_date, code_id, right(code_name, 2) AS region, amount
  FROM routed WHERE rule = 'NAME_SUFFIX'),
account_region AS (
  SELECT m.company_id, m.bill_class, m.vat_date, m.code_id, m.region,
         CAST(sum(m.amount) AS BIGINT) AS amount
  FROM routed r JOIN mapped m ON m.company_id = r.company_id AND m.bill_class = r.bill_class
       AND m.vat_date = r.vat_date AND m.code_id = r.code_id
  WHERE r.rule = 'ACCOUNT_REGION' AND m.region IS NOT NULL
  GROUP BY m.company_id, m.bill_class, m.vat_date, m.code_id, m.region),
unassigned AS (
  SELECT company_id, bill_class, vat_date, code_id, '00' AS region, amount
  FROM routed WHERE rule = 'UNASSIGNED'),
fixed_region AS (
  SELECT r.company_id, r.bill_class, r.vat_date, r.code_id, coalesce(f.region, '0') AS region, r.amount
  FROM routed r LEFT JOIN (
    SELECT company_id, criteria, min(region) AS region FROM criteria_regions
    WHERE revenue_type = 'RE' GROUP BY company_id, criteria) f
    ON f.company_id = r.company_id AND f.criteria = r.criteria
  WHERE r.rule = 'FIXED_REGION')
"""


def _with(select: str) -> str:
    return f"WITH {_BASE.strip()}\n{select.strip()}\n"


DISCOVER_BATCHES = _with("SELECT company_id, bill_class, vat_date, invoice_count FROM batches")

NUMBER_BATCHES = _with("""
SELECT company_id, bill_class, vat_date, invoice_count,
       '26-' || lpad(CAST(row_number() OVER (ORDER BY company_id, bill_class, vat_date NULLS LAST)
                          AS VARCHAR), 7, '0') AS extraction_seq
FROM batches""")

NEXT_GROUP_ID = """
SELECT CAST(greatest(coalesce(max(group_id), 0) + 1, 1) AS INTEGER) AS group_id FROM invoices
"""

OPEN_BATCHES = _with("""
SELECT (SELECT CAST(greatest(coalesce(max(group_id), 0) + 1, 1) AS INTEGER) FROM invoices) AS group_id,
       '26-' || lpad(CAST(row_number() OVER (ORDER BY company_id, bill_class, vat_date NULLS LAST)
                          AS VARCHAR), 7, '0') AS extraction_seq,
       company_id, vat_date, bill_class, invoice_count,
       CAST(NULL AS DATE) AS extraction_date, CAST(NULL AS BIGINT) AS total_amount, 'PENDING' AS status
FROM batches""")

PARK_NON_INVOICES = """
SELECT account_num, bill_seq, vat_date, company_name, invoice_type,
       CAST(CASE WHEN group_id = 0 AND invoice_type IS NOT NULL AND invoice_type <> 'IN' THEN -1
                 ELSE group_id END AS INTEGER) AS group_id
FROM invoices
"""

STAMP_INVOICES = """
SELECT account_num, bill_seq, vat_date, company_name, invoice_type,
       CAST(CASE WHEN group_id = 0 AND invoice_type = 'IN'
                 THEN (SELECT greatest(coalesce(max(group_id), 0) + 1, 1) FROM invoices)
                 ELSE group_id END AS INTEGER) AS group_id
FROM invoices
"""

BATCH_LINES = _with(
    "SELECT company_id, bill_class, vat_date, account_num, bill_seq, code_text, amount FROM batch_lines")

REVENUE_BY_CODE = _with("SELECT * FROM code_totals")

BATCH_CONTROL_TOTAL = _with("""
SELECT b.company_id, b.bill_class, b.vat_date, CAST(coalesce(sum(t.amount), 0) AS BIGINT) AS total_amount
FROM batches b LEFT JOIN code_totals t
  ON t.company_id = b.company_id AND t.bill_class = b.bill_class AND t.vat_date = b.vat_date
GROUP BY b.company_id, b.bill_class, b.vat_date""")

CLASSIFY_REVENUE = _with("SELECT * FROM batch_revenue")

REGION_RATIO_BASE = _with("SELECT * FROM region_ratio")

REVENUE_BY_ACCOUNT_REGION = _with("SELECT * FROM regional")

MAP_LEDGER_REGION = _with("SELECT * FROM mapped")

EFFECTIVE_PARAMETERS = _with("SELECT * FROM params")

ADJUSTMENT_RULES = _with("""
, adj AS (
  SELECT str_value FROM run_variables WHERE module = 'REVPOST' AND name = 'DISC_ADJ_REVENUE'
  ORDER BY effective_ts DESC, str_value LIMIT 1),
pair AS (
  SELECT TRY_CAST(regexp_extract(split_part(str_value, ',', 1), '^ *([0-9]+)', 1) AS INTEGER) AS from_code,
         TRY_CAST(regexp_extract(substr(str_value, strpos(str_value, ',') + 1), '^ *([0-9]+)', 1)
                  AS INTEGER) AS to_code
  FROM adj WHERE strpos(str_value, ',') > 0)
SELECT b.company_id, b.bill_class, b.vat_date, b.code_id, p.to_code AS target_code_id, b.amount
FROM batch_revenue b JOIN pair p ON b.code_id = p.from_code
WHERE b.criteria = 5 AND b.revenue_type IN ('DS', 'DG')""")

ROUTE_RULES = _with("""
SELECT company_id, bill_class, vat_date, code_id, criteria, revenue_type, amount, rule, step FROM routed""")

ALLOCATE_BY_NAME_SUFFIX = _with("SELECT * FROM name_suffix")

ALLOCATE_PRO_RATA = _with("SELECT * FROM legacy_shares")

ALLOCATE_PRO_RATA_EXACT = _with("""
SELECT company_id, bill_class, vat_date, code_id, region,
       CAST(10 * ((n - (((n % d) + d) % d)) // d)
            + CASE WHEN (((n % d) + d) % d) > 4 * u THEN 10 ELSE 0 END AS BIGINT) AS amount
FROM (SELECT *, CAST(w AS HUGEINT) * CAST(a AS HUGEINT) * CAST(sign(t) AS HUGEINT) AS n,
             CAST(abs(t) AS HUGEINT) AS u, 10 * CAST(abs(t) AS HUGEINT) AS d
      FROM pro_rata)""")

ALLOCATE_DEFAULT_REGION = _with("SELECT * FROM default_region")

ALLOCATE_BY_ACCOUNT_REGION = _with("SELECT * FROM account_region")

ALLOCATE_UNASSIGNED = _with("SELECT * FROM unassigned")

ALLOCATE_FIXED_REGION = _with("SELECT * FROM fixed_region")

ALLOCATE_REVENUE = _with("""
SELECT company_id, bill_class, vat_date, code_id, region,
       CAST(sum(amount) AS BIGINT) AS orig, CAST(sum(amount) AS BIGINT) AS post_specific,
       CAST(sum(amount) AS BIGINT) AS post_general
FROM (SELECT * FROM name_suffix UNION ALL SELECT * FROM legacy_shares UNION ALL
      SELECT * FROM default_region UNION ALL SELECT * FROM account_region UNION ALL
      SELECT * FROM unassigned UNION ALL SELECT * FROM fixed_region)
GROUP BY company_id, bill_class, vat_date, code_id, region""")

CHECK_MISSING_CRITERIA = _with("""
SELECT company_id, bill_class, vat_date, 'ERROR' AS severity, 'MISSING_CRITERIA' AS kind, code_id,
       CAST(NULL AS VARCHAR) AS region, amount
FROM batch_revenue WHERE criteria IS NULL
UNION ALL
SELECT company_id, bill_class, vat_date, 'ERROR', 'BAD_CODE_TEXT', CAST(NULL AS INTEGER), NULL,
       CAST(coalesce(sum(amount), 0) AS BIGINT)
FROM batch_lines
WHERE code_text IS NOT NULL AND NOT regexp_full_match(trim(code_text), '[+-]?[0-9]+([.][0-9]+)?')
GROUP BY company_id, bill_class, vat_date""")

CHECK_REGION_CODED_NAMES = _with("""
SELECT b.company_id, b.bill_class, b.vat_date, 'ERROR' AS severity, 'BAD_REGION_NAME' AS kind, b.code_id,
       right(b.code_name, 2) AS region, b.amount
FROM batch_revenue b
WHERE (b.in_ratio = 'Y' OR (b.criteria = 1 AND b.revenue_type = 'RE'))
  AND (length(b.code_name) <> 12 OR NOT starts_with(b.code_name, 'ET')
       OR NOT EXISTS (SELECT 1 FROM regions_kept g WHERE g.company_id = b.company_id
                      AND g.region = right(b.code_name, 2)))""")

CHECK_AMBIGUOUS_DISCOUNTS = _with("""
SELECT b.company_id, b.bill_class, b.vat_date, 'ERROR' AS severity, 'AMBIGUOUS_DISCOUNT' AS kind, b.code_id,
       CAST(NULL AS VARCHAR) AS region, b.amount
FROM batch_revenue b
WHERE b.criteria = 3 AND b.revenue_type = 'DS'
  AND (SELECT count(*) FROM discount_rules d WHERE d.company_id = b.company_id
       AND d.discount_code_id = b.code_id AND d.charge_code_id IS NOT NULL) > 1""")

CHECK_ALLOCATION_INPUTS = _with("""
SELECT r.company_id, r.bill_class, r.vat_date, 'ERROR' AS severity, 'ZERO_RATIO_TOTAL' AS kind, r.code_id,
       CAST(NULL AS VARCHAR) AS region, r.amount
FROM routed r JOIN ratio_totals t ON t.company_id = r.company_id AND t.bill_class = r.bill_class
     AND t.vat_date = r.vat_date
WHERE r.rule = 'PRO_RATA' AND t.t = 0
UNION ALL
SELECT r.company_id, r.bill_class, r.vat_date, 'ERROR', 'MISSING_DEFAULT_REGION', r.code_id, NULL, r.amount
FROM routed r
WHERE r.rule = 'PRO_RATA'
  AND NOT EXISTS (SELECT 1 FROM region_ratio q WHERE q.company_id = r.company_id
                  AND q.bill_class = r.bill_class AND q.vat_date = r.vat_date)
  AND NOT EXISTS (SELECT 1 FROM params p WHERE p.name = 'DEFAULT_REGION_' || CAST(r.company_id AS VARCHAR)
                  AND p.int_value IS NOT NULL)
UNION ALL
SELECT r.company_id, r.bill_class, r.vat_date, 'ERROR', 'NO_REGIONAL_LINES', r.code_id, NULL, r.amount
FROM routed r
WHERE r.rule IN ('ACCOUNT_REGION', 'DIRECT_DISCOUNT')
  AND NOT EXISTS (SELECT 1 FROM regional g WHERE g.company_id = r.company_id AND g.bill_class = r.bill_class
                  AND g.vat_date = r.vat_date AND g.code_id = r.code_id)
UNION ALL
SELECT company_id, bill_class, vat_date, 'ERROR', 'UNMAPPED_REGION', code_id, source_region, amount
FROM mapped WHERE region IS NULL""")

ORPHAN_BILL_LINES = """
SELECT l.account_num, l.bill_seq,
       CASE WHEN i.account_num IS NULL AND b.account_num IS NULL THEN 'NEITHER'
            WHEN i.account_num IS NULL THEN 'NO_INVOICE' ELSE 'NO_BILL' END AS reason,
       CAST(l.lines AS BIGINT) AS lines, CAST(l.amount AS BIGINT) AS amount
FROM (SELECT account_num, bill_seq, count(*) AS lines, sum(amount) AS amount
      FROM bill_lines GROUP BY account_num, bill_seq) l
LEFT JOIN (SELECT DISTINCT account_num, bill_seq FROM invoices) i
  ON i.account_num = l.account_num AND i.bill_seq = l.bill_seq
LEFT JOIN (SELECT DISTINCT account_num, bill_seq FROM bills) b
  ON b.account_num = l.account_num AND b.bill_seq = l.bill_seq
WHERE i.account_num IS NULL OR b.account_num IS NULL
"""

UNMATCHED_INVOICES = """
SELECT k.account_num, k.bill_seq,
       CASE WHEN NOT EXISTS (SELECT 1 FROM bills b WHERE b.account_num = k.account_num AND b.bill_seq = k.bill_seq)
              THEN 'NO_BILL'
            WHEN NOT EXISTS (SELECT 1 FROM bills b WHERE b.account_num = k.account_num AND b.bill_seq = k.bill_seq
                             AND b.bill_type_id IN (1, 3, 4, 7))
              THEN 'IGNORED_TYPE'
            ELSE 'NO_LINES' END AS reason
FROM (SELECT DISTINCT account_num, bill_seq FROM invoices WHERE group_id = 0 AND invoice_type = 'IN') k
WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.account_num = k.account_num AND b.bill_seq = k.bill_seq
                  AND b.bill_type_id IN (1, 3, 4, 7))
   OR NOT EXISTS (SELECT 1 FROM bill_lines l WHERE l.account_num = k.account_num AND l.bill_seq = k.bill_seq
                  AND l.feed_id = -1)
"""

DUPLICATE_INVOICES = """
SELECT account_num, bill_seq, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (vat_date, company_name, invoice_type, group_id)) = 1 AS identical,
       min(group_id) AS group_id
FROM invoices GROUP BY account_num, bill_seq HAVING count(*) > 1
"""

CODE_TEXT_PROFILE = """
WITH classed AS (
  SELECT l.amount,
    CASE WHEN l.code_text IS NULL THEN 'NULL'
         WHEN NOT regexp_full_match(trim(l.code_text), '[+-]?[0-9]+([.][0-9]+)?') THEN 'NOT_NUMERIC'
         WHEN NOT EXISTS (SELECT 1 FROM revenue_codes r WHERE r.code_name IS NOT NULL
                          AND r.code_id = TRY_CAST(trim(l.code_text) AS DECIMAL(38, 9))) THEN 'UNKNOWN_CODE'
         WHEN trim(l.code_text) <> l.code_text THEN 'BLANKS'
         WHEN contains(l.code_text, '.') THEN 'DECIMAL'
         WHEN regexp_matches(l.code_text, '^[+-]?0') THEN 'PADDED'
         ELSE 'PLAIN' END AS text_class
  FROM bill_lines l)
SELECT text_class, CAST(count(*) AS BIGINT) AS lines, CAST(sum(amount) AS BIGINT) AS amount
FROM classed GROUP BY text_class
"""

LATE_INVOICES = """
WITH inv AS (SELECT i.*, c.company_id FROM invoices i JOIN companies c ON c.company_name = i.company_name),
cut AS (SELECT company_id, max(vat_date) AS cutoff FROM inv WHERE group_id > 0 GROUP BY company_id)
SELECT i.company_id, i.vat_date, CAST(count(*) AS BIGINT) AS late_invoices
FROM inv i JOIN cut c ON c.company_id = i.company_id
WHERE i.group_id = 0 AND i.invoice_type = 'IN' AND i.vat_date IS NOT NULL AND i.vat_date <= c.cutoff
GROUP BY i.company_id, i.vat_date
"""

PARKED_INVOICE_REPORT = """
WITH parked AS (
  SELECT company_name, invoice_type,
         (group_id = 0 AND invoice_type IS NOT NULL AND invoice_type <> 'IN') AS moved,
         CASE WHEN group_id = 0 AND invoice_type IS NOT NULL AND invoice_type <> 'IN' THEN -1
              ELSE group_id END AS after
  FROM invoices)
SELECT company_name, invoice_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE moved) AS BIGINT) AS newly_parked
FROM parked WHERE after = -1 GROUP BY company_name, invoice_type
"""

PARAMETER_VALIDITY_AUDIT = f"""
WITH live AS (
  SELECT *, row_number() OVER (PARTITION BY module, name ORDER BY effective_ts DESC,
           int_value ASC NULLS LAST, str_value ASC NULLS LAST) AS rn
  FROM run_variables
  WHERE effective_ts <= {RUN_TS} AND (expired_ts IS NULL OR expired_ts >= {RUN_TS})),
counts AS (
  SELECT module, name, count(*) AS total_rows,
         count(*) FILTER (WHERE effective_ts <= {RUN_TS}
                          AND (expired_ts IS NULL OR expired_ts >= {RUN_TS})) AS effective_rows
  FROM run_variables GROUP BY module, name)
SELECT c.module, c.name, CAST(c.total_rows AS BIGINT) AS total_rows,
       CAST(c.effective_rows AS BIGINT) AS effective_rows,
       l.effective_ts AS chosen_effective_ts, l.int_value AS chosen_int_value,
       l.str_value AS chosen_str_value, c.effective_rows > 1 AS overlapping
FROM counts c LEFT JOIN live l ON l.module = c.module AND l.name = c.name AND l.rn = 1
"""

UNMAPPED_ACCOUNTS = _with("""
, per_account AS (
  SELECT company_id, account_num, count(*) AS lines, sum(amount) AS amount
  FROM batch_lines GROUP BY company_id, account_num)
SELECT p.company_id, p.account_num,
       CASE WHEN a.account_num IS NULL THEN 'NO_ACCOUNT'
            WHEN a.source_region IS NULL THEN 'NULL_REGION'
            ELSE 'UNMAPPED_REGION' END AS reason,
       a.source_region, CAST(p.lines AS BIGINT) AS lines, CAST(p.amount AS BIGINT) AS amount
FROM per_account p LEFT JOIN accounts a ON a.account_num = p.account_num
WHERE a.account_num IS NULL OR a.source_region IS NULL
   OR NOT EXISTS (SELECT 1 FROM region_map m WHERE m.company_id = p.company_id
                  AND m.source_region = a.source_region)""")

CODE_REVENUE_TREND = _with("""
, monthly AS (
  SELECT company_id, code_id, vat_date, CAST(sum(amount) AS BIGINT) AS amount
  FROM batch_revenue WHERE vat_date IS NOT NULL GROUP BY company_id, code_id, vat_date)
SELECT company_id, code_id, vat_date, amount,
       lag(amount) OVER (PARTITION BY company_id, code_id ORDER BY vat_date) AS prev_amount,
       amount - lag(amount) OVER (PARTITION BY company_id, code_id ORDER BY vat_date) AS change
FROM monthly""")

TOP_ACCOUNTS_PER_BATCH = _with("""
, per_account AS (
  SELECT company_id, bill_class, vat_date, account_num, sum(amount) AS amount
  FROM batch_lines GROUP BY company_id, bill_class, vat_date, account_num
  HAVING sum(amount) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY company_id, bill_class, vat_date
                               ORDER BY amount DESC, account_num) AS rank,
         sum(amount) OVER (PARTITION BY company_id, bill_class, vat_date) AS total
  FROM per_account)
SELECT company_id, bill_class, vat_date, CAST(rank AS INTEGER) AS rank, account_num,
       CAST(amount AS BIGINT) AS amount,
       CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM ranked WHERE rank <= 5""")

LOAD_BILLING_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, "
    f"CAST(count(*) FILTER (WHERE {keep}) AS BIGINT) AS rows_kept, "
    f"CAST(count(*) FILTER (WHERE NOT ({keep})) AS BIGINT) AS rows_rejected FROM {t}"
    for t, keep in (
        ("invoices", "true"), ("bills", "true"), ("bill_lines", "true"), ("accounts", "true"),
        ("companies", "true"), ("revenue_codes", "code_name IS NOT NULL"),
        ("revenue_criteria", "true"), ("ledger_regions", "region IS NOT NULL"),
        ("region_map", "true"), ("criteria_regions", "true"), ("discount_rules", "true"),
        ("run_variables", "true"),
    )
)


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "load_billing_tables": LOAD_BILLING_TABLES,
        "discover_batches": DISCOVER_BATCHES,
        "number_batches": NUMBER_BATCHES,
        "next_group_id": NEXT_GROUP_ID,
        "open_batches": OPEN_BATCHES,
        "park_non_invoices": PARK_NON_INVOICES,
        "stamp_invoices": STAMP_INVOICES,
        "batch_lines": BATCH_LINES,
        "revenue_by_code": REVENUE_BY_CODE,
        "batch_control_total": BATCH_CONTROL_TOTAL,
        "classify_revenue": CLASSIFY_REVENUE,
        "region_ratio_base": REGION_RATIO_BASE,
        "revenue_by_account_region": REVENUE_BY_ACCOUNT_REGION,
        "map_ledger_region": MAP_LEDGER_REGION,
        "effective_parameters": EFFECTIVE_PARAMETERS,
        "adjustment_rules": ADJUSTMENT_RULES,
        "route_rules": ROUTE_RULES,
        "allocate_by_name_suffix": ALLOCATE_BY_NAME_SUFFIX,
        "allocate_pro_rata": ALLOCATE_PRO_RATA,
        "allocate_pro_rata_exact": ALLOCATE_PRO_RATA_EXACT,
        "allocate_default_region": ALLOCATE_DEFAULT_REGION,
        "allocate_by_account_region": ALLOCATE_BY_ACCOUNT_REGION,
        "allocate_unassigned": ALLOCATE_UNASSIGNED,
        "allocate_fixed_region": ALLOCATE_FIXED_REGION,
        "allocate_revenue": ALLOCATE_REVENUE,
        "check_missing_criteria": CHECK_MISSING_CRITERIA,
        "check_region_coded_names": CHECK_REGION_CODED_NAMES,
        "check_ambiguous_discounts": CHECK_AMBIGUOUS_DISCOUNTS,
        "check_allocation_inputs": CHECK_ALLOCATION_INPUTS,
        "orphan_bill_lines": ORPHAN_BILL_LINES,
        "unmatched_invoices": UNMATCHED_INVOICES,
        "duplicate_invoices": DUPLICATE_INVOICES,
        "code_text_profile": CODE_TEXT_PROFILE,
        "late_invoices": LATE_INVOICES,
        "parked_invoice_report": PARKED_INVOICE_REPORT,
        "parameter_validity_audit": PARAMETER_VALIDITY_AUDIT,
        "unmapped_accounts": UNMAPPED_ACCOUNTS,
        "code_revenue_trend": CODE_REVENUE_TREND,
        "top_accounts_per_batch": TOP_ACCOUNTS_PER_BATCH,
    }
