"""DuckDB statements of what the jobs return, used to check them.

Each constant is one SELECT over the source tables registered as views
under their own names (shoppers, products, receipts, receipt_lines,
receipt_changes, landed_files, import_log, column_specs).  They are
written independently of the Spark code, straight from each job's
definition, so a job and its statement agreeing is evidence that both
are right.
"""

from __future__ import annotations

# ------------------------------------------------------------ fragments

NL_CR_SOH_REMOVED = "replace(replace(replace({x}, chr(10), ''), chr(13), ''), chr(1), '')"
NULL_TOKEN = "'\\N'"
INT_TEXT = "'^[+-]?[0-9]+$'"
DEC_TEXT = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$'"
SPLIT = "regexp_extract_all(',' || {line}, '(?s),((?:[^,\\\\]|\\\\.?)*)', 1)"


def _clean(x: str) -> str:
    return NL_CR_SOH_REMOVED.format(x=x)


def _dec(x: str) -> str:
    """A decoded field (NULL token to NULL, escapes removed)."""
    return (
        f"CASE WHEN {x} = {NULL_TOKEN} THEN NULL "
        f"ELSE regexp_replace({x}, '(?s)\\\\(.)', '\\1', 'g') END"
    )


def _int(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {INT_TEXT}) THEN TRY_CAST({x} AS BIGINT) END"


def _decimal(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, {DEC_TEXT}) THEN TRY_CAST({x} AS DECIMAL(10,2)) END"


def _fields(table: str | None) -> str:
    where = f"WHERE table_name = '{table}'" if table else ""
    return f"(SELECT table_name, file_path, line_no, line, {SPLIT.format(line='line')} AS f FROM landed_files {where})"


RECEIPTS_TEXT = (
    "SELECT receipt_id, shopper_id, strftime(sold_at, '%Y-%m-%d %H:%M:%S') AS sold_at, total_amount FROM receipts"
)

PLAIN_SHOPPERS = (
    "SELECT concat_ws(',', CAST(shopper_id AS VARCHAR), "
    f"coalesce({_clean('last_name')}, {NULL_TOKEN}), coalesce({_clean('first_name')}, {NULL_TOKEN}), "
    f"coalesce({_clean('email')}, {NULL_TOKEN}), coalesce(strftime(signup_date, '%Y-%m-%d'), {NULL_TOKEN})) AS line FROM shoppers"
)
PLAIN_PRODUCTS = (
    "SELECT concat_ws(',', CAST(product_id AS VARCHAR), "
    f"coalesce({_clean('name')}, {NULL_TOKEN}), coalesce({_clean('description')}, {NULL_TOKEN}), "
    f"coalesce(CAST(price AS VARCHAR), {NULL_TOKEN}), coalesce({_clean('category')}, {NULL_TOKEN})) AS line FROM products"
)
PLAIN_RECEIPTS = (
    "SELECT concat_ws(',', CAST(receipt_id AS VARCHAR), coalesce(CAST(shopper_id AS VARCHAR), "
    f"{NULL_TOKEN}), coalesce(strftime(sold_at, '%Y-%m-%d %H:%M:%S'), {NULL_TOKEN}), "
    f"coalesce(CAST(total_amount AS VARCHAR), {NULL_TOKEN})) AS line FROM receipts"
)


def _escaped(x: str) -> str:
    return f"regexp_replace({_clean(x)}, '([\\\\,])', '\\\\\\1', 'g')"


ESCAPED_PRODUCTS = (
    "SELECT concat_ws(',', CAST(product_id AS VARCHAR), "
    f"coalesce({_escaped('name')}, {NULL_TOKEN}), coalesce({_escaped('description')}, {NULL_TOKEN}), "
    f"coalesce(CAST(price AS VARCHAR), {NULL_TOKEN}), coalesce({_escaped('category')}, {NULL_TOKEN})) AS line FROM products"
)

LENIENT_RECEIPTS = (
    f"SELECT file_path, line_no, {_int(_dec('f[1]'))} AS receipt_id, {_int(_dec('f[2]'))} AS shopper_id, "
    f"{_dec('f[3]')} AS sold_at, {_decimal(_dec('f[4]'))} AS total_amount FROM {_fields('receipts')}"
)

NEW_RECEIPTS = """
WITH c AS (
  SELECT * FROM receipt_changes
  QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY committed_at DESC, change_id DESC) = 1
)
SELECT r.receipt_id, r.shopper_id, r.sold_at, r.total_amount FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.receipt_id = r.receipt_id)
UNION ALL
SELECT receipt_id, shopper_id, sold_at, total_amount FROM c WHERE op IN ('I', 'U')
"""

# Declared NOT NULL columns of the four source tables, as in column_specs.
REQUIRED_COLUMNS = {
    "shoppers": ["shopper_id", "last_name", "first_name", "email", "signup_date"],
    "products": ["product_id", "name", "price", "category"],
    "receipts": ["receipt_id", "shopper_id", "sold_at", "total_amount"],
    "receipt_lines": ["line_id", "receipt_id", "product_id", "quantity", "unit_price"],
}
ALL_COLUMNS = {
    "shoppers": ["shopper_id", "last_name", "first_name", "email", "signup_date"],
    "products": ["product_id", "name", "description", "price", "category"],
    "receipts": ["receipt_id", "shopper_id", "sold_at", "total_amount"],
    "receipt_lines": ["line_id", "receipt_id", "product_id", "quantity", "unit_price"],
}
TEXT_LIMITS = {
    ("shoppers", "last_name"): 50,
    ("shoppers", "first_name"): 50,
    ("shoppers", "email"): 100,
    ("products", "name"): 100,
    ("products", "description"): 65535,
    ("products", "category"): 50,
}
SOURCE_TYPES = {
    ("shoppers", "shopper_id"): "INT", ("shoppers", "last_name"): "VARCHAR(50)",
    ("shoppers", "first_name"): "VARCHAR(50)", ("shoppers", "email"): "VARCHAR(100)",
    ("shoppers", "signup_date"): "DATE", ("products", "product_id"): "INT",
    ("products", "name"): "VARCHAR(100)", ("products", "description"): "TEXT",
    ("products", "price"): "DECIMAL(10,2)", ("products", "category"): "VARCHAR(50)",
    ("receipts", "receipt_id"): "INT", ("receipts", "shopper_id"): "INT",
    ("receipts", "sold_at"): "DATETIME", ("receipts", "total_amount"): "DECIMAL(10,2)",
    ("receipt_lines", "line_id"): "INT", ("receipt_lines", "receipt_id"): "INT",
    ("receipt_lines", "product_id"): "INT", ("receipt_lines", "quantity"): "INT",
    ("receipt_lines", "unit_price"): "DECIMAL(10,2)",
}


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _domain_rule(table: str, col: str) -> str:
    t = SOURCE_TYPES[(table, col)]
    if (table, col) in TEXT_LIMITS:
        return f"length({col}) > {TEXT_LIMITS[(table, col)]}"
    if t.startswith("DECIMAL"):
        return f"abs({col}) >= 100000000"
    if t in ("DATE", "DATETIME"):
        return f"year({col}) < 1000 OR year({col}) > 9999"
    return "false"


# ---------------------------------------------------------- statements

DAILY_REVENUE_SQL = """
SELECT CAST(sold_at AS DATE) AS sale_date, count(*) AS receipts,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT shopper_id) AS shoppers
FROM receipts WHERE sold_at IS NOT NULL GROUP BY 1
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT strftime(r.sold_at, '%Y-%m') AS month, lower(trim(p.category)) AS category,
       CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM receipt_lines l JOIN receipts r ON l.receipt_id = r.receipt_id
LEFT JOIN products p ON l.product_id = p.product_id
WHERE r.sold_at IS NOT NULL GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH per AS (
  SELECT product_id, sum(quantity * unit_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
  FROM receipt_lines GROUP BY 1
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, revenue, units FROM per
)
SELECT rank, ranked.product_id, p.name, CAST(revenue AS DECIMAL(20,2)) AS revenue, units
FROM ranked LEFT JOIN products p ON p.product_id = ranked.product_id WHERE rank <= 10
"""

SHOPPER_LIFETIME_VALUE_SQL = """
SELECT s.shopper_id, count(r.receipt_id) AS receipts, CAST(sum(r.total_amount) AS DECIMAL(20,2)) AS spend,
       min(r.sold_at) AS first_purchase, max(r.sold_at) AS last_purchase
FROM shoppers s LEFT JOIN receipts r ON r.shopper_id = s.shopper_id GROUP BY s.shopper_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(coalesce(n, 0) AS INTEGER) AS lines, count(*) AS receipts
FROM receipts r LEFT JOIN (SELECT receipt_id, count(*) AS n FROM receipt_lines GROUP BY 1) l
  ON l.receipt_id = r.receipt_id
GROUP BY 1
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH sm AS (
  SELECT DISTINCT shopper_id, strftime(sold_at, '%Y-%m') AS month FROM receipts
  WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL
), f AS (SELECT shopper_id, min(month) AS fm FROM sm GROUP BY 1)
SELECT month, count(*) AS active_shoppers, count(*) FILTER (WHERE month > fm) AS returning_shoppers,
       CAST(count(*) FILTER (WHERE month > fm) AS DOUBLE) / count(*) AS rate
FROM sm JOIN f USING (shopper_id) GROUP BY month
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH c AS (
  SELECT shopper_id, strftime(signup_date, '%Y-%m') AS cohort_month,
         year(signup_date) * 12 + month(signup_date) AS ci
  FROM shoppers WHERE signup_date IS NOT NULL
), sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT DISTINCT shopper_id, year(sold_at) * 12 + month(sold_at) AS si FROM receipts
  WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL
)
SELECT c.cohort_month, CAST(a.si - c.ci AS INTEGER) AS month_offset,
       count(DISTINCT a.shopper_id) AS active_shoppers, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN c USING (shopper_id) JOIN sz USING (cohort_month)
WHERE a.si >= c.ci GROUP BY 1, 2
"""

RFM_SCORES_SQL = """
WITH per AS (
  SELECT shopper_id, CAST(DATE '2025-01-01' - CAST(max(sold_at) AS DATE) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS monetary
  FROM receipts WHERE shopper_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY 1
)
SELECT shopper_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, shopper_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, shopper_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary, shopper_id) AS INTEGER) AS m_score
FROM per
"""

RECEIPT_TOTAL_MISMATCH_SQL = """
WITH s AS (
  SELECT receipt_id, CAST(sum(quantity * unit_price) AS DECIMAL(20,2)) AS line_sum
  FROM receipt_lines GROUP BY 1
)
SELECT r.receipt_id, r.total_amount, s.line_sum,
       CAST(r.total_amount - s.line_sum AS DECIMAL(20,2)) AS difference
FROM receipts r JOIN s ON s.receipt_id = r.receipt_id
WHERE r.total_amount IS NOT NULL AND (s.line_sum IS NULL OR s.line_sum <> r.total_amount)
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH b AS (SELECT DISTINCT receipt_id, product_id FROM receipt_lines)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS receipts
FROM b a JOIN b c ON a.receipt_id = c.receipt_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 10
"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT line_id, row_number() OVER (ORDER BY receipt_id, product_id, line_id) AS surrogate_key
FROM receipt_lines
"""

CHECK_NOT_NULL_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
        for t, cols in REQUIRED_COLUMNS.items()
        for c in cols
    ]
)

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'receipts' AS child_table, 'shopper_id' AS child_column, r.receipt_id AS child_key, r.shopper_id AS missing_id
FROM receipts r WHERE r.shopper_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.shopper_id = r.shopper_id)
UNION ALL
SELECT 'receipt_lines', 'receipt_id', l.line_id, l.receipt_id FROM receipt_lines l
WHERE l.receipt_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts r WHERE r.receipt_id = l.receipt_id)
UNION ALL
SELECT 'receipt_lines', 'product_id', l.line_id, l.product_id FROM receipt_lines l
WHERE l.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
"""

CHECK_DOMAINS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{SOURCE_TYPES[(t, c)]}' AS source_type, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_domain_rule(t, c)})) AS bad_values FROM {t}"
        for t, cols in ALL_COLUMNS.items()
        for c in cols
    ]
)

PROFILE_SOURCE_COLUMNS_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values, "
        + (
            f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length"
            if (t, c) in TEXT_LIMITS
            else "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
        )
        + f" FROM {t}"
        for t, cols in ALL_COLUMNS.items()
        for c in cols
    ]
)

LAKE_SCHEMA_FROM_SPECS_SQL = """
SELECT table_name, string_agg(column_name || ' ' || lake_type, ', ' ORDER BY position) AS column_list,
       CAST(count(*) AS INTEGER) AS columns
FROM column_specs GROUP BY 1
"""

LATE_CHANGE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM receipt_changes),
x AS (SELECT CAST(committed_at AS DATE) AS commit_date,
             (epoch_us(arrived_at) - epoch_us(committed_at)) / 1e6 AS delay FROM d)
SELECT commit_date, count(*) AS changes, count(*) FILTER (WHERE delay > 3600) AS late_changes,
       CAST(max(delay) AS DOUBLE) AS max_delay_seconds
FROM x GROUP BY 1
"""

_FINISHED = "'^import job finished with status (SUCCEEDED|FAILED)$'"

IMPORT_RUN_STATUS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM import_log)
SELECT run_id, min(table_name) AS table_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       arg_max(regexp_extract(message, {_FINISHED}, 1), logged_at)
         FILTER (WHERE regexp_matches(message, {_FINISHED})) AS status,
       split_part(arg_min(message, logged_at) FILTER (WHERE level = 'ERROR'), chr(10), 1) AS error
FROM d GROUP BY run_id
"""

FAILED_IMPORTS_TO_RETRY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM import_log),
fin AS (
  SELECT run_id, min(table_name) AS table_name,
         max(logged_at) FILTER (WHERE regexp_matches(message, {_FINISHED})) AS end_at,
         arg_max(regexp_extract(message, {_FINISHED}, 1), logged_at)
           FILTER (WHERE regexp_matches(message, {_FINISHED})) AS status,
         split_part(arg_min(message, logged_at) FILTER (WHERE level = 'ERROR'), chr(10), 1) AS error
  FROM d GROUP BY run_id
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY end_at DESC, run_id DESC) AS rn
  FROM fin WHERE end_at IS NOT NULL
)
SELECT table_name, run_id, end_at AS failed_at, error FROM latest WHERE rn = 1 AND status = 'FAILED'
"""

_REPORT = "'^import finished: ([0-9]+) records retrieved in ([0-9.]+) s \\(([0-9.]+) MB\\)$'"

PARSE_IMPORT_LOG_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM import_log WHERE regexp_matches(message, {_REPORT})),
r AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, message DESC) = 1)
SELECT run_id, table_name, logged_at,
       CAST(regexp_extract(message, {_REPORT}, 1) AS BIGINT) AS records,
       CAST(regexp_extract(message, {_REPORT}, 2) AS DOUBLE) AS seconds,
       CAST(regexp_extract(message, {_REPORT}, 3) AS DOUBLE) AS megabytes
FROM r
"""

APPLY_RECEIPT_CHANGES_SQL = NEW_RECEIPTS

SNAPSHOT_DIFF_RECEIPTS_SQL = f"""
WITH n AS ({NEW_RECEIPTS})
SELECT coalesce(o.receipt_id, n.receipt_id) AS receipt_id,
       CASE WHEN o.receipt_id IS NULL THEN 'inserted' WHEN n.receipt_id IS NULL THEN 'deleted'
            ELSE 'updated' END AS change
FROM receipts o FULL OUTER JOIN n ON o.receipt_id = n.receipt_id
WHERE o.receipt_id IS NULL OR n.receipt_id IS NULL
   OR o.shopper_id IS DISTINCT FROM n.shopper_id OR o.sold_at IS DISTINCT FROM n.sold_at
   OR o.total_amount IS DISTINCT FROM n.total_amount
"""

RECEIPT_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM receipt_changes),
h AS (
  SELECT *, lead(committed_at) OVER (PARTITION BY receipt_id ORDER BY committed_at, change_id) AS valid_to FROM d
)
SELECT receipt_id, change_id, committed_at AS valid_from, valid_to, shopper_id, sold_at, total_amount
FROM h WHERE op IN ('I', 'U')
"""

PROJECT_COLUMNS_SQL = "SELECT receipt_id, total_amount, sold_at AS sale_time FROM receipts"

MAP_COLUMN_TYPES_SQL = """
SELECT line_id, CAST(line_id AS VARCHAR) AS line_text, CAST(quantity AS BIGINT) AS quantity,
       CAST(unit_price AS DECIMAL(12,2)) AS unit_price
FROM receipt_lines
"""

FORMAT_DATES_SQL = "SELECT shopper_id, strftime(signup_date, '%Y-%m-%d') AS signup_text FROM shoppers"

FORMAT_DATETIMES_SQL = """
SELECT change_id, strftime(committed_at, '%Y-%m-%d %H:%M:%S') AS committed_text,
       strftime(arrived_at, '%Y-%m-%d %H:%M:%S') AS arrived_text
FROM receipt_changes
"""

ENCODE_NULLS_SQL = f"""
SELECT product_id, CAST(product_id AS VARCHAR) AS id_text, coalesce(name, {NULL_TOKEN}) AS name,
       coalesce(description, {NULL_TOKEN}) AS description, coalesce(CAST(price AS VARCHAR), {NULL_TOKEN}) AS price,
       coalesce(category, {NULL_TOKEN}) AS category
FROM products
"""

DROP_RECORD_DELIMITERS_SQL = f"""
SELECT product_id, {_clean('name')} AS name, {_clean('description')} AS description, price,
       {_clean('category')} AS category
FROM products
"""

RECONCILE_COUNTS_SQL = """
WITH s AS (
  SELECT 'shoppers' AS table_name, count(*) AS source_rows FROM shoppers
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'receipts', count(*) FROM receipts
), l AS (SELECT table_name, count(*) AS landed_lines FROM landed_files GROUP BY 1)
SELECT s.table_name, s.source_rows, coalesce(l.landed_lines, 0) AS landed_lines,
       coalesce(l.landed_lines, 0) - s.source_rows AS difference
FROM s LEFT JOIN l ON l.table_name = s.table_name
"""

_HASH = "CAST(('0x' || substr(md5(line), 1, 15))::BIGINT AS DECIMAL(38,0))"

RECONCILE_CHECKSUMS_SQL = f"""
WITH src AS (
  SELECT 'shoppers' AS table_name, line FROM ({PLAIN_SHOPPERS})
  UNION ALL SELECT 'products', line FROM ({PLAIN_PRODUCTS})
  UNION ALL SELECT 'receipts', line FROM ({PLAIN_RECEIPTS})
), s AS (
  SELECT table_name, count(*) AS source_rows, CAST(sum({_HASH}) AS DECIMAL(38,0)) AS source_checksum
  FROM src GROUP BY 1
), l AS (
  SELECT table_name, count(*) AS landed_lines, CAST(sum({_HASH}) AS DECIMAL(38,0)) AS landed_checksum
  FROM landed_files GROUP BY 1
)
SELECT s.table_name, s.source_rows, coalesce(l.landed_lines, 0) AS landed_lines, s.source_checksum,
       coalesce(l.landed_checksum, 0) AS landed_checksum,
       s.source_rows = coalesce(l.landed_lines, 0) AND s.source_checksum = coalesce(l.landed_checksum, 0) AS same
FROM s LEFT JOIN l ON l.table_name = s.table_name
"""

RECONCILE_ROWS_SQL = f"""
WITH d AS (
  SELECT line, 1 AS n FROM ({PLAIN_RECEIPTS})
  UNION ALL SELECT line, -1 FROM landed_files WHERE table_name = 'receipts'
), g AS (SELECT line, sum(n) AS n FROM d GROUP BY line HAVING sum(n) <> 0)
SELECT CASE WHEN n > 0 THEN 'missing' ELSE 'extra' END AS side, line, CAST(abs(n) AS BIGINT) AS copies FROM g
"""

DELIMITED_WRITE_PLAIN_SQL = PLAIN_PRODUCTS
DELIMITED_WRITE_ESCAPED_SQL = ESCAPED_PRODUCTS

SEPARATE_NULL_TOKENS_SQL = f"""
SELECT shopper_id, {_clean('last_name')} AS last_name, {_clean('first_name')} AS first_name, {_clean('email')} AS email,
       strftime(signup_date, '%Y-%m-%d') AS signup_date,
       concat(shopper_id, ',', coalesce({_escaped('last_name')}, {NULL_TOKEN}), ',',
              coalesce({_escaped('first_name')}, {NULL_TOKEN}), ',', coalesce({_escaped('email')}, {NULL_TOKEN}), ',',
              strftime(signup_date, '%Y-%m-%d')) AS line
FROM shoppers
"""

SPLIT_ESCAPED_FIELDS_SQL = f"""
SELECT file_path, line_no, list_transform(f, lambda x: {_dec("x")}) AS fields FROM {_fields(None)}
"""

DECODE_NULLS_SQL = f"""
SELECT file_path, line_no, CAST(i AS INTEGER) AS position,
       CASE WHEN f[i] = {NULL_TOKEN} THEN NULL ELSE f[i] END AS value
FROM {_fields('receipts')}, range(1, len(f) + 1) AS r(i)
"""

LENIENT_CAST_SQL = LENIENT_RECEIPTS

DELIMITED_SCAN_SQL = f"""
SELECT file_path, line_no, {_int(_dec('f[1]'))} AS product_id, {_dec('f[2]')} AS name,
       {_dec('f[3]')} AS description, {_decimal(_dec('f[4]'))} AS price, {_dec('f[5]')} AS category
FROM {_fields('products')}
"""

CHECK_PRIMARY_KEY_SQL = f"""
SELECT receipt_id, count(*) AS rows FROM ({LENIENT_RECEIPTS})
GROUP BY receipt_id HAVING count(*) > 1 OR receipt_id IS NULL
"""


def _bad(table: str) -> str:
    """True when a line of ``table`` has a field that does not parse."""
    checks = {
        "shoppers": [("f[1]", "int")],
        "products": [("f[1]", "int"), ("f[4]", "dec")],
        "receipts": [("f[1]", "int"), ("f[2]", "int"), ("f[4]", "dec")],
    }[table]
    parts = []
    for x, kind in checks:
        parse = _int(x) if kind == "int" else _decimal(x)
        parts.append(f"({x} IS NOT NULL AND {x} <> {NULL_TOKEN} AND {parse} IS NULL)")
    return " OR ".join(parts)


AUDIT_STRUCTURE_SQL = _union(
    [
        f"SELECT table_name, CAST(len(f) AS INTEGER) AS field_count, count(*) AS lines, "
        f"count(*) FILTER (WHERE {_bad(t)}) AS bad_value_lines FROM {_fields(t)} GROUP BY 1, 2"
        for t in ("shoppers", "products", "receipts")
    ]
)

_WIDTH = {"shoppers": 5, "products": 5, "receipts": 4}


def _reason(t: str) -> str:
    key_bad = f"(f[1] = {NULL_TOKEN} OR {_int('f[1]')} IS NULL)"
    checks = {
        "shoppers": [],
        "products": [("f[4]", "dec")],
        "receipts": [("f[2]", "int"), ("f[4]", "dec")],
    }[t]
    value_bad = " OR ".join(
        f"({x} <> {NULL_TOKEN} AND {(_int(x) if k == 'int' else _decimal(x))} IS NULL)" for x, k in checks
    ) or "false"
    return (
        f"CASE WHEN len(f) <> {_WIDTH[t]} THEN 'field_count' WHEN {key_bad} THEN 'bad_key' "
        f"WHEN {value_bad} THEN 'bad_value' END"
    )


QUARANTINE_BAD_LANDED_LINES_SQL = _union(
    [
        f"SELECT * FROM (SELECT table_name, file_path, line_no, line, {_reason(t)} AS reason FROM {_fields(t)}) "
        f"WHERE reason IS NOT NULL"
        for t in ("shoppers", "products", "receipts")
    ]
)

CONVERT_LANDED_TO_COLUMNAR_SQL = f"""
WITH good AS (
  SELECT DISTINCT line, f FROM (SELECT line, f, {_reason('receipts')} AS reason FROM {_fields('receipts')})
  WHERE reason IS NULL
)
SELECT {_int(_dec('f[1]'))} AS receipt_id, {_int(_dec('f[2]'))} AS shopper_id, {_dec('f[3]')} AS sold_at,
       {_decimal(_dec('f[4]'))} AS total_amount
FROM good
"""

PREVIEW_LANDED_TABLES_SQL = f"""
SELECT table_name, key, file_path, line_no, line FROM (
  SELECT table_name, {_int('f[1]')} AS key, file_path, line_no, line FROM {_fields(None)}
) WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY key, file_path, line_no) <= 5
"""

PREVIEW_FIRST_ROWS_SQL = f"SELECT * FROM ({RECEIPTS_TEXT}) ORDER BY receipt_id LIMIT 5"

SNAPSHOT_OVERWRITE_SQL = f"SELECT * FROM ({RECEIPTS_TEXT}) WHERE sold_at LIKE '2024-%'"

INCREMENTAL_RECEIPT_IMPORT_SQL = RECEIPTS_TEXT

LAND_RECEIPTS_BY_MONTH_SQL = """
SELECT strftime(sold_at, '%Y-%m') AS sale_month, count(*) AS rows FROM receipts GROUP BY 1
"""

TABLE_LOAD_SQL = """
WITH b AS (SELECT DISTINCT ON (change_id) * FROM receipt_changes WHERE op = 'I')
SELECT receipt_id, shopper_id, sold_at, total_amount FROM receipts
UNION ALL
SELECT (SELECT max(receipt_id) FROM receipts) + row_number() OVER (ORDER BY committed_at, change_id),
       shopper_id, sold_at, total_amount
FROM b
"""

JDBC_TABLE_IMPORT_SQL = "SELECT shopper_id, last_name, first_name, email, signup_date FROM shoppers"
JDBC_QUERY_IMPORT_SQL = RECEIPTS_TEXT
JDBC_SPLIT_IMPORT_SQL = "SELECT line_id, receipt_id, product_id, quantity, unit_price FROM receipt_lines"

MIGRATE_SHOPPERS_SQL = f"""
SELECT shopper_id, {_clean('last_name')} AS last_name, {_clean('first_name')} AS first_name,
       {_clean('email')} AS email, strftime(signup_date, '%Y-%m-%d') AS signup_date
FROM shoppers
"""
MIGRATE_PRODUCTS_SQL = DROP_RECORD_DELIMITERS_SQL
MIGRATE_RECEIPTS_SQL = RECEIPTS_TEXT
MIGRATE_RECEIPT_LINES_SQL = JDBC_SPLIT_IMPORT_SQL

MIGRATE_ALL_TABLES_SQL = """
SELECT 'shoppers' AS table_name, count(*) AS source_rows, count(*) AS landed_rows, 'SUCCEEDED' AS status FROM shoppers
UNION ALL SELECT 'products', count(*), count(*), 'SUCCEEDED' FROM products
UNION ALL SELECT 'receipts', count(*), count(*), 'SUCCEEDED' FROM receipts
UNION ALL SELECT 'receipt_lines', count(*), count(*), 'SUCCEEDED' FROM receipt_lines
"""
RESUME_MIGRATION_AFTER_FAILURE_SQL = MIGRATE_ALL_TABLES_SQL

EXTERNAL_TABLE_REGISTER_SQL = f"SELECT receipt_id, shopper_id, sold_at, total_amount FROM ({LENIENT_RECEIPTS})"

REGISTER_LANDED_TABLES_SQL = _union(
    [
        f"SELECT '{t}' AS table_name, count(*) AS lines, count(*) FILTER (WHERE {_int(_dec('f[1]'))} IS NULL) AS null_keys "
        f"FROM {_fields(t)}"
        for t in ("shoppers", "products", "receipts")
    ]
)

ESCAPED_ROUNDTRIP_CHECK_SQL = "SELECT product_id, true AS same FROM products"

STREAM_DEDUPE_CHANGES_SQL = "SELECT DISTINCT ON (change_id) * FROM receipt_changes"

STREAM_CHANGE_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT ON (change_id) * FROM receipt_changes)
SELECT date_trunc('hour', committed_at) AS window_start,
       date_trunc('hour', committed_at) + INTERVAL 1 HOUR AS window_end, op, count(*) AS changes
FROM d GROUP BY 1, 2, 3
"""

STREAM_RECEIPT_CHANGES_UPSERT_SQL = NEW_RECEIPTS

STREAM_LANDED_FILES_INGEST_SQL = LENIENT_RECEIPTS

STREAM_IMPORT_FAILURES_WINDOWED_SQL = """
WITH d AS (SELECT DISTINCT * FROM import_log),
w AS (
  SELECT date_trunc('hour', logged_at) AS window_start, table_name,
         count(*) FILTER (WHERE level = 'ERROR') AS error_lines,
         count(DISTINCT run_id) FILTER (WHERE message = 'import job finished with status FAILED') AS failed_runs
  FROM d GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, table_name, error_lines, failed_runs
FROM w WHERE error_lines > 0 OR failed_runs > 0
"""

_PLAIN_FIELDS = {
    "shoppers": (
        f"[CAST(shopper_id AS VARCHAR), coalesce({_clean('last_name')}, {NULL_TOKEN}), "
        f"coalesce({_clean('first_name')}, {NULL_TOKEN}), coalesce({_clean('email')}, {NULL_TOKEN}), "
        f"coalesce(strftime(signup_date, '%Y-%m-%d'), {NULL_TOKEN})]",
        ["shopper_id", "last_name", "first_name", "email", "signup_date"],
    ),
    "products": (
        f"[CAST(product_id AS VARCHAR), coalesce({_clean('name')}, {NULL_TOKEN}), "
        f"coalesce({_clean('description')}, {NULL_TOKEN}), coalesce(CAST(price AS VARCHAR), {NULL_TOKEN}), "
        f"coalesce({_clean('category')}, {NULL_TOKEN})]",
        ["product_id", "name", "description", "price", "category"],
    ),
    "receipts": (
        f"[CAST(receipt_id AS VARCHAR), coalesce(CAST(shopper_id AS VARCHAR), {NULL_TOKEN}), "
        f"coalesce(strftime(sold_at, '%Y-%m-%d %H:%M:%S'), {NULL_TOKEN}), "
        f"coalesce(CAST(total_amount AS VARCHAR), {NULL_TOKEN})]",
        ["receipt_id", "shopper_id", "sold_at", "total_amount"],
    ),
}


def _column_sums(t: str) -> str:
    fields, names = _PLAIN_FIELDS[t]
    name_list = "[" + ", ".join(f"'{n}'" for n in names) + "]"
    return f"""
SELECT '{t}' AS table_name, {name_list}[s.i] AS column_name, s.n AS source_values,
       coalesce(l.n, 0) AS landed_values, s.h AS source_checksum, coalesce(l.h, 0) AS landed_checksum
FROM (SELECT i, count(*) AS n, CAST(sum(CAST(('0x' || substr(md5(f[i]), 1, 15))::BIGINT AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS h
      FROM (SELECT {fields} AS f FROM {t}), range(1, {len(names)} + 1) AS r(i) GROUP BY i) s
LEFT JOIN (SELECT i, count(*) AS n, CAST(sum(CAST(('0x' || substr(md5(f[i]), 1, 15))::BIGINT AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS h
      FROM {_fields(t)}, range(1, least(len(f), {len(names)}) + 1) AS r(i) GROUP BY i) l ON l.i = s.i
"""


RECONCILE_COLUMN_CHECKSUMS_SQL = (
    "SELECT *, source_values = landed_values AND source_checksum = landed_checksum AS same FROM ("
    + _union([_column_sums(t) for t in ("shoppers", "products", "receipts")])
    + ")"
)

QUARANTINE_REPORT_SQL = (
    "SELECT table_name, count(*) FILTER (WHERE reason IS NULL) AS good_lines, "
    "count(*) FILTER (WHERE reason IS NOT NULL) AS bad_lines FROM ("
    + _union(
        [f"SELECT table_name, {_reason(t)} AS reason FROM {_fields(t)}" for t in ("shoppers", "products", "receipts")]
    )
    + ") GROUP BY table_name"
)

IMPORT_THROUGHPUT_SQL = f"""
WITH r AS ({PARSE_IMPORT_LOG_COUNTS_SQL})
SELECT table_name, CAST(logged_at AS DATE) AS run_date, count(*) AS runs, sum(records) AS records,
       sum(seconds) AS seconds, sum(megabytes) AS megabytes,
       CASE WHEN sum(seconds) > 0 THEN sum(records) / sum(seconds) END AS records_per_second,
       CASE WHEN sum(seconds) > 0 THEN sum(megabytes) / sum(seconds) END AS mb_per_second
FROM r GROUP BY 1, 2
"""

RECEIPTS_AS_OF_SQL = """
WITH changes AS (
  SELECT DISTINCT change_id, receipt_id, op, sold_at, total_amount, committed_at FROM receipt_changes
), days AS (
  SELECT DISTINCT committed_at::DATE AS as_of_date FROM changes
), latest AS (
  SELECT as_of_date, receipt_id, op, sold_at, total_amount
  FROM days JOIN changes ON committed_at::DATE <= as_of_date
  QUALIFY row_number() OVER (PARTITION BY as_of_date, receipt_id ORDER BY committed_at DESC, change_id DESC) = 1
), state AS (
  SELECT as_of_date, sold_at, total_amount FROM latest WHERE op IN ('I', 'U')
  UNION ALL
  SELECT as_of_date, sold_at, total_amount FROM days CROSS JOIN receipts
  WHERE (as_of_date, receipt_id) NOT IN (SELECT (as_of_date, receipt_id) FROM latest)
)
SELECT as_of_date, strftime(sold_at, '%Y-%m') AS sale_month, count(*) AS receipts,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM state GROUP BY ALL
"""

BUILD_SALES_MART_SQL = """
SELECT line_id, l.receipt_id, l.product_id, r.shopper_id, sold_at, signup_date, name AS product_name,
       lower(trim(category)) AS category, quantity, unit_price, (quantity * unit_price)::DECIMAL(20,2) AS amount
FROM receipt_lines l
LEFT JOIN receipts r ON l.receipt_id = r.receipt_id
LEFT JOIN shoppers s ON r.shopper_id = s.shopper_id
LEFT JOIN products p ON l.product_id = p.product_id
"""
