"""Reference SQL for the profiling and validation reports."""

from __future__ import annotations

from churnlake.config import (
    DISTINCT_VALUE_COLUMNS,
    EXTRACT_SCHEMA,
    SPELLING_COLUMNS,
    VALID_STATUSES,
    VALUE_COUNT_COLUMNS,
    YES_NO_COLUMNS,
)
from churnlake.plans.silver_sql import with_silver

_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]
_RAW_TYPES = {f.name: f.dataType.simpleString() for f in EXTRACT_SCHEMA.fields}
_SILVER_TYPES = {**_RAW_TYPES, **{c: "int" for c in YES_NO_COLUMNS}, "tenure_bucket": "string"}


def _stacked(cols, table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}" for c in cols
    )


def _null_profile(table: str, types: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {table}"
        for c, t in types.items()
    )


BRONZE_INGEST_SQL = f"SELECT {', '.join(_COLUMNS)} FROM churn_extracts"

CATEGORY_VALUE_COUNTS_SQL = (
    f"SELECT column_name, value, count(*) AS rows FROM ({_stacked(VALUE_COUNT_COLUMNS, 'churn_extracts')}) "
    "GROUP BY column_name, value"
)

DUPLICATE_CUSTOMER_KEYS_SQL = (
    "SELECT customer_id, count(*) AS count FROM churn_extracts WHERE customer_id IS NOT NULL "
    "GROUP BY customer_id HAVING count(*) > 1"
)

DUPLICATE_CUSTOMER_ROWS_SQL = (
    f"SELECT {', '.join('e.' + c for c in _COLUMNS)}, d.count FROM churn_extracts e "
    f"JOIN ({DUPLICATE_CUSTOMER_KEYS_SQL}) d ON e.customer_id = d.customer_id"
)

EXACT_DUPLICATE_ROWS_SQL = (
    f"SELECT {', '.join(_COLUMNS)}, count(*) AS copies FROM churn_extracts "
    f"GROUP BY ALL HAVING count(*) > 1"
)

NULL_PROFILE_RAW_SQL = _null_profile("churn_extracts", _RAW_TYPES)
NULL_PROFILE_SILVER_SQL = with_silver(_null_profile("silver", _SILVER_TYPES))

DISTINCT_CATEGORY_VALUES_SQL = with_silver(
    f"SELECT column_name, value, count(*) AS rows FROM ({_stacked(DISTINCT_VALUE_COLUMNS, 'silver')}) "
    "GROUP BY column_name, value"
)

CATEGORY_SPELLING_VARIANTS_SQL = f"""
WITH counted AS (
  SELECT column_name, value, count(*) AS rows FROM ({_stacked(SPELLING_COLUMNS, 'churn_extracts')})
  WHERE value IS NOT NULL GROUP BY column_name, value),
canon AS (SELECT *, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS canonical FROM counted)
SELECT column_name, canonical, value, rows FROM canon
WHERE (column_name, canonical) IN (
  SELECT (column_name, canonical) FROM canon GROUP BY column_name, canonical HAVING count(*) >= 2)
"""

EXTRACT_ROW_COUNTS_SQL = """
SELECT extract_ts, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_ids, count(DISTINCT source_file) AS files
FROM churn_extracts GROUP BY extract_ts
"""

_SNAP_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _COLUMNS if c not in ("customer_id", "extract_ts"))
SNAPSHOTS_SQL = (
    f"SELECT {', '.join(_COLUMNS)} FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY customer_id, extract_ts ORDER BY {_SNAP_ORDER}) AS _rn FROM churn_extracts "
    "WHERE customer_id IS NOT NULL) WHERE _rn = 1"
)

STATUS_TRANSITIONS_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
pairs AS (
  SELECT customer_id, customer_status AS from_status,
         lead(customer_status) OVER (PARTITION BY customer_id ORDER BY extract_ts) AS to_status,
         lead(extract_ts) OVER (PARTITION BY customer_id ORDER BY extract_ts) AS next_ts
  FROM snaps)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM pairs WHERE next_ts IS NOT NULL GROUP BY from_status, to_status
"""

_COMPARED = [c for c in _COLUMNS if c not in ("customer_id", "extract_ts", "source_file")]
_CHANGED = ", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _COMPARED)
EXTRACT_CHANGE_CAPTURE_SQL = f"""
WITH snaps AS ({SNAPSHOTS_SQL}),
ordered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_ts DESC) AS pos FROM snaps),
pairs AS (
  SELECT l.customer_id, p.extract_ts AS previous_ts, l.extract_ts AS latest_ts,
         list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
  FROM ordered l JOIN ordered p ON l.customer_id = p.customer_id AND l.pos = 1 AND p.pos = 2)
SELECT * FROM pairs WHERE len(changed_columns) > 0
"""

_STATUSES = ", ".join(f"'{s}'" for s in VALID_STATUSES)
_RULES = ", ".join(
    [
        "CASE WHEN age IS NULL OR NOT (age BETWEEN 18 AND 100) THEN 'age_invalid' END",
        "CASE WHEN customer_id IS NULL THEN 'customer_id_null' END",
        "CASE WHEN monthly_charge IS NULL OR monthly_charge < 0 THEN 'monthly_charge_invalid' END",
        "CASE WHEN number_of_referrals IS NULL OR number_of_referrals < 0 THEN 'referrals_invalid' END",
        f"CASE WHEN customer_status IS NULL OR customer_status NOT IN ({_STATUSES}) THEN 'status_invalid' END",
        "CASE WHEN tenure_in_months IS NULL OR tenure_in_months < 0 THEN 'tenure_invalid' END",
        "CASE WHEN total_revenue IS NULL OR total_revenue < 0 THEN 'total_revenue_invalid' END",
    ]
)
EXTRACT_VALIDATION_QUARANTINE_SQL = f"""
SELECT customer_id, extract_ts, source_file, failed_rules FROM (
  SELECT customer_id, extract_ts, source_file,
         list_sort(list_distinct(list_filter([{_RULES}], lambda x: x IS NOT NULL))) AS failed_rules
  FROM churn_extracts)
WHERE len(failed_rules) > 0
"""
