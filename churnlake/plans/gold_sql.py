"""Reference SQL for the gold tables."""

from __future__ import annotations

from churnlake.config import SHARE_SERVICE_COLUMNS
from churnlake.plans.silver_sql import EXTRACT_ROWS_SQL, with_silver
from churnlake.plans.sql_text import pct, round2


def churn_share_sql(dim: str) -> str:
    return with_silver(
        f"""SELECT {dim}, count(*) AS count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage
        FROM silver WHERE customer_status = 'Churned' GROUP BY {dim}"""
    )


EXECUTIVE_SUMMARY_SQL = with_silver(
    f"""SELECT count(*) AS total_customers,
      CAST(sum(CASE WHEN customer_status = 'Stayed' THEN 1 ELSE 0 END) AS BIGINT) AS retention_customers,
      CAST(sum(CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END) AS BIGINT) AS churned_customers,
      {pct("sum(CASE WHEN customer_status = 'Joined' THEN 1 ELSE 0 END)", 'count(*)')} AS new_customers_rate_percent,
      {round2("sum(CASE WHEN customer_status = 'Churned' THEN coalesce(monthly_charge, 0.0) ELSE 0.0 END)")} AS monthly_revenue_lost
    FROM silver"""
)

STATUS_SHARE_SQL = with_silver(
    f"""SELECT customer_status, count(*) AS count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage
    FROM silver GROUP BY customer_status"""
)

CHURN_SHARE_BY_CONTRACT_SQL = churn_share_sql("contract")
CHURN_SHARE_BY_TENURE_MONTH_SQL = churn_share_sql("tenure_in_months")
CHURN_SHARE_BY_PAYMENT_SQL = churn_share_sql("payment_method")
CHURN_SHARE_BY_STATE_SQL = churn_share_sql("state")
CHURN_SHARE_BY_TENURE_BUCKET_SQL = churn_share_sql("tenure_bucket")
CHURN_SHARE_BY_CATEGORY_SQL = churn_share_sql("churn_category")

TOP_CHURN_REASONS_SQL = with_silver(
    f"""SELECT churn_reason, count, {pct('count', 'total')} AS percentage FROM (
      SELECT churn_reason, count(*) AS count, sum(count(*)) OVER () AS total
      FROM silver WHERE customer_status = 'Churned' GROUP BY churn_reason)
    ORDER BY count DESC, churn_reason ASC NULLS LAST LIMIT 10"""
)

_SERVICE_UNION = " UNION ALL ".join(
    f"SELECT '{c}' AS feature_type, {c} AS feature FROM silver WHERE customer_status = 'Churned'"
    for c in SHARE_SERVICE_COLUMNS
)
CHURN_SHARE_BY_SERVICE_SQL = with_silver(
    f"""SELECT CAST(feature AS INTEGER) AS feature, count(*) AS count,
      {pct('count(*)', "(SELECT count(*) FROM silver WHERE customer_status = 'Churned')")} AS percentage,
      feature_type
    FROM ({_SERVICE_UNION}) GROUP BY feature_type, feature"""
)

_GOLD_COUNTS = [
    ("kpi_executive_summary", "SELECT 1 AS n"),
    ("gold_churn_overview", "SELECT count(*) AS n FROM (SELECT DISTINCT customer_status FROM silver)"),
    ("gold_churn_contract_overview", "contract"),
    ("gold_churn_reason_overview", "churn_reason"),
    ("gold_churn_mon_overview", "tenure_in_months"),
    ("gold_churn_payment_overview", "payment_method"),
    ("gold_churn_state_overview", "state"),
]


def _groups(dim: str) -> str:
    return (
        f"SELECT count(*) AS n FROM (SELECT DISTINCT {dim} FROM silver WHERE customer_status = 'Churned')"
    )


def _count_rows() -> str:
    parts = []
    for name, spec in _GOLD_COUNTS:
        q = spec if spec.startswith("SELECT") else _groups(spec)
        if name == "gold_churn_reason_overview":
            q = f"SELECT least(n, 10) AS n FROM ({q})"
        parts.append(f"SELECT '{name}' AS table_name, CAST(n AS BIGINT) AS row_count FROM ({q})")
    services = " UNION ALL ".join(
        f"SELECT DISTINCT '{c}', {c} FROM silver WHERE customer_status = 'Churned'" for c in SHARE_SERVICE_COLUMNS
    )
    parts.append(
        "SELECT 'gold_churn_features_overview' AS table_name, CAST(count(*) AS BIGINT) AS row_count "
        f"FROM ({services})"
    )
    return " UNION ALL ".join(parts)


GOLD_TABLE_COUNTS = _count_rows()
GOLD_REFRESH_SQL = with_silver(GOLD_TABLE_COUNTS)

# Silver as it stood at every month end, counted in all and by three dimensions.
GOLD_MONTH_HISTORY_SQL = f"""
WITH bounds AS (
  SELECT date_trunc('month', min(extract_ts) AT TIME ZONE 'UTC') AS a, date_trunc('month', max(extract_ts) AT TIME ZONE 'UTC') AS b
  FROM churn_extracts),
ends AS (SELECT (unnest(generate_series(a, b, INTERVAL 1 MONTH)) + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS as_of FROM bounds),
held AS (
  SELECT as_of, contract, payment_method, state, customer_status, monthly_charge
  FROM ends LEFT JOIN ({EXTRACT_ROWS_SQL}) r ON r.extract_ts < as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, customer_id ORDER BY extract_ts DESC) = 1),
long AS (
  SELECT as_of, 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, customer_status, monthly_charge FROM held
  UNION ALL SELECT as_of, 'contract', contract, customer_status, monthly_charge FROM held
  UNION ALL SELECT as_of, 'payment_method', payment_method, customer_status, monthly_charge FROM held
  UNION ALL SELECT as_of, 'state', state, customer_status, monthly_charge FROM held)
SELECT as_of, dimension, value, count(*) AS customers,
       count(*) FILTER (WHERE customer_status = 'Stayed') AS stayed,
       count(*) FILTER (WHERE customer_status = 'Joined') AS joined,
       count(*) FILTER (WHERE customer_status = 'Churned') AS churned,
       round(coalesce(sum(monthly_charge) FILTER (WHERE customer_status = 'Churned'), 0.0), 2) AS revenue_lost
FROM long GROUP BY as_of, dimension, value
"""
