"""Reference SQL for the rate, revenue, pivot and top-list reports."""

from __future__ import annotations

from churnlake.config import (
    AGE_EDGES,
    AGE_LABELS,
    CHARGE_EDGES,
    CHARGE_LABELS,
    PIVOT_PAYMENTS,
    RATE_SERVICE_COLUMNS,
)
from churnlake.plans.silver_sql import with_silver
from churnlake.plans.sql_text import churned, pct, rate

_OVERALL = f"(SELECT {rate('sum(' + churned() + ')', 'count(*)')} FROM silver)"


def rate_by_sql(dim_expr: str, name: str) -> str:
    return with_silver(
        f"""SELECT {name}, customers, churned, {rate('churned', 'customers')} AS churn_rate,
          {rate('churned', 'customers')} / NULLIF({_OVERALL}, 0) AS lift
        FROM (SELECT {dim_expr} AS {name}, count(*) AS customers, CAST(sum({churned()}) AS BIGINT) AS churned
              FROM silver GROUP BY 1)"""
    )


_CHARGE = (
    "CASE WHEN monthly_charge IS NULL THEN NULL "
    + " ".join(f"WHEN monthly_charge <= {e} THEN '{l}'" for e, l in zip(CHARGE_EDGES, CHARGE_LABELS))
    + f" ELSE '{CHARGE_LABELS[-1]}' END"
)
_AGE = (
    "CASE WHEN age IS NULL THEN NULL "
    + " ".join(f"WHEN age < {e} THEN '{l}'" for e, l in zip(AGE_EDGES, AGE_LABELS))
    + f" ELSE '{AGE_LABELS[-1]}' END"
)

CHURN_RATE_BY_CONTRACT_SQL = rate_by_sql("contract", "contract")
CHURN_RATE_BY_STATE_SQL = rate_by_sql("state", "state")
CHURN_RATE_BY_PAYMENT_SQL = rate_by_sql("payment_method", "payment_method")
CHURN_RATE_BY_INTERNET_TYPE_SQL = rate_by_sql("internet_type", "internet_type")
CHURN_RATE_BY_REFERRALS_SQL = rate_by_sql("number_of_referrals", "number_of_referrals")
CHURN_RATE_BY_VALUE_DEAL_SQL = rate_by_sql("value_deal", "value_deal")
CHURN_RATE_BY_TENURE_BUCKET_SQL = rate_by_sql("tenure_bucket", "tenure_bucket")
CHURN_RATE_BY_CHARGE_BAND_SQL = rate_by_sql(_CHARGE, "charge_band")
CHURN_RATE_BY_AGE_BAND_SQL = rate_by_sql(_AGE, "age_band")

_SERVICES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature_type, {c} AS feature, customer_status FROM silver" for c in RATE_SERVICE_COLUMNS
)
CHURN_RATE_BY_SERVICE_SQL = with_silver(
    f"""SELECT feature_type, CAST(feature AS INTEGER) AS feature, customers, churned,
      {rate('churned', 'customers')} AS churn_rate, {rate('churned', 'customers')} / NULLIF({_OVERALL}, 0) AS lift
    FROM (SELECT feature_type, feature, count(*) AS customers, CAST(sum({churned()}) AS BIGINT) AS churned
          FROM ({_SERVICES}) GROUP BY 1, 2)"""
)

CHURN_RATE_GROUPING_SETS_SQL = with_silver(
    f"""SELECT dimension, value, customers, churned, {rate('churned', 'customers')} AS churn_rate,
      {rate('churned', 'customers')} / NULLIF({_OVERALL}, 0) AS lift
    FROM (
      SELECT 'contract' AS dimension, contract AS value, count(*) AS customers,
             CAST(sum({churned()}) AS BIGINT) AS churned FROM silver GROUP BY contract
      UNION ALL SELECT 'state', state, count(*), CAST(sum({churned()}) AS BIGINT) FROM silver GROUP BY state
      UNION ALL SELECT 'payment_method', payment_method, count(*), CAST(sum({churned()}) AS BIGINT)
                FROM silver GROUP BY payment_method
      UNION ALL SELECT 'all', NULL, count(*), CAST(sum({churned()}) AS BIGINT) FROM silver)"""
)

CHURN_RATE_CONTRACT_PAYMENT_CUBE_SQL = with_silver(
    f"""SELECT level, contract, payment_method, customers, churned, {rate('churned', 'customers')} AS churn_rate
    FROM (
      SELECT 'both' AS level, contract, payment_method, count(*) AS customers,
             CAST(sum({churned()}) AS BIGINT) AS churned FROM silver GROUP BY contract, payment_method
      UNION ALL SELECT 'contract', contract, NULL, count(*), CAST(sum({churned()}) AS BIGINT)
                FROM silver GROUP BY contract
      UNION ALL SELECT 'payment', NULL, payment_method, count(*), CAST(sum({churned()}) AS BIGINT)
                FROM silver GROUP BY payment_method
      UNION ALL SELECT 'total', NULL, NULL, count(*), CAST(sum({churned()}) AS BIGINT) FROM silver)"""
)

CHURN_RATE_BY_ZONE_SQL = with_silver(
    f"""SELECT zone, states, customers, churned, {rate('churned', 'customers')} AS churn_rate,
      {rate('churned', 'customers')} / NULLIF({_OVERALL}, 0) AS lift
    FROM (SELECT z.zone AS zone, count(DISTINCT s.state) AS states, count(*) AS customers,
                 CAST(sum({churned('s.customer_status')}) AS BIGINT) AS churned
          FROM silver s LEFT JOIN state_zones z ON s.state = z.state GROUP BY z.zone)"""
)

TENURE_CHURN_TREND_SQL = with_silver(
    f"""SELECT tenure_in_months, customers, churned, {rate('churned', 'customers')} AS churn_rate,
      CAST(sum(churned) OVER (ORDER BY tenure_in_months ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS BIGINT) AS cumulative_churned,
      CAST(sum(churned) OVER (ORDER BY tenure_in_months ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS DOUBLE) / NULLIF(sum(churned) OVER (), 0) AS cumulative_share
    FROM (SELECT tenure_in_months, count(*) AS customers, CAST(sum({churned()}) AS BIGINT) AS churned
          FROM silver WHERE tenure_in_months IS NOT NULL GROUP BY 1)"""
)

REVENUE_LOST_BY_STATE_SQL = with_silver(
    """SELECT state, churned, revenue_lost, revenue_lost / NULLIF(sum(revenue_lost) OVER (), 0) AS revenue_share
    FROM (SELECT state, count(*) AS churned, coalesce(sum(monthly_charge), 0.0) AS revenue_lost
          FROM silver WHERE customer_status = 'Churned' GROUP BY state)"""
)

REVENUE_LOST_BY_REASON_SQL = with_silver(
    """SELECT churn_category, churn_reason, false AS is_subtotal, count(*) AS churned,
           coalesce(sum(monthly_charge), 0.0) AS revenue_lost
    FROM silver WHERE customer_status = 'Churned' GROUP BY churn_category, churn_reason
    UNION ALL
    SELECT churn_category, NULL, true, count(*), coalesce(sum(monthly_charge), 0.0)
    FROM silver WHERE customer_status = 'Churned' GROUP BY churn_category"""
)

_PIVOT_CELLS = ", ".join(
    f"count(*) FILTER (WHERE payment_method = '{p}') AS {p.lower().replace(' ', '_')}" for p in PIVOT_PAYMENTS
)
_PIVOT_LIST = ", ".join(f"'{p}'" for p in PIVOT_PAYMENTS)
CONTRACT_PAYMENT_CHURN_PIVOT_SQL = with_silver(
    f"""SELECT contract, {_PIVOT_CELLS},
      count(*) FILTER (WHERE payment_method IS NULL OR payment_method NOT IN ({_PIVOT_LIST})) AS other_payment
    FROM silver WHERE customer_status = 'Churned' GROUP BY contract"""
)

TOP_REVENUE_CHURNERS_SQL = with_silver(
    """SELECT CAST(row_number() OVER (ORDER BY monthly_charge DESC, customer_id ASC) AS INTEGER) AS rank,
      customer_id, monthly_charge, total_revenue, contract, state, churn_reason
    FROM silver WHERE customer_status = 'Churned' AND monthly_charge IS NOT NULL
    ORDER BY monthly_charge DESC, customer_id ASC LIMIT 100"""
)

UNMATCHED_STATE_VALUES_SQL = with_silver(
    f"""SELECT state, count(*) AS customers, CAST(sum({churned()}) AS BIGINT) AS churned FROM silver s
    WHERE NOT EXISTS (SELECT 1 FROM state_zones z WHERE z.state = s.state) GROUP BY state"""
)


def _share_tile(tile: str, dim: str, top: int | None = None) -> str:
    cut = f" ORDER BY count DESC, {dim} ASC NULLS LAST LIMIT {top}" if top else ""
    return (
        f"SELECT '{tile}' AS tile, coalesce(CAST({dim} AS VARCHAR), 'null') AS label, {pct('count', 'total')} AS value "
        f"FROM (SELECT * FROM (SELECT {dim}, count(*) AS count, sum(count(*)) OVER () AS total FROM silver "
        f"WHERE customer_status = 'Churned' GROUP BY {dim}){cut})"
    )


_KPI_TILES = " UNION ALL ".join(
    f"SELECT 'kpi' AS tile, '{label}' AS label, CAST({expr} AS DOUBLE) AS value FROM silver"
    for label, expr in (
        ("total_customers", "count(*)"),
        ("retention_customers", "sum(CASE WHEN customer_status = 'Stayed' THEN 1 ELSE 0 END)"),
        ("churned_customers", "sum(CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END)"),
        (
            "monthly_revenue_lost",
            "round(CAST(CAST(sum(CASE WHEN customer_status = 'Churned' THEN coalesce(monthly_charge, 0.0) ELSE 0.0 END) "
            "AS VARCHAR) AS DECIMAL(38,18)), 2)",
        ),
    )
)

DASHBOARD_TILES_SQL = with_silver(
    " UNION ALL ".join(
        [
            _KPI_TILES,
            _share_tile("top_reasons", "churn_reason", 10),
            _share_tile("states", "state"),
            _share_tile("contracts", "contract"),
            _share_tile("payments", "payment_method"),
            _share_tile("tenure", "tenure_in_months"),
        ]
    )
)
