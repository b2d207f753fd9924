"""Reference SQL for the analyses of who stays and leaves."""

from __future__ import annotations

from churnlake.config import EXTRACT_SCHEMA, RATE_SERVICE_COLUMNS, STANDARD_VALUES, YES_NO_COLUMNS
from churnlake.plans.silver_sql import SILVER_SQL


def _letters(value: str) -> str:
    return f"lower(regexp_replace({value}, '[^A-Za-z0-9]', '', 'g'))"


def _standard(column: str) -> str:
    if column == "customer_id":
        return "nullif(translate(trim(customer_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS customer_id"
    if column == "state":
        return f"coalesce((SELECT min(z.state) FROM state_zones z WHERE {_letters('z.state')} = {_letters('churn_extracts.state')}), state) AS state"
    if column in YES_NO_COLUMNS:
        return f"CASE {_letters(column)} WHEN 'yes' THEN 'Yes' WHEN 'y' THEN 'Yes' WHEN 'no' THEN 'No' WHEN 'n' THEN 'No' ELSE {column} END AS {column}"
    if column in STANDARD_VALUES:
        cases = " ".join(f"WHEN {_letters(repr(v))} THEN '{v}'" for v in STANDARD_VALUES[column])
        return f"CASE {_letters(column)} {cases} ELSE {column} END AS {column}"
    return column


# Silver built from extract rows in standard spelling.
STANDARD_SILVER_SQL = SILVER_SQL.replace(
    "FROM churn_extracts", f"FROM (SELECT {', '.join(_standard(f.name) for f in EXTRACT_SCHEMA.fields)} FROM churn_extracts)"
)

_CURVES = f"""
months AS (
  SELECT contract, tenure_in_months, count(*) FILTER (WHERE customer_status = 'Churned') AS churned, count(*) AS seen
  FROM silver WHERE tenure_in_months >= 0 GROUP BY ALL),
steps AS (
  SELECT *, CAST(sum(seen) OVER (PARTITION BY contract ORDER BY tenure_in_months DESC) AS BIGINT) AS at_risk FROM months),
curves AS (
  SELECT contract, tenure_in_months, at_risk, churned, seen - churned AS censored,
         product(1 - churned / at_risk) OVER w AS survival,
         sum(churned / nullif(at_risk * (at_risk - churned), 0)) OVER w AS spread
  FROM steps WINDOW w AS (PARTITION BY contract ORDER BY tenure_in_months))"""

CHURN_SURVIVAL_BY_CONTRACT_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}), {_CURVES}
SELECT contract, tenure_in_months, at_risk, churned, censored, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error
FROM curves
"""

CUSTOMER_VALUE_FORECAST_SQL = f"""
WITH silver AS ({STANDARD_SILVER_SQL}), {_CURVES},
kinds AS (SELECT DISTINCT contract, tenure_in_months AS t FROM silver WHERE customer_status IS DISTINCT FROM 'Churned' AND tenure_in_months >= 0),
ahead AS (
  SELECT k.contract, k.t, a.k AS ahead, arg_max(c.survival, c.tenure_in_months) AS s
  FROM kinds k, range(0, 13) AS a(k), curves c
  WHERE c.contract IS NOT DISTINCT FROM k.contract AND c.tenure_in_months <= k.t + a.k GROUP BY ALL),
expected AS (
  SELECT contract, t, sum(s) FILTER (WHERE ahead > 0) / max(s) FILTER (WHERE ahead = 0) AS expected_months FROM ahead GROUP BY ALL)
SELECT customer_id, s.contract, tenure_in_months, monthly_charge, expected_months, monthly_charge * expected_months AS expected_revenue
FROM silver s JOIN expected e ON e.contract IS NOT DISTINCT FROM s.contract AND e.t = s.tenure_in_months
WHERE customer_status IS DISTINCT FROM 'Churned' AND monthly_charge IS NOT NULL
"""

_HELD = [f"(b.k & {1 << i} = 0 OR {s} = 1)" for i, s in enumerate(RATE_SERVICE_COLUMNS)]
_NAMES = ", ".join(f"CASE WHEN k & {1 << i} > 0 THEN '{s}' END" for i, s in enumerate(RATE_SERVICE_COLUMNS))
_ALONE = " * ".join(
    f"CASE WHEN k & {1 << i} > 0 THEN (SELECT avg({s}) FROM silver) ELSE 1 END" for i, s in enumerate(RATE_SERVICE_COLUMNS)
)

SERVICE_BUNDLES_SQL = f"""
WITH silver AS MATERIALIZED ({STANDARD_SILVER_SQL}),
held AS (
  SELECT b.k, count(*) AS customers, count(*) FILTER (WHERE customer_status = 'Churned') AS churned
  FROM silver, range(1, {1 << len(RATE_SERVICE_COLUMNS)}) AS b(k)
  WHERE bit_count(b.k) > 1 AND {' AND '.join(_HELD)} GROUP BY b.k)
SELECT concat_ws(', ', {_NAMES}) AS services, customers, churned, churned / customers AS churn_rate,
       churned / customers / nullif((SELECT avg(CASE WHEN customer_status = 'Churned' THEN 1 ELSE 0 END) FROM silver), 0) AS churn_lift,
       customers / (SELECT count(*) FROM silver) / ({_ALONE}) AS together_lift
FROM held
"""
