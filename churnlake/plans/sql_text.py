"""Helpers that write reference SQL for DuckDB over the delivered tables.

The SQL restates what each report returns in plain SQL, so tests can
compare a Spark job with an independent engine on the same tables.
"""

from __future__ import annotations


def pct(num: str, den: str) -> str:
    """round(num / den * 100, 2), half away from zero on the shortest decimal form.

    Spark rounds the decimal form of the double; casting through text does
    the same in DuckDB.
    """
    return f"round(CAST(CAST(CAST({num} AS DOUBLE) / NULLIF({den}, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def round2(x: str) -> str:
    return f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def rate(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / NULLIF({den}, 0)"


def churned(status: str = "customer_status") -> str:
    return f"CASE WHEN {status} = 'Churned' THEN 1 ELSE 0 END"
