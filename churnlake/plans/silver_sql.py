"""Reference SQL for silver: the winning extract row per customer, cleaned."""

from __future__ import annotations

from churnlake.config import EXTRACT_SCHEMA, NULL_FILLS, TENURE_EDGES, TENURE_LABELS, YES_NO_COLUMNS

_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]
_TIE_ORDER = ", ".join(
    ["extract_ts DESC"] + [f"{c} DESC NULLS LAST" for c in _COLUMNS if c not in ("customer_id", "extract_ts")]
)


def clean_sql(c: str) -> str:
    if c in YES_NO_COLUMNS:
        return f"CAST(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS {c}"
    if c in NULL_FILLS:
        return f"coalesce({c}, '{NULL_FILLS[c]}') AS {c}"
    return c


_BUCKET = (
    "CASE WHEN tenure_in_months IS NULL THEN '" + TENURE_LABELS[-1] + "' "
    + " ".join(f"WHEN tenure_in_months <= {e} THEN '{l}'" for e, l in zip(TENURE_EDGES, TENURE_LABELS))
    + f" ELSE '{TENURE_LABELS[-1]}' END AS tenure_bucket"
)

# Latest extract row per non-null customer id (ties: greatest row, nulls lowest), cleaned.
CURRENT_ROWS_SQL = (
    f"SELECT {', '.join(_COLUMNS)} FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY customer_id ORDER BY {_TIE_ORDER}) AS _rn FROM churn_extracts "
    "WHERE customer_id IS NOT NULL) WHERE _rn = 1"
)
# One row per non-null customer id and extract, by the same rule.
EXTRACT_ROWS_SQL = (
    f"SELECT * FROM churn_extracts WHERE customer_id IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY customer_id, extract_ts ORDER BY {_TIE_ORDER}) = 1"
)
SILVER_SQL = f"SELECT {', '.join(clean_sql(c) for c in _COLUMNS)}, {_BUCKET} FROM ({CURRENT_ROWS_SQL})"

SILVER_BUILD_SQL = SILVER_SQL


def with_silver(body: str) -> str:
    return f"WITH silver AS ({SILVER_SQL})\n{body}"
