"""Reference SQL for the model's inputs: labels, split, level index, layout."""

from __future__ import annotations

from churnlake.config import CATEGORICAL_FEATURES, NUMERIC_FEATURES, SPLIT_SEED, TRAIN_FRACTION
from churnlake.plans.silver_sql import EXTRACT_ROWS_SQL, clean_sql, with_silver
from churnlake.plans.sql_text import churned

_BUCKET = f"CAST('0x' || substr(md5(customer_id || ':{SPLIT_SEED}'), 1, 8) AS BIGINT) % 100"
_CUT = int(round(TRAIN_FRACTION * 100))

CHURN_LABELS_SQL = with_silver(
    f"SELECT customer_id, customer_status, CAST({churned()} AS INTEGER) AS label FROM silver"
)

TRAIN_TEST_SPLIT_SQL = with_silver(
    f"SELECT customer_id, CASE WHEN {_BUCKET} >= {_CUT} THEN 'test' ELSE 'train' END AS split FROM silver"
)

_STACKED = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS value FROM silver" for c in CATEGORICAL_FEATURES
)
_INDEX_BODY = f"""
counted AS (SELECT feature, value, count(*) AS rows FROM ({_STACKED}) GROUP BY feature, value),
levels AS (
  SELECT feature, value, rows,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value ASC) - 1 AS INTEGER) AS level_index
  FROM counted WHERE value IS NOT NULL),
nulls AS (
  SELECT feature, CAST(NULL AS VARCHAR) AS value,
         CAST(coalesce(sum(rows) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS rows,
         CAST(count(value) AS INTEGER) AS level_index
  FROM counted GROUP BY feature),
category_index AS (SELECT * FROM levels UNION ALL SELECT * FROM nulls)
"""

CATEGORY_INDEX_SQL = with_silver(f", {_INDEX_BODY} SELECT feature, value, rows, level_index FROM category_index")

_ORDER = " UNION ALL ".join(f"SELECT '{c}' AS feature, {i} AS ord" for i, c in enumerate(CATEGORICAL_FEATURES))
_NUMERIC = " UNION ALL ".join(
    f"SELECT {i} AS slot, '{c}' AS feature, CAST(NULL AS VARCHAR) AS value" for i, c in enumerate(NUMERIC_FEATURES)
)
FEATURE_VECTOR_LAYOUT_SQL = with_silver(
    f""", {_INDEX_BODY},
    sizes AS (SELECT l.feature, o.ord, count(*) AS n FROM levels l JOIN ({_ORDER}) o ON l.feature = o.feature
              GROUP BY l.feature, o.ord),
    offsets AS (SELECT feature, coalesce(sum(n) OVER (ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                AS off FROM sizes)
    {_NUMERIC}
    UNION ALL
    SELECT CAST({len(NUMERIC_FEATURES)} + o.off + l.level_index AS INTEGER), l.feature, l.value
    FROM levels l JOIN offsets o ON l.feature = o.feature"""
)

_NUMBERS = " UNION ALL ".join(f"SELECT m, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM kept" for c in NUMERIC_FEATURES)
_TEXTS = " UNION ALL ".join(f"SELECT m, '{c}' AS feature, CAST({clean_sql(c).split(' AS ' + c)[0]} AS VARCHAR) AS bin FROM kept" for c in CATEGORICAL_FEATURES)

# Population stability index of each month of 2025 on against 2024, by feature; m is null for 2024.
MODEL_DRIFT_SQL = f"""
WITH kept AS (
  SELECT *, CASE WHEN extract_ts >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
                 THEN date_trunc('month', extract_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' END AS m
  FROM ({EXTRACT_ROWS_SQL}) WHERE extract_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
numbers AS ({_NUMBERS}),
cuts AS (
  SELECT feature, list_transform(range(1, 10), lambda k: s[CAST(ceil(k * len(s) / 10) AS BIGINT)]) AS cuts
  FROM (SELECT feature, list(v ORDER BY v) AS s FROM numbers WHERE m IS NULL AND v IS NOT NULL GROUP BY feature)),
bins AS (
  SELECT m, n.feature, CASE WHEN v IS NOT NULL THEN CAST(len(list_filter(cuts, lambda c: c < v)) AS VARCHAR) END AS bin
  FROM numbers n LEFT JOIN cuts USING (feature)
  UNION ALL ({_TEXTS})),
pairs AS (
  SELECT b.month_start, feature, bin, count(*) FILTER (WHERE m = b.month_start) AS now, count(*) FILTER (WHERE m IS NULL) AS before
  FROM bins, (SELECT DISTINCT m AS month_start FROM kept WHERE m IS NOT NULL) b
  WHERE m IS NULL OR m = b.month_start GROUP BY ALL),
shares AS (
  SELECT *, (now + 0.5) / (sum(now) OVER w + 0.5 * count(*) OVER w) AS p, (before + 0.5) / (sum(before) OVER w + 0.5 * count(*) OVER w) AS q
  FROM pairs WINDOW w AS (PARTITION BY month_start, feature))
SELECT month_start, feature, CAST(sum(now) AS BIGINT) AS customers, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY month_start, feature
"""
