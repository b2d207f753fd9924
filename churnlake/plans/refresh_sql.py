"""Reference SQL for the rows each refreshed table holds."""

from __future__ import annotations

from churnlake.config import NUMERIC_FEATURES, SPLIT_SEED, TRAIN_FRACTION
from churnlake.plans.gold_sql import GOLD_TABLE_COUNTS
from churnlake.plans.silver_sql import with_silver

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES)
_TEST = (
    f"CAST('0x' || substr(md5(customer_id || ':{SPLIT_SEED}'), 1, 8) AS BIGINT) % 100 >= "
    f"{int(round(TRAIN_FRACTION * 100))}"
)

CHURN_REFRESH_ALL_SQL = with_silver(
    "SELECT 'bronze_customer_churn' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM churn_extracts "
    "UNION ALL SELECT 'silver_churns_data', CAST(count(*) AS BIGINT) FROM silver "
    f"UNION ALL {GOLD_TABLE_COUNTS} "
    f"UNION ALL SELECT 'gold_churns_predictions', CAST(count(*) AS BIGINT) FROM silver WHERE {_COMPLETE} AND {_TEST}"
)
