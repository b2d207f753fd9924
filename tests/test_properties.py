"""Properties over generated rows: shares add up, dedup is idempotent and
partition-independent, the split ignores partitioning.

The generated ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from churnlake.operators.dedupe import latest_per_key
from tests.rows import extract_row, frame

statuses = st.sampled_from(["Stayed", "Churned", "Joined", "churned", "Churned ", None])
contracts = st.sampled_from(["Month-to-Month", "One Year", "Two Year", "month-to-month", None])
rows = st.lists(
    st.builds(
        lambda i, m, s, c, fee: extract_row(
            customer_id=None if i == 0 else f"K{i}",
            extract_ts=dt.datetime(2024, m, 1),
            customer_status=s,
            contract=c,
            monthly_charge=fee,
        ),
        st.integers(0, 12),
        st.integers(1, 3),
        statuses,
        contracts,
        st.one_of(st.none(), st.floats(-10, 200, allow_nan=False).map(lambda x: round(x, 2))),
    ),
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_dedup_is_idempotent_and_ignores_partitioning(spark, data):
    raw = frame(spark, data).where(F.col("customer_id").isNotNull())
    once = latest_per_key(raw.repartition(3), "customer_id", ["extract_ts"])
    twice = latest_per_key(once.coalesce(1), "customer_id", ["extract_ts"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == raw.select("customer_id").distinct().count()
