"""Small extract rows built by the tests, including odd ones.

All ids, names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from churnlake.config import EXTRACT_SCHEMA

COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]


def extract_row(**values) -> dict:
    row = {c: None for c in COLUMNS}
    row.update(
        extract_ts=dt.datetime(2025, 1, 1),
        source_file="f1.csv",
        gender="Female",
        age=40,
        married="Yes",
        state="Norvale",
        number_of_referrals=1,
        tenure_in_months=10,
        phone_service="Yes",
        internet_service="Yes",
        internet_type="DSL",
        online_security="No",
        contract="Month-to-Month",
        payment_method="Credit Card",
        monthly_charge=50.0,
        total_revenue=500.0,
        customer_status="Stayed",
    )
    row.update(values)
    return row


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], EXTRACT_SCHEMA)
