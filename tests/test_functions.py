"""Column helpers: risk bands, hash split, UTC months, validation rules."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from churnlake.functions import risk_band, utc_month_start
from churnlake.operators.quality import split_valid
from tests.rows import extract_row, frame


def test_risk_band_edges(spark):
    probs = [0.0, 0.4999, 0.5, 0.795, 0.8, 1.0]
    df = spark.createDataFrame([(p,) for p in probs], "churn_probability double")
    bands = [r[0] for r in df.select(risk_band("churn_probability")).collect()]
    assert bands == ["Low", "Low", "Medium", "Medium", "High", "High"]


def test_utc_month_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        got = df.select(utc_month_start("ts")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got_la = df.select(F.unix_seconds(utc_month_start("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2025, 3, 1)
    assert got_la == int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp())


def test_validation_rules(spark):
    rows = [
        extract_row(customer_id="OK"),
        extract_row(customer_id=None, age=17, customer_status="churned", monthly_charge=-1.0),
        extract_row(customer_id="X", age=None, tenure_in_months=-2, number_of_referrals=None, total_revenue=None),
    ]
    valid, failing = split_valid(frame(spark, rows))
    assert [r["customer_id"] for r in valid.collect()] == ["OK"]
    rules = {r["customer_id"]: r["failed_rules"] for r in failing.collect()}
    assert rules[None] == ["age_invalid", "customer_id_null", "monthly_charge_invalid", "status_invalid"]
    assert rules["X"] == ["age_invalid", "referrals_invalid", "tenure_invalid", "total_revenue_invalid"]
