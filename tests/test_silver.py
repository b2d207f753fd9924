"""Silver: the winning row per customer, fills, flags and tenure buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnlake.operators.dedupe import latest_per_key
from churnlake.plans.silver import silver_df
from tests.rows import extract_row, frame


def by_id(df):
    return {r["customer_id"]: r for r in df.collect()}


def test_latest_extract_wins_and_late_older_rows_lose(spark):
    rows = [
        extract_row(customer_id="K1", extract_ts=dt.datetime(2025, 3, 1), customer_status="Churned"),
        extract_row(customer_id="K1", extract_ts=dt.datetime(2025, 1, 1), customer_status="Stayed"),
        extract_row(customer_id="K1", extract_ts=dt.datetime(2024, 12, 1), customer_status="Joined"),
    ]
    out = by_id(silver_df(frame(spark, rows)))
    assert out["K1"]["customer_status"] == "Churned"


def test_ties_go_to_the_greatest_row_with_nulls_lowest(spark):
    ts = dt.datetime(2025, 2, 1)
    rows = [
        extract_row(customer_id="K2", extract_ts=ts, source_file="a.csv", monthly_charge=10.0),
        extract_row(customer_id="K2", extract_ts=ts, source_file="b.csv", monthly_charge=5.0),
        extract_row(customer_id="K3", extract_ts=ts, source_file="a.csv", gender=None, monthly_charge=99.0),
        extract_row(customer_id="K3", extract_ts=ts, source_file="a.csv", gender="Male", monthly_charge=1.0),
    ]
    out = by_id(silver_df(frame(spark, rows)))
    assert out["K2"]["source_file"] == "b.csv"
    assert out["K3"]["gender"] == "Male" and out["K3"]["monthly_charge"] == 1.0


def test_null_ids_are_left_out_and_ids_compare_exactly(spark):
    rows = [
        extract_row(customer_id=None),
        extract_row(customer_id="CU1"),
        extract_row(customer_id=" CU1"),
        extract_row(customer_id="cu1"),
    ]
    out = silver_df(frame(spark, rows))
    assert sorted(r[0] for r in out.select("customer_id").collect()) == [" CU1", "CU1", "cu1"]


def test_fills_flags_and_buckets(spark):
    rows = [
        extract_row(customer_id="A", married="yes", phone_service="Y", internet_service=None, tenure_in_months=None),
        extract_row(customer_id="B", married="Yes ", tenure_in_months=24, internet_type=None, value_deal=None),
        extract_row(customer_id="C", married="Yes", tenure_in_months=-1, churn_reason=None, churn_category=None),
        extract_row(customer_id="D", tenure_in_months=25),
        extract_row(customer_id="E", tenure_in_months=6),
        extract_row(customer_id="F", tenure_in_months=7),
    ]
    out = by_id(silver_df(frame(spark, rows)))
    assert (out["A"]["married"], out["A"]["phone_service"], out["A"]["internet_service"]) == (0, 0, 0)
    assert out["B"]["married"] == 0 and out["C"]["married"] == 1
    assert out["A"]["tenure_bucket"] == "24+ months"
    assert out["B"]["tenure_bucket"] == "13-24 months"
    assert out["C"]["tenure_bucket"] == "0-6 months"
    assert out["D"]["tenure_bucket"] == "24+ months"
    assert out["E"]["tenure_bucket"] == "0-6 months"
    assert out["F"]["tenure_bucket"] == "7-12 months"
    assert out["B"]["internet_type"] == "unknow" and out["B"]["value_deal"] == "unknown"
    assert out["C"]["churn_reason"] == "unknow" and out["C"]["churn_category"] == "unknow"


def test_silver_types(spark):
    out = silver_df(frame(spark, [extract_row(customer_id="A")]))
    types = dict(out.dtypes)
    assert types["married"] == "int" and types["paperless_billing"] == "int"
    assert types["tenure_bucket"] == "string" and types["age"] == "bigint"
    assert out.columns[-1] == "tenure_bucket"


def test_survivor_ignores_partitioning(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/churn_extracts.parquet").where(F.col("customer_id").isNotNull())
    one = latest_per_key(raw.coalesce(1), "customer_id", ["extract_ts"])
    many = latest_per_key(raw.repartition(7), "customer_id", ["extract_ts"])
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_rows_are_sorted_once_after_they_are_dealt_out(spark):
    rows = frame(spark, [extract_row(customer_id="K1"), extract_row(customer_id="K1", age=41)]).repartition(2)
    best = latest_per_key(rows, "customer_id", ["extract_ts"])
    assert [r.age for r in best.collect()] == [41]
    plan = best._jdf.queryExecution().sparkPlan().toString()
    assert "GroupLimit" not in plan
