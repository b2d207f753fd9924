"""The customer table of several sources. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from churnlake.config import EXTRACT_SCHEMA, STATE_ZONE_SCHEMA, STATUS_EVENT_SCHEMA
from churnlake.plans.silver import customer_master, silver_standardise
from tests.rows import extract_row, frame

DAY = lambda month, day=1: dt.datetime(2025, month, day)


def event(event_id: int, customer: str, when: dt.datetime, status: str | None, reason: str | None = None) -> tuple:
    return event_id, customer, when, when, status, None, reason, "web", None


def test_newest_status_and_record_of_each_source(spark):
    folder = tempfile.mkdtemp(prefix="master-", dir="/tmp")
    frame(spark, [
        extract_row(customer_id=" a1", extract_ts=DAY(3), customer_status="Stayed"),
        extract_row(customer_id="B2", extract_ts=DAY(3), customer_status="Churned", churn_reason="Price"),
        extract_row(customer_id="C3", extract_ts=DAY(3), contract="one year"),
    ]).write.parquet(f"{folder}/churn_extracts.parquet")
    lines = ["customer_id,contract,customer_status,age", "A1,Two Year,Joined,30", "d4 ,two-year,joined,x", "D4,Two year,stayed,5", "E5,,Churned,7"]
    spark.createDataFrame([(i, "export.csv", i, t) for i, t in enumerate(lines, 1)], "line_id long, file_name string, line_no long, line string").write.parquet(f"{folder}/raw_csv_lines.parquet")
    events = [
        event(1, "A1", DAY(4), "churned ", "Moved"), event(1, "A1", DAY(4), "churned ", "Moved"), event(2, "a1", DAY(4), " CHURNED"),
        event(3, "A1", DAY(5), "left"), event(4, "B2", DAY(3), "Joined"), event(5, "D4", DAY(1), "Churned"), event(6, "Z9", DAY(6), "Joined"),
    ]
    spark.createDataFrame(events, STATUS_EVENT_SCHEMA).write.parquet(f"{folder}/status_events.parquet")
    spark.createDataFrame([], STATE_ZONE_SCHEMA).write.parquet(f"{folder}/state_zones.parquet")
    rows = {r.customer_id: r for r in customer_master(spark, folder).collect()}
    shown = {k: (r.extract_ts, r.source_file, r.contract, r.customer_status, r.churn_reason, r.status_ts) for k, r in rows.items()}
    assert shown == {
        "A1": (DAY(3), "f1.csv", "Month-to-Month", "Churned", "unknow", DAY(4)),  # ties go to the greater event id
        "B2": (DAY(3), "f1.csv", "Month-to-Month", "Churned", "Price", DAY(3)),  # not newer than the record
        "C3": (DAY(3), "f1.csv", "One Year", "Stayed", "unknow", DAY(3)),
        "D4": (None, "export.csv", "Two Year", "Churned", "unknow", DAY(1)),
        "E5": (None, "export.csv", None, "Churned", "unknow", None),
    }


def test_master_holds_all_customers_of_silver(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    master, silver = customer_master(spark, folder), silver_standardise(spark, folder)
    assert master.columns == [*silver.columns, "status_ts"]
    assert [f.name for f in EXTRACT_SCHEMA.fields] == master.columns[:-2]
    assert master.count() == master.select("customer_id").distinct().count() > silver.count()
    records = [c for c in silver.columns if c not in ("customer_status", "churn_category", "churn_reason")]
    assert silver.select(*records).exceptAll(master.select(*records)).count() == 0
    assert master.where(F.col("status_ts") < F.col("extract_ts")).count() == 0
