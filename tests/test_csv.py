"""Reading a delivered CSV: inferred types, and a schema cast by name."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from churnlake.config import EXTRACT_SCHEMA
from churnlake.plans.bronze import bronze_csv_ingest, bronze_from_csv
from churnlake.sources import Lakehouse
from churnlake.sources.csv import read_csv

# A made-up two-row extract with a mixed-case header and columns out of order.
COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]
HEADER = ["Customer_ID", "AGE"] + [c for c in COLUMNS if c not in ("customer_id", "age")]


def write_csv() -> str:
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(folder, "extract.csv")
    lines = [",".join(HEADER)]
    for cid, age in (("007", "41"), ("CU2", "")):
        values = {c: "" for c in COLUMNS}
        values.update(
            extract_ts="2025-01-01 00:00:00", source_file="f.csv", married="Yes", contract="NA",
            monthly_charge="20.5", tenure_in_months="3",
        )
        values.update(customer_id=cid, age=age)
        lines.append(",".join(values[c.lower()] for c in HEADER))
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_inferred_types(spark):
    df = read_csv(spark, write_csv())
    types = dict(df.dtypes)
    assert types["Customer_ID"] == "string" and types["AGE"] == "int" and types["tenure_in_months"] == "int"
    rows = {r["Customer_ID"]: r for r in df.collect()}
    assert rows["007"]["married"] == "Yes" and rows["007"]["contract"] == "NA"
    assert rows["007"]["AGE"] == 41 and rows["CU2"]["AGE"] is None


def test_schema_casts_by_name(spark):
    df = read_csv(spark, write_csv(), EXTRACT_SCHEMA)
    assert df.columns == COLUMNS
    rows = {r["customer_id"]: r for r in df.collect()}
    assert rows["007"]["age"] == 41 and rows["CU2"]["age"] is None
    assert rows["007"]["monthly_charge"] == 20.5 and rows["007"]["contract"] == "NA"


def test_csv_to_bronze(spark):
    stored = bronze_from_csv(spark, write_csv())
    assert stored.count() == 2 and stored.columns == COLUMNS


def test_bad_cells_go_to_quarantine_and_never_stop_the_load(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up deliveries of two versions: other order and case, one column more, one with Windows line ends.
    first = ["Customer_ID,AGE,extract_ts,city", 'A1,41,2025-01-01 00:00:00,"Old, ""Town"""', "A2,n/a,2025-01-01 00:00:00,x", "A3,4", "", "A4,,yesterday,x"]
    second = ["city,batch,monthly_charge,customer_id", "  y ,7,20.50,B1", "y,7,$20,B2", 'y",7,2,B3', "Ünï,7,-1,B4"]
    for name, lines, end in (("a.csv", first, "\n"), ("b.csv", second, "\r\n")):
        with open(f"{folder}/{name}", "w", newline="") as f:
            f.write(end.join(lines) + end)
    stored = bronze_from_csv(spark, folder)
    assert stored.columns == COLUMNS
    rows = {r.customer_id: (r.age, r.city, r.monthly_charge) for r in stored.collect()}
    assert rows == {"A1": (41, 'Old, "Town"', None), "B1": (None, "  y ", 20.5), "B4": (None, "Ünï", -1.0)}
    bad = {r.line: (r.reason, [tuple(b) for b in r.bad_numbers]) for r in spark.table("bronze.csv_file_quarantine").collect()}
    assert bad == {
        "A2,n/a,2025-01-01 00:00:00,x": ("bad number", [("age", "n/a")]), "A3,4": ("too few cells", []),
        "A4,,yesterday,x": ("bad number", [("extract_ts", "yesterday")]),
        "y,7,$20,B2": ("bad number", [("monthly_charge", "$20")]), 'y",7,2,B3': ("broken quoting", []),
    }


def test_lines_stay_where_they_are_while_files_are_few(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    # Made-up exports: one file has nearly all lines, one has no header, one line has no file.
    text = F.when(F.col("id") == 0, "customer_id,city").otherwise(F.concat_ws(",", F.col("id"), F.sha2(F.col("id").cast("string"), 512)))
    name = F.when(F.col("id") == 7, F.lit(None)).when(F.col("id") == 8, "b.csv").otherwise("a.csv")
    lines = spark.range(2000).select(F.col("id").alias("line_id"), name.alias("file_name"), (F.col("id") + 1).alias("line_no"), text.alias("line"))
    lines.write.parquet(f"{folder}/raw_csv_lines.parquet")
    plans, replace = [], Lakehouse.replace

    def noted(lake, df, *table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return replace(lake, df, *table)

    monkeypatch.setattr(Lakehouse, "replace", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # far less than the lines
    try:
        stored = bronze_csv_ingest(spark, folder)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
    assert stored.count() == 1997 and stored.where("file_name = 'a.csv' and city is not null").count() == 1997
    bad = spark.table("bronze.csv_line_quarantine").select("line_id", "reason").collect()
    assert sorted(map(tuple, bad)) == [(7, "file without header"), (8, "file without header")]
