"""Delivered extracts to the bronze table, unchanged.

Bronze keeps every delivered row as it came, repeats and nulls included,
with lower-case column names; replacing it makes a rerun give the same
table rather than twice the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import DEFAULT, EXTRACT_SCHEMA
from churnlake.sources import Lakehouse, read_extracts
from churnlake.sources.csv import read_csv
from churnlake.sources.csv_lines import CUSTOMER_FIELDS, file_lines, headers, parse_lines
from churnlake.sources.extracts import table_path

NAMES = DEFAULT.tables


def bronze_df(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_extracts(spark, source_dir)


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layer databases if missing and replace ``bronze_customer_churn``."""
    lake = Lakehouse.from_session(spark)
    lake.ensure_layers()
    return lake.replace(bronze_df(spark, source_dir), NAMES.bronze_db, NAMES.bronze)


def bronze_from_csv(spark: SparkSession, csv_path: str, typed: bool = True) -> DataFrame:
    """Load delivered CSV extracts, a file or a folder, into ``bronze_customer_churn``.

    ``typed`` reads the columns by name as the declared extract types. Lines that do
    not fit their header, or with a cell that is not of its type, go to a quarantine
    table and never stop the load. Otherwise Spark infers the types, and a column
    with one such cell becomes text.
    """
    lake = Lakehouse.from_session(spark)
    if not typed:
        rows = read_csv(spark, csv_path)
        return lake.replace(rows.toDF(*[c.lower() for c in rows.columns]), NAMES.bronze_db, NAMES.bronze)
    parsed = parse_lines(file_lines(spark, csv_path), EXTRACT_SCHEMA.fields)
    bad = parsed.where("reason is not null").select("file_name", "line", "reason", "bad_numbers")
    lake.replace(bad, NAMES.bronze_db, NAMES.file_quarantine)
    return lake.replace(parsed.where("reason is null").select("customer.*"), NAMES.bronze_db, NAMES.bronze)


def bronze_csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the lines of delivered CSV files into a typed bronze table.

    Lines that do not fit their header or hold a bad number go to a quarantine
    table with the reason and the text of each bad number; they never stop the load.
    """
    lake = Lakehouse.from_session(spark)
    lines = spark.read.parquet(table_path(source_dir, "raw_csv_lines"))
    files = headers(lines, CUSTOMER_FIELDS).persist()
    try:
        # Once counted, the list's true size is known: while it is short, Spark joins it without moving the lines,
        # which would bring all lines of a file to one task.
        files.count()
        parsed = parse_lines(lines, files=files)
        bad = parsed.where("reason is not null").drop("customer")
        lake.replace(bad, NAMES.bronze_db, NAMES.csv_quarantine)
        good = parsed.where(F.col("reason").isNull()).select("line_id", "file_name", "customer.*")
        return lake.replace(good, NAMES.bronze_db, NAMES.csv_customers)
    finally:
        files.unpersist()
