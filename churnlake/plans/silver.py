"""Bronze to silver: the clean current-customer table.

Silver holds one row per non-null customer id: the row of the latest
extract, ties broken by the greatest row. Four text columns have their
nulls filled, the 13 Yes/No columns become 0/1 integers and a tenure bucket
is appended. No other value is trimmed, re-cased or validated, so the
reports show the data as delivered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import (
    DEFAULT,
    EXTRACT_TS,
    KEY,
    NULL_FILLS,
    STANDARD_VALUES,
    STATUS,
    TENURE_EDGES,
    TENURE_LABELS,
    YES_NO_COLUMNS,
)
from churnlake.functions import tenure_bucket, yes_no_flag
from churnlake.operators.dedupe import latest_per_key
from churnlake.operators.history import record_versions, snapshots
from churnlake.operators.master import as_extracts, with_newest_status
from churnlake.operators.standardise import standardise
from churnlake.plans.bronze import bronze_csv_ingest
from churnlake.sources import Lakehouse, fs, read_extracts, read_state_zones, read_status_events
from churnlake.sources.extracts import table_path

#: Raise it when cleaning changes in a way that its settings do not show, so that stored silver is built anew.
CLEANING = 1


def current_rows(extracts: DataFrame) -> DataFrame:
    """The winning raw row per non-null customer id (latest extract, then greatest row)."""
    return latest_per_key(extracts.where(F.col(KEY).isNotNull()), KEY, [EXTRACT_TS])


def fill_missing(df: DataFrame, values: dict[str, str] = NULL_FILLS) -> DataFrame:
    """Replace nulls in the named text columns by constants."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def encode_flags(df: DataFrame, cols=YES_NO_COLUMNS) -> DataFrame:
    """Yes/No text columns as 0/1 integers; columns already numeric are kept."""
    types = dict(df.dtypes)
    todo = [c for c in cols if c in types and types[c] == "string"]
    return df.withColumns({c: yes_no_flag(c) for c in todo})


def clean(rows: DataFrame) -> DataFrame:
    """Fill, encode and bucket deduplicated rows into silver's layout."""
    return encode_flags(fill_missing(rows)).withColumn("tenure_bucket", tenure_bucket("tenure_in_months"))


def silver_df(extracts: DataFrame) -> DataFrame:
    """Silver from raw extract rows, as a lazy DataFrame."""
    return clean(current_rows(extracts))


def delivery_id(spark: SparkSession, source_dir: str, tables: Sequence[str], *rules) -> str:
    """A name for what is built from delivered ``tables`` by ``rules``: another one once either has changed."""
    files = [fs.list_files(spark, table_path(source_dir, t)) for t in tables]
    return hashlib.sha256(repr((files, CLEANING, NULL_FILLS, YES_NO_COLUMNS, TENURE_EDGES, TENURE_LABELS, rules)).encode()).hexdigest()[:24]


def built_once(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Silver table ``name``; ``build`` makes it when it is first asked for."""
    lake = Lakehouse.from_session(spark)
    if lake.newest(DEFAULT.tables.silver_db, name) is None:
        return lake.replace(build(), DEFAULT.tables.silver_db, name)
    return lake.table(DEFAULT.tables.silver_db, name)


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored silver of the delivered extracts under ``source_dir``.

    It is built when first asked for, and again once the names, sizes or times
    of the delivered files or the rules of cleaning differ from those it was built
    by, so reports read only the columns they need from it.
    """
    delivered = delivery_id(spark, source_dir, ["churn_extracts"])
    return built_once(spark, f"{DEFAULT.tables.silver}_of_{delivered}", lambda: silver_df(read_extracts(spark, source_dir)))


def standard_silver_df(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_df(standardise(read_extracts(spark, source_dir), read_state_zones(spark, source_dir)))


def load_standard_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored silver in standard spelling, built as ``load_silver`` builds silver."""
    delivered = delivery_id(spark, source_dir, ["churn_extracts", "state_zones"], STANDARD_VALUES)
    return built_once(spark, f"{DEFAULT.tables.standardised}_of_{delivered}", lambda: standard_silver_df(spark, source_dir))


def silver_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver from the extracts and replace table ``silver_churns_data``."""
    lake = Lakehouse.from_session(spark)
    names = DEFAULT.tables
    return lake.replace(silver_df(read_extracts(spark, source_dir)), names.silver_db, names.silver)


def silver_standardise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver of rows whose ids and categories were first brought to one spelling; stored beside silver."""
    lake = Lakehouse.from_session(spark)
    return lake.replace(standard_silver_df(spark, source_dir), DEFAULT.tables.silver_db, DEFAULT.tables.standardised)


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each cleaned customer record with its period of validity."""
    lake = Lakehouse.from_session(spark)
    versions = record_versions(clean(snapshots(read_extracts(spark, source_dir))))
    return lake.replace(versions, DEFAULT.tables.silver_db, DEFAULT.tables.customer_history)


def silver_build_versions(
    spark: SparkSession, source_dir: str, first_until: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)
) -> DataFrame:
    """What two readers see of one table: one opened it before its replacement, one after.

    The first build holds the extracts before ``first_until``, the second all.
    """
    lake = Lakehouse.from_session(spark)
    extracts, table = read_extracts(spark, source_dir), (DEFAULT.tables.silver_db, DEFAULT.tables.silver_builds)
    lake.replace(silver_df(extracts.where(F.col(EXTRACT_TS) < F.lit(first_until))), *table)
    early_reader = lake.table(*table)
    lake.replace(silver_df(extracts), *table)
    late_reader = lake.table(*table)
    seen = lambda rows, build: rows.select(F.lit(build).alias("build"), KEY, EXTRACT_TS, STATUS, "monthly_charge")
    return seen(early_reader, 1).union(seen(late_reader, 2))


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all customers of the CSV exports and the extracts, each with the newest status that the feed knows.

    Bad lines of the exports go to quarantine.
    """
    exported = as_extracts(bronze_csv_ingest(spark, source_dir))
    rows = read_extracts(spark, source_dir).select(*exported.columns).unionByName(exported)
    customers = silver_df(standardise(rows, read_state_zones(spark, source_dir)))
    current = with_newest_status(customers, read_status_events(spark, source_dir))
    return Lakehouse.from_session(spark).replace(current, DEFAULT.tables.silver_db, DEFAULT.tables.customer_master)
