"""Reports that describe the delivered data before and after cleaning.

They run over the raw extract rows (repeats and null ids included) unless
they say silver, and exist to write and review the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import DEFAULT, DISTINCT_VALUE_COLUMNS, KEY, SPELLING_COLUMNS, VALUE_COUNT_COLUMNS
from churnlake.operators import history, profile, quality
from churnlake.plans.silver import load_silver, silver_df
from churnlake.sources import Lakehouse, read_extracts

NAMES = DEFAULT.tables


def category_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw row counts per value of status, churn category and churn reason."""
    return profile.value_counts(read_extracts(spark, source_dir), VALUE_COUNT_COLUMNS)


def duplicate_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids in more than one raw row, with their row count."""
    return profile.duplicate_keys(read_extracts(spark, source_dir), KEY)


def duplicate_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row of a duplicated customer id, with the id's row count."""
    return profile.duplicate_rows(read_extracts(spark, source_dir), KEY)


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows delivered more than once with all columns equal, with copies."""
    return profile.exact_duplicates(read_extracts(spark, source_dir))


def null_profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of the raw extract rows."""
    return profile.null_profile(read_extracts(spark, source_dir))


def null_profile_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls per column of silver."""
    return profile.null_profile(load_silver(spark, source_dir))


def distinct_category_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values, with row counts, of five categorical columns in silver."""
    return profile.value_counts(load_silver(spark, source_dir), DISTINCT_VALUE_COLUMNS)


def category_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw categorical values that differ only in case or surrounding spaces."""
    return profile.spelling_variants(read_extracts(spark, source_dir), SPELLING_COLUMNS)


def column_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze and silver column types side by side."""
    bronze = read_extracts(spark, source_dir)
    return profile.schema_report(spark, bronze.schema, silver_df(bronze).schema)


def extract_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct customers, null ids and files per extract."""
    return profile.extract_row_counts(read_extracts(spark, source_dir))


def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and approximate distinct customer ids per raw state value."""
    return profile.approx_distinct_by(read_extracts(spark, source_dir), "state", KEY)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of status moves from one extract to a customer's next."""
    return history.status_transitions(read_extracts(spark, source_dir))


def extract_change_capture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose latest extract row changed, with the changed columns."""
    return history.change_capture(read_extracts(spark, source_dir))


def extract_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking a validation rule, with the rules they break.

    The failing rows are written whole, with their reasons, to the
    quarantine table in bronze, and the passing rows, unchanged, to the
    validated table beside it, for jobs that need clean input.
    """
    lake = Lakehouse.from_session(spark)
    valid, failing = quality.split_valid(read_extracts(spark, source_dir))
    lake.replace(valid, NAMES.bronze_db, NAMES.validated)
    stored = lake.replace(failing, NAMES.bronze_db, NAMES.quarantine)
    return stored.select(KEY, "extract_ts", "source_file", F.col("failed_rules"))
