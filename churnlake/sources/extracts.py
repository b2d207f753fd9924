"""Read the delivered tables with their declared columns and types.

Column names are matched without regard to case and returned in lower
case. Declared columns come first, in declared order and cast to their
declared type; any further columns pass through unchanged at the end, so an
upstream export that adds a column does not break the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import EXTRACT_SCHEMA, STATE_ZONE_SCHEMA, STATUS_EVENT_SCHEMA


def table_path(root: str, name: str) -> str:
    """Location of a delivered table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by case-insensitive name, cast to its types.

    A declared column missing from ``df`` is an error; extra columns are
    kept, lower-cased, after the declared ones.
    """
    by_lower = {}
    for name in df.columns:
        by_lower.setdefault(name.lower(), name)
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    declared = {f.name.lower() for f in schema.fields}
    cols = []
    actual_types = dict(df.dtypes)
    for f in schema.fields:
        src = by_lower[f.name.lower()]
        c = F.col(f"`{src}`")
        if actual_types[src] != f.dataType.simpleString():
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    for lower, src in by_lower.items():
        if lower not in declared:
            cols.append(F.col(f"`{src}`").alias(lower))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.parquet(table_path(root, name)), schema)


def read_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows of the monthly extracts, one row per delivered row."""
    return read_table(spark, root, "churn_extracts", EXTRACT_SCHEMA)


def read_status_events(spark: SparkSession, root: str) -> DataFrame:
    """The status-change feed, in publish order, redeliveries included."""
    return read_table(spark, root, "status_events", STATUS_EVENT_SCHEMA)


def read_state_zones(spark: SparkSession, root: str) -> DataFrame:
    """Reference list of states with their sales zone (a fixed, small table)."""
    return read_table(spark, root, "state_zones", STATE_ZONE_SCHEMA)
