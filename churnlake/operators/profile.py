"""Data profiling: nulls, value counts, duplicates, spelling variants, schemas.

Each profile is one aggregation: several columns are stacked with
``unpivot`` (one scan, an ``Expand`` in the plan) rather than scanned once
per column and unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, data_type, nulls) for every column, from one aggregation.

    Empty strings and NaN are values; only SQL nulls are counted.
    """
    names = df.columns
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"c{i}").alias("nulls"))
            for i, c in enumerate(names)
        ]
    )
    return counts.select(F.inline(pairs)).select("column_name", "data_type", F.col("nulls").cast("bigint"))


def stacked_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for ``cols``, values as strings."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per exact value of each column (null one value), in long form."""
    return stacked_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys occurring in more than one row, with their row count."""
    counted = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") > 1)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose non-null key is duplicated, with the key's row count.

    The counts are aggregated map-side first, then dealt out once more before
    they are joined back on the key. Both sides of the join are so shuffled for
    it alone, which lets adaptive execution split a key with very many rows.
    """
    dups = duplicate_keys(df, key).repartition("count")
    return df.join(dups, on=key, how="inner").select(*df.columns, "count")


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring more than once with every column equal (nulls equal)."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    return counted.where(F.col(name) > 1)


def canonical(value: F.Column) -> F.Column:
    """Value without leading and trailing white space, lower-cased."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def spelling_variants(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Values that differ only in case or surrounding white space.

    Values are counted first, so the window that finds canonical forms
    with two or more spellings runs over distinct values, not rows.
    """
    counted = value_counts(df, cols).where(F.col("value").isNotNull())
    with_canon = counted.withColumn("canonical", canonical(F.col("value")))
    spellings = Window.partitionBy("column_name", "canonical")
    return (
        with_canon.withColumn("_variants", F.count(F.lit(1)).over(spellings))
        .where(F.col("_variants") >= 2)
        .select("column_name", "canonical", "value", "rows")
    )


def schema_report(spark: SparkSession, before: T.StructType, after: T.StructType) -> DataFrame:
    """Columns of two schemas side by side with Spark type names.

    ``position`` is the 1-based position in ``after``, else in ``before``.
    """
    b = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(before.fields)}
    a = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(after.fields)}
    rows = []
    for name in list(a) + [n for n in b if n not in a]:
        pos = a[name][0] if name in a else b[name][0]
        rows.append((name, b.get(name, (None, None))[1], a.get(name, (None, None))[1], pos))
    return spark.createDataFrame(rows, "column_name string, bronze_type string, silver_type string, position int")


def extract_row_counts(df: DataFrame, ts: str = "extract_ts", key: str = "customer_id", file: str = "source_file") -> DataFrame:
    """Rows, distinct customers, null-id rows and files per extract time."""
    return df.groupBy(ts).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(key).alias("customers"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_ids"),
        F.countDistinct(file).alias("files"),
    )


def approx_distinct_by(df: DataFrame, dim: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct non-null keys per group (HyperLogLog++).

    The sketch merges map-side, so a group holding a large share of rows
    costs no more than any other; ``rsd`` is the relative standard error.
    """
    return df.groupBy(dim).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("approx_customers"),
    )
