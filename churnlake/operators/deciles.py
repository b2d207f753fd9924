"""Cutting ordered rows into ten groups of equal size, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.sources.catalog import checkpoint_root


def with_position(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, each row's place from 0 in ascending ``order``, and ``total``, the number of rows.

    Rows are numbered within ranges of the order; only one count per range is
    added up. The order must leave no ties.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_base"), F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("total"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return ranges.withColumn("_place", place).join(bases, "_range").withColumn("position", F.col("_base") + F.col("_place")).drop("_range", "_place", "_base")


def with_decile(df: DataFrame, *order: str) -> DataFrame:
    """Add ``decile``, 1 to 10 in ascending ``order``; sizes differ by one at most, lower deciles being larger."""
    placed = with_position(df, *order)
    small, larger = F.floor(F.col("total") / 10), F.col("total") % 10
    in_larger = larger * (small + 1)
    decile = F.when(F.col("position") < in_larger, F.floor(F.col("position") / (small + 1))).otherwise(
        larger + F.floor((F.col("position") - in_larger) / F.greatest(small, F.lit(1)))
    )
    return placed.withColumn("decile", (decile + 1).cast("int")).drop("position", "total")
