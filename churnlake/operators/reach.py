"""How many different customers months have, alone and together, from one small sketch for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.config import EXTRACT_TS, KEY
from churnlake.functions import utc_month_start

#: A sketch keeps 2 to this number of hashes: 128 kB, and a standard error below 1 %.
PRECISION = 14


def month_sketches(extracts: DataFrame) -> DataFrame:
    """(month, sketch) of the customer ids of each UTC month; null ids are nobody's."""
    known = extracts.where(F.col(KEY).isNotNull())
    # The sketch passes over empty texts, so ids are never empty.
    ids = F.theta_sketch_agg(F.concat(F.lit("="), F.col(KEY)), PRECISION)
    return known.groupBy(utc_month_start(EXTRACT_TS).alias("month")).agg(ids.alias("sketch"))


def united(sketches: DataFrame) -> DataFrame:
    """One sketch for each month, from any number of partial ones; repeats change nothing."""
    return sketches.groupBy("month").agg(F.theta_union_agg("sketch", PRECISION).alias("sketch"))


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """For every pair of months, estimates of the customers in any month from first to last, and in both of them."""
    months = sketches.agg(F.collect_list("month")).scalar()
    spans = sketches.select(F.explode(months).alias("first_month"), F.col("month").alias("last_month"), "sketch").where("first_month <= last_month")
    pairs = spans.join(sketches.select(F.col("month").alias("first_month"), F.col("sketch").alias("first")), "first_month")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return pairs.select(
        "first_month", "last_month",
        F.theta_sketch_estimate(F.theta_union_agg("sketch", PRECISION).over(so_far)).alias("customers_any"),
        F.theta_sketch_estimate(F.theta_intersection("first", "sketch")).alias("customers_both"),
    )
