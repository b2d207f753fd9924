"""How far each month's customers have moved away from those that the model was made for."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.config import DEFAULT, EXTRACT_TS, ModelParams
from churnlake.functions import utc_month_start


def deciles(baseline: DataFrame) -> DataFrame:
    """(feature, cuts): the nine exact deciles of each feature of (feature, value), nulls left out.

    Works on the number of rows for each different value, not on rows.
    """
    counts = baseline.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    below = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    shares = counts.select("feature", "value", F.sum("n").over(below).alias("until"), F.sum("n").over(Window.partitionBy("feature")).alias("all"))
    cuts = [F.min(F.when(10 * F.col("until") >= k * F.col("all"), F.col("value"))) for k in range(1, 10)]
    return shares.groupBy("feature").agg(F.array(*cuts).alias("cuts"))


def drift(rows: DataFrame, since: datetime, first: datetime, params: ModelParams = DEFAULT.model) -> DataFrame:
    """Per month from ``since`` on and feature, the customers and the population stability index.

    The baseline are the rows from ``first`` until ``since``. Categories are bins of
    their own, numbers fall between the baseline's deciles, and null is one bin more.
    Each bin counts half a row extra, so that one that is new or gone stays finite.
    """
    ts = F.col(EXTRACT_TS)
    month = F.when(ts >= F.lit(since), utc_month_start(EXTRACT_TS)).alias("month_start")  # null: baseline
    kept = rows.where(ts >= F.lit(first))
    numbers = kept.select(month, *[F.col(c).cast("double").alias(c) for c in params.numeric]).unpivot("month_start", list(params.numeric), "feature", "value")
    texts = kept.select(month, *[F.col(c).cast("string").alias(c) for c in params.categorical]).unpivot("month_start", list(params.categorical), "feature", "bin")
    cuts = deciles(numbers.where("month_start is null"))
    place: Column = F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).cast("string")
    # Without any baseline value all numbers share a bin.
    ranged = numbers.join(F.broadcast(cuts), "feature", "left")  # a row for each numeric feature
    ranged = ranged.select("month_start", "feature", F.when(F.col("value").isNotNull(), F.coalesce(F.when(F.col("cuts").isNotNull(), place), F.lit("0"))).alias("bin"))
    counts = ranged.unionByName(texts).groupBy("month_start", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))

    is_baseline = F.col("month_start").isNull()
    months = counts.where(~is_baseline).agg(F.collect_set("month_start")).scalar()
    before = counts.where(is_baseline).select(F.explode(months).alias("month_start"), "feature", "bin", F.lit(0).alias("now"), F.col("n").alias("before"))
    now = counts.where(~is_baseline).select("month_start", "feature", "bin", F.col("n").alias("now"), F.lit(0).alias("before"))
    bins = now.unionByName(before).groupBy("month_start", "feature", "bin").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    of = Window.partitionBy("month_start", "feature")
    share = lambda n: (F.col(n) + 0.5) / (F.sum(n).over(of) + 0.5 * F.count(F.lit(1)).over(of))
    parts = bins.select("month_start", "feature", "now", share("now").alias("p"), share("before").alias("q"))
    return parts.groupBy("month_start", "feature").agg(
        F.sum("now").alias("customers"), F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("psi")
    )
