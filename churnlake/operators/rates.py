"""Churn rates: how likely each group's customers are to churn.

A rate divides a group's churners by its customers; lift compares it with
the rate over all rows. Rates are left unrounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS
from churnlake.functions import churned_flag, ratio


def rate_measures(status: str = STATUS, positive: str = CHURNED) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.sum(churned_flag(status, positive)).cast("bigint").alias("churned"),
    ]


def overall_rate(df: DataFrame, status: str = STATUS) -> Column:
    """The churn rate over all of ``df``, as a scalar subquery."""
    return df.agg(ratio(F.sum(churned_flag(status)), F.count(F.lit(1)))).scalar()


def add_rate(grouped: DataFrame, overall: Column | None) -> DataFrame:
    out = grouped.withColumn("churn_rate", ratio("churned", "customers"))
    if overall is not None:
        out = out.withColumn("lift", F.try_divide(F.col("churn_rate"), overall))
    return out


def churn_rate_by(df: DataFrame, dims: Sequence[str | Column], with_lift: bool = True) -> DataFrame:
    """Customers, churners, churn rate and lift per group of ``dims``.

    Null is a group of its own. The overall rate comes from the same
    grouped rows, so the input is scanned and shuffled once.
    """
    grouped = df.groupBy(*dims).agg(*rate_measures())
    overall = grouped.agg(ratio(F.sum("churned"), F.sum("customers"))).scalar() if with_lift else None
    return add_rate(grouped, overall)


def churn_rate_long(df: DataFrame, cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Churn rates for several columns at once, stacked into (name, value) rows."""
    stacked = df.select(STATUS, *cols).unpivot([STATUS], list(cols), name, value)
    grouped = stacked.groupBy(name, value).agg(*rate_measures())
    return add_rate(grouped, overall_rate(df))
