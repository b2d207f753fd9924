"""Group shares: each group's count as a percentage of a total.

The total is a scalar subquery over the grouped rows, so no join, no
single-partition window and no driver round trip is needed: Spark runs the
partial and final aggregation in parallel and divides by the broadcast
scalar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS
from churnlake.functions import percent


def churners(df: DataFrame, status: str = STATUS, positive: str = CHURNED) -> DataFrame:
    """Rows whose status is exactly the churned value (case and spaces matter)."""
    return df.where(F.col(status) == F.lit(positive))


def group_counts(df: DataFrame, dims: Sequence[str | Column], name: str = "count") -> DataFrame:
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def with_share(grouped: DataFrame, count: str = "count", total: Column | None = None) -> DataFrame:
    """Append ``percentage`` = round(count / total * 100, 2).

    Without an explicit ``total`` the total is the sum of ``count`` over
    all groups.
    """
    if total is None:
        total = grouped.agg(F.sum(count)).scalar()
    return grouped.withColumn("percentage", percent(count, total))


def share_by(df: DataFrame, dim: str) -> DataFrame:
    """Rows per value of ``dim`` (null one group) with their percentage of all rows."""
    return with_share(group_counts(df, [dim])).select(dim, "count", "percentage")


def top_shares(df: DataFrame, dim: str, k: int) -> DataFrame:
    """The ``k`` largest groups of ``dim`` with shares of the whole total.

    The total is taken before the cut, so the shares may sum to under 100.
    Ties at the cut go to the value that sorts first; the top-k is planned
    as a partial per-partition top-k, never a global sort.
    """
    grouped = group_counts(df, [dim])
    total = grouped.agg(F.sum("count")).scalar()
    top = grouped.orderBy(F.desc("count"), F.asc_nulls_last(dim)).limit(k)
    return with_share(top, "count", total).select(dim, "count", "percentage")


def long_flags(df: DataFrame, cols: Sequence[str], name: str = "feature_type", value: str = "feature") -> DataFrame:
    """Stack flag columns into (name, value) rows in one pass over ``df``."""
    keep = [c for c in df.columns if c not in cols]
    return df.unpivot(keep, list(cols), name, value)


def service_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per flag column and value, the rows with it and their share of all rows.

    One scan: the flags are stacked with ``unpivot`` and grouped once. Every
    flag is non-null in silver, so each column's groups sum to the total.
    """
    stacked = df.select(*cols).unpivot([], list(cols), "feature_type", "feature")
    grouped = group_counts(stacked, ["feature_type", "feature"])
    total = df.agg(F.count(F.lit(1))).scalar()
    return with_share(grouped, "count", total).select(
        F.col("feature").cast("int").alias("feature"), "count", "percentage", "feature_type"
    )
