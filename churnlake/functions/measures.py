"""Conditional counts, sums and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def churned_flag(status: str | Column = STATUS, positive: str = CHURNED) -> Column:
    """1 when the status is exactly the churned value (case and spaces matter)."""
    return F.when(_col(status) == F.lit(positive), F.lit(1)).otherwise(F.lit(0)).cast("int")


def count_where(cond: Column) -> Column:
    """Rows meeting ``cond`` as a sum of 0/1, so it is NULL on empty input."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def sum_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; null amounts count as 0.0."""
    return F.sum(F.when(cond, F.coalesce(_col(value), F.lit(0.0))).otherwise(F.lit(0.0)))


def ratio(part: str | Column, total: str | Column) -> Column:
    """``part / total`` as a double, null when the total is 0 or null."""
    return F.try_divide(_col(part).cast("double"), _col(total).cast("double"))


def percent(part: str | Column, total: str | Column, digits: int = 2) -> Column:
    """Percentage rounded half away from zero, dividing before scaling."""
    return F.round(ratio(part, total) * F.lit(100.0), digits)
