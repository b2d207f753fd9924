"""Banding of numeric columns into labelled groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.config import (
    AGE_EDGES,
    AGE_LABELS,
    CHARGE_EDGES,
    CHARGE_LABELS,
    RISK_HIGH,
    RISK_MEDIUM,
    TENURE_EDGES,
    TENURE_LABELS,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_edge_band(
    col: str | Column, edges: Sequence[float], labels: Sequence[str], null_label: str | None
) -> Column:
    """Band by inclusive upper edges: the first edge the value is <= wins.

    Values above the last edge get the last label; a null value gets
    ``null_label`` (which may itself be None).
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(c <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def tenure_bucket(col: str | Column = "tenure_in_months") -> Column:
    """Tenure bucket of silver; a null tenure lands in the open top bucket."""
    return upper_edge_band(col, TENURE_EDGES, TENURE_LABELS, TENURE_LABELS[-1])


def charge_band(col: str | Column = "monthly_charge") -> Column:
    """Monthly-charge band; negative charges fall in the lowest band."""
    return upper_edge_band(col, CHARGE_EDGES, CHARGE_LABELS, None)


def age_band(col: str | Column = "age") -> Column:
    """Age band by lower edges in whole years; null age gives null."""
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(AGE_EDGES, AGE_LABELS):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(AGE_LABELS[-1]))


def risk_band(
    col: str | Column = "churn_probability", high: float = RISK_HIGH, medium: float = RISK_MEDIUM
) -> Column:
    """High from ``high``, Medium from ``medium``, otherwise Low."""
    c = _col(col)
    return (
        F.when(c >= F.lit(high), F.lit("High"))
        .when(c >= F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
