"""How long customers stay: product-limit survival curves, their comparison, and what they promise for the future."""

from __future__ import annotations

from math import erfc, exp, lgamma, log, sqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS
from churnlake.operators.asof import with_record_in_force

TENURE = "tenure_in_months"


def survival_curves(customers: DataFrame, group: str = "contract") -> DataFrame:
    """Per group and month of tenure, the share of customers who are still there.

    Customers who have not churned are censored: they count as at risk up to their
    tenure and say nothing about later months. The windows run over one row per
    month of a group, not over customers.
    """
    churned = F.count_if(F.col(STATUS).eqNullSafe(CHURNED))
    months = customers.where(F.col(TENURE) >= 0).groupBy(group, TENURE).agg(
        churned.alias("churned"), (F.count(F.lit(1)) - churned).alias("censored")
    )
    onward = Window.partitionBy(group).orderBy(F.desc(TENURE)).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy(group).orderBy(TENURE).rowsBetween(Window.unboundedPreceding, 0)
    steps = months.withColumn("at_risk", F.sum(F.col("churned") + F.col("censored")).over(onward))
    # Products are taken over a month's list of steps, as logarithms would round and fail at 0.
    stays = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    spread = F.sum(F.try_divide("churned", F.col("at_risk") * (F.col("at_risk") - F.col("churned")))).over(so_far)
    curve = steps.withColumn("survival", F.aggregate(stays, F.lit(1.0), lambda product, step: product * step))
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt(spread))
    return curve.select(group, TENURE, "at_risk", "churned", "censored", "survival", error.alias("std_error"))


def expected_months(customers: DataFrame, curves: DataFrame, group: str = "contract", ahead: int = 12) -> DataFrame:
    """``customers`` with ``expected_months``: how many of the next ``ahead`` months each will probably stay.

    A curve stays level after its last month. What is to come depends on group and
    tenure alone, so it is worked out once for each pair of them.
    """
    # A null group is one like any other; a key must not be null.
    key = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    kinds = customers.select(key.alias("_kind"), F.col(TENURE).alias("_now")).distinct()
    asked = kinds.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(ahead)))).withColumn("_month", F.col("_now") + F.col("_ahead"))
    known = curves.select(key.alias("_kind"), F.col(TENURE).alias("_since"), "survival")
    found = with_record_in_force(asked, known, "_kind", F.col("_month"), F.col("_since"), F.struct("survival"), span=1200)
    at = F.col("in_force.survival")
    sums = found.groupBy("_kind", "_now").agg(
        F.try_divide(F.sum(F.when(F.col("_ahead") > 0, at)), F.max(F.when(F.col("_ahead") == 0, at))).alias("expected_months")
    )
    return customers.withColumn("_kind", key).join(sums.withColumnRenamed("_now", TENURE), ["_kind", TENURE]).drop("_kind")


def chi_square_tail(x: float, freedom: int) -> float:
    """The chance that a chi-square variable with ``freedom`` degrees exceeds ``x``."""
    if freedom < 1 or x <= 0:
        return 1.0
    half, odd = x / 2, freedom % 2
    terms = (exp((k + odd / 2) * log(half) - half - lgamma(k + odd / 2 + 1)) for k in range(freedom // 2))
    return odd * erfc(sqrt(half)) + sum(terms)


def log_rank_test(spark: SparkSession, curves: DataFrame, group: str = "contract") -> DataFrame:
    """One row: chi-square, degrees of freedom and p-value of equal churn in all groups.

    Works on one row per group and month, of which there are few.
    """
    rows = curves.select(group, TENURE, "at_risk", "churned").collect()
    groups = {g: i for i, g in enumerate(dict.fromkeys(r[0] for r in rows))}
    months = sorted({r[1] for r in rows})
    risk, lost = np.zeros((2, len(months), len(groups)))
    for r in rows:
        at = months.index(r[1])
        risk[at, groups[r[0]]], lost[at, groups[r[0]]] = r[2], r[3]
    for at in range(len(months) - 2, -1, -1):  # months in which a group has no row of its own
        risk[at] = np.where(risk[at] == 0, risk[at + 1], risk[at])
    n, d = risk.sum(axis=1), lost.sum(axis=1)
    some = n > 1
    risk, lost, n, d = risk[some], lost[some], n[some], d[some]
    share = risk / n[:, None]
    surplus = (lost - d[:, None] * share).sum(axis=0)
    weight = d * (n - d) / (n - 1)
    spread = np.diag(weight @ share) - (share * weight[:, None]).T @ share
    freedom = len(groups) - 1
    chi = float(surplus[:-1] @ np.linalg.pinv(spread[:-1, :-1]) @ surplus[:-1]) if freedom > 0 else 0.0
    return spark.createDataFrame([(chi, max(freedom, 0), chi_square_tail(chi, freedom))], "chi_square double, degrees_of_freedom int, p_value double")
