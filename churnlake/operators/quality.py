"""Validation of raw extract rows against what the KPIs and model need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.config import STATUS, VALID_STATUSES


def _invalid_if_null_or_negative(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def validation_rules() -> dict[str, Column]:
    """Rule name -> condition that breaks it. Names sort in the order listed."""
    return {
        "age_invalid": F.col("age").isNull() | ~F.col("age").between(18, 100),
        "customer_id_null": F.col("customer_id").isNull(),
        "monthly_charge_invalid": _invalid_if_null_or_negative("monthly_charge"),
        "referrals_invalid": _invalid_if_null_or_negative("number_of_referrals"),
        "status_invalid": F.col(STATUS).isNull() | ~F.col(STATUS).isin(*VALID_STATUSES),
        "tenure_invalid": _invalid_if_null_or_negative("tenure_in_months"),
        "total_revenue_invalid": _invalid_if_null_or_negative("total_revenue"),
    }


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """Sorted, distinct names of the rules a row breaks (empty when none)."""
    rules = rules or validation_rules()
    hits = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def with_failed_rules(df: DataFrame, name: str = "failed_rules") -> DataFrame:
    return df.withColumn(name, failed_rules())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, unchanged; failing rows with ``failed_rules``)."""
    checked = with_failed_rules(df)
    failing = F.size("failed_rules") > 0
    return checked.where(~failing).drop("failed_rules"), checked.where(failing)
