"""Analyses of who stays, who leaves and what they are worth.

Those of customers read silver in standard spelling, so that misspelt contracts and
statuses count where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import CHURNED, DEFAULT, KEY, RATE_SERVICE_COLUMNS, STATUS
from churnlake.operators import bundles, reach, survival
from churnlake.plans.silver import load_standard_silver
from churnlake.sources import Lakehouse, read_extracts

NAMES = DEFAULT.tables


def churn_survival_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per contract and month of tenure, the share of customers still there.

    Stores the curves, and a log-rank test of whether all contracts churn alike.
    """
    lake = Lakehouse.from_session(spark)
    curves = lake.replace(survival.survival_curves(load_standard_silver(spark, source_dir)), NAMES.gold_db, NAMES.survival_curves)
    lake.replace(survival.log_rank_test(spark, curves), NAMES.gold_db, NAMES.survival_test)
    return curves


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue that each present customer will probably bring over the next twelve months."""
    customers = load_standard_silver(spark, source_dir)
    present = ~F.col(STATUS).eqNullSafe(CHURNED) & (F.col(survival.TENURE) >= 0) & F.col("monthly_charge").isNotNull()
    asked = customers.where(present).select(KEY, "contract", survival.TENURE, "monthly_charge")
    forecast = survival.expected_months(asked, survival.survival_curves(customers)).select(
        *asked.columns, "expected_months", (F.col("monthly_charge") * F.col("expected_months")).alias("expected_revenue")
    )
    return Lakehouse.from_session(spark).replace(forecast, NAMES.gold_db, NAMES.value_forecast)


def service_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn among the holders of every combination of services, and how often services go together."""
    return bundles.service_bundles(load_standard_silver(spark, source_dir), RATE_SERVICE_COLUMNS)


def add_to_reach(lake: Lakehouse, extracts: DataFrame) -> DataFrame:
    """Add delivered rows to the stored summaries of their months; a delivery added twice changes nothing."""
    new = reach.month_sketches(extracts)
    if lake.newest(NAMES.gold_db, NAMES.monthly_reach):
        new = reach.united(lake.table(NAMES.gold_db, NAMES.monthly_reach).unionByName(new))
    return lake.replace(new, NAMES.gold_db, NAMES.monthly_reach)


def customer_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many customers any span of months covers, and how many two months share.

    Stores one small summary for each month and answers from these alone.
    """
    summaries = reach.month_sketches(read_extracts(spark, source_dir))
    return reach.reach_by_period(Lakehouse.from_session(spark).replace(summaries, NAMES.gold_db, NAMES.monthly_reach))
