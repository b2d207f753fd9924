"""Analytic reports over silver: churn rates, revenue lost, pivots, top lists.

Every report takes ``(spark, source_dir)``, builds silver from the delivered
extracts and returns its rows. The ``*_df`` forms take a silver DataFrame.
Rates are churners over customers per group, unrounded, with lift over the
rate of all silver rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.config import PIVOT_PAYMENTS, RATE_SERVICE_COLUMNS, STATUS
from churnlake.functions import age_band, charge_band, ratio
from churnlake.operators.rates import add_rate, churn_rate_by, churn_rate_long, overall_rate, rate_measures
from churnlake.operators.shares import churners
from churnlake.plans import gold
from churnlake.plans.silver import load_silver
from churnlake.sources import read_state_zones

RATE_COLUMNS = ["customers", "churned", "churn_rate", "lift"]


def rate_by_df(silver: DataFrame, dim: str) -> DataFrame:
    return churn_rate_by(silver, [dim]).select(dim, *RATE_COLUMNS)


def rate_by_band_df(silver: DataFrame, name: str, band) -> DataFrame:
    return churn_rate_by(silver.withColumn(name, band), [name]).select(name, *RATE_COLUMNS)


def rate_by_service_df(silver: DataFrame, cols=RATE_SERVICE_COLUMNS) -> DataFrame:
    """Churn rate with (1) and without (0) each service flag, in long form."""
    out = churn_rate_long(silver, cols, "feature_type", "feature")
    return out.select("feature_type", F.col("feature").cast("int").alias("feature"), *RATE_COLUMNS)


def rate_grouping_sets_df(silver: DataFrame) -> DataFrame:
    """Rates for contract, state and payment method plus the overall rate, one pass.

    One ``GROUPING SETS`` aggregation: Spark expands each row once per set
    and aggregates them together, so silver is scanned and shuffled once.
    A null value inside a set is its own group, told apart by the grouping id.
    """
    dims = ["contract", "state", "payment_method"]
    grouped = silver.groupingSets([[d] for d in dims] + [[]], *dims).agg(
        *rate_measures(), F.grouping_id().alias("_gid")
    )
    # grouping_id bits: contract=4, state=2, payment_method=1; a set's own column is 0.
    dimension = (
        F.when(F.col("_gid") == 3, F.lit("contract"))
        .when(F.col("_gid") == 5, F.lit("state"))
        .when(F.col("_gid") == 6, F.lit("payment_method"))
        .otherwise(F.lit("all"))
    )
    value = (
        F.when(F.col("_gid") == 3, F.col("contract"))
        .when(F.col("_gid") == 5, F.col("state"))
        .when(F.col("_gid") == 6, F.col("payment_method"))
    )
    out = grouped.select(dimension.alias("dimension"), value.alias("value"), "customers", "churned")
    return add_rate(out, overall_rate(silver)).select("dimension", "value", *RATE_COLUMNS)


def contract_payment_cube_df(silver: DataFrame) -> DataFrame:
    """Rates over every combination of contract and payment method, with subtotals."""
    grouped = silver.cube("contract", "payment_method").agg(*rate_measures(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("both"))
        .when(F.col("_gid") == 1, F.lit("contract"))
        .when(F.col("_gid") == 2, F.lit("payment"))
        .otherwise(F.lit("total"))
    )
    return grouped.select(
        level.alias("level"),
        "contract",
        "payment_method",
        "customers",
        "churned",
        ratio("churned", "customers").alias("churn_rate"),
    )


def rate_by_zone_df(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Churn rate per sales zone; unknown or misspelt states form the null zone.

    Silver is aggregated per state before the join, so only one row per
    state value meets the reference list, however large silver is.
    """
    per_state = silver.groupBy("state").agg(*rate_measures())
    joined = per_state.join(zones.select("state", "zone"), on="state", how="left")
    grouped = joined.groupBy("zone").agg(
        F.count("state").alias("states"),
        F.sum("customers").cast("bigint").alias("customers"),
        F.sum("churned").cast("bigint").alias("churned"),
    )
    overall = per_state.agg(ratio(F.sum("churned"), F.sum("customers"))).scalar()
    return add_rate(grouped, overall).select("zone", "states", *RATE_COLUMNS)


def tenure_trend_df(silver: DataFrame) -> DataFrame:
    """Per tenure month: churn rate and running share of churners up to it.

    The running sum is a window over the grouped rows: one row per distinct
    tenure month, a small and bounded set, so ordering them in one task is
    cheap whatever the size of silver.
    """
    rows = silver.where(F.col("tenure_in_months").isNotNull())
    grouped = rows.groupBy("tenure_in_months").agg(*rate_measures())
    running = Window.orderBy("tenure_in_months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = grouped.agg(F.sum("churned")).scalar()
    return grouped.select(
        "tenure_in_months",
        "customers",
        "churned",
        ratio("churned", "customers").alias("churn_rate"),
        F.sum("churned").over(running).cast("bigint").alias("cumulative_churned"),
    ).withColumn("cumulative_share", F.try_divide(F.col("cumulative_churned").cast("double"), total.cast("double")))


def revenue_lost_by_state_df(silver: DataFrame) -> DataFrame:
    grouped = churners(silver).groupBy("state").agg(
        F.count(F.lit(1)).alias("churned"),
        F.coalesce(F.sum("monthly_charge"), F.lit(0.0)).alias("revenue_lost"),
    )
    total = grouped.agg(F.sum("revenue_lost")).scalar()
    return grouped.withColumn("revenue_share", F.try_divide(F.col("revenue_lost"), total))


def revenue_lost_by_reason_df(silver: DataFrame) -> DataFrame:
    """Revenue lost per (category, reason) with a subtotal row per category."""
    grouped = churners(silver).groupingSets(
        [["churn_category", "churn_reason"], ["churn_category"]], "churn_category", "churn_reason"
    ).agg(
        F.count(F.lit(1)).alias("churned"),
        F.coalesce(F.sum("monthly_charge"), F.lit(0.0)).alias("revenue_lost"),
        F.grouping_id().alias("_gid"),
    )
    return grouped.select(
        "churn_category",
        "churn_reason",
        (F.col("_gid") == 1).alias("is_subtotal"),
        "churned",
        "revenue_lost",
    )


def contract_payment_pivot_df(silver: DataFrame, payments=PIVOT_PAYMENTS) -> DataFrame:
    """Churners per contract, one column per payment method, the rest in other_payment.

    Payment methods outside the list (null included) are labelled ``other``
    before the pivot, so the whole table is one aggregation.
    """
    names = [p.lower().replace(" ", "_") for p in payments]
    method = F.col("payment_method")
    label = F.when(method.isin(*payments), method).otherwise(F.lit("other"))
    values = list(payments) + ["other"]
    pivot = (
        churners(silver)
        .withColumn("_payment", label)
        .groupBy("contract")
        .pivot("_payment", values)
        .agg(F.count(F.lit(1)))
    )
    cells = [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint") for v in values]
    return pivot.select("contract", *[c.alias(n) for c, n in zip(cells, names + ["other_payment"])])


def top_revenue_churners_df(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` churners with the highest monthly charge; ties to the smaller id.

    ``orderBy().limit()`` is planned as a per-partition top-k merged on one
    task, so only ``k`` rows per partition move; the rank is numbered on
    those ``k`` rows.
    """
    order = [F.desc("monthly_charge"), F.asc("customer_id")]
    top = churners(silver).where(F.col("monthly_charge").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "monthly_charge",
        "total_revenue",
        "contract",
        "state",
        "churn_reason",
    )


def dashboard_tiles_df(silver: DataFrame) -> DataFrame:
    """All dashboard figures as (tile, label, value) rows."""
    kpi = gold.executive_summary_df(silver)
    measures = ["total_customers", "retention_customers", "churned_customers", "monthly_revenue_lost"]
    kpi_long = kpi.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        [], measures, "label", "value"
    )
    parts = [kpi_long.select(F.lit("kpi").alias("tile"), "label", "value")]
    for tile, df, dim in (
        ("top_reasons", gold.top_churn_reasons_df(silver), "churn_reason"),
        ("states", gold.churn_share_df(silver, "state"), "state"),
        ("contracts", gold.churn_share_df(silver, "contract"), "contract"),
        ("payments", gold.churn_share_df(silver, "payment_method"), "payment_method"),
        ("tenure", gold.churn_share_df(silver, "tenure_in_months"), "tenure_in_months"),
    ):
        label = F.coalesce(F.col(dim).cast("string"), F.lit("null"))
        parts.append(df.select(F.lit(tile).alias("tile"), label.alias("label"), F.col("percentage").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_charge_quantiles_df(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of monthly charge per status (nulls skipped).

    ``percentile_approx`` keeps a mergeable sketch per group, so the hot
    groups are summarised map-side; ``accuracy`` bounds the rank error at
    1/accuracy of the group size.
    """
    q = F.percentile_approx("monthly_charge", [0.25, 0.5, 0.75], accuracy)
    return silver.groupBy(STATUS).agg(F.count(F.lit(1)).alias("customers"), q.alias("_q")).select(
        STATUS,
        "customers",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def churn_rate_by_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per contract with lift over the overall rate."""
    return rate_by_df(load_silver(spark, source_dir), "contract")


def churn_rate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per state as stored (misspellings are their own groups)."""
    return rate_by_df(load_silver(spark, source_dir), "state")


def churn_rate_by_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per payment method."""
    return rate_by_df(load_silver(spark, source_dir), "payment_method")


def churn_rate_by_internet_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per internet type; customers without internet show as filled."""
    return rate_by_df(load_silver(spark, source_dir), "internet_type")


def churn_rate_by_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per number of referrals."""
    return rate_by_df(load_silver(spark, source_dir), "number_of_referrals")


def churn_rate_by_value_deal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per value deal, customers without one as 'unknown'."""
    return rate_by_df(load_silver(spark, source_dir), "value_deal")


def churn_rate_by_tenure_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per silver tenure bucket (null tenure counts in the open top bucket)."""
    return rate_by_df(load_silver(spark, source_dir), "tenure_bucket")


def unmatched_states_df(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver state values (null included) that match no reference state exactly.

    Counted per state first and then anti-joined to the small reference
    list, so the join sees one row per distinct state value.
    """
    per_state = silver.groupBy("state").agg(*rate_measures())
    return per_state.join(zones.select("state"), on="state", how="left_anti").select("state", "customers", "churned")


def unmatched_state_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """State spellings that the zone reports cannot place, with their customers."""
    return unmatched_states_df(load_silver(spark, source_dir), read_state_zones(spark, source_dir))


def churn_rate_by_charge_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per monthly-charge band."""
    return rate_by_band_df(load_silver(spark, source_dir), "charge_band", charge_band("monthly_charge"))


def churn_rate_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per age band."""
    return rate_by_band_df(load_silver(spark, source_dir), "age_band", age_band("age"))


def churn_rate_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate with and without each of eight services."""
    return rate_by_service_df(load_silver(spark, source_dir))


def churn_rate_grouping_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates for contract, state and payment method, plus overall, in one pass."""
    return rate_grouping_sets_df(load_silver(spark, source_dir))


def churn_rate_contract_payment_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates over the cube of contract and payment method."""
    return contract_payment_cube_df(load_silver(spark, source_dir))


def churn_rate_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per sales zone from the state reference list."""
    return rate_by_zone_df(load_silver(spark, source_dir), read_state_zones(spark, source_dir))


def tenure_churn_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and running share of churners per tenure month."""
    return tenure_trend_df(load_silver(spark, source_dir))


def revenue_lost_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue lost to churn per state, with its share."""
    return revenue_lost_by_state_df(load_silver(spark, source_dir))


def revenue_lost_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue lost per churn category and reason, with subtotals."""
    return revenue_lost_by_reason_df(load_silver(spark, source_dir))


def contract_payment_churn_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churners per contract with one column per payment method."""
    return contract_payment_pivot_df(load_silver(spark, source_dir))


def top_revenue_churners(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 churners with the highest monthly charge, for win-back."""
    return top_revenue_churners_df(load_silver(spark, source_dir))


def dashboard_tiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard figure in one long table."""
    return dashboard_tiles_df(load_silver(spark, source_dir))


def approx_charge_quantiles_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate monthly-charge quartiles per status."""
    return approx_charge_quantiles_df(load_silver(spark, source_dir))
