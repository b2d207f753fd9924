"""Reports with no exact SQL, checked against exact or brute-force answers."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from churnlake.plans import marts, model, profiling
from churnlake.plans.silver import load_silver
from churnlake.sources import read_extracts


def test_approx_distinct_within_five_percent(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    approx = profiling.approx_distinct_customers_by_state(spark, src)
    exact = read_extracts(spark, src).groupBy("state").agg(
        F.count(F.lit(1)).alias("rows_exact"), F.countDistinct("customer_id").alias("exact")
    )
    rows = approx.join(exact, on=approx["state"].eqNullSafe(exact["state"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["rows"] == r["rows_exact"]
        assert abs(r["approx_customers"] - r["exact"]) <= 0.05 * r["exact"]


def test_approx_quartiles_rank_within_one_percent(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    silver = load_silver(spark, src)
    got = {r["customer_status"]: r for r in marts.approx_charge_quantiles_by_status(spark, src).collect()}
    charges = silver.where(F.col("monthly_charge").isNotNull()).groupBy("customer_status").agg(
        F.sort_array(F.collect_list("monthly_charge")).alias("v")
    )
    for r in charges.collect():
        values = np.array(r["v"])
        n = len(values)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            value = got[r["customer_status"]][name]
            lo = np.searchsorted(values, value, side="left")
            hi = np.searchsorted(values, value, side="right")
            target = q * n
            assert value in set(values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_model_reports_agree_with_stored_predictions(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    first_rows = model.churn_model_train_score(spark, src).count()
    acc = model.churn_model_accuracy(spark, src).first()
    again = spark.table("gold.gold_churns_predictions")
    assert acc["test_rows"] == again.count() == first_rows
    brute = again.agg(F.avg((F.col("label") == F.col("prediction").cast("int")).cast("double"))).first()[0]
    assert abs(acc["accuracy"] - brute) < 1e-12
    bands = {r["churn_risk"]: r for r in model.risk_band_distribution(spark, src).collect()}
    again = spark.table("gold.gold_churns_predictions")
    for r in again.groupBy("churn_risk").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("c")).collect():
        assert bands[r["churn_risk"]]["customers"] == r["n"] and bands[r["churn_risk"]]["churned"] == r["c"]


def test_retention_targets_are_unchurned_and_high_risk(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    targets = model.retention_targets(spark, src)
    silver = load_silver(spark, src)
    joined = targets.join(silver.select("customer_id", "customer_status"), "customer_id")
    assert joined.where(F.col("customer_status") == "Churned").count() == 0
    assert targets.where(F.col("churn_probability") < 0.8).count() == 0


def test_top_revenue_churners_brute_force(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in marts.top_revenue_churners(spark, src).orderBy("rank").collect()]
    silver = load_silver(spark, src).where((F.col("customer_status") == "Churned") & F.col("monthly_charge").isNotNull())
    order = Window.orderBy(F.desc("monthly_charge"), F.asc("customer_id"))
    want = (
        silver.select(F.row_number().over(order).alias("rank"), "customer_id", "monthly_charge", "total_revenue",
                      "contract", "state", "churn_reason")
        .where("rank <= 100").orderBy("rank").collect()
    )
    assert got == [tuple(r) for r in want]
