"""Silver to the churn model, its metrics and the predictions table.

``churn_model_train_score`` fits on the training rows (a hash split of the
customer id, so it does not move with partitioning), scores the held-out
rows and replaces ``gold_churns_predictions``. The other reports share one
model for each delivery: the first of them trains and stores it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.config import CHURNED, DEFAULT, EXTRACT_TS, KEY, STATUS
from churnlake.model import drift, evaluate, importance, registry, tuning
from churnlake.model.features import (
    add_label,
    add_split,
    category_index as category_index_df,
    feature_layout,
    model_rows,
)
from churnlake.model.train import PREDICTION_COLUMNS, FittedModel, fit, score, score_test
from churnlake.operators.history import snapshots
from churnlake.plans.silver import clean, delivery_id, load_silver
from churnlake.sources import Lakehouse, read_extracts

NAMES = DEFAULT.tables


def model_columns() -> list[str]:
    """Silver columns the model and the predictions table use."""
    params = DEFAULT.model
    wanted = [KEY, STATUS, *params.numeric, *params.categorical, "tenure_bucket"]
    return list(dict.fromkeys(wanted))


def train_and_store(spark: SparkSession, silver: DataFrame) -> tuple[FittedModel, DataFrame]:
    """Fit, score the test rows, print the accuracy and replace the predictions table.

    Only the columns the model and the predictions use are persisted, while
    the model is fitted and the test rows scored, so silver is computed once
    for both.
    """
    lake = Lakehouse.from_session(spark)
    silver = silver.select(*model_columns()).persist()
    try:
        fitted = fit(silver)
        stored = lake.replace(score_test(fitted), NAMES.gold_db, NAMES.predictions, merge_schema=True)
    finally:
        silver.unpersist()
    accuracy = evaluate.confusion(stored).first()["accuracy"]
    print(f"Test accuracy: {accuracy * 100:.2f}%" if accuracy is not None else "Test accuracy: no test rows")
    return fitted, stored


def churn_model_train_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out customers with churn probability, prediction and risk band."""
    _, stored = train_and_store(spark, load_silver(spark, source_dir))
    return stored.select(*PREDICTION_COLUMNS)


def delivered_model(spark: SparkSession, source_dir: str) -> FittedModel:
    """The churn model of the delivered extracts, trained when it is first asked for."""
    params, silver = DEFAULT.model, load_silver(spark, source_dir)
    folder = registry.model_path(Lakehouse.from_session(spark), f"of_{delivery_id(spark, source_dir, ['churn_extracts'], params)}")
    model = registry.kept_model(spark, folder)
    if model is None:
        fitted = fit(silver, params)
        registry.keep_model(spark, fitted.model, folder)
        return fitted
    return FittedModel(model, model_rows(silver, params), params)


def churn_model_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test rows, confusion counts and accuracy of the churn model."""
    return evaluate.confusion(score_test(delivered_model(spark, source_dir)))


def risk_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored test customers and their actual churn rate per risk band."""
    return evaluate.risk_distribution(score_test(delivered_model(spark, source_dir)))


def numeric_feature_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each numeric feature's coefficient, spread and scaled impact."""
    return evaluate.numeric_impact(delivered_model(spark, source_dir))


def categorical_level_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each categorical level's coefficient with its training frequency."""
    return evaluate.level_impact(spark, delivered_model(spark, source_dir))


def retention_targets(spark: SparkSession, source_dir: str, threshold: float = 0.8) -> DataFrame:
    """Customers not yet churned whose churn probability is at least ``threshold``."""
    fitted = delivered_model(spark, source_dir)
    candidates = fitted.rows.where(~F.col(STATUS).eqNullSafe(CHURNED))
    scored = score(fitted.model, candidates)
    return scored.where(F.col("churn_probability") >= F.lit(threshold)).select(
        KEY, "churn_probability", "contract", "monthly_charge", "tenure_bucket"
    )


def model_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append this run's parameters and test metrics to the run history; return it all."""
    lake = Lakehouse.from_session(spark)
    fitted, stored = train_and_store(spark, load_silver(spark, source_dir))
    train_rows = fitted.train.count()
    record = registry.run_record(spark, registry.new_run_id(), evaluate.confusion(stored), train_rows, fitted.params)
    return lake.append(record, NAMES.gold_db, NAMES.run_history)


def score_with_saved_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the fitted pipeline, reload it, and score every usable silver row."""
    lake = Lakehouse.from_session(spark)
    silver = load_silver(spark, source_dir)
    fitted = fit(silver)
    path = registry.save_model(fitted.model, registry.model_path(lake, registry.new_run_id()))
    reloaded = registry.load_model(path)
    scored = score(reloaded, model_rows(silver))
    return scored.select(KEY, "churn_probability", "prediction", "churn_risk")


def churn_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Binary churn label per silver customer."""
    return add_label(load_silver(spark, source_dir)).select(KEY, STATUS, "label")


def train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reproducible train/test assignment per silver customer."""
    return add_split(load_silver(spark, source_dir).select(KEY)).select(KEY, "split")


def category_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level index per categorical feature value, by falling frequency."""
    return category_index_df(load_silver(spark, source_dir))


def feature_vector_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-vector slot names: five numerics, then one-hot blocks."""
    return feature_layout(spark, category_index_df(load_silver(spark, source_dir)))


def model_calibration_by_decile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean churn probability and actual churn rate of the test rows, by decile of probability."""
    return evaluate.calibration(score_test(delivered_model(spark, source_dir)))


def next_extract_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each customer who is still there is to have churned by the next extract.

    The model learns from past extracts: a customer's row, and whether the next
    one says Churned. The scores are stored in gold.
    """
    lake = Lakehouse.from_session(spark)
    newest = Window.partitionBy(KEY).orderBy(EXTRACT_TS)
    rows = clean(snapshots(read_extracts(spark, source_dir)))
    following = F.lead(F.struct(F.col(STATUS).alias("status"))).over(newest)
    rows = rows.withColumn("following", following).where(~F.col(STATUS).eqNullSafe(CHURNED)).select(*model_columns(), EXTRACT_TS, "following").persist()
    try:
        # The label is read from the status, so examples carry the status that followed.
        fitted = fit(rows.where("following is not null").withColumn(STATUS, F.col("following.status")))
        accuracy = evaluate.confusion(score(fitted.model, fitted.test)).first()["accuracy"]
        print(f"Test accuracy: {accuracy * 100:.2f}%" if accuracy is not None else "Test accuracy: no test rows")
        scored = score(fitted.model, model_rows(rows.where("following is null")))
        result = scored.select(KEY, F.col(EXTRACT_TS).alias("as_of"), "churn_probability", "churn_risk")
        return lake.replace(result, NAMES.gold_db, NAMES.next_extract_scores)
    finally:
        rows.unpersist()


def churn_model_tuning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cross-validated AUC of each penalty; the best is refitted, tested once and saved."""
    lake = Lakehouse.from_session(spark)
    tuned = tuning.tune(load_silver(spark, source_dir))
    print(f"Test accuracy: {tuned.test_accuracy * 100:.2f}%" if tuned.test_accuracy is not None else "Test accuracy: no test rows")
    registry.save_model(tuned.model, registry.model_path(lake, registry.new_run_id()))
    return spark.createDataFrame(tuned.results, "penalty double, mean_auc double, selected boolean")


def churn_feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much a model of boosted trees needs each feature, and its AUC beside the regression's. The trees are saved."""
    regression = delivered_model(spark, source_dir)
    scores = score(regression.model, regression.test).select(F.lit("regression").alias("model"), "label", F.col("churn_probability").alias("score"))
    rows = importance.with_noise(regression.rows)
    trees = importance.fit_trees(rows.where(F.col("split") == "train"))
    registry.save_model(trees, registry.model_path(Lakehouse.from_session(spark), f"trees_{registry.new_run_id()}"))
    found = importance.feature_importance(trees, rows.where(F.col("split") == "test"))
    return found.withColumn("regression_auc", importance.areas(scores, ["model"]).select("auc").scalar())


def model_drift_report(
    spark: SparkSession, source_dir: str,
    first: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc), since: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Per month from ``since`` on and model feature, how far its customers differ from those of the year before."""
    return drift.drift(clean(snapshots(read_extracts(spark, source_dir))), since, first)
