"""Stored models and the run history.

A model is saved with its fitted encoders as one ``PipelineModel``, so a
later session scores new snapshots with exactly the same level indexes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import ModelParams
from churnlake.sources import Lakehouse, fs

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("split_seed", T.IntegerType()),
        T.StructField("train_fraction", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_path(lake: Lakehouse, run_id: str) -> str:
    return f"{lake.root}/models/churn_model/{run_id}"


def keep_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save a model under ``folder`` and, once it is complete, note it there as ready."""
    path = save_model(model, f"{folder}/{new_run_id()}")
    spark.createDataFrame([(path,)], "model string").write.mode("append").parquet(f"{folder}/ready")


def kept_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """A complete model under ``folder``, always the same one; None without any."""
    if not fs.exists(spark, f"{folder}/ready/_SUCCESS"):
        return None
    return load_model(spark.read.parquet(f"{folder}/ready").agg(F.min("model")).first()[0])


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_record(
    spark: SparkSession, run_id: str, metrics: DataFrame, train_rows: int, params: ModelParams
) -> DataFrame:
    """One history row from a run's confusion metrics and parameters."""
    now = dt.datetime.now(dt.timezone.utc)
    return metrics.select(
        F.lit(run_id).alias("run_id"),
        F.lit(now).cast("timestamp").alias("run_ts"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        F.lit(params.seed).cast("int").alias("split_seed"),
        F.lit(params.train_fraction).cast("double").alias("train_fraction"),
        F.col("accuracy").cast("double"),
    )
