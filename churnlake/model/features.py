"""Model inputs: label, split, category index and feature-vector layout.

The encoding is an MLlib pipeline: ``StringIndexer`` ranks each categorical
column's levels by falling frequency (ties by value) and sends null and
unseen values to one extra index; ``OneHotEncoder`` with ``dropLast`` gives
one slot per seen level and none to that extra index, so null or unseen
values encode as all zeros; ``VectorAssembler`` puts the numerics first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.config import CATEGORICAL_FEATURES, DEFAULT, KEY, NUMERIC_FEATURES, STATUS, ModelParams
from churnlake.functions import churned_flag, split_label


def add_label(df: DataFrame) -> DataFrame:
    """label = 1 when the status is exactly Churned, else 0 (null included)."""
    return df.withColumn("label", churned_flag(STATUS))


def add_split(df: DataFrame, params: ModelParams = DEFAULT.model) -> DataFrame:
    """split = 'train' or 'test' from a hash of the customer id."""
    return df.withColumn("split", split_label(KEY, params.seed, params.train_fraction))


def complete_numerics(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Rows with every numeric feature present; the model cannot use the others."""
    cond = F.lit(True)
    for c in numeric:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def model_rows(silver: DataFrame, params: ModelParams = DEFAULT.model) -> DataFrame:
    """Silver rows the model uses, with label, split and categoricals as text."""
    rows = add_split(add_label(complete_numerics(silver, params.numeric)), params)
    return rows.withColumns({c: F.col(c).cast("string") for c in params.categorical})


def encoding_stages(params: ModelParams = DEFAULT.model) -> list:
    cats = list(params.categorical)
    indexer = StringIndexer(
        inputCols=cats,
        outputCols=[f"{c}_index" for c in cats],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in cats],
        outputCols=[f"{c}_encoded" for c in cats],
        dropLast=True,
    )
    assembler = VectorAssembler(
        inputCols=list(params.numeric) + [f"{c}_encoded" for c in cats],
        outputCol="features",
        handleInvalid="error",
    )
    return [indexer, encoder, assembler]


def encoding_pipeline(params: ModelParams = DEFAULT.model) -> Pipeline:
    return Pipeline(stages=encoding_stages(params))


def category_index(silver: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Each categorical level's rows and 0-based index by falling frequency.

    Ties go to the value that sorts first. Each feature also has a row with
    a null value whose index follows the last level: the index that null
    and unseen values share. The ranking window runs over distinct values
    per feature, never over rows.
    """
    stacked = silver.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "feature", "value"
    )
    counted = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    levels = counted.where(F.col("value").isNotNull())
    ranked = levels.withColumn(
        "level_index",
        (F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))) - 1).cast("int"),
    )
    per_feature = counted.groupBy("feature").agg(
        F.count("value").cast("int").alias("level_index"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
    )
    nulls = per_feature.select("feature", F.lit(None).cast("string").alias("value"), "rows", "level_index")
    return ranked.select("feature", "value", "rows", "level_index").unionByName(nulls)


def feature_layout(spark: SparkSession, index: DataFrame, params: ModelParams = DEFAULT.model) -> DataFrame:
    """Slot, feature and value of each feature-vector position.

    Numerics take the first slots; each categorical block follows in
    feature order with one slot per non-null level in index order. The
    block offsets come from a cumulative count over the (few) features.
    """
    numeric = spark.createDataFrame(
        [(i, c, None) for i, c in enumerate(params.numeric)], "slot int, feature string, value string"
    )
    order = F.create_map(*[x for i, c in enumerate(params.categorical) for x in (F.lit(c), F.lit(i))])
    levels = index.where(F.col("value").isNotNull()).withColumn("_order", order[F.col("feature")])
    sizes = levels.groupBy("feature", "_order").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("feature", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    cats = levels.join(offsets, on="feature").select(
        (F.lit(len(params.numeric)) + F.col("_offset") + F.col("level_index")).cast("int").alias("slot"),
        "feature",
        "value",
    )
    return numeric.unionByName(cats)
