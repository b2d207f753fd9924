"""Stream extract rows into bronze, each micro-batch exactly once.

Micro-batch ``N`` is written as partition ``ingest_batch=N`` with dynamic
partition overwrite: a restart that replays batch ``N`` replaces that
partition with the same rows, so no row is dropped or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import EXTRACT_SCHEMA
from churnlake.sources import fs
from churnlake.sources.catalog import fresh_folder
from churnlake.streaming.common import delivered_glob, file_stream, run_until_caught_up

BATCH = "ingest_batch"


def write_batch_to(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def ingest_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the files under ``source`` into the table at ``table_path``."""
    stream = file_stream(spark, source, EXTRACT_SCHEMA, max_files_per_trigger)
    run_until_caught_up(stream, write_batch_to(table_path), checkpoint)
    return read_bronze_stream(spark, table_path)


def read_bronze_stream(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested rows with their batch number; none if nothing has arrived yet."""
    schema = T.StructType([*EXTRACT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    if not fs.exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path)


def bronze_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered extracts into a new bronze stream table."""
    run = fresh_folder(spark, "bronze_stream")
    return ingest_stream(spark, delivered_glob(source_dir, "churn_extracts"), f"{run}/table", f"{run}/checkpoint")
