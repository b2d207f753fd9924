"""Append newly delivered extract files to bronze, each file once.

A delivered file is the set of rows sharing a ``source_file`` value. Each
delivery comes in a folder of its own under the landing folder and may spread
a file over several parts, which may arrive one after another. The landing
folder is read as a file stream, so Spark's checkpoint remembers which parts
were read; a load log records which delivery each ``source_file`` was loaded
from, so that all parts of the first delivery are loaded and later deliveries
under the same name are skipped. Bronze and log are partitioned by micro-batch
and written with dynamic partition overwrite: a run stopped halfway rewrites
the same partitions when it resumes, and no part is lost or loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlake.config import EXTRACT_SCHEMA, SOURCE_FILE
from churnlake.sources import fs
from churnlake.streaming.common import file_stream, run_until_caught_up

DELIVERY, BATCH = "_delivery", "load_batch"
LOG_SCHEMA = f"{SOURCE_FILE} string, {DELIVERY} string, rows bigint, loaded_ts timestamp, {BATCH} bigint"


def loaded_files(spark: SparkSession, log_path: str, before: int) -> DataFrame:
    """(source_file, delivery) of the files loaded by batches before ``before``."""
    if not fs.exists(spark, log_path):
        return spark.createDataFrame([], LOG_SCHEMA).select(SOURCE_FILE, DELIVERY)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return log.where(F.col(BATCH) < before).select(SOURCE_FILE, DELIVERY)


def rows_of(batch: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of ``batch`` that belong to the (source_file, delivery) pairs of ``files``."""
    listed = files.select(F.col(SOURCE_FILE).alias("_file"), F.col(DELIVERY).alias("_from"))
    of_file = F.col(SOURCE_FILE).eqNullSafe(F.col("_file")) & (F.col(DELIVERY) == F.col("_from"))
    # Files are few beside their rows: with their list on every machine no row moves, however large a file is.
    return batch.join(F.broadcast(listed), of_file, "left_semi")


def first_deliveries(batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of ``batch`` from each file's first delivery: the loaded one, or else the first by name."""
    known = loaded.select(SOURCE_FILE, DELIVERY, F.lit(0).alias("_new"))
    seen = batch.select(SOURCE_FILE, DELIVERY, F.lit(1).alias("_new")).unionByName(known)
    return rows_of(batch, seen.groupBy(SOURCE_FILE).agg(F.min(F.struct("_new", DELIVERY))[DELIVERY].alias(DELIVERY)))


def append_new_files(spark: SparkSession, bronze_path: str, log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        # Two columns are read once to list the files; which of them are new is told from that list alone.
        delivered = batch.groupBy(SOURCE_FILE, DELIVERY).agg(F.count(F.lit(1)).alias("rows")).persist()
        files = first_deliveries(delivered, loaded_files(spark, log_path, batch_id)).coalesce(1).persist()
        try:
            if files.isEmpty():
                return
            for rows, path in (
                (rows_of(batch, files).drop(DELIVERY), bronze_path),
                (files.withColumn("loaded_ts", F.current_timestamp()), log_path),
            ):
                writer = rows.withColumn(BATCH, number).write.mode("overwrite")
                writer.option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)
        finally:
            files.unpersist()
            delivered.unpersist()

    return write


def ingest_landing(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    log_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load the parts not yet loaded from the deliveries under ``landing`` into bronze; return bronze."""
    stream = file_stream(spark, f"{landing.rstrip('/')}/*", EXTRACT_SCHEMA, max_files_per_trigger).withColumn(
        # Asked for every row: a search for the last folder by pattern takes longer than all the rest.
        DELIVERY, F.substring_index(F.substring_index(F.input_file_name(), "/", -2), "/", 1)
    )
    run_until_caught_up(stream, append_new_files(spark, bronze_path, log_path), checkpoint)
    return read_incremental_bronze(spark, bronze_path)


def read_incremental_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Every loaded row; none if nothing has arrived yet."""
    names = [f.name for f in EXTRACT_SCHEMA.fields]
    if not fs.exists(spark, bronze_path):
        return spark.createDataFrame([], EXTRACT_SCHEMA)
    schema = T.StructType([*EXTRACT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])
    return spark.read.schema(schema).parquet(bronze_path).select(*names)
