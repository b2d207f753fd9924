"""Keep a current-status table per customer from the status-change feed.

The stream aggregates each customer's winning event (latest event time,
ties to the greater event id) in Spark's checkpointed state store. A
redelivered event is the same row, so it cannot change the maximum; a late
event replaces the stored one only if it wins. In update mode each batch
emits only customers whose winner changed, and the sink replaces those
keys in a bucketed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import STATUS_EVENT_SCHEMA
from churnlake.sources.buckets import INCOMING, BucketedTable
from churnlake.sources.catalog import fresh_folder
from churnlake.streaming.common import delivered_glob, file_stream, run_until_caught_up

COLUMNS = ["customer_id", "status", "status_ts", "event_id", "churn_category", "churn_reason"]


def current_status(events: DataFrame) -> DataFrame:
    """Per customer, the winning event's status fields (batch or stream)."""
    best = F.max(F.struct("event_ts", "event_id", "new_status", "churn_category", "churn_reason"))
    return events.groupBy("customer_id").agg(best.alias("_w")).select(
        "customer_id",
        F.col("_w.new_status").alias("status"),
        F.col("_w.event_ts").alias("status_ts"),
        F.col("_w.event_id").alias("event_id"),
        F.col("_w.churn_category").alias("churn_category"),
        F.col("_w.churn_reason").alias("churn_reason"),
    )


def upsert_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    table = BucketedTable(spark, table_root, ["customer_id"], first=[INCOMING])
    stream = current_status(file_stream(spark, source, STATUS_EVENT_SCHEMA, max_files_per_trigger))

    def write(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_until_caught_up(stream, write, checkpoint, output_mode="update")
    current = table.read()
    return current.select(*COLUMNS) if current is not None else spark.createDataFrame([], current_status_schema())


def current_status_schema() -> str:
    return (
        "customer_id string, status string, status_ts timestamp, event_id bigint, "
        "churn_category string, churn_reason string"
    )


def status_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the status feed into a new current-status table and return it."""
    run = fresh_folder(spark, "status_upsert")
    return upsert_stream(spark, delivered_glob(source_dir, "status_events"), f"{run}/table", f"{run}/checkpoint")
