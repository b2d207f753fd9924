"""Windowed counts over the status feed, as streams.

Events published more than 30 days after they happened are not counted.
Redelivered events are removed by streaming de-duplication on the event id.
Files may arrive in any order of publish time, so ids are remembered for
good: an expiring state would drop events that arrive long after newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS_EVENT_SCHEMA
from churnlake.functions import utc_month_start
from churnlake.operators.events import on_time
from churnlake.sources.buckets import INCOMING, BucketedTable
from churnlake.sources.catalog import fresh_folder
from churnlake.streaming.common import delivered_glob, file_stream, run_until_caught_up


def counted_events(events: DataFrame) -> DataFrame:
    """On-time events, one row per event id."""
    return events.where(on_time()).dropDuplicates(["event_id"])


def monthly_counts_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counted events and distinct customers per UTC month and status.

    The stream keeps one counter per (month, status, customer); each batch
    replaces the changed counters in a bucketed table, and the report sums
    them per (month, status).
    """
    key = ["month_start", "new_status", "customer_id"]
    table = BucketedTable(spark, table_root, key, first=[INCOMING])
    stream = (
        counted_events(file_stream(spark, source, STATUS_EVENT_SCHEMA, max_files_per_trigger))
        .groupBy(utc_month_start("event_ts").alias("month_start"), "new_status", "customer_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def write(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_until_caught_up(stream, write, checkpoint, output_mode="update")
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "month_start timestamp, new_status string, events bigint, customers bigint")
    return current.groupBy("month_start", "new_status").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("customers")
    )


def sliding_churn_stream(
    spark: SparkSession, source: str, table_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counted churn events in 7-day windows starting at every UTC midnight."""
    table = BucketedTable(spark, table_root, ["window_start"], first=[INCOMING], buckets=1)
    churn = counted_events(file_stream(spark, source, STATUS_EVENT_SCHEMA, max_files_per_trigger)).where(
        F.col("new_status") == F.lit(CHURNED)
    )
    stream = churn.groupBy(F.window("event_ts", "7 days", "1 day")).agg(F.count(F.lit(1)).alias("churn_events"))
    stream = stream.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "churn_events"
    )

    def write(df: DataFrame, batch_id: int) -> None:
        table.merge(df, batch_id)

    run_until_caught_up(stream, write, checkpoint, output_mode="update")
    current = table.read()
    if current is None:
        return spark.createDataFrame([], "window_start timestamp, window_end timestamp, churn_events bigint")
    return current


def monthly_status_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into monthly counts per status and return the final counts."""
    run = fresh_folder(spark, "monthly_status_counts")
    return monthly_counts_stream(
        spark, delivered_glob(source_dir, "status_events"), f"{run}/table", f"{run}/checkpoint"
    )


def weekly_churn_events_sliding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into sliding 7-day churn counts and return them."""
    run = fresh_folder(spark, "weekly_churn")
    return sliding_churn_stream(
        spark, delivered_glob(source_dir, "status_events"), f"{run}/table", f"{run}/checkpoint"
    )
