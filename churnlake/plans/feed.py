"""Reports over the status-change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.config import EXTRACT_TS, KEY
from churnlake.operators import events, history
from churnlake.operators.asof import with_record_in_force
from churnlake.sources import read_extracts, read_status_events


def status_event_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct event id, columns unchanged."""
    return events.distinct_events(read_status_events(spark, source_dir))


def late_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event month: events, those published over 30 days late, largest delay."""
    return events.late_event_report(read_status_events(spark, source_dir))


def event_churn_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churn events per category and reason."""
    return events.churn_event_reasons(read_status_events(spark, source_dir))


def orphan_status_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events about customer ids that no extract contains."""
    known = read_extracts(spark, source_dir).select("customer_id")
    return events.orphan_events(read_status_events(spark, source_dir), known)


def customer_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer, the ordered statuses from extracts and feed."""
    return history.status_history(read_extracts(spark, source_dir), read_status_events(spark, source_dir))


def status_event_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each status event with the contract and charge its customer had at that moment.

    The record in force is that of the customer's last extract up to the event,
    as stored: later extracts never change it, and a null stays null.
    """
    changes = events.distinct_events(read_status_events(spark, source_dir), KEY, "event_ts", "new_status")
    shown = ["contract", "payment_method", "tenure_in_months", "monthly_charge"]
    records = history.snapshots(read_extracts(spark, source_dir))
    found = with_record_in_force(
        changes, records, KEY, F.unix_micros("event_ts"), F.unix_micros(EXTRACT_TS), F.struct(F.col(EXTRACT_TS).alias("record_ts"), *shown)
    )
    return found.select("event_id", KEY, "event_ts", "new_status", "in_force.*")
