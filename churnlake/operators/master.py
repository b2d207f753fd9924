"""One current customer table from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.config import EXTRACT_SCHEMA, EXTRACT_TS, KEY, NULL_FILLS, SOURCE_FILE, STANDARD_VALUES, STATUS, VALID_STATUSES
from churnlake.operators.events import distinct_events
from churnlake.operators.standardise import respelt, spellings_of, standard_id


def as_extracts(csv_customers: DataFrame) -> DataFrame:
    """Customers of CSV exports as extract rows without a time, which are older than any other."""
    rows = csv_customers.withColumns({EXTRACT_TS: F.lit(None).cast("timestamp"), SOURCE_FILE: F.col("file_name")})
    return rows.select(*[f.name for f in EXTRACT_SCHEMA.fields])


def newest_statuses(events: DataFrame) -> DataFrame:
    """Per customer, the last event with a known status; ids and statuses in standard spelling."""
    rows = distinct_events(events, KEY, "event_ts", "new_status", "churn_category", "churn_reason").withColumns(
        {KEY: standard_id(), "new_status": respelt("new_status", spellings_of(STANDARD_VALUES[STATUS]))}
    )
    last = F.max(F.struct("event_ts", "event_id", "new_status", "churn_category", "churn_reason"))
    return rows.where(F.col("new_status").isin(*VALID_STATUSES) & F.col(KEY).isNotNull()).groupBy(KEY).agg(last.alias("last"))


def with_newest_status(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Silver rows with the status, category and reason of the customer's last event, if it is newer than the row.

    ``status_ts`` tells since when the status has been known.
    """
    joined = customers.join(newest_statuses(events), KEY, "left")
    newer = F.col("last").isNotNull() & (F.col(EXTRACT_TS).isNull() | (F.col("last.event_ts") > F.col(EXTRACT_TS)))
    told = lambda column, value: F.when(newer, value).otherwise(F.col(column))
    filled = {c: told(c, F.coalesce(F.col(f"last.{c}"), F.lit(NULL_FILLS[c]))) for c in ("churn_category", "churn_reason")}
    status = {STATUS: told(STATUS, F.col("last.new_status")), "status_ts": told(EXTRACT_TS, F.col("last.event_ts"))}
    return joined.withColumns({**filled, **status}).select(*customers.columns, "status_ts")
