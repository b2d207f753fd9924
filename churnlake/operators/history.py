"""Per-customer history across extracts and the status feed: transitions, changes, versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.config import EXTRACT_TS, KEY, SOURCE_FILE, STATUS
from churnlake.operators.dedupe import latest_per_key
from churnlake.operators.events import distinct_events


def snapshots(extracts: DataFrame) -> DataFrame:
    """One row per (customer, extract time), by silver's tie rule; null ids dropped.

    Exact repeats and corrected re-sends collapse to one row per extract, so
    a customer keeps at most one row per extract time and the per-customer
    windows below stay small whatever the table size. Rows are dealt out by
    customer alone, so those windows find them in place and whole rows move once.
    """
    rows = extracts.where(F.col(KEY).isNotNull()).repartition(KEY)
    return latest_per_key(rows, [KEY, EXTRACT_TS])


def status_transitions(extracts: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs per customer."""
    ordered = Window.partitionBy(KEY).orderBy(EXTRACT_TS)
    pairs = snapshots(extracts).select(
        KEY,
        F.col(STATUS).alias("from_status"),
        F.lead(STATUS).over(ordered).alias("to_status"),
        F.lead(EXTRACT_TS).over(ordered).alias("_next_ts"),
    ).where(F.col("_next_ts").isNotNull())
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(KEY).alias("customers"),
    )


def change_capture(extracts: DataFrame) -> DataFrame:
    """Customers whose latest extract row differs from the one before it.

    ``changed_columns`` lists differing columns in table order, comparing
    nulls as equal; the extract time and file name are not compared.
    """
    snaps = snapshots(extracts)
    compared = [c for c in snaps.columns if c not in (KEY, EXTRACT_TS, SOURCE_FILE)]
    newest = Window.partitionBy(KEY).orderBy(F.desc(EXTRACT_TS))
    prev = F.lead(F.struct(*[F.col(f"`{c}`") for c in [EXTRACT_TS] + compared])).over(newest)
    paired = snaps.select("*", F.row_number().over(newest).alias("_rn"), prev.alias("_prev")).where(
        (F.col("_rn") == 1) & F.col("_prev").isNotNull()
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"`{c}`").eqNullSafe(F.col(f"_prev.`{c}`")), F.lit(c)).otherwise(
                    F.lit(None).cast("string")
                )
                for c in compared
            ]
        )
    )
    out = paired.select(
        KEY,
        F.col(f"_prev.{EXTRACT_TS}").alias("previous_ts"),
        F.col(EXTRACT_TS).alias("latest_ts"),
        changed.alias("changed_columns"),
    )
    return out.where(F.size("changed_columns") > 0)


def status_history(extracts: DataFrame, events: DataFrame) -> DataFrame:
    """Each customer's statuses from both sources, in the order in which they held.

    At equal times the extract's status comes first, then events by id. Customer
    ids are compared exactly; a late event stands where it happened.
    """
    def entries(rows: DataFrame, ts: str, rank: int, event_id: F.Column, status: str, source: str) -> DataFrame:
        entry = F.struct(
            F.col(ts).alias("status_ts"), F.lit(rank).alias("rank"), event_id.cast("bigint").alias("event_id"),
            F.col(status).alias("status"), F.lit(source).alias("source"),
        )
        return rows.select(KEY, entry.alias("entry"))

    reported = entries(snapshots(extracts), EXTRACT_TS, 0, F.lit(0), STATUS, "extract")
    fed = entries(distinct_events(events, KEY, "event_ts", "new_status"), "event_ts", 1, F.col("event_id"), "new_status", "feed")
    listed = reported.union(fed).groupBy(KEY).agg(F.sort_array(F.collect_list("entry")).alias("history"))
    shown = lambda entry: F.struct(*[entry[c].alias(c) for c in ("status_ts", "status", "source")])
    return listed.select(KEY, F.transform("history", shown).alias("history"))


def record_versions(snaps: DataFrame) -> DataFrame:
    """Every version of each customer's record with its period of validity.

    ``snaps`` has one row per customer and extract. A row that equals the one
    before it, but for extract time and file, continues that version. The last
    version of a customer has no end and is current.
    """
    kept = [c for c in snaps.columns if c not in (KEY, EXTRACT_TS, SOURCE_FILE)]
    ordered = Window.partitionBy(KEY).orderBy(EXTRACT_TS)
    record = F.struct(*[F.col(f"`{c}`") for c in kept])
    starts = snaps.withColumn("_same", record.eqNullSafe(F.lag(record).over(ordered))).where(~F.col("_same"))
    versions = starts.withColumn("valid_to", F.lead(EXTRACT_TS).over(ordered))
    return versions.select(
        KEY, F.col(EXTRACT_TS).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *[f"`{c}`" for c in kept]
    )
