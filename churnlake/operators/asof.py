"""As-of joins: put beside each row the record that was in force at its moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def with_record_in_force(
    rows: DataFrame, records: DataFrame, key: str, at: Column, known_at: Column, record: Column, span: int = 90 * DAY_MICROS
) -> DataFrame:
    """``rows`` with a column ``in_force``: ``record`` of the key's last of ``records`` with ``known_at`` <= ``at``.

    ``at`` and ``known_at`` are whole numbers, such as microseconds; a key must
    not have two records at the same place. ``record`` is a struct, whose null
    fields stay null. Rows without such a record, or without a key, have null.

    A key's rows are dealt out by ranges of ``span``, so that one very busy key
    does not end up in one task. Within a range the last record is found in
    order; the last one of each range is then carried into the ranges after it.
    """
    missing = records.select(record.alias("_record")).schema["_record"].dataType
    asked = rows.select(F.col(key).alias("_key"), at.alias("_at"), F.struct("*").alias("_row"), F.lit(None).cast(missing).alias("_record"))
    known = records.select(F.col(key).alias("_key"), known_at.alias("_at"), record.alias("_record"))
    known = known.where(F.col("_key").isNotNull() & F.col("_at").isNotNull())
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_range", F.floor(F.col("_at") / F.lit(span)))
    # At the same moment records come before the rows that ask for them.
    until_now = Window.partitionBy("_key", "_range").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    here = both.withColumn("_here", F.last("_record", ignorenulls=True).over(until_now)).where(F.col("_row").isNotNull())

    recorded_at = F.when(F.col("_record").isNotNull(), F.col("_at"))
    newest = both.groupBy("_key", "_range").agg(F.max_by("_record", recorded_at).alias("_newest"))
    before = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.withColumn("_before", F.last("_newest", ignorenulls=True).over(before)).select("_key", "_range", "_before")
    joined = here.join(carried.where(F.col("_before").isNotNull()), ["_key", "_range"], "left")
    return joined.select("_row.*", F.coalesce("_here", "_before").alias("in_force"))
