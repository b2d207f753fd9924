"""Business figures for every month end, corrected by each extract file that arrives.

For each customer and month the winning extract row is kept, in buckets by
customer. A row counts from the end of its month until the end of the month of the
customer's next one. What a file changes is therefore a difference: the figures of
its customers as they are now, less those as they were. These signed differences
are stored, one small part for each micro-batch, and add up to the history; rows of
other customers are not counted again. As late rows change only their own months,
files may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.config import CHURNED, DEFAULT, EXTRACT_SCHEMA, EXTRACT_TS, JOINED, KEY, STATUS, STAYED
from churnlake.functions.time import utc_day
from churnlake.sources import Lakehouse, fs
from churnlake.sources.buckets import BUCKET, BucketedTable
from churnlake.sources.catalog import fresh_folder
from churnlake.streaming.common import delivered_glob, file_stream, run_until_caught_up

DIMENSIONS = ("contract", "payment_method", "state")
MEASURES = ("customers", "stayed", "joined", "churned", "revenue_lost")
GROUP = ["as_of", "dimension", "value"]


def month_end(ts: str) -> Column:
    """The first UTC day after the month of a timestamp."""
    return F.add_months(F.trunc(utc_day(ts), "month"), 1)


def counted(rows: DataFrame, sign: int) -> DataFrame:
    """What customers' month rows add to the figures from each month end on, times ``sign``."""
    until = F.lead("as_of").over(Window.partitionBy(KEY).orderBy("as_of"))
    is_ = lambda status: F.coalesce((F.col(STATUS) == status).cast("int"), F.lit(0))
    lost = F.when(F.col(STATUS) == CHURNED, F.col("monthly_charge"))
    values = [F.struct(F.lit(None).cast("string").alias("value"), F.lit("all").alias("dimension"))]
    values += [F.struct(F.col(d).alias("value"), F.lit(d).alias("dimension")) for d in DIMENSIONS]
    shown = rows.select(
        F.array(F.struct("as_of", F.lit(sign).alias("sign")), F.struct(until.alias("as_of"), F.lit(-sign).alias("sign"))).alias("ends"),
        F.array(*values).alias("groups"), F.lit(1).alias("customers"), is_(STAYED).alias("stayed"), is_(JOINED).alias("joined"),
        is_(CHURNED).alias("churned"), F.coalesce(lost, F.lit(0.0)).alias("revenue_lost"),
    )
    ends = shown.select(F.inline("ends"), "groups", *MEASURES).where(F.col("as_of").isNotNull())
    return ends.select("as_of", F.inline("groups"), *[(F.col("sign") * F.col(m)).alias(m) for m in MEASURES])


def added_up(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(*[F.sum(m).alias(m) for m in MEASURES])


class MonthHistory:
    """The figures of all extract files so far, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.rows = BucketedTable(spark, f"{root}/rows", [KEY, "as_of"], first=[EXTRACT_TS], bucket_by=[KEY])

    def write_batch(self, batch: DataFrame, number: int) -> None:
        """Store what a batch changes. Run again, it completes what was left undone and counts nothing twice."""
        part = f"{self.root}/changes/part={number}"
        if not fs.exists(self.spark, f"{part}/_SUCCESS"):
            batch = batch.withColumn("as_of", month_end(EXTRACT_TS)).persist()
            try:
                # Months without any customer have figures too.
                nothing = [F.lit(0).alias(m) for m in MEASURES]
                changes = batch.select("as_of", F.lit(None).cast("string").alias("value"), F.lit("all").alias("dimension"), *nothing)
                stored = self.rows.stored()
                new = self.rows.stage(batch.where(F.col(KEY).isNotNull()), number)
                if new is not None:
                    of_batch = batch.select(KEY).distinct()
                    changes = changes.unionByName(counted(new.join(of_batch, KEY, "left_semi"), 1))
                    if stored is not None:
                        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
                        old = stored.where(F.col(BUCKET).isin(touched)).join(of_batch, KEY, "left_semi")
                        changes = changes.unionByName(counted(old, -1))
                added_up(changes).write.mode("overwrite").parquet(part)
            finally:
                batch.unpersist()
        # The old rows go only now that the changes are stored.
        self.rows.commit(number)

    def read(self) -> DataFrame:
        """One row for each month end, dimension and value that has customers then, and one for all customers."""
        shown = [F.timestamp_seconds(F.unix_date("as_of").cast("long") * 86400).alias("as_of"), "dimension", "value"]
        shown += [F.col(m).cast("long").alias(m) for m in MEASURES[:-1]]
        shown += [(F.round("revenue_lost", 2) + F.lit(0.0)).alias("revenue_lost")]  # + 0 makes -0 a 0
        if not fs.exists(self.spark, f"{self.root}/changes"):
            empty = "as_of date, dimension string, value string, customers long, stayed long, joined long, churned long, revenue_lost double"
            return self.spark.createDataFrame([], empty).select(*shown)
        changes = added_up(self.spark.read.parquet(f"{self.root}/changes"))
        last = changes.agg(F.max("as_of")).scalar()
        in_time = Window.partitionBy("dimension", "value").orderBy("as_of")
        totals = changes.select(*GROUP, F.lead("as_of").over(in_time).alias("_next"), *[F.sum(m).over(in_time).alias(m) for m in MEASURES])
        # Figures hold until the next change, or to the last month.
        until = F.coalesce(F.add_months("_next", -1), last)
        held = totals.withColumn("as_of", F.explode(F.sequence("as_of", until, F.expr("interval 1 month"))))
        return held.where((F.col("customers") > 0) | (F.col("dimension") == "all")).select(*shown)

    def follow(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = file_stream(self.spark, source, EXTRACT_SCHEMA, max_files_per_trigger)
        run_until_caught_up(stream, self.write_batch, checkpoint)
        return self.read()


def gold_month_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by status and revenue lost at every month end, in all and by contract, payment method and state."""
    run = fresh_folder(spark, "month_history")
    history = MonthHistory(spark, run).follow(delivered_glob(source_dir, "churn_extracts"), f"{run}/checkpoint")
    names = DEFAULT.tables
    return Lakehouse.from_session(spark).replace(history, names.gold_db, names.month_history)
