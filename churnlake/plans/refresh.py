"""Run bronze, silver, gold and the model in dependency order.

Each layer reads the table the previous layer stored, so a layer starts
only after the one it depends on has finished; an exception in a layer
stops the layers after it. The report lists every table written with the
rows stored in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake.config import DEFAULT
from churnlake.plans.bronze import bronze_ingest
from churnlake.plans.gold import refresh_gold
from churnlake.plans.model import train_and_store
from churnlake.plans.silver import silver_df
from churnlake.sources import Lakehouse

NAMES = DEFAULT.tables


def churn_refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lakehouse.from_session(spark)
    written: list[tuple[str, int]] = []

    bronze = bronze_ingest(spark, source_dir)
    written.append((NAMES.bronze, bronze.count()))

    silver = lake.replace(silver_df(lake.table(NAMES.bronze_db, NAMES.bronze)), NAMES.silver_db, NAMES.silver)
    written.append((NAMES.silver, silver.count()))

    stored_silver = lake.table(NAMES.silver_db, NAMES.silver)
    written.extend((r["table_name"], r["row_count"]) for r in refresh_gold(spark, stored_silver).collect())

    _, predictions = train_and_store(spark, stored_silver)
    written.append((NAMES.predictions, predictions.count()))
    return spark.createDataFrame(written, "table_name string, row_count bigint")
