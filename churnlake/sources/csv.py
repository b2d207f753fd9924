"""Read a delivered CSV extract.

Without a schema the header names the columns and Spark infers the types
(an extra pass over the file). With a schema every column is read as text
and cast by name, since a CSV's column order is not known in advance and
Spark would otherwise bind a schema by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlake.sources.extracts import conform


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text = reader.option("inferSchema", "false").csv(path)
    return conform(text, schema)
