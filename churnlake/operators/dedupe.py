"""Keep one row per key, and other deduplication steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINNER = "_winner"
BEFORE = "_before"


def winner_struct(columns: Sequence[str], first: Sequence[str] = ()) -> F.Column:
    """A struct that orders rows by ``first``, then by all ``columns`` in order.

    Struct comparison in Spark is field by field with nulls lowest, so the
    greatest struct is the row with the latest ``first`` values, ties going
    to the greatest row when all columns are compared in table order. Its
    ``max`` is the streaming form of ``latest_per_key``, since streaming
    aggregations keep it in the state store while windows are not allowed.
    """
    order = list(first) + [c for c in columns if c not in first]
    return F.struct(*[F.col(f"`{c}`") for c in order])


def latest_per_key(df: DataFrame, key: str | Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest by ``first``, then by every column.

    The greatest row is the one that no other row of its key comes before. Asked
    for in this way and not as ``row_number() = 1``, the rows are sorted once, after
    they are dealt out by key: Spark would otherwise also sort each input
    partition, which drops few rows where a key has few in one file and
    spills where a file holds many. Descending order with nulls last is
    the same order as the greatest struct with nulls lowest. The survivor
    depends only on the rows, never on partitioning or input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    lead = [c for c in first if c not in keys]
    order = lead + [c for c in cols if c not in keys and c not in lead]
    best = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(
        *[F.col(f"`{c}`").desc_nulls_last() for c in order]
    )
    return df.withColumn(BEFORE, F.lag(F.lit(True)).over(best)).where(F.col(BEFORE).isNull()).drop(BEFORE)


def distinct_by_id(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for feeds whose redelivered rows are identical copies.

    Rows sharing the key are equal, so any survivor is the same row; ranking
    by every column keeps the choice deterministic even if copies differ.
    """
    return latest_per_key(df, key)
