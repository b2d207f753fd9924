"""Connected components of a graph held as a DataFrame of links.

Alternating star contraction: every node is linked to the smallest node it
touches, first through its larger neighbours, then through its smaller ones,
until nothing changes. Each step is an aggregation and a join, so no node's
neighbours are ever gathered in one place; the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.sources.catalog import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("a", "b")
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is its smallest node.

    ``links`` has two columns of one orderable type. Null ends, links of a node
    to itself and repeated links change nothing. No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("apart"))
    links = links.where("apart").select("a", "b").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = now
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
