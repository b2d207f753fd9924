"""Which services customers hold together, and how holders of each combination churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.config import CHURNED, STATUS


def service_bundles(customers: DataFrame, services: Sequence[str]) -> DataFrame:
    """Every combination of two or more ``services`` that a customer holds, with churn and two lifts.

    Customers are first counted by the exact set they hold, so that only these few
    sets (2 to the number of services at most) are spread over their subsets.
    """
    mask = sum((F.when(F.col(s) == 1, 1 << i).otherwise(0) for i, s in enumerate(services)), F.lit(0))
    sets = customers.groupBy(mask.alias("held")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(STATUS).eqNullSafe(CHURNED)).alias("churned")
    )
    every = F.sequence(F.lit(0), F.lit((1 << len(services)) - 1))
    subsets = F.filter(every, lambda s: s.bitwiseAND(F.col("held")) == s)
    counted = sets.withColumn("bundle", F.explode(subsets)).groupBy("bundle").agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"))
    # The empty bundle is held by all, those of one service by its holders.
    single = counted.where(F.bit_count("bundle") < 2).agg(F.map_from_entries(F.collect_list(F.struct("bundle", F.struct("customers", "churned")))).alias("of"))
    joined = counted.where(F.bit_count("bundle") > 1).withColumn("of", single.scalar())
    size = lambda bundle: F.try_element_at("of", F.lit(bundle))["customers"]
    everyone, names, alone = F.try_element_at("of", F.lit(0)), [], F.lit(1.0)
    for i, s in enumerate(services):
        has = F.col("bundle").bitwiseAND(1 << i) > 0
        names.append(F.when(has, F.lit(s)))
        alone = alone * F.when(has, size(1 << i) / everyone["customers"]).otherwise(1.0)
    rate = F.col("churned") / F.col("customers")
    return joined.select(
        F.concat_ws(", ", *names).alias("services"), "customers", "churned", rate.alias("churn_rate"),
        F.try_divide(rate, everyone["churned"] / everyone["customers"]).alias("churn_lift"),
        (F.col("customers") / everyone["customers"] / alone).alias("together_lift"),
    )
