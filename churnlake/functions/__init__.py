"""Column expressions shared by the operators: flags, bands, measures,
hashing and calendar helpers. Every function returns a Spark ``Column``."""

from churnlake.functions.bands import age_band, charge_band, risk_band, tenure_bucket
from churnlake.functions.flags import yes_no_flag
from churnlake.functions.measures import churned_flag, count_where, percent, ratio, sum_where
from churnlake.functions.time import utc_month_start

__all__ = [
    "age_band",
    "charge_band",
    "churned_flag",
    "count_where",
    "percent",
    "ratio",
    "risk_band",
    "sum_where",
    "tenure_bucket",
    "utc_month_start",
    "yes_no_flag",
]
