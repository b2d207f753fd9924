"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month_start(ts: str | Column) -> Column:
    """Midnight UTC of the first day of the timestamp's UTC month.

    Built from epoch arithmetic rather than ``date_trunc`` so the result is
    the same whatever ``spark.sql.session.timeZone`` is.
    """
    month = F.trunc(utc_day(ts), "month")
    return F.timestamp_seconds(F.unix_date(month).cast("bigint") * F.lit(86400))

