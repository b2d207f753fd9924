"""Yes/No flags as integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlake.config import TRUTHY


def yes_no_flag(col: str | Column, truthy: str = TRUTHY) -> Column:
    """1 when the value is exactly ``truthy``, else 0.

    Null, other casing and abbreviations such as ``Y`` all give 0, so the
    flag never fails on dirty input and is never null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(truthy), F.lit(1)).otherwise(F.lit(0)).cast("int")
