"""Month-end figures follow arriving files. All rows are made up for the tests or dealt from the delivered ones."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from churnlake.streaming.month_history import MonthHistory
from tests.rows import extract_row, frame
from tests.test_streaming import fresh


def day(month: int, day: int = 1, year: int = 2024) -> dt.datetime:
    return dt.datetime(year, month, day)


def shown(history: MonthHistory, dimension: str = "all") -> dict:
    rows = history.read().where(F.col("dimension") == dimension).collect()
    return {(r.as_of.month, r.value): (r.customers, r.stayed, r.joined, r.churned, r.revenue_lost) for r in rows}


def test_a_late_row_corrects_the_months_it_belongs_to(spark):
    history = MonthHistory(spark, fresh())
    assert history.read().count() == 0
    row = lambda **v: extract_row(customer_id="C1", payment_method=None, **v)
    history.write_batch(frame(spark, [row(extract_ts=day(2), customer_status="Joined", contract="One Year"), extract_row(extract_ts=day(1))]), 0)
    history.write_batch(frame(spark, [row(extract_ts=day(5), customer_status="Churned", contract="Two Year", monthly_charge=20.5)]), 1)
    none, joined, lost = (0, 0, 0, 0, 0.0), (1, 0, 1, 0, 0.0), (1, 0, 0, 1, 20.5)
    assert shown(history) == {(2, None): none, (3, None): joined, (4, None): joined, (5, None): joined, (6, None): lost}
    assert shown(history, "contract") == {(3, "One Year"): joined, (4, "One Year"): joined, (5, "One Year"): joined, (6, "Two Year"): lost}
    history.write_batch(frame(spark, [row(extract_ts=day(3, 9), customer_status="Stayed", contract=None)]), 2)
    stayed = (1, 1, 0, 0, 0.0)
    assert shown(history, "contract") == {(3, "One Year"): joined, (4, None): stayed, (5, None): stayed, (6, "Two Year"): lost}
    assert shown(history, "payment_method") == {(3, None): joined, (4, None): stayed, (5, None): stayed, (6, None): lost}
