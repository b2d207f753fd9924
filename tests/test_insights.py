"""Survival curves, sketches and stored silver against known and exact answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlake.config import NULL_FILLS
from churnlake.operators import reach, survival
from churnlake.plans import insights
from churnlake.plans.silver import load_silver
from churnlake.sources import Lakehouse, read_extracts
from tests.test_stored_tables import extracts
from tests.test_streaming import same_rows

# Weeks in remission of a classic leukaemia trial (Freireich and others, 1963); + means still in remission.
TRIAL = {
    "treated": "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+",
    "placebo": "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23",
}


def test_survival_of_a_known_trial(spark):
    rows = [(g, int(w.rstrip("+")), "Stayed" if w.endswith("+") else "Churned") for g, all_ in TRIAL.items() for w in all_.split()]
    curves = survival.survival_curves(spark.createDataFrame(rows, "contract string, tenure_in_months long, customer_status string"))
    got = {r.tenure_in_months: r for r in curves.where("contract = 'treated'").collect()}
    for week, share in {6: 0.857, 7: 0.807, 10: 0.753, 13: 0.690, 16: 0.627, 22: 0.538, 23: 0.448, 35: 0.448}.items():
        assert got[week].survival == pytest.approx(share, abs=6e-4)
    assert got[10].std_error == pytest.approx(0.0963, abs=1e-4)
    placebo = curves.where("contract = 'placebo' and survival = 0").collect()
    assert [(r.tenure_in_months, r.std_error) for r in placebo] == [(23, None)]
    test = survival.log_rank_test(spark, curves).first()
    assert test.chi_square == pytest.approx(16.79, abs=0.005) and test.degrees_of_freedom == 1
    assert test.p_value == pytest.approx(4.17e-5, rel=0.01)
    assert tuple(survival.log_rank_test(spark, curves.limit(0)).first()) == (0.0, 0, 1.0)


def test_chi_square_tail():
    for freedom, x in {1: 3.8415, 2: 5.9915, 3: 7.8147, 5: 11.0705, 10: 18.307}.items():
        assert survival.chi_square_tail(x, freedom) == pytest.approx(0.05, abs=1e-5)


def test_reach_is_close_and_grows_with_deliveries(spark, data_dir):
    rows = read_extracts(spark, os.path.join(data_dir, "sf0.01"))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="reach-", dir="/tmp"))
    early = F.col("source_file") < "n"
    parts = [rows.where("pmod(xxhash64(customer_id), 3) = 0"), rows.where(early), rows]
    for part in (*parts, rows):
        stored = insights.add_to_reach(lake, part)
    ids = {r.month: set(r.ids) for r in rows.where("customer_id is not null").groupBy(
        F.date_trunc("month", "extract_ts").alias("month")).agg(F.collect_set("customer_id").alias("ids")).collect()}
    found = reach.reach_by_period(stored).collect()
    assert stored.count() == len(ids) and len(found) == len(ids) * (len(ids) + 1) // 2
    for first, last, either, both in found:
        exact = len(set().union(*(v for m, v in ids.items() if first <= m <= last)))
        assert abs(either - exact) <= 0.05 * exact
        assert abs(both - len(ids[first] & ids[last])) <= 0.05 * len(ids[first] | ids[last])


def test_reach_counts_empty_ids_and_no_null_ones(spark):
    rows = extracts(spark, ("", "f"), (None, "f"), ("a", "f")).withColumn("extract_ts", F.timestamp_seconds(F.lit(0)))
    found = reach.reach_by_period(reach.month_sketches(rows)).collect()
    assert [tuple(r)[2:] for r in found] == [(2, 2)]
    assert reach.reach_by_period(reach.month_sketches(rows.limit(0))).count() == 0


def test_silver_is_rebuilt_when_a_rule_changes(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="rules-", dir="/tmp")
    extracts(spark, ("a", "f1")).write.parquet(f"{folder}/churn_extracts.parquet")
    first = load_silver(spark, folder)
    assert same_rows(load_silver(spark, folder), first)
    monkeypatch.setitem(NULL_FILLS, "value_deal", "none held")
    assert [r.value_deal for r in load_silver(spark, folder).collect()] == ["none held"]
    assert [r.value_deal for r in first.collect()] == ["unknown"]
