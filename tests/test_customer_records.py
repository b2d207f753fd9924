"""CSV lines, standard spellings, record versions, histories and deciles, with expected values written by hand.

All lines, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest

from churnlake.config import STANDARD_VALUES, STATE_ZONE_SCHEMA, STATUS_EVENT_SCHEMA
from churnlake.operators.deciles import with_decile
from churnlake.operators.history import change_capture, record_versions, snapshots, status_history
from churnlake.operators.standardise import respelt, spellings_of, standardise
from churnlake.plans.model import next_extract_churn_model
from churnlake.plans.silver import clean, load_silver, silver_build_versions, silver_df
from churnlake.sources import read_extracts
from churnlake.sources.csv_lines import parse_lines
from tests.rows import extract_row, frame

JANUARY, MARCH, MAY = (dt.datetime(2025, m, 1) for m in (1, 3, 5))


def test_csv_lines_load_or_name_what_is_wrong(spark):
    lines = [
        "Age,CUSTOMER_ID,monthly_charge,city,export_batch",
        '41,007,20.5,"Ash, ""Old"" Town ",b',
        ",CU2,-3,,b",
        "n/a,CU3,1e3,x,b",
        "41,CU4,20.5,x",
        '41,CU5,20.5,"x"y,b',
        "41,CU6,20.5,x,b,",
        "99999999999999999999,CU7,20.,x,b",
        "",
        '41,CU8,20.5,"x,b',
    ]
    rows = [(i, "a.csv", i, line) for i, line in enumerate(lines, 1)] + [(20, "b.csv", 2, "1,2")]
    out = {r.line_id: r for r in parse_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")).collect()}
    assert [out[i].reason for i in (*range(2, 11), 20)] == [
        None, None, "bad number", "too few cells", "broken quoting", "too many cells", "bad number", "too few cells", "broken quoting", "file without header",
    ]
    first, second = out[2].customer, out[3].customer
    assert (first.customer_id, first.age, first.monthly_charge, first.city, first.state) == ("007", 41, 20.5, 'Ash, "Old" Town ', None)
    assert (second.age, second.monthly_charge, second.city) == (None, -3.0, None)
    assert [tuple(b) for b in out[4].bad_numbers] == [("age", "n/a"), ("monthly_charge", "1e3")]
    assert [tuple(b) for b in out[8].bad_numbers] == [("age", "99999999999999999999"), ("monthly_charge", "20.")]


def test_spellings_become_one_customer(spark):
    rows = [
        extract_row(customer_id=" cu1", customer_status="churned ", married="Y", contract="month to month", state=" new-vale"),
        extract_row(customer_id="CU1 ", extract_ts=JANUARY - dt.timedelta(days=40)),
        extract_row(customer_id="  ", gender="other"),
        extract_row(customer_id="CU2", gender="other", state="Nowhere", married=None),
    ]
    states = spark.createDataFrame([("New Vale", "NV", "North", 2000, 1)], STATE_ZONE_SCHEMA)
    out = {r.customer_id: r for r in silver_df(standardise(frame(spark, rows), states)).collect()}
    assert set(out) == {"CU1", "CU2"}
    assert (out["CU1"].customer_status, out["CU1"].married, out["CU1"].contract, out["CU1"].state) == ("Churned", 1, "Month-to-Month", "New Vale")
    assert (out["CU2"].gender, out["CU2"].state, out["CU2"].married) == ("other", "Nowhere", 0)


def test_letters_are_taken_out_of_odd_spellings_only(spark):
    values = [*STANDARD_VALUES["contract"], " one-YEAR", "One Yéar", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "contract string")
    out = rows.select(respelt("contract", spellings_of(STANDARD_VALUES["contract"])).alias("contract"))
    assert [r.contract for r in out.collect()] == [*STANDARD_VALUES["contract"], "One Year", "One Yéar", "", None]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"CASE WHEN contract#\d+ IN .* ELSE .*regexp_replace", plan)


def test_versions_span_equal_rows(spark):
    rows = [
        extract_row(customer_id="A", extract_ts=MAY, monthly_charge=60.0),
        extract_row(customer_id="A", extract_ts=JANUARY, source_file="x"),
        extract_row(customer_id="A", extract_ts=MARCH, source_file="y"),
        extract_row(customer_id=None),
    ]
    out = record_versions(clean(snapshots(frame(spark, rows)))).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.is_current, r.monthly_charge) for r in out] == [(JANUARY, MAY, False, 50.0), (MAY, None, True, 60.0)]


def test_versions_give_silver_of_a_past_date(spark, data_dir):
    extracts = read_extracts(spark, f"{data_dir}/odd")
    versions = record_versions(clean(snapshots(extracts)))
    then = dt.datetime(2025, 2, 15)
    valid = versions.where((versions.valid_from <= then) & (versions.valid_to.isNull() | (versions.valid_to > then)))
    silver = silver_df(extracts.where(extracts.extract_ts <= then)).drop("extract_ts", "source_file")
    valid = valid.select(silver.columns)
    assert valid.count() == silver.count() and valid.exceptAll(silver).isEmpty()


def test_status_history_orders_both_sources(spark):
    rows = [extract_row(customer_id="A", extract_ts=t, customer_status=s) for t, s in ((MARCH, "Stayed"), (JANUARY, None))]
    event = lambda i, who, t, status: (i, who, t, MAY, status, None, None, None, None)
    events = [event(9, "A", MARCH, "Churned"), event(3, "A", MARCH, "x"), event(3, "A", MARCH, "x"), event(4, "a", JANUARY, "Joined")]
    out = {r.customer_id: [tuple(e) for e in r.history] for r in status_history(frame(spark, rows), spark.createDataFrame(events, STATUS_EVENT_SCHEMA)).collect()}
    assert out == {
        "A": [(JANUARY, None, "extract"), (MARCH, "Stayed", "extract"), (MARCH, "x", "feed"), (MARCH, "Churned", "feed")],
        "a": [(JANUARY, "Joined", "feed")],
    }


@pytest.mark.parametrize("n", [0, 3, 10, 47])
def test_deciles_differ_by_one_row(spark, n):
    rows = spark.createDataFrame([((i * 7) % 5 / 5, i) for i in range(n)], "p double, id long")
    out = [r.decile for r in with_decile(rows, "p", "id").orderBy("p", "id").collect()]
    assert out == [d for d in range(1, 11) for _ in range(n // 10 + (d <= n % 10))]


def test_an_early_reader_keeps_its_build(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    extracts = read_extracts(spark, source)
    out = silver_build_versions(spark, source)
    for build, rows in ((1, extracts.where("extract_ts < timestamp'2025-01-01 00:00:00Z'")), (2, extracts)):
        want = silver_df(rows).select("customer_id", "extract_ts", "customer_status", "monthly_charge")
        seen = out.where(out.build == build).drop("build")
        assert seen.count() == want.count() and seen.exceptAll(want).isEmpty()


def test_scores_of_customers_still_there(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    out = next_extract_churn_model(spark, source)
    numbers = ["age", "number_of_referrals", "tenure_in_months", "monthly_charge", "total_revenue"]
    want = load_silver(spark, source).where("not customer_status <=> 'Churned'").dropna(subset=numbers)
    assert out.select("customer_id", "as_of").exceptAll(want.select("customer_id", "extract_ts")).isEmpty() and out.count() == want.count()


def test_histories_move_whole_rows_once(spark):
    rows = frame(spark, [extract_row(customer_id="a", extract_ts=t) for t in (JANUARY, MARCH)])
    for found in (change_capture(rows), record_versions(snapshots(rows))):
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
