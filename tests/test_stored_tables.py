"""Replaced tables, stored silver and file-by-file loading, on small rows made up for the tests."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlake.config import EXTRACT_SCHEMA
from churnlake.functions.measures import sum_where
from churnlake.plans import model, profiling
from churnlake.plans.silver import load_silver
from churnlake.sources import Lakehouse
from churnlake.sources.landing import append_new_files, first_deliveries, ingest_landing
from churnlake.streaming.bronze_stream import bronze_stream_ingest
from churnlake.streaming.event_counts import monthly_counts_stream


@pytest.fixture()
def folder() -> str:
    return tempfile.mkdtemp(prefix="stored-", dir="/tmp")


def extracts(spark, *rows: tuple[str, str]):
    """Extract rows with the given (customer_id, source_file)."""
    known = spark.createDataFrame(list(rows), "customer_id string, source_file string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA.fields if f.name not in known.columns]
    return known.select("*", *others).select([f.name for f in EXTRACT_SCHEMA.fields])


def test_results_outlive_later_replacements(spark, folder):
    lake = Lakehouse(spark, folder)
    first = lake.replace(spark.range(3), "silver", "kept_readable")
    lake.replace(spark.range(5), "silver", "kept_readable")
    assert first.count() == 3
    assert spark.table("silver.kept_readable").count() == 5
    with pytest.raises(Exception):
        lake.replace(spark.range(4).select(F.raise_error(F.lit("stop")).alias("id")), "silver", "kept_readable")
    assert Lakehouse(spark, folder).table("silver", "kept_readable").count() == 5


def test_reading_leaves_an_existing_name_alone(spark, folder):
    Lakehouse(spark, f"{folder}/a").replace(spark.range(3), "silver", "read_only")
    other = Lakehouse(spark, f"{folder}/b")
    spark.range(4).write.parquet(f"{other.path('silver', 'read_only')}/version-1")
    assert other.table("silver", "read_only").count() == 4
    assert spark.table("silver.read_only").count() == 3


def test_a_name_never_goes_missing_while_columns_stay(spark, folder, monkeypatch):
    lake, asked = Lakehouse(spark, folder), []
    lake.replace(spark.range(3), "silver", "always_there")
    run = spark.sql
    monkeypatch.setattr(spark, "sql", lambda query, **more: asked.append(query) or run(query, **more))
    lake.replace(spark.range(5), "silver", "always_there")
    assert not any(q.startswith("DROP") for q in asked)
    monkeypatch.undo()
    assert spark.table("silver.always_there").count() == 5
    lake.append(spark.range(2), "silver", "always_there")
    assert spark.table("silver.always_there").count() == 7
    lake.replace(spark.sql("SELECT 'x' AS name"), "silver", "always_there")
    assert spark.table("silver.always_there").collect() == [("x",)]


def test_merged_schema_keeps_old_columns_as_nulls(spark, folder):
    lake = Lakehouse(spark, folder)
    lake.replace(spark.sql("SELECT 1 AS a, 'x' AS b"), "gold", "merged")
    assert lake.replace(spark.sql("SELECT 2 AS a"), "gold", "merged", merge_schema=True).collect() == [(2, None)]


def test_silver_is_rebuilt_when_the_delivery_changes(spark, folder):
    path = f"{folder}/churn_extracts.parquet"
    extracts(spark, ("a", "f1")).write.parquet(path)
    assert load_silver(spark, folder).count() == 1
    extracts(spark, ("b", "f2")).write.mode("append").parquet(path)
    assert load_silver(spark, folder).count() == 2


def load(spark, run: str, **more):
    return ingest_landing(spark, f"{run}/landing", f"{run}/bronze", f"{run}/log", f"{run}/checkpoint", **more)


def test_all_parts_of_a_files_first_delivery_are_loaded(spark, folder):
    deliver = lambda name, *ids: extracts(spark, *((i, "007") for i in ids)).coalesce(1).write.mode("append").parquet(f"{folder}/landing/{name}")
    deliver("d1", "a")
    deliver("d1", "b")
    assert load(spark, folder, max_files_per_trigger=1).count() == 2
    deliver("d1", "c")  # a part that comes later
    deliver("d2", "a", "b", "c")  # the same file delivered again
    out = load(spark, folder)
    assert sorted(map(tuple, out.select("customer_id", "source_file").collect())) == [("a", "007"), ("b", "007"), ("c", "007")]


def test_a_load_stopped_before_its_log_is_written_loads_once(spark, folder):
    extracts(spark, ("a", "f")).write.parquet(f"{folder}/landing/d1")
    load(spark, folder)
    shutil.rmtree(f"{folder}/log")
    for part in ("commits",):
        shutil.rmtree(f"{folder}/checkpoint/{part}")
    assert load(spark, folder).count() == 1


def test_events_out_of_publish_order_are_all_counted(spark, folder):
    for n, day in enumerate(("2025-06-01", "2024-01-01", "2025-01-01")):
        spark.sql(
            f"SELECT {n}L event_id, 'c{n}' customer_id, timestamp'{day} 00:00:00' event_ts, timestamp'{day} 01:00:00' published_ts,"
            " 'Stayed' new_status, CAST(NULL AS string) churn_category, CAST(NULL AS string) churn_reason,"
            " CAST(NULL AS string) channel, CAST(NULL AS string) agent_note"
        ).coalesce(1).write.mode("append").parquet(f"{folder}/events")
    out = monthly_counts_stream(spark, f"{folder}/events", f"{folder}/table", f"{folder}/checkpoint", max_files_per_trigger=1)
    assert out.agg(F.sum("events")).first()[0] == 3


def test_ingest_batch_is_a_bigint(spark, data_dir):
    assert dict(bronze_stream_ingest(spark, os.path.join(data_dir, "sf0.001")).dtypes)["ingest_batch"] == "bigint"


def test_null_amounts_of_matching_rows_sum_to_zero(spark):
    rows = spark.sql("SELECT CAST(NULL AS double) AS amount")
    assert rows.agg(sum_where(F.lit(True), "amount")).first()[0] == 0.0


def test_valid_rows_are_stored_beside_the_quarantine(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    failing = profiling.extract_validation_quarantine(spark, source).count()
    assert failing + spark.table("bronze.extract_validated").count() == profiling.read_extracts(spark, source).count()


def test_model_reports_not_covered_elsewhere(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    before = model.model_run_log(spark, source).count()
    assert model.model_run_log(spark, source).count() == before + 1
    assert model.numeric_feature_impact(spark, source).count() == 5
    levels = model.categorical_level_impact(spark, source)
    assert levels.count() == levels.select(*levels.columns[:2]).distinct().count() > 10
    assert profiling.column_schema_report(spark, source).count() > 30


def test_large_files_are_loaded_without_moving_their_rows(spark):
    batch = spark.createDataFrame([("f1", "d1", 1), ("f1", "d2", 1), (None, "d2", 2)], "source_file string, _delivery string, age int")
    loaded = spark.createDataFrame([("f1", "d0")], "source_file string, _delivery string")
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the batch were too large for any join but by sorting
    try:
        fresh = first_deliveries(batch, loaded)
        assert [tuple(r) for r in fresh.collect()] == [(None, "d2", 2)]
        assert "SortMergeJoin" not in fresh._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)


def test_a_batch_is_read_once_for_its_files_and_once_for_its_rows(spark, folder):
    rows = extracts(spark, ("a", "f1"), ("a", "f1"), ("b", "f1"), ("c", None), ("d", "f2")).withColumn("_delivery", F.when(F.col("customer_id") == "b", "d2").otherwise("d1"))
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    append_new_files(spark, f"{folder}/bronze", f"{folder}/log")(rows.mapInArrow(counted, rows.schema), 0)
    assert read.value == 2 * 5
    # Of file f1 only the first delivery is loaded, with its repeated row.
    assert sorted(r.customer_id for r in spark.read.parquet(f"{folder}/bronze").collect()) == ["a", "a", "c", "d"]
    log = spark.read.parquet(f"{folder}/log").select("source_file", "_delivery", "rows").collect()
    assert sorted(map(tuple, log), key=str) == [("f1", "d1", 2), ("f2", "d1", 1), (None, "d1", 1)]
