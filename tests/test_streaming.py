"""Streams over landing folders the tests fill: restarts, replays, late rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from churnlake.config import EXTRACT_SCHEMA
from churnlake.streaming.bronze_stream import ingest_stream, write_batch_to
from churnlake.streaming.status_upsert import current_status, upsert_stream


def fresh() -> str:
    return tempfile.mkdtemp(prefix="stream-", dir="/tmp")


def deliver(df, landing: str, part: int, parts: int = 3) -> None:
    """Append one slice of ``df`` to the landing folder as new files."""
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(landing)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_stream_restarts_without_loss_or_repeats(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "churn_extracts.parquet"))
    run = fresh()
    landing, table, ckpt = f"{run}/landing", f"{run}/table", f"{run}/ckpt"
    deliver(raw, landing, 0)
    deliver(raw, landing, 1)
    ingest_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    deliver(raw, landing, 2)
    out = ingest_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    cols = [f.name for f in EXTRACT_SCHEMA.fields]
    assert same_rows(out.select(*cols), raw.select(*cols))
    assert sorted(r[0] for r in out.select("ingest_batch").distinct().collect()) == [0, 1, 2]
    # A replayed micro-batch rewrites its own partition instead of adding rows.
    batch0 = out.where("ingest_batch = 0").select(*cols)
    write_batch_to(table)(batch0, 0)
    assert spark.read.parquet(table).count() == raw.count()


def test_status_upsert_keeps_the_winning_event(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "status_events.parquet"))
    run = fresh()
    landing = f"{run}/landing"
    # Later-published slice first, so the second run brings late, older events.
    deliver(events, landing, 2)
    upsert_stream(spark, landing, f"{run}/table", f"{run}/ckpt")
    deliver(events, landing, 0)
    deliver(events, landing, 1)
    deliver(events, landing, 1)  # a redelivery of the same events
    out = upsert_stream(spark, landing, f"{run}/table", f"{run}/ckpt")
    assert same_rows(out, current_status(events))


def deliver_in_publish_order(events, landing: str, parts: int = 3) -> None:
    """Append the feed as ``parts`` files of consecutive publish times."""
    lo, hi = events.agg(F.min(F.unix_seconds("published_ts")), F.max(F.unix_seconds("published_ts"))).first()
    step = (hi - lo) / parts
    for i in range(parts):
        cut = F.floor((F.unix_seconds("published_ts") - F.lit(lo)) / F.lit(step))
        events.where(F.least(cut, F.lit(parts - 1)) == i).coalesce(1).write.mode("append").parquet(landing)
