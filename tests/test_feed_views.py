"""Feed reports that are kept up to date, bucketed merges and as-of joins. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlake.operators.asof import with_record_in_force


# As-of joins


def test_record_in_force_equals_brute_force_for_a_busy_key(spark):
    rnd = random.Random(1)
    keys = ["busy"] * 8 + ["quiet", None]
    asked = [(i, rnd.choice(keys), rnd.randrange(-500, 5000)) for i in range(1500)]
    known = list({(k, at): (k, at, None if rnd.random() < 0.3 else at) for k in keys for at in rnd.sample(range(5000), 60)}.values())
    out = with_record_in_force(
        spark.createDataFrame(asked, "id long, k string, at long"), spark.createDataFrame(known, "k string, since long, value long"),
        "k", F.col("at"), F.col("since"), F.struct("since", "value"), span=100,
    )
    assert out.columns == ["id", "k", "at", "in_force"]
    got = {r.id: r.in_force and tuple(r.in_force) for r in out.collect()}
    for i, key, at in asked:
        before = [(since, value) for k, since, value in known if k == key and k is not None and since <= at]
        assert got[i] == max(before, key=lambda r: r[0], default=None)


# Bucketed merges


# Reports that follow the feed


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "status_events.parquet"))
