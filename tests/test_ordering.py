"""Operators on ordered rows against plain windows, whatever gaps the order has."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitchlens.operators.ordering import range_of, running_totals, with_neighbors

SCHEMA = "seq long, k int, v long"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    places = rng.sample(range(100_000, 101_500), 1000) + [-(2**60), 5, 2**62]
    return spark.createDataFrame([(s, rng.choice([1, 1, 1, 2]), rng.randint(0, 9)) for s in places], SCHEMA)


def test_ranges_hold_about_equally_many_rows(rows):
    sizes = [r["count"] for r in rows.groupBy(range_of(rows, "seq").alias("r")).count().collect()]
    assert len(sizes) == 32 and max(sizes) <= 2 * len(rows.collect()) / 32
    bounds = rows.groupBy(range_of(rows, "seq").alias("r")).agg(F.min("seq"), F.max("seq")).orderBy("r").collect()
    assert all(a[2] < b[1] for a, b in zip(bounds, bounds[1:]))


def test_neighbors_and_totals_equal_plain_windows(rows):
    everywhere, within = Window.orderBy("seq"), Window.partitionBy("k").orderBy("seq")
    want = rows.select("seq", F.lag("v").over(everywhere), F.lead("v").over(everywhere), F.sum("v").over(within))
    near = with_neighbors(rows, "seq", ["v"])
    got = running_totals(near, ["k"], "seq", ["v"], source=rows.where("v > 4")).select("seq", "prev_v", "next_v", "run_v")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert with_neighbors(rows.limit(0), "seq", ["v"]).collect() == []
    assert running_totals(rows.limit(0), ["k"], "seq", ["v"]).collect() == []
