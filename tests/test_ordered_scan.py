"""The bucketed scan equals a single ordered window, also when groups span many buckets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from sentiflow.operators.ordered import range_bucket, scan_in_order


def _data(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in range(4):
        offsets = sorted(rnd.sample(range(0, 200), rnd.randint(0, 60)))
        for o in offsets:
            v = rnd.choice([None, rnd.randint(0, 5)])
            rows.append((f"t{g % 2}", g, o, v))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, v int")


@pytest.mark.parametrize("width", [1, 3, 7, 1 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_scan_equals_window(spark, width, seed):
    df = _data(spark, seed)
    keys = ["topic", "partition"]
    got = scan_in_order(df, keys, ["offset"], range_bucket("offset", width), index="idx",
                        previous={"prev_v": "v", "prev_o": "offset"}, has_previous="has_prev",
                        max_before={"max_v": "v"})
    w = Window.partitionBy(*keys).orderBy("offset")
    want = df.select(
        "*", (F.row_number().over(w) - 1).alias("idx"), F.lag("v").over(w).alias("prev_v"),
        F.lag("offset").over(w).alias("prev_o"), (F.row_number().over(w) > 1).alias("has_prev"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("max_v"))
    cols = ["topic", "partition", "offset", "v", "idx", "prev_v", "prev_o", "has_prev", "max_v"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_scan_of_empty_input(spark):
    df = spark.createDataFrame([], "topic string, partition int, offset long, v int")
    out = scan_in_order(df, ["topic", "partition"], ["offset"], range_bucket("offset", 4), index="i")
    assert out.count() == 0
