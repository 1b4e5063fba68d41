"""Records that arrive out of order, again, late or never. The log is made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sentiflow.plans import streams
from sentiflow.sources import tables
from sentiflow.streaming import ordered_delivery
from sentiflow.streaming.ordered_delivery import deliver, read_delivered, release_waiting

AT = dt.datetime(2026, 9, 1)


def append(spark, folder, records):
    """One file for each call."""
    rows = [("t", p, o, None, None if o % 3 else bytearray(b"v%d" % o), AT) for p, o in records]
    spark.createDataFrame(rows, tables.MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/messages.parquet")


def places(df):
    return {(r.partition, r.offset): r.batch_id for r in df.collect()}


def expected(records):
    offsets = {p: sorted({o for q, o in records if q == p}) for p, _ in records}
    return {(p, o): i for p, own in offsets.items() for i, o in enumerate(own)}


def test_any_order_of_arrival_gives_the_same_places(spark, scratch):
    log = [(0, o) for o in range(5, 60) if o % 13] + [(1, o) for o in range(8)]
    shuffled = random.Random(4).sample(log, len(log))
    for i in range(0, len(shuffled), 16):
        # Some records are delivered again.
        append(spark, scratch, shuffled[i:i + 16] + shuffled[max(0, i - 3):i + 2])
    got = streams.deliver_in_order(spark, scratch, max_files_per_trigger=1)
    assert places(got) == expected(log) and got.count() == len(log)


def test_stops_and_commits(spark, scratch):
    out = f"{scratch}/out"

    def source():
        return tables.stream_table(spark, scratch, "messages", 1)

    def committed():
        return {r.partition: r.n for r in spark.read.parquet(f"{out}/commits").groupBy("partition").agg(F.max("committed_offset").alias("n")).collect()}

    append(spark, scratch, [(0, 0), (0, 1), (0, 3), (1, 2)])
    deliver(source(), "g", out)
    # Offset 2 is missing, so what lies behind it waits, and no commit passes it.
    assert places(read_delivered(spark, out)) == {(0, 0): 0, (0, 1): 1} and committed() == {0: 2}
    append(spark, scratch, [(0, 2), (0, 1), (0, 5)])
    deliver(source(), "g", out)
    assert places(read_delivered(spark, out)) == {(0, o): o for o in range(4)} and committed() == {0: 4}
    release_waiting(spark, "g", out)
    release_waiting(spark, "g", out)
    assert places(read_delivered(spark, out)) == {**{(0, o): o for o in range(4)}, (0, 5): 4, (1, 2): 0}
    assert committed() == {0: 6, 1: 3} and places(read_delivered(spark, out, first=1)) == {(0, 0): 0, (1, 2): 0}
    # Offset 4 comes after its place was passed, offset 3 once more.
    append(spark, scratch, [(0, 4), (0, 3), (0, 6)])
    deliver(source(), "g", out)
    assert places(read_delivered(spark, out))[0, 6] == 5 and read_delivered(spark, out).count() == 7
    assert [(r.partition, r.offset) for r in spark.read.parquet(f"{out}/late").collect()] == [(0, 4)]


def test_a_repeated_step_changes_nothing(spark, scratch):
    out = f"{scratch}/out"
    batch = spark.createDataFrame([("t", 0, o, None, None, AT) for o in (1, 0, 4)], tables.MESSAGES_SCHEMA)
    for _ in range(2):
        ordered_delivery._take_step(batch, "g", out, 0, F.lit(False))
    assert read_delivered(spark, out).count() == 2 and spark.read.parquet(f"{out}/state/step=0/waiting").count() == 1


def test_patience_passes_gaps(spark, scratch):
    append(spark, scratch, [(0, 3), (0, 4)])
    deliver(tables.stream_table(spark, scratch, "messages"), "g", f"{scratch}/out", patience="0 seconds")
    assert places(read_delivered(spark, f"{scratch}/out")) == {(0, 3): 0, (0, 4): 1}
