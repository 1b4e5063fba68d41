"""Streams equal the batch jobs over the same records, also across restarts and repeats."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sentiflow.operators import commits as cm
from sentiflow.operators import messages as msg
from sentiflow.plans import message_log, streams
from sentiflow.sources.tables import COMMITS_SCHEMA, MESSAGES_SCHEMA
from sentiflow.streaming import log_streams
from sentiflow.streaming.commits import merge_commits, read_state


def _bag(df, cols=None):
    """Rows of a small DataFrame as a multiset."""
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _split_log(src: str, folder: str, parts: int, repeat_first: bool = True) -> list[str]:
    """Write the rows of a table as several files, the first one delivered twice."""
    t = pq.read_table(src)
    n = t.num_rows
    step = max(1, -(-n // parts))
    files = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), f)
        files.append(f)
    if repeat_first:
        pq.write_table(t.slice(0, step), os.path.join(folder, "part-999-again.parquet"))
    return files


def _stream(spark, folder, schema=MESSAGES_SCHEMA):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_ingest_survives_restart_and_repeats(spark, sf0001, scratch):
    src = os.path.join(sf0001, "messages.parquet")
    log_dir = os.path.join(scratch, "log")
    _split_log(src, log_dir, 3)
    out = os.path.join(scratch, "out")
    log_streams.ingest(_stream(spark, log_dir), out)
    # New data arrives after a stop: the same records once more, in a new file.
    pq.write_table(pq.read_table(src), os.path.join(log_dir, "part-1000-replayed.parquet"))
    log_streams.ingest(_stream(spark, log_dir), out)
    got = spark.read.parquet(f"{out}/examples").drop("batch_id")
    key = ["topic", "partition", "offset", "position"]
    assert got.count() == got.select(*key).distinct().count()
    want = msg.unpack_examples(msg.classify_records(msg.distinct_records(spark.read.parquet(src))))
    assert _bag(got) == _bag(want, got.columns)
    rej = spark.read.parquet(f"{out}/rejects").drop("batch_id")
    assert rej.count() == rej.select("topic", "partition", "offset").distinct().count()


def test_clean_copy_adds_no_row_twice(spark, sf0001, scratch):
    src = os.path.join(sf0001, "messages.parquet")
    log_dir = os.path.join(scratch, "log")
    _split_log(src, log_dir, 4)
    out = os.path.join(scratch, "out")
    log_streams.clean_copy(_stream(spark, log_dir), out)
    pq.write_table(pq.read_table(src), os.path.join(log_dir, "part-1000-replayed.parquet"))
    log_streams.clean_copy(_stream(spark, log_dir), out)
    got = spark.read.parquet(f"{out}/table").select(*log_streams.RECORD_COLUMNS)
    want = msg.distinct_records(spark.read.parquet(src))
    assert _bag(got) == _bag(want, got.columns)


def test_topic_counts_equal_batch(spark, sf0001, scratch):
    src = os.path.join(sf0001, "messages.parquet")
    log_dir = os.path.join(scratch, "log")
    _split_log(src, log_dir, 3)
    out = os.path.join(scratch, "out")
    log_streams.topic_counts(_stream(spark, log_dir), out)
    got = {r.topic: (r.n_records, r.n_rejected, r.n_examples)
           for r in log_streams.read_latest_snapshot(spark, f"{out}/snapshots").collect()}
    parsed = message_log.parse_message_log(spark, sf0001)
    want = {r.topic: (r.n, r.rej, r.ex) for r in parsed.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("status") != "ok").cast("long")).alias("rej"),
        F.sum("n_examples").alias("ex")).collect()}
    assert got == want


def test_commit_state_ignores_order_and_repeats(spark, sf001, scratch):
    src = os.path.join(sf001, "offset_commits.parquet")
    folder = os.path.join(scratch, "commits")
    _split_log(src, folder, 3)
    merge_commits(_stream(spark, folder, COMMITS_SCHEMA), f"{scratch}/state", f"{scratch}/ck")
    got = read_state(spark, f"{scratch}/state")
    want = cm.latest_commits(spark.read.parquet(src))
    key = ["group_id", "topic", "partition", "committed_offset", "committed_at"]
    assert _bag(got, key) == _bag(want, key)


def test_stream_jobs_on_the_tables(spark, sf0001):
    assert streams.stream_topic_counts(spark, sf0001).count() > 0
    hourly = streams.hourly_counts_watermark(spark, sf0001)
    assert hourly.filter(F.col("n_records") < 1).count() == 0
    ev = streams.evaluate_from_stream(spark, sf0001).first()
    conf = streams.running_confusion_stream(spark, sf0001)
    assert ev.n == conf.agg(F.sum("n")).first()[0]
    assert 0.0 <= ev.accuracy <= 1.0


def test_running_stream_stops_on_request_and_resumes(spark, sf0001, scratch):
    src = os.path.join(sf0001, "messages.parquet")
    log_dir = os.path.join(scratch, "log")
    _split_log(src, log_dir, 2, repeat_first=False)
    out = os.path.join(scratch, "out")
    q = log_streams.clean_copy(_stream(spark, log_dir), out, continuous_every="1 second")
    q.processAllAvailable()
    q.stop()
    assert not q.isActive
    pq.write_table(pq.read_table(src), os.path.join(log_dir, "part-1000-replayed.parquet"))
    q = log_streams.clean_copy(_stream(spark, log_dir), out, continuous_every="1 second")
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{out}/table").select(*log_streams.RECORD_COLUMNS)
    want = msg.distinct_records(spark.read.parquet(src))
    assert _bag(got) == _bag(want, got.columns)


def test_hourly_counts_emit_each_hour_once_and_drop_late_records(spark, scratch):
    import datetime as dt
    import time

    from sentiflow.sources.tables import MESSAGES_SCHEMA as schema

    def rec(offset, hh, mm):
        return ("t", 0, offset, b"k", b"{}", dt.datetime(2026, 10, 1, hh, mm))

    folder = os.path.join(scratch, "log")
    os.makedirs(folder)
    # Made-up records. Late rows are judged against the watermark of the batch
    # before, so the third file (a record older than that watermark and a copy of
    # an earlier record) arrives after the watermark has moved to 11:30.
    files = [[rec(0, 10, 0), rec(1, 10, 20), rec(2, 12, 30)],
             [rec(4, 12, 45), rec(5, 14, 10)],
             [rec(3, 9, 15), rec(1, 10, 20)]]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
        time.sleep(1.1)
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
    out = os.path.join(scratch, "out")
    log_streams.hourly_counts(src, out)
    got = {(r.hour.hour, r.n_records) for r in spark.read.parquet(f"{out}/table").collect()}
    assert got == {(10, 2), (12, 2)}
