"""Reading the log from given starts, committing, and going on after a stop."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sentiflow.plans import streams
from sentiflow.sources.tables import COMMITS_SCHEMA, MESSAGES_SCHEMA, VOCAB_SCHEMA, WEIGHTS_SCHEMA
from sentiflow.streaming import log_streams

UTC = dt.timezone.utc


def at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2026, 11, day, hour, tzinfo=UTC)


def append(spark, folder, rows, name="messages", schema=MESSAGES_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


# Made-up log: partition 0 has a late record, partition 1 ends before the start time.
LOG = [("t", 0, 5, None, b"a", at(1, 4)), ("t", 0, 6, None, None, at(1, 7)), ("t", 0, 7, None, b"c", at(1, 5)),
       ("t", 0, 7, None, b"c", at(1, 5)), ("t", 1, 0, b"k", b"d", at(1, 3))]


def offsets(df):
    return sorted((r.partition, r.offset) for r in df.collect())


def test_group_resumes_from_commits_and_reads_only_what_is_new(spark, scratch):
    append(spark, scratch, LOG)
    append(spark, scratch, [("g", "t", 0, 9, at(1, 1), None), ("g", "t", 0, 6, at(1, 2), None),
                            ("other", "t", 1, 1, at(1, 2), None)], "offset_commits", COMMITS_SCHEMA)
    out = f"{scratch}/out"
    assert offsets(streams.resume_from_commits(spark, scratch, "g", out)) == [(0, 6), (0, 7), (1, 0)]
    append(spark, scratch, [("t", 0, 8, None, b"e", at(2, 1)), ("t", 0, 7, None, b"c", at(1, 5))])
    assert offsets(streams.resume_from_commits(spark, scratch, "g", out)) == [(0, 6), (0, 7), (0, 8), (1, 0)]
    commits = spark.read.parquet(f"{out}/commits").collect()
    assert sorted((c.batch_id, c.group_id, c.partition, c.committed_offset) for c in commits) == [
        (0, "g", 0, 8), (0, "g", 1, 1), (1, "g", 0, 9)]


@pytest.mark.parametrize("start, want", [
    (at(1, 6), [(0, 6), (0, 7)]),
    ("earliest", [(0, 5), (0, 6), (0, 7), (1, 0)]),
    ("latest", []),
    ({("t", 0): 7}, [(0, 7), (1, 0)]),
])
def test_replay_starts(spark, scratch, start, want):
    append(spark, scratch, LOG)
    assert offsets(streams.replay_from_time(spark, scratch, start)) == want


def test_late_rejects_correct_their_hour(spark, scratch):
    ok = b'{"sentences": [], "labels": [], "label_ids": []}'
    append(spark, scratch, [("t", 0, 0, None, b"broken", at(1, 4)), ("t", 0, 1, None, ok, at(1, 4)),
                            ("t", 0, 2, None, None, at(1, 6)), ("u", 0, 0, None, ok, at(1, 4))])

    def rejects(delay=None):
        streams.stream_rejects_per_hour(spark, scratch, f"{scratch}/out")
        got = log_streams.read_hourly_rejects(spark, f"{scratch}/out", delay).collect()
        return sorted((r.topic, r.hour.hour, r.n_rejected, r.n_records) for r in got)

    assert rejects() == [("t", 4, 1, 2), ("t", 6, 1, 1)]
    append(spark, scratch, [("t", 0, 3, None, b"", at(1, 4)), ("t", 0, 0, None, b"broken", at(1, 4))])
    assert rejects() == [("t", 4, 2, 3), ("t", 6, 1, 1)]
    assert rejects("1 hour") == [("t", 4, 2, 3)]


def test_comments_are_classified_whatever_labels_they_carry(spark, scratch):
    # Made-up payloads.
    values = ['{"sentences": ["good", null, 7, "bad bad"], "labels": 3, "label_ids": ["x"]}', '{"sentences": []}',
              '{"sentences": [true]}', '{"labels": []}', '{"sentences": ["good"]} x']
    append(spark, scratch, [("t", 0, i, None, v.encode(), at(1, 1)) for i, v in enumerate(values)])
    append(spark, scratch, [(4, "bad", "word"), (5, "good", "word")], "vocab", VOCAB_SCHEMA)
    append(spark, scratch, [("m", 4, 0, 1.0), ("m", 5, 2, 1.0), ("m", 3, 1, 0.5)], "weights", WEIGHTS_SCHEMA)
    got = streams.classify_new_comments(spark, scratch, "m", f"{scratch}/out").orderBy("offset").collect()
    assert [tuple(r) for r in got] == [
        ("t", 0, 0, ["good", None, "7", "bad bad"], ["positive", "negative", "neutral", "negative"], [2, 0, 1, 0]),
        ("t", 0, 1, [], [], [])]
    rejects = spark.read.parquet(f"{scratch}/out/rejects").collect()
    assert {r.offset: r.reason for r in rejects} == {2: "malformed", 3: "missing_field", 4: "malformed"}
