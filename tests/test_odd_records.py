"""Odd payloads, keys, texts and table layouts, with the expected answers written out. All rows are made up."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from sentiflow.functions.payload import with_payload
from sentiflow.functions.text import is_blank
from sentiflow.operators.messages import batch_number
from sentiflow.plans import message_log, streams
from sentiflow.sources import tables

GOOD = '{"sentences": ["a"], "labels": ["positive"], "label_ids": [2]}'
STATUS = {
    GOOD: "ok",
    GOOD + " junk": "malformed",
    GOOD + GOOD: "malformed",
    GOOD + "}": "malformed",
    GOOD + "] [": "malformed",
    GOOD + ', "x": 1': "malformed",
    GOOD + ', "payload": ' + GOOD: "malformed",
    GOOD + ", " + GOOD: "malformed",
    GOOD + ', true], [' + GOOD: "malformed",
    " \n" + GOOD + "\t ": "ok",
    GOOD[:-1] + ', "note": 1, "note": 2}': "ok",
    GOOD.replace('"', "'"): "malformed",
    '{"sentences": [NaN], "labels": ["x"], "label_ids": [1]}': "malformed",
    '{"sentences": ["a"], "labels": null, "label_ids": [1]}': "missing_field",
    "{}": "missing_field",
    "[1]": "malformed",
    "null": "malformed",
    "": "empty",
}


def _log(spark, rows):
    at = datetime.datetime(2026, 9, 1)
    return spark.createDataFrame([("t", 0, o, k, v, at) for o, k, v in rows], tables.MESSAGES_SCHEMA)


def test_payload_status(spark):
    df = spark.createDataFrame([(v, bytearray(v.encode())) for v in STATUS], "text string, value binary")
    assert {r.text: r.status for r in with_payload(df).select("text", "status").collect()} == STATUS


def test_numbers_keep_their_notation(spark):
    value = r'{"n": 7, "sentences": [1.50, "a \" 5.0", 100.0, null, %s, 1e3], "labels": ["x 1.0", "", "b", "c", "d", "e"], "label_ids": [0, 1, 2, 0, 1, 2]}'
    df = spark.createDataFrame([(bytearray((value % ("9" * 50)).encode()),)], "value binary")
    row = with_payload(df).first()
    assert (row.status, row.n_examples) == ("ok", 6)
    assert row.sentences == ["1.50", 'a " 5.0', "100.0", None, "9" * 50, "1e3"]
    assert row.labels == ["x 1.0", "", "b", "c", "d", "e"] and row.label_ids == [0, 1, 2, 0, 1, 2]


def test_retries_start_after_a_null_value(spark, scratch):
    values = [b"a", None, b"x", b"x", b"x"]
    _log(spark, [(i, None, v) for i, v in enumerate(values)]).write.parquet(f"{scratch}/messages.parquet")
    found = message_log.producer_retries(spark, scratch).select("offset", "original_offset").collect()
    assert sorted(tuple(r) for r in found) == [(3, 2), (4, 2)]


@pytest.mark.parametrize(("key", "number"), [("12", 12), ("00000000000000000007", 7), ("000", 0), ("2 ", None), ("2\n", None),
                                             ("-1", None), ("", None), ("9" * 30, None), (None, None)])
def test_batch_number(spark, key, number):
    df = spark.createDataFrame([(None if key is None else bytearray(key.encode()),)], "key binary")
    assert df.select(batch_number()).first()[0] == number


def test_only_four_characters_are_blank(spark):
    df = spark.createDataFrame([(" \t\n\r",), ("\u0085",), ("",)], "t string").select(is_blank(F.col("t")))
    assert [r[0] for r in df.collect()] == [True, False, True]


def test_streams_read_files_and_folders(spark, sf0001, scratch):
    tables.messages(spark, sf0001).repartition(3).write.parquet(f"{scratch}/messages.parquet")
    from_file, from_folder = (sorted(map(tuple, streams.stream_topic_counts(spark, d).collect())) for d in (sf0001, scratch))
    assert from_file and from_file == from_folder
