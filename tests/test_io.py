"""Sources and sinks read back what they wrote."""

from __future__ import annotations

import glob
import math
import json
import os
import re

from pyspark.sql import functions as F

from sentiflow.operators import examples as ex
from sentiflow.operators.scoring import score_text
from sentiflow.sources import tables
from sentiflow.sources.example_store import merge_examples, read_examples
from sentiflow.sources.predictions import write_predictions_csv
from sentiflow.sources.split_json import _line_elements, read_split_json, split_json_rejects


def test_split_file_keeps_order_and_rejects_bad_elements(spark, scratch):
    # A made-up split file: escaped and raw text, a missing field, a non-object
    # element and an element whose label id is not an integer.
    body = ('[\n {"Sentence": "gi\\u1ea3ng \\"hay\\"", "Sentiment": "positive", "Encoded_sentiment": 2},\n'
            ' {"Sentence": "giảng \\"hay\\"", "Sentiment": null, "Encoded_sentiment": 2},\n'
            ' 5,\n {"Sentence": "b", "Encoded_sentiment": "x"},\n'
            ' {"Sentence": "  c\\td  "},\n {"Sentiment": "neutral", "Encoded_sentiment": 1, "extra": [1]}\n]')
    path = os.path.join(scratch, "val.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    got = [tuple(r) for r in read_split_json(spark, path).orderBy("position").collect()]
    assert got == [(0, 'giảng "hay"', "positive", 2), (1, 'giảng "hay"', None, 2),
                   (4, "  c\td  ", None, None), (5, None, "neutral", 1)]
    rej = {r.position: r.reason for r in split_json_rejects(spark, path).collect()}
    assert rej == {2: "not_object", 3: "bad_label_id"}


def test_split_file_reads_alike_in_every_layout(spark, scratch):
    # Made-up examples, some of them odd: text like an array's parts, nested arrays, nulls.
    elements = [json.dumps({"Sentence": f'{i} ],[ " , {{', "Encoded_sentiment": i % 3}) for i in range(3000)]
    elements[7:10] = ["null", "[1, 2]", '"],"']
    layouts = {"trailing": "[\n" + ",\n".join(elements) + "\n]\n", "leading": "[" + "\n,".join(elements) + "]",
               "one_line": "[" + ", ".join(elements) + "]", "two_a_line": "[" + ",\n".join(map(",".join, zip(elements[::2], elements[1::2]))) + "]",
               "broken": "[\n" + "\n".join(elements) + "\n]", "empty": "[]", "nothing": "", "nested": "[\n[\n1,\n2\n]\n]"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name, body in layouts.items():
            path = os.path.join(scratch, f"{name} 1.json")
            with open(path, "w", encoding="utf-8") as f:
                f.write(body)
            got = [tuple(r) for r in read_split_json(spark, path).orderBy("position").collect()]
            bad = {r.position: r.reason for r in split_json_rejects(spark, path).collect()}
            if name in ("trailing", "leading", "one_line", "two_a_line"):
                assert got == [(i, f'{i} ],[ " , {{', None, i % 3) for i in range(3000) if i not in (7, 8, 9)], name
                assert bad == dict.fromkeys((7, 8, 9), "not_object"), name
            else:
                assert (got, len(bad)) == ([], int(name == "nested")), name
        # Lines of a file with one element each are read by many tasks.
        assert _line_elements(spark, os.path.join(scratch, "leading 1.json")).rdd.getNumPartitions() > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_upsert_is_idempotent(spark, odd, scratch):
    path = f"{scratch}/examples"
    fb = tables.feedback(spark, odd)
    merge_examples(spark, fb.filter(F.col("example_id") % 2 == 0), path)
    merge_examples(spark, fb, path)
    first = sorted(map(tuple, read_examples(spark, path).collect()), key=str)
    merge_examples(spark, fb.filter(F.col("example_id") % 3 == 0), path)
    merge_examples(spark, fb, path)
    again = sorted(map(tuple, read_examples(spark, path).collect()), key=str)
    assert first == again
    assert len(first) == fb.select("example_id").distinct().count()


def test_predictions_csv_header(spark, scratch):
    df = spark.createDataFrame([(i, i % 3, (i + 1) % 3) for i in range(10)], "row_idx long, gt int, pred int")
    write_predictions_csv(df, f"{scratch}/p", files=1)
    files = sorted(glob.glob(f"{scratch}/p/*.csv"))
    lines = open(files[0]).read().splitlines()
    assert lines[0] == ",gt,pred"
    assert lines[1:4] == ["0,0,1", "1,1,2", "2,2,0"]


def test_prediction_files_in_name_order_hold_the_rows_in_index_order(spark, scratch):
    df = spark.range(5000).select((4999 - F.col("id")).alias("row_idx"), (F.col("id") % 3).alias("gt"), F.lit(1).alias("pred")).repartition(7)
    for name, files in (("four", 4), ("any", None)):
        write_predictions_csv(df, f"{scratch}/{name}", files=files)
        parts = sorted(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".csv"))
        assert files is None or len(parts) == files
        lines = [open(f"{scratch}/{name}/{f}", encoding="utf-8").read().splitlines() for f in parts]
        assert all(own[0] == ",gt,pred" for own in lines)
        assert [int(row.split(",")[0]) for own in lines for row in own[1:]] == list(range(5000))
