"""Filters of keys lose no match, and line dedup drops lonely lines before any shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sentiflow.llm import line_dedup
from sentiflow.llm.key_filter import key_filter, may_have, possible_matches


def test_filter_keeps_all_matches_and_few_others(spark):
    keys = spark.range(2000).select(F.xxhash64("id").alias("key"))
    rows = spark.range(1000, 21000, 1, 4).select("id", F.xxhash64("id").alias("key"))
    found = {r.id for r in possible_matches(rows, "key", keys).collect()}
    assert found >= set(range(1000, 2000)) and len(found) < 1010


def test_filter_of_an_empty_table_and_extreme_keys(spark):
    ends = [-2 ** 63, -1, 0, 2 ** 63 - 1]
    none = key_filter(spark.createDataFrame([], "key long"), "key")
    assert may_have(none, pa.array(ends)).to_pylist() == [False] * 4
    known = key_filter(spark.createDataFrame([(k,) for k in ends[:3]], "key long"), "key")
    assert may_have(known, pa.array([*ends, 2 ** 62])).to_pylist() == [True, True, True, False, False]
    assert not len(may_have(known, pa.array(np.zeros(0, np.int64))))


def test_lonely_lines_are_dropped_where_they_are_parsed(spark, monkeypatch):
    plans, save = {}, line_dedup.saved

    def watched(df, job):
        plans.setdefault(job, df._jdf.queryExecution().executedPlan().toString())
        out = save(df, job)
        if job == "lines":
            plans["n"] = out.count()
        return out

    monkeypatch.setattr(line_dedup, "saved", watched)
    # Made-up texts: one line of each is shared, ten are its own.
    texts = [(i, "\n".join(["Read our terms before you write here", *(f"w{i}x{j}a" + f" only{chr(97 + i)}{chr(97 + j)} here" * 3 for j in range(10))]))
             for i in range(6)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = line_dedup.drop_recurring_lines(docs).select("record.doc_id", "text", "n_dropped").collect()
    assert {r.doc_id: (r.text, r.n_dropped) for r in rows} == {i: (t.split("\n", 1)[1], 1) for i, t in texts}
    assert plans["n"] == 6 and "Exchange" not in plans["lines"]
