"""Fine-tuning and table fitting against brute-force statements of the same rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sentiflow.operators import examples as ex
from sentiflow.operators.scoring import cross_entropy, logit_cols, predicted_class, score_text
from sentiflow.plans import streams
from sentiflow.sources import tables
from sentiflow.sources.tables import MESSAGES_SCHEMA
from sentiflow.streaming.training import  read_update_log
from tests.pyref import status_of


def trainable_examples(tables_dir: str, suffix: str = ".train") -> int:
    """Examples with a known class in accepted records, counted in plain Python."""
    recs = {(r["topic"], r["partition"], r["offset"]): r["value"]
            for r in pq.read_table(os.path.join(tables_dir, "messages.parquet")).to_pylist()
            if r["topic"].endswith(suffix)}
    total = 0
    for value in recs.values():
        status, _, obj = status_of(value)
        if status == "ok":
            total += sum(y is not None and 0 <= y <= 2 for y in obj["label_ids"])
    return total


def _accuracy(spark, tables_dir, weights, model_id):
    fb = ex.labelled_examples(ex.select_split(tables.feedback(spark, tables_dir), "test"))
    fb = fb.select("example_id", "label_id", F.coalesce("text", F.lit("")).alias("text"))
    s = score_text(fb, tables.vocab(spark, tables_dir), weights, ["example_id", "label_id"], [model_id])
    s = s.withColumn("pred", predicted_class(logit_cols()))
    return s.agg(F.avg((F.col("pred") == F.col("label_id")).cast("double"))).first()[0]


def _majority_share(spark, tables_dir):
    from sentiflow.plans.examples import majority_baseline
    return {r.split: r.majority_share for r in majority_baseline(spark, tables_dir).collect()}["test"]


def _test_loss(spark, tables_dir, weights, model_id):
    fb = ex.labelled_examples(ex.select_split(tables.feedback(spark, tables_dir), "test"))
    fb = fb.select("example_id", "label_id", F.coalesce("text", F.lit("")).alias("text"))
    s = score_text(fb, tables.vocab(spark, tables_dir), weights, ["example_id", "label_id"], [model_id])
    return s.agg(F.avg(cross_entropy(logit_cols()))).first()[0]


def test_stream_fit_improves_the_start_model(spark, sf001, scratch):
    w = streams.train_from_all_topics(spark, sf001, out_dir=f"{scratch}/out")
    assert _accuracy(spark, sf001, w, "all-topics") >= _majority_share(spark, sf001) + 0.1
    assert _test_loss(spark, sf001, w, "all-topics") < _test_loss(spark, sf001, tables.weights(spark, sf001), "base-v1")
    log = read_update_log(spark, f"{scratch}/out/state")
    assert log.agg(F.sum("n")).first()[0] == trainable_examples(sf001)
