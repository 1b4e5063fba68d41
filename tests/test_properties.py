"""Property checks over generated inputs."""

from __future__ import annotations

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentiflow.functions.payload import with_payload
from sentiflow.plans import evaluation
from tests.pyref import status_of

# Generated payloads: JSON objects with arrays of mixed element types, other JSON
# values, and raw bytes that may be broken JSON or not UTF-8.
scalars = st.one_of(st.none(), st.booleans(), st.integers(-3_000_000_000, 3_000_000_000),
                    st.floats(allow_nan=False, allow_infinity=False, width=32),
                    st.text(max_size=5))
arrays = st.lists(scalars, max_size=4)
fields = st.dictionaries(st.sampled_from(["sentences", "labels", "label_ids", "extra"]),
                         st.one_of(arrays, scalars), max_size=4)
ints = st.lists(st.one_of(st.none(), st.integers(0, 2)), min_size=0, max_size=4)
aligned = ints.flatmap(lambda ids: st.fixed_dictionaries({
    "sentences": st.lists(st.one_of(st.none(), st.text(max_size=6)), min_size=len(ids), max_size=len(ids)),
    "labels": st.lists(st.one_of(st.none(), st.text(max_size=3)), min_size=len(ids), max_size=len(ids)),
    "label_ids": st.just(ids)}))
payloads = st.one_of(
    aligned.map(lambda o: json.dumps(o).encode()),
    aligned.map(lambda o: json.dumps(o, ensure_ascii=False, indent=1).encode()),
    fields.map(lambda o: json.dumps(o).encode()),
    st.lists(scalars, max_size=3).map(lambda o: json.dumps(o).encode()),
    st.binary(max_size=12),
    st.none(),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(payloads, min_size=40, max_size=40))
def test_payload_status_matches_python_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = {r.i: (r.status, r.n_examples) for r in with_payload(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == status_of(v)[:2], v


def test_results_do_not_depend_on_partition_count(spark, odd):
    def run():
        return sorted(map(tuple, evaluation.confusion_matrix(spark, odd).collect()))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_probabilities_sum_to_one_and_pred_is_most_likely(spark, odd):
    s = evaluation.score_examples(spark, odd)
    worst = s.select(F.max(F.abs(F.col("prob_0") + F.col("prob_1") + F.col("prob_2") - 1)).alias("e")).first().e
    assert worst < 1e-12
    probs = F.array("prob_0", "prob_1", "prob_2")
    assert s.filter(F.element_at(probs, F.col("pred") + 1) < F.array_max(probs)).count() == 0
