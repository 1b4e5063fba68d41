"""Lookups in tables that are too large to broadcast give the same rows, without overloading a task."""

from __future__ import annotations

import statistics

from pyspark.sql import functions as F

from sentiflow.operators import lookups, scoring
from sentiflow.operators.lookups import Lookup
from sentiflow.sources import tables


def rows_of(df):
    return sorted((tuple(r[c] for c in sorted(df.columns)) for r in df.collect()), key=str)


def test_shuffled_lookup_equals_the_broadcast_one(spark, monkeypatch):
    # "the" and "zzz" are frequent, "zzz" and some rare keys are missing from the table.
    monkeypatch.setattr(lookups, "FREQUENT", 1 / 20)
    keys = ["the"] * 300 + ["zzz"] * 200 + [None] * 200 + [f"w{i}" for i in range(200)]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, word string")
    table = spark.createDataFrame([("the", 1, None), (None, 5, 5), *((f"w{i}", i, i) for i in range(150))], "word string, a int, b int")
    small, large = Lookup.of(table), Lookup.of(table, max_rows=0)
    assert small.small and not large.small
    assert rows_of(large.join(rows, ["word"])) == rows_of(small.join(rows, ["word"]))
    nothing = rows.limit(0)
    assert large.join(nothing, ["word"]).count() == 0
    assert rows_of(Lookup.of(table.limit(0), max_rows=-1).join(rows, ["word"])) == rows_of(Lookup.of(table.limit(0)).join(rows, ["word"]))


def test_frequent_and_missing_keys_spread_over_the_tasks(spark, monkeypatch):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(40_000).select("id", F.when(F.col("id") % 3 == 0, "the").when(F.col("id") % 3 == 1, F.concat(F.lit("w"), "id")).alias("word"))
        table = rows.where("id % 3 = 1").select("word", "id").withColumnRenamed("id", "a").unionByName(
            spark.createDataFrame([("the", 7)], "word string, a long"))
        monkeypatch.setattr(lookups, "FREQUENT", 1 / 1000)
        joined = Lookup.of(table, max_rows=0).join(rows, ["word"])
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert max(sizes) < 1.2 * statistics.median(sizes)
        assert joined.where("word = 'the' AND a = 7").count() == 13_334
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_scores_do_not_depend_on_the_size_of_the_broadcast(spark, sf0001, monkeypatch):
    vocab, weights = tables.vocab(spark, sf0001), tables.weights(spark, sf0001)
    models = [r.model_id for r in weights.select("model_id").distinct().orderBy("model_id").collect()][:2]
    texts = tables.feedback(spark, sf0001).select("example_id", "text").where("example_id IS NOT NULL").dropDuplicates(["example_id"]).persist()
    monkeypatch.setattr(lookups, "FREQUENT", 1 / 50)
    of = Lookup.of
    for names in (models[:1], models):
        expected = rows_of(scoring.score_text(texts, vocab, weights, ["example_id"], names).transform(rounded))
        monkeypatch.setattr(Lookup, "of", staticmethod(lambda table: of(table, max_rows=0)))
        assert rows_of(scoring.score_text(texts, vocab, weights, ["example_id"], names).transform(rounded)) == expected
        monkeypatch.setattr(Lookup, "of", staticmethod(of))


def rounded(df):
    """Sums of weights in another order differ in their last digits."""
    return df.select(*(F.round(c, 6).alias(c) if c.startswith("logit") else c for c in df.columns))
