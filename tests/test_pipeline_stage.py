"""A saved ML pipeline with the classifier gives the same results after loading."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from sentiflow.operators.pipeline_stage import TextClassifier
from sentiflow.operators.scoring import logit_cols, score_text
from sentiflow.sources import tables


def test_loaded_pipeline_scores_like_the_model(spark, sf0001, scratch):
    vocab = tables.vocab(spark, sf0001)
    weights = tables.weights(spark, sf0001).filter(F.col("model_id") == "ft-2026-12")
    # Made-up comments: one twice, one null, one empty.
    texts = [(1, "vuat bơin mảong"), (1, "vuat bơin mảong"), (2, None), (3, ""), (None, "zzz-unknown QQQ")]
    rows = spark.createDataFrame(texts, "id int, remark string")
    stage = TextClassifier(vocab, weights, inputCol="remark", predictionCol="found")
    path = os.path.join(scratch, "pipeline")
    PipelineModel([SQLTransformer(statement="SELECT *, id + 1 AS next FROM __THIS__"), stage]).write().save(path)
    loaded = PipelineModel.load(path)
    assert loaded.stages[1].uid == stage.uid
    got = loaded.transform(rows)
    assert got.columns == ["id", "remark", "next", *logit_cols(), "found"]
    expected = {r.id: [r[c] for c in logit_cols()] for r in score_text(rows.distinct(), vocab, weights, ["id"], ["ft-2026-12"], text="remark").collect()}
    found = got.collect()
    assert sorted((r.id or 0, r.remark or "") for r in found) == sorted((i or 0, t or "") for i, t in texts)
    for r in found:
        logits = [r[c] for c in logit_cols()]
        assert all(abs(a - b) < 1e-9 for a, b in zip(logits, expected[r.id]))
        assert r.found == logits.index(max(logits))
    assert loaded.transform(rows.limit(0)).count() == 0
