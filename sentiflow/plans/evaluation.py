"""Quality of saved models on a split of the labelled examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.operators import examples as ex
from sentiflow.operators import metrics
from sentiflow.operators.pipeline_stage import TextClassifier
from sentiflow.operators.scoring import (confidence, logit_cols, predicted_class, score_text,
                                         softmax_cols, top_two_margin)
from sentiflow.session import run_dir
from sentiflow.sources import tables

EVAL_MODEL = "ft-2026-12"


def scored_examples(spark: SparkSession, tables_dir: str, model_ids: Sequence[str],
                    split: str | None = "test", labelled_only: bool = True) -> DataFrame:
    """Distinct examples of a split with ``logit_k`` and ``pred`` for each model.

    ``labelled_only`` keeps examples with a known class id (for quality figures);
    otherwise every example is scored. Null text scores as the empty text.
    """
    fb = tables.feedback(spark, tables_dir)
    if split is not None:
        fb = ex.select_split(fb, split)
    fb = ex.labelled_examples(fb) if labelled_only else ex.distinct_examples(fb)
    fb = fb.select("example_id", "label_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = score_text(fb, tables.vocab(spark, tables_dir), tables.weights(spark, tables_dir),
                        keys=["example_id", "label_id"], model_ids=model_ids)
    return scored.withColumn("pred", predicted_class(logit_cols()))


def confusion_matrix(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                     split: str = "test") -> DataFrame:
    """Count each (true class, predicted class) pair of a saved model on one split.

    Columns: gt, pred, n. The counts sum to the number of labelled examples.
    """
    scored = scored_examples(spark, tables_dir, [model_id], split)
    return metrics.confusion_counts(scored, gt="label_id", pred="pred")


def evaluate_feedback_split(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                            split: str = "test") -> DataFrame:
    """Per-class, macro and weighted precision, recall and F1 with support, and accuracy.

    Columns: class_name ('0', '1', '2', 'macro', 'weighted', 'accuracy'),
    precision, recall, f1, support.
    """
    return metrics.classification_report(confusion_matrix(spark, tables_dir, model_id, split))


def evaluate_two_class(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL, split: str = "test",
                       negative: int = 0, positive: int = 2, out_dir: str | None = None) -> DataFrame:
    """How well a model tells two classes apart, examples of other classes left aside.

    One row: n, accuracy, and precision, recall, F1 (0 where undefined) and AUC (null without a pair)
    of the positive class. Only the two classes compete; a tie goes to the negative one.
    """
    scored = scored_examples(spark, tables_dir, [model_id], split).filter(F.col("label_id").isin(negative, positive))
    margin = F.col(f"logit_{positive}") - F.col(f"logit_{negative}")
    out_dir = out_dir or run_dir(spark, "two_class")
    (scored.groupBy(margin.alias("margin"))
     .agg(F.count_if(F.col("label_id") == positive).alias("pos"), F.count_if(F.col("label_id") == negative).alias("neg"))
     .write.parquet(f"{out_dir}/margins"))
    return metrics.two_class_summary(spark.read.parquet(f"{out_dir}/margins"))


def score_examples(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL) -> DataFrame:
    """Logits, softmax probabilities and predicted class for every distinct example."""
    scored = scored_examples(spark, tables_dir, [model_id], split=None, labelled_only=False)
    return scored.select("example_id", *logit_cols(), *softmax_cols(logit_cols()), "pred")


def classify_with_saved_pipeline(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                                 out_dir: str | None = None) -> DataFrame:
    """Save a model as a Spark ML pipeline, load it back and classify every distinct example with it.

    The pipeline has all it needs to run elsewhere: a step that trims the comments, the vocabulary and the
    weights. Columns: example_id, logit_0 to logit_2, pred.
    """
    out_dir = out_dir or run_dir(spark, "classifier-pipeline")
    weights = tables.weights(spark, tables_dir).filter(F.col("model_id") == model_id)
    trim = SQLTransformer(statement="SELECT *, trim(text) AS comment FROM __THIS__")
    PipelineModel([trim, TextClassifier(tables.vocab(spark, tables_dir), weights, inputCol="comment")]).write().save(out_dir)
    examples = ex.distinct_examples(tables.feedback(spark, tables_dir)).select("example_id", "text")
    return PipelineModel.load(out_dir).transform(examples).select("example_id", *logit_cols(), "pred")


def calibration_bins(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                     split: str = "test", n_bins: int = 10) -> DataFrame:
    """Confidence against accuracy in equal-width probability bins.

    Columns: bin, n, mean_confidence, accuracy. Bin b holds confidences in
    [b/n_bins, (b+1)/n_bins); the last bin also holds 1.
    """
    scored = scored_examples(spark, tables_dir, [model_id], split)
    conf = scored.withColumn("confidence", confidence(logit_cols()))
    b = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1)).cast("int")
    return conf.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("pred") == F.col("label_id")).cast("double")).alias("accuracy"))


def misclassified_examples(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                           split: str = "test") -> DataFrame:
    """Examples the model gets wrong: example_id, gt, pred, confidence."""
    scored = scored_examples(spark, tables_dir, [model_id], split)
    return (scored.filter(F.col("pred") != F.col("label_id"))
            .select("example_id", F.col("label_id").alias("gt"), "pred",
                    confidence(logit_cols()).alias("confidence")))


def low_confidence_examples(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                            split: str = "test", threshold: float = 0.5) -> DataFrame:
    """Examples whose predicted class has probability below ``threshold``, for review.

    Columns: example_id, pred, confidence, margin (top logit minus the second).
    """
    scored = scored_examples(spark, tables_dir, [model_id], split, labelled_only=False)
    out = scored.select("example_id", "pred", confidence(logit_cols()).alias("confidence"),
                        top_two_margin(logit_cols()).alias("margin"))
    return out.filter(F.col("confidence") < threshold)


def all_model_ids(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the saved models (a handful of rows, read once to plan the scoring)."""
    rows = tables.weights(spark, tables_dir).select("model_id").distinct().collect()
    return sorted(r.model_id for r in rows)


def model_agreement(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Share of examples on which each pair of models predicts the same class.

    Columns: model_a, model_b (a < b), n, agree_share. Every distinct example of
    the split counts, whatever its label.
    """
    ids = all_model_ids(spark, tables_dir)
    scored = scored_examples(spark, tables_dir, ids, split, labelled_only=False)
    # One row per example holding every model's prediction; pairs are formed
    # from the fixed list of models, never from the data.
    per_example = scored.groupBy("example_id").agg(
        F.map_from_entries(F.collect_list(F.struct("model_id", "pred"))).alias("preds"))
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "model_a string, model_b string, n bigint, agree_share double")
    pair_rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"),
                 (F.col("preds")[a] == F.col("preds")[b]).alias("agree"))
        for a, b in pairs]))
    exploded = per_example.select(pair_rows.alias("p")).select("p.*")
    return exploded.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("agree").cast("double")).alias("agree_share"))


def compare_models_on_split(spark: SparkSession, tables_dir: str, split: str = "val") -> DataFrame:
    """Rank all saved models by macro F1 on a split.

    Columns: model_id, accuracy, macro_f1, rank (1 = best; ties by model_id).
    """
    ids = all_model_ids(spark, tables_dir)
    scored = scored_examples(spark, tables_dir, ids, split)
    conf = metrics.confusion_counts(scored, group=["model_id"], gt="label_id", pred="pred")
    s = metrics.summary(conf, group=["model_id"]).select("model_id", "accuracy", "macro_f1")
    w = Window.orderBy(F.desc("macro_f1"), F.asc("model_id"))
    return s.withColumn("rank", F.row_number().over(w).cast("int"))


def model_weight_diff(spark: SparkSession, tables_dir: str, model_a: str = "ft-2026-10",
                      model_b: str = "ft-2026-12", top: int = 20) -> DataFrame:
    """The ``top`` (token, class) weights that changed most between two model versions.

    Columns: rank, token_id, token, class_id, weight_a, weight_b, delta (b - a);
    a missing weight is 0; ties go to the smaller token_id, then class_id.
    """
    w = tables.weights(spark, tables_dir)
    a = w.filter(F.col("model_id") == model_a).select("token_id", "class_id", F.col("weight").alias("weight_a"))
    b = w.filter(F.col("model_id") == model_b).select("token_id", "class_id", F.col("weight").alias("weight_b"))
    both = (a.join(b, ["token_id", "class_id"], "full")
            .withColumn("weight_a", F.coalesce("weight_a", F.lit(0.0)))
            .withColumn("weight_b", F.coalesce("weight_b", F.lit(0.0)))
            .withColumn("delta", F.col("weight_b") - F.col("weight_a")))
    topn = both.orderBy(F.desc(F.abs("delta")), "token_id", "class_id").limit(top)
    vocab = tables.vocab(spark, tables_dir).select("token_id", "token")
    ranked = topn.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(F.abs("delta")), "token_id", "class_id")).cast("int"))
    # The ranked side holds at most ``top`` rows, so it is the one broadcast.
    return F.broadcast(ranked).join(vocab, "token_id", "left").select(
        "rank", "token_id", "token", "class_id", "weight_a", "weight_b", "delta")


# Reference SQL (DuckDB dialect, tables as views under their names) of the jobs
# above. ``scored`` holds distinct examples with one row per model and the
# model's logits: the start id, the ids of the first 30 tokens (3 when not in
# the vocabulary) and the end id, each adding its weights.


def scored_examples_cte(example_filter: str, models: str) -> str:
    """A ``WITH`` clause ending in ``scored(example_id, label_id, model_id, l0, l1, l2, pred)``."""
    return rf"""
WITH d AS (SELECT DISTINCT ON (example_id) example_id, label_id, coalesce(text, '') AS text
           FROM feedback WHERE {example_filter}),
t AS (SELECT example_id, unnest(regexp_extract_all(text, '[^ \t\n\r]+')[1:30]) AS tok FROM d),
ids AS (SELECT t.example_id, coalesce(v.token_id, 3) AS token_id FROM t LEFT JOIN vocab v ON v.token = t.tok
        UNION ALL SELECT example_id, 0 FROM d
        UNION ALL SELECT example_id, 2 FROM d),
mw AS (SELECT DISTINCT model_id FROM weights WHERE {models}),
w AS (SELECT model_id, token_id, sum(weight) FILTER (WHERE class_id = 0) AS w0,
             sum(weight) FILTER (WHERE class_id = 1) AS w1, sum(weight) FILTER (WHERE class_id = 2) AS w2
      FROM weights WHERE {models} GROUP BY model_id, token_id),
l AS (SELECT ids.example_id, mw.model_id, coalesce(sum(w0), 0) AS l0, coalesce(sum(w1), 0) AS l1,
             coalesce(sum(w2), 0) AS l2
      FROM ids CROSS JOIN mw LEFT JOIN w ON ids.token_id = w.token_id AND w.model_id = mw.model_id
      GROUP BY ids.example_id, mw.model_id),
scored AS (SELECT d.example_id, d.label_id, l.model_id, l0, l1, l2,
                  CASE WHEN l0 >= l1 AND l0 >= l2 THEN 0 WHEN l1 >= l2 THEN 1 ELSE 2 END AS pred
           FROM d JOIN l ON d.example_id = l.example_id)
"""


_TEST_LABELLED = "split = 'test' AND label_id BETWEEN 0 AND 2"
_EVAL_MODEL = "model_id = 'ft-2026-12'"
_SCORED_TEST_CTE = scored_examples_cte(_TEST_LABELLED, _EVAL_MODEL)

TEST_CONFUSION_SQL = _SCORED_TEST_CTE + """
SELECT label_id AS gt, pred, count(*) AS n FROM scored GROUP BY ALL
"""

TEST_MISCLASSIFIED_SQL = _SCORED_TEST_CTE + """
SELECT example_id, label_id AS gt, pred,
       exp([l0, l1, l2][pred + 1]) / (exp(l0) + exp(l1) + exp(l2)) AS confidence
FROM scored WHERE pred <> label_id
"""

TEST_CALIBRATION_SQL = _SCORED_TEST_CTE + """,
c AS (SELECT *, exp([l0, l1, l2][pred + 1]) / (exp(l0) + exp(l1) + exp(l2)) AS conf FROM scored)
SELECT CAST(least(floor(conf * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(conf) AS mean_confidence,
       avg(CASE WHEN pred = label_id THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c GROUP BY ALL
"""

_CLASS_SCORES_CTE = """,
cm AS (SELECT model_id, label_id AS gt, pred, count(*) AS n FROM scored GROUP BY ALL),
cls AS (SELECT model_id, gt AS k FROM cm UNION SELECT model_id, pred FROM cm),
pc AS (SELECT cls.model_id, k, sum(n) FILTER (WHERE gt = k AND pred = k) AS tp,
              sum(n) FILTER (WHERE pred = k) AS predicted, sum(n) FILTER (WHERE gt = k) AS support
       FROM cls JOIN cm ON cls.model_id = cm.model_id GROUP BY cls.model_id, k),
m AS (SELECT model_id, k, coalesce(support, 0) AS support,
             CASE WHEN coalesce(predicted, 0) = 0 THEN 0.0 ELSE coalesce(tp, 0) / predicted END AS p,
             CASE WHEN coalesce(support, 0) = 0 THEN 0.0 ELSE coalesce(tp, 0) / support END AS r,
             CASE WHEN coalesce(support, 0) + coalesce(predicted, 0) = 0 THEN 0.0
                  ELSE 2.0 * coalesce(tp, 0) / (coalesce(support, 0) + coalesce(predicted, 0)) END AS f
      FROM pc),
tot AS (SELECT model_id, sum(support) AS n, sum(p * support) / sum(support) AS wp,
               sum(r * support) / sum(support) AS wr, sum(f * support) / sum(support) AS wf,
               avg(p) AS mp, avg(r) AS mr, avg(f) AS mf FROM m GROUP BY model_id),
acc AS (SELECT model_id, avg(CASE WHEN pred = label_id THEN 1.0 ELSE 0.0 END) AS a FROM scored GROUP BY model_id)
"""

TEST_CLASS_REPORT_SQL = _SCORED_TEST_CTE + _CLASS_SCORES_CTE + """
SELECT CAST(k AS VARCHAR) AS class_name, p AS precision, r AS recall, f AS f1, support FROM m
UNION ALL SELECT 'macro', mp, mr, mf, n FROM tot
UNION ALL SELECT 'weighted', wp, wr, wf, n FROM tot
UNION ALL SELECT 'accuracy', a, a, a, n FROM tot JOIN acc ON tot.model_id = acc.model_id
"""

ALL_EXAMPLE_SCORES_SQL = scored_examples_cte("true", _EVAL_MODEL) + """
SELECT example_id, l0 AS logit_0, l1 AS logit_1, l2 AS logit_2,
       exp(l0) / (exp(l0) + exp(l1) + exp(l2)) AS prob_0,
       exp(l1) / (exp(l0) + exp(l1) + exp(l2)) AS prob_1,
       exp(l2) / (exp(l0) + exp(l1) + exp(l2)) AS prob_2, pred
FROM scored
"""

SAVED_PIPELINE_SCORES_SQL = scored_examples_cte("true", _EVAL_MODEL) + """
SELECT example_id, l0 AS logit_0, l1 AS logit_1, l2 AS logit_2, pred FROM scored
"""

TEST_LOW_CONFIDENCE_SQL = scored_examples_cte("split = 'test'", _EVAL_MODEL) + """,
c AS (SELECT *, exp([l0, l1, l2][pred + 1]) / (exp(l0) + exp(l1) + exp(l2)) AS confidence,
             list_sort([l0, l1, l2], 'DESC') AS s FROM scored)
SELECT example_id, pred, confidence, s[1] - s[2] AS margin FROM c WHERE confidence < 0.5
"""

TEST_MODEL_AGREEMENT_SQL = scored_examples_cte("split = 'test'", "true") + """
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n,
       avg(CASE WHEN a.pred = b.pred THEN 1.0 ELSE 0.0 END) AS agree_share
FROM scored a JOIN scored b ON a.example_id = b.example_id AND a.model_id < b.model_id
GROUP BY ALL
"""

VAL_MODEL_RANKING_SQL = scored_examples_cte("split = 'val' AND label_id BETWEEN 0 AND 2", "true") + \
    _CLASS_SCORES_CTE + """
SELECT tot.model_id, a AS accuracy, mf AS macro_f1,
       CAST(row_number() OVER (ORDER BY mf DESC, tot.model_id) AS INTEGER) AS rank
FROM tot JOIN acc ON tot.model_id = acc.model_id
"""

WEIGHT_CHANGES_SQL = """
WITH a AS (SELECT token_id, class_id, weight FROM weights WHERE model_id = 'ft-2026-10'),
b AS (SELECT token_id, class_id, weight FROM weights WHERE model_id = 'ft-2026-12'),
j AS (SELECT coalesce(a.token_id, b.token_id) AS token_id, coalesce(a.class_id, b.class_id) AS class_id,
             coalesce(a.weight, 0) AS weight_a, coalesce(b.weight, 0) AS weight_b
      FROM a FULL JOIN b ON a.token_id = b.token_id AND a.class_id = b.class_id),
r AS (SELECT *, weight_b - weight_a AS delta,
             row_number() OVER (ORDER BY abs(weight_b - weight_a) DESC, token_id, class_id) AS rk FROM j)
SELECT CAST(rk AS INTEGER) AS rank, r.token_id, v.token, class_id, weight_a, weight_b, delta
FROM r LEFT JOIN vocab v ON v.token_id = r.token_id WHERE rk <= 20
"""
