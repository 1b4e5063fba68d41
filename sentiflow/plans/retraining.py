"""Training on everything that is known, and judging a model before it is released."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.text import valid_class
from sentiflow.operators import examples as ex
from sentiflow.operators import messages as msg
from sentiflow.operators import metrics
from sentiflow.operators.encoding import encode_text
from sentiflow.operators.scoring import confidence, logit_cols, predicted_class, score_text
from sentiflow.operators.training import AdamState, fit_table, summed_gradient, warmup_decay_rate, weight_cells
from sentiflow.plans.models import vocab_size
from sentiflow.session import run_dir, written
from sentiflow.settings import WARMUP_STEPS
from sentiflow.sources import tables
from sentiflow.sources.model_store import load_model, save_model
from sentiflow.streaming import log_streams
from sentiflow.streaming.training import initial_weights

TRAIN_TOPICS = ".train"
FOLDS = 5


def _encoded(examples: DataFrame, vocab: DataFrame, keys: list[str]) -> DataFrame:
    return encode_text(examples, vocab, keys=[*keys, "label_id"]).select(*keys, "label_id", "input_ids")


def fine_tune_in_epochs(spark: SparkSession, tables_dir: str, start_model: str = "base-v1", model_id: str = "fine-tuned", epochs: int = 3,
                        rate: float = 0.02, examples_per_update: int = 100_000, out_dir: str | None = None) -> DataFrame:
    """Fine-tune a saved model in several passes over all examples that the train topics delivered.

    The learning rate rises over the first 50 updates and then falls to zero. An update uses at most about
    ``examples_per_update`` examples, so their number grows with the log. The final model is saved with its
    vocabulary, and a log of all updates (epoch, step, lr, n, loss) beside it. Returns the non-zero weights
    after each epoch: epoch, token_id, class_id, weight.
    """
    out_dir = out_dir or run_dir(spark, "fine_tune_in_epochs")
    vocab = tables.vocab(spark, tables_dir)
    source = tables.stream_table(spark, tables_dir, "messages").filter(F.col("topic").endswith(TRAIN_TOPICS))
    log_streams.ingest(source, f"{out_dir}/delivered")
    delivered = spark.read.parquet(f"{out_dir}/delivered/examples").filter(valid_class("label_id"))
    key = [*msg.RECORD_KEY, "position"]
    # At least so many updates that the rate also falls.
    parts = max(math.ceil((WARMUP_STEPS + 10) / epochs), math.ceil(delivered.count() / examples_per_update))
    part = F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int").alias("part")
    encoded = _encoded(delivered.select(*key, "label_id", "text"), vocab, key).select(part, "label_id", "input_ids")
    encoded.repartition("part").write.partitionBy("part").parquet(f"{out_dir}/updates")
    batches = spark.read.parquet(f"{out_dir}/updates")
    state = AdamState(initial_weights(tables.weights(spark, tables_dir).filter(F.col("model_id") == start_model), vocab_size(vocab)))
    for epoch in range(epochs):
        steps = []
        for p in range(parts):
            step = epoch * parts + p
            lr = warmup_decay_rate(step, parts * epochs, rate)
            gradient, n, loss = summed_gradient(batches.filter(F.col("part") == p), state.weights)
            if n:
                state.apply(gradient / n, lr)
            steps.append((epoch, step, lr, n, loss / n if n else None))
        spark.createDataFrame(steps, "epoch int, step int, lr double, n long, loss double").coalesce(1).write.mode("append").parquet(f"{out_dir}/log")
        weight_cells(spark, state.weights).filter("weight <> 0").withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(f"{out_dir}/epochs")
    save_model(spark, f"{out_dir}/model", model_id, vocab, weight_cells(spark, state.weights))
    return spark.read.parquet(f"{out_dir}/epochs").select("epoch", "token_id", "class_id", "weight")


def macro_f1(examples: DataFrame, vocab: DataFrame, weights: DataFrame, model_id: str) -> float:
    """Macro F1 of a model on ``example_id, label_id, text``; 0 without examples."""
    scored = score_text(examples, vocab, weights, ["example_id", "label_id"], [model_id])
    pairs = scored.select(F.col("label_id").alias("gt"), predicted_class(logit_cols()).alias("pred"))
    row = metrics.summary(metrics.confusion_counts(pairs)).first()
    return float(row.macro_f1 or 0) if row else 0.0


def retrain_and_release(spark: SparkSession, tables_dir: str, deployed: str = "ft-2026-12", model_id: str = "retrained",
                        max_iter: int = 50, out_dir: str | None = None) -> DataFrame:
    """Retrain on the labelled examples of the table and of all train topics; release the model only if it beats the deployed one.

    Both are judged by macro F1 on the validation split. The retrained model is saved with its vocabulary, both
    results and the decision beside it. Returns the released weights: model_id, token_id, class_id, weight.
    """
    out_dir = out_dir or run_dir(spark, "retrain_and_release")
    vocab, weights, feedback = (read(spark, tables_dir) for read in (tables.vocab, tables.weights, tables.feedback))
    text = F.coalesce("text", F.lit("")).alias("text")
    table = ex.labelled_examples(ex.select_split(feedback, "train")).select(F.col("example_id").cast("string").alias("id"), "label_id", text)
    log = tables.messages(spark, tables_dir).filter(F.col("topic").endswith(TRAIN_TOPICS))
    arrived = msg.scoring_examples(msg.classify_records(msg.distinct_records(log))).select(
        F.to_json(F.struct(*msg.RECORD_KEY, "position")).alias("id"), "label_id", "text")
    examples = written(_encoded(table.unionByName(arrived), vocab, ["id"]).select("label_id", "input_ids"), "retraining-examples")
    save_model(spark, f"{out_dir}/model", model_id, vocab, fit_table(spark, examples, vocab_size(vocab), model_id, max_iter=max_iter))
    retrained = load_model(spark, f"{out_dir}/model").weights
    judged = ex.labelled_examples(ex.select_split(feedback, "val")).select("example_id", "label_id", text)
    new, old = macro_f1(judged, vocab, retrained, model_id), macro_f1(judged, vocab, weights, deployed)
    spark.createDataFrame([(model_id, new, new > old), (deployed, old, new <= old)], "model_id string, macro_f1 double, released boolean").coalesce(
        1).write.parquet(f"{out_dir}/decision")
    released = retrained if new > old else weights.filter(F.col("model_id") == deployed)
    return released.filter("weight <> 0").select("model_id", "token_id", "class_id", "weight")


def cross_validate_classifier(spark: SparkSession, tables_dir: str, folds: int = FOLDS, max_iter: int = 30) -> DataFrame:
    """Predict every labelled comment with a model that never saw its text, to find doubtful labels.

    Equal texts share a fold. Columns: example_id, fold, label_id, prediction, p_label (the probability of the given label).
    """
    vocab, size = tables.vocab(spark, tables_dir), vocab_size(tables.vocab(spark, tables_dir))
    examples = ex.labelled_examples(tables.feedback(spark, tables_dir)).select("example_id", "label_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = written(examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int")), "folds")
    encoded = written(_encoded(dealt, vocab, ["fold", "example_id"]), "encoded-folds")
    logits, found = logit_cols(), None
    for fold in range(folds):
        others, own = encoded.filter(F.col("fold") != fold), dealt.filter(F.col("fold") == fold)
        # Without other examples there is nothing to learn, and every class is as likely.
        model = (fit_table(spark, others, size, str(fold), max_iter=max_iter) if others.limit(1).count()
                 else spark.createDataFrame([], "model_id string, token_id int, class_id int, weight double"))
        scored = score_text(own, vocab, model, ["example_id", "fold", "label_id"], [str(fold)])
        found = scored if found is None else found.unionByName(scored)
    return found.select("example_id", "fold", "label_id", predicted_class(logits).alias("prediction"), confidence(logits, "label_id").alias("p_label"))
