"""Scoring the log as it arrives: predictions, confusion counts and rejects per micro-batch.

Vocabulary and weights are static tables joined to each micro-batch. Every
micro-batch writes to folders named by its id, so a replayed micro-batch
overwrites its own rows and a restart from the checkpoint counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.payload import is_accepted, with_payload
from sentiflow.operators import messages as msg
from sentiflow.operators import metrics
from sentiflow.operators.scoring import ModelLookups, logit_cols, predicted_class, score_text
from sentiflow.settings import CLASS_NAMES
from sentiflow.streaming.log_streams import distinct_stream
from sentiflow.streaming.runner import run_available, write_batch

EXAMPLE_KEY = ["topic", "partition", "offset", "position"]


def predict_batch(batch: DataFrame, vocab: DataFrame, weights: DataFrame, model_id: str,
                  lookups: ModelLookups | None = None) -> DataFrame:
    """Predictions of one batch of records: topic, partition, offset, position, gt, pred."""
    ex = msg.scoring_examples(msg.classify_records(batch))
    scored = score_text(ex.select(*EXAMPLE_KEY, "label_id", "text"), vocab, weights,
                        keys=[*EXAMPLE_KEY, "label_id"], model_ids=[model_id], lookups=lookups)
    return scored.select(*EXAMPLE_KEY, F.col("label_id").alias("gt"),
                         predicted_class(logit_cols()).alias("pred"))


def score_stream(source: DataFrame, vocab: DataFrame, weights: DataFrame, model_id: str,
                 out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Score arriving records; write predictions, confusion counts and rejects per micro-batch.

    Outputs under ``out_dir``: ``predictions``, ``confusion`` (gt, pred, n) and
    ``rejects`` (topic, partition, offset, reason), each with one folder per
    micro-batch id.
    """
    lookups = ModelLookups(vocab, weights, [model_id])

    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            preds = predict_batch(b, vocab, weights, model_id, lookups).persist()
            write_batch(preds, f"{out_dir}/predictions", batch_id)
            write_batch(metrics.confusion_counts(preds), f"{out_dir}/confusion", batch_id)
            write_batch(msg.rejects(msg.classify_records(b)), f"{out_dir}/rejects", batch_id)
            preds.unpersist()
        finally:
            b.unpersist()

    writer = distinct_stream(source).writeStream.foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def publish_predictions(source: DataFrame, vocab: DataFrame, weights: DataFrame, model_id: str,
                        out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Classify arriving comments and publish one message per record: the sentences with predicted labels.

    Labels that a record may carry are not looked at. ``out_dir/messages`` holds topic, partition,
    offset and the value, a UTF-8 JSON object as producers send it; ``out_dir/rejects`` holds
    unreadable records with their reason.
    """
    lookups = ModelLookups(vocab, weights, [model_id])
    names = F.array(*[F.lit(n) for n in CLASS_NAMES])

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = with_payload(batch, fields=["sentences"]).persist()
        try:
            texts = c.select(*msg.RECORD_KEY, F.posexplode(F.when(is_accepted(), F.col("sentences"))).alias("position", "text"))
            scored = score_text(texts, vocab, weights, keys=[*msg.RECORD_KEY, "position"], model_ids=[model_id], lookups=lookups)
            pred = predicted_class(logit_cols()).alias("pred")
            preds = scored.groupBy(*msg.RECORD_KEY).agg(F.array_sort(F.collect_list(F.struct("position", pred))).alias("p"))
            # A record without sentences has no prediction and is published with empty arrays.
            ids = F.coalesce(F.col("p.pred"), F.array().cast("array<int>"))
            out = c.filter(is_accepted()).join(preds, msg.RECORD_KEY, "left").select(
                *msg.RECORD_KEY, "sentences", F.transform(ids, lambda i: F.element_at(names, i + 1)).alias("labels"),
                ids.alias("label_ids"))
            value = F.to_json(F.struct("sentences", "labels", "label_ids"), {"ignoreNullFields": "false"})
            write_batch(out.select(*msg.RECORD_KEY, value.cast("binary").alias("value")), f"{out_dir}/messages", batch_id)
            write_batch(msg.rejects(c), f"{out_dir}/rejects", batch_id)
        finally:
            c.unpersist()

    writer = distinct_stream(source).writeStream.foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def read_predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/predictions").drop("batch_id")


def total_confusion(spark: SparkSession, out_dir: str) -> DataFrame:
    """Confusion counts summed over all micro-batches: gt, pred, n."""
    per = spark.read.parquet(f"{out_dir}/confusion")
    return per.groupBy("gt", "pred").agg(F.sum("n").alias("n"))
