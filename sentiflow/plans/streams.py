"""Streaming jobs over the tables, run to the end of the available input.

Each job reads its table as a file stream, checkpoints its queries in a fresh
folder inside ``spark.checkpoint.dir`` and returns its final result as a batch
DataFrame read from the sink.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import metrics
from sentiflow.operators.commits import latest_commits
from sentiflow.operators.ordered import DEFAULT_BUCKET_WIDTH, scan_in_order
from sentiflow.operators.training import weight_cells
from sentiflow.plans.evaluation import EVAL_MODEL
from sentiflow.plans.message_log import TEST_TOPIC
from sentiflow.plans.models import vocab_size
from sentiflow.session import run_dir
from sentiflow.sources import tables
from sentiflow.sources.message_log import PAYLOAD_SCHEMA
from sentiflow.sources.model_store import load_model, save_model
from sentiflow.sources.predictions import write_predictions_csv
from sentiflow.streaming import log_streams, ordered_delivery, scoring
from sentiflow.streaming.commits import merge_commits, read_state
from sentiflow.streaming.consumer import Start, consume, from_offsets, read_consumed, start_offsets
from sentiflow.streaming.training import initial_weights, train_stream
from sentiflow.streaming.training import read_state as read_training_state

# Files that a micro-batch takes from a long log, which bounds its work.
FILES_PER_BATCH = 1000


def _log_stream(spark: SparkSession, tables_dir: str, topic: str | None = None, max_files: int | None = None) -> DataFrame:
    s = tables.stream_table(spark, tables_dir, "messages", max_files)
    return s.filter(F.col("topic") == topic) if topic else s


def ingest_message_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and unpack the whole log as a stream; return the accepted examples table.

    Columns: topic, partition, offset, position, text, label, label_id, ts.
    Rejected records go to ``rejects`` beside it.
    """
    out_dir = out_dir or run_dir(spark, "ingest")
    log_streams.ingest(_log_stream(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/examples").select(
        "topic", "partition", "offset", "position", "text", "label", "label_id", "ts")


def stream_dedup_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the log as a stream into a table partitioned by topic, each record once."""
    out_dir = out_dir or run_dir(spark, "clean_log")
    log_streams.clean_copy(_log_stream(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/table").select(*log_streams.RECORD_COLUMNS)


def stream_topic_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running records, rejected records and examples per topic over the log stream."""
    out_dir = out_dir or run_dir(spark, "topic_counts")
    log_streams.topic_counts(_log_stream(spark, tables_dir), out_dir)
    return log_streams.read_latest_snapshot(spark, f"{out_dir}/snapshots").select(
        "topic", "n_records", "n_rejected", "n_examples")


def hourly_counts_watermark(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly record counts per topic from the stream, each hour emitted once after its watermark.

    Columns: topic, hour, n_records.
    """
    out_dir = out_dir or run_dir(spark, "hourly_counts")
    log_streams.hourly_counts(_log_stream(spark, tables_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/table").select("topic", "hour", "n_records")


def _scored_stream(spark: SparkSession, tables_dir: str, topic: str, model_id: str, out_dir: str) -> None:
    scoring.score_stream(_log_stream(spark, tables_dir, topic), tables.vocab(spark, tables_dir),
                         tables.weights(spark, tables_dir), model_id, out_dir)


def running_confusion_stream(spark: SparkSession, tables_dir: str, topic: str = TEST_TOPIC,
                             model_id: str = EVAL_MODEL, out_dir: str | None = None) -> DataFrame:
    """Cumulative confusion counts of a model over a topic scored as a stream: gt, pred, n."""
    out_dir = out_dir or run_dir(spark, "running_confusion")
    _scored_stream(spark, tables_dir, topic, model_id, out_dir)
    return scoring.total_confusion(spark, out_dir)


def stream_predictions(spark: SparkSession, tables_dir: str, topic: str = TEST_TOPIC,
                       model_id: str = EVAL_MODEL, out_dir: str | None = None) -> DataFrame:
    """One prediction per example of a topic scored as a stream.

    Columns: partition, offset, position, gt, pred.
    """
    out_dir = out_dir or run_dir(spark, "stream_predictions")
    _scored_stream(spark, tables_dir, topic, model_id, out_dir)
    return scoring.read_predictions(spark, out_dir).select("partition", "offset", "position", "gt", "pred")


def classify_new_comments(spark: SparkSession, tables_dir: str, model_id: str = EVAL_MODEL,
                          out_dir: str | None = None) -> DataFrame:
    """Classify the comments of all topics as they arrive and publish the predictions as messages.

    Returns the published messages read back: topic, partition, offset, sentences, labels, label_ids.
    """
    out_dir = out_dir or run_dir(spark, "classified_comments")
    scoring.publish_predictions(_log_stream(spark, tables_dir), tables.vocab(spark, tables_dir),
                                tables.weights(spark, tables_dir), model_id, out_dir)
    sent = spark.read.parquet(f"{out_dir}/messages")
    return sent.select("topic", "partition", "offset", F.from_json(F.col("value").cast("string"), PAYLOAD_SCHEMA).alias("p")
                       ).select("topic", "partition", "offset", "p.*")


def evaluate_from_stream(spark: SparkSession, tables_dir: str, topic: str = TEST_TOPIC,
                         model_id: str = EVAL_MODEL, out_dir: str | None = None) -> DataFrame:
    """Score a topic as it arrives and report accuracy and macro precision, recall and F1.

    Predictions are also written as CSV (``,gt,pred``, row index from 0 in
    (partition, offset, position) order) and rejected records with their reason.
    """
    out_dir = out_dir or run_dir(spark, "evaluate_stream")
    _scored_stream(spark, tables_dir, topic, model_id, out_dir)
    preds = scoring.read_predictions(spark, out_dir)
    bucket = (F.col("partition").cast("long") * F.lit(1 << 40)
              + F.floor(F.col("offset") / F.lit(DEFAULT_BUCKET_WIDTH)).cast("long"))
    indexed = scan_in_order(preds, [], ["partition", "offset", "position"], bucket, index="row_idx")
    write_predictions_csv(indexed, f"{out_dir}/predictions_csv")
    s = metrics.summary(scoring.total_confusion(spark, out_dir))
    return s.select(F.col("n").cast("long"), "accuracy", "macro_precision", "macro_recall", "macro_f1")


def merge_commit_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each consumer group's current committed offset per topic partition, merged from a stream.

    Columns: group_id, topic, partition, committed_offset, committed_at, metadata.
    """
    out_dir = out_dir or run_dir(spark, "commit_state")
    merge_commits(tables.stream_table(spark, tables_dir, "offset_commits"), f"{out_dir}/state",
                  f"{out_dir}/_checkpoint")
    return read_state(spark, f"{out_dir}/state")


def train_from_all_topics(spark: SparkSession, tables_dir: str, suffix: str = ".train", start_model: str = "base-v1",
                          model_id: str = "all-topics", lr: float = 0.01, out_dir: str | None = None,
                          files_per_update: int = 16) -> DataFrame:
    """Fine-tune a saved model on every topic whose name ends with ``suffix``, one Adam step per micro-batch.

    A micro-batch takes at most ``files_per_update`` files, so the number of updates grows with the log. Each example is used once, in whatever order records arrive. Call it again with the same
    ``out_dir`` and a new ``model_id`` to go on with what has arrived since. Saves the model with
    its vocabulary and returns its non-zero weights: model_id, token_id, class_id, weight.
    """
    out_dir = out_dir or run_dir(spark, "train_all_topics")
    vocab = tables.vocab(spark, tables_dir)
    start = initial_weights(tables.weights(spark, tables_dir).filter(F.col("model_id") == start_model),
                            vocab_size(vocab))
    source = _log_stream(spark, tables_dir, max_files=files_per_update).filter(F.col("topic").endswith(suffix))
    train_stream(source, vocab, start, f"{out_dir}/state", f"{out_dir}/_checkpoint", lr)
    state = read_training_state(spark, f"{out_dir}/state")
    saved = f"{out_dir}/model-{model_id}"
    save_model(spark, saved, model_id, vocab, weight_cells(spark, start if state is None else state.weights))
    return load_model(spark, saved).weights


def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = "trainer",
                        out_dir: str | None = None) -> DataFrame:
    """Read the log as a stream from a consumer group's latest commits, and commit after each micro-batch.

    Columns: topic, partition, offset, key, value, ts. Partitions without a commit start at their
    lowest offset; a commit past the end gives no rows. With the same ``out_dir``, a later call reads
    only what has arrived since.
    """
    out_dir = out_dir or run_dir(spark, f"resume_{group_id}")
    commits = tables.offset_commits(spark, tables_dir).filter(F.col("group_id") == group_id)
    starts = latest_commits(commits).select("topic", "partition", F.col("committed_offset").alias("start"))
    consume(from_offsets(_log_stream(spark, tables_dir), starts), group_id, out_dir)
    return read_consumed(spark, out_dir)


def replay_from_time(spark: SparkSession, tables_dir: str, start: Start = dt.datetime(2026, 11, 1, 6, tzinfo=dt.timezone.utc),
                     group_id: str = "replay", out_dir: str | None = None) -> DataFrame:
    """Read all topics as a stream again from a moment on, for example after a faulty release.

    ``start`` may also be ``"earliest"``, ``"latest"`` or ``{(topic, partition): offset}``. A moment
    means each partition's lowest offset whose record is not older; all records from there on follow,
    older ones too. Columns: topic, partition, offset, key, value, ts.
    """
    out_dir = out_dir or run_dir(spark, "replay")
    starts = start_offsets(tables.messages(spark, tables_dir), start)
    consume(from_offsets(_log_stream(spark, tables_dir), starts), group_id, out_dir)
    return read_consumed(spark, out_dir)


def stream_rejects_per_hour(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected and all records per topic and UTC hour with a rejected record: topic, hour, n_rejected, n_records.

    Late records correct the hours they belong to.
    """
    out_dir = out_dir or run_dir(spark, "rejects_per_hour")
    log_streams.hourly_rejects(_log_stream(spark, tables_dir), out_dir)
    return log_streams.read_hourly_rejects(spark, out_dir)


def deliver_in_order(spark: SparkSession, tables_dir: str, group_id: str = "in-order", out_dir: str | None = None,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Hand the records of all topics over in offset order, whatever order they arrive in, and commit how far it got.

    Columns: topic, partition, offset, batch_id (the record's place in its partition), key, value, ts. A run
    with the same ``out_dir`` goes on where the last one stopped.
    """
    out_dir = out_dir or run_dir(spark, "deliver_in_order")
    ordered_delivery.deliver(tables.stream_table(spark, tables_dir, "messages", max_files_per_trigger), group_id, out_dir)
    ordered_delivery.release_waiting(spark, group_id, out_dir)
    return ordered_delivery.read_delivered(spark, out_dir)


# Reference SQL (DuckDB dialect) of the final results of the streams above
# that do not score with a model (those are stated in ``plans.batches``).

def _log_sql(tail: str) -> str:
    from sentiflow.plans.message_log import RECORD_STATUS_CTE
    return RECORD_STATUS_CTE + tail


INGESTED_EXAMPLES_SQL = _log_sql("""
SELECT topic, "partition", "offset", position, text, label, label_id, ts FROM ex
""")

CLEAN_LOG_COPY_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, ts FROM messages
"""

TOPIC_RUNNING_COUNTS_SQL = _log_sql("""
SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE status <> 'ok') AS n_rejected,
       CAST(sum(n) AS BIGINT) AS n_examples
FROM rs GROUP BY topic
""")

# Latest commit per group and partition; rows tying on time and offset carry the
# same metadata in practice, and any of them is a right answer.
LATEST_COMMITS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY committed_at DESC, committed_offset DESC, metadata) AS rk
           FROM offset_commits)
SELECT group_id, topic, "partition", committed_offset, committed_at, metadata FROM c WHERE rk = 1
"""

RESUME_POINTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
b AS (SELECT topic, "partition", min("offset") AS log_start FROM r GROUP BY ALL),
c AS (SELECT topic, "partition", committed_offset,
             row_number() OVER (PARTITION BY topic, "partition"
                                ORDER BY committed_at DESC, committed_offset DESC) AS rk
      FROM offset_commits WHERE group_id = 'trainer'),
s AS (SELECT b.topic, b."partition", greatest(coalesce(c.committed_offset, b.log_start), b.log_start) AS start
      FROM b LEFT JOIN c ON b.topic = c.topic AND b."partition" = c."partition" AND c.rk = 1)
SELECT r.topic, r."partition", r."offset", r.key, r.value, r.ts
FROM r JOIN s ON r.topic = s.topic AND r."partition" = s."partition" WHERE r."offset" >= s.start
"""

REPLAYED_RECORDS_SQL = """
WITH s AS (SELECT topic, "partition", min("offset") AS start FROM messages
           WHERE ts >= TIMESTAMPTZ '2026-11-01 06:00:00+00' GROUP BY ALL)
SELECT DISTINCT ON (r.topic, r."partition", r."offset") r.topic, r."partition", r."offset", r.key, r.value, r.ts
FROM messages r JOIN s ON r.topic = s.topic AND r."partition" = s."partition" WHERE r."offset" >= s.start
"""

HOURLY_REJECTS_SQL = _log_sql("""
SELECT rs.topic, date_trunc('hour', m.ts) AS hour, count(*) FILTER (WHERE status <> 'ok') AS n_rejected,
       count(*) AS n_records
FROM rs JOIN (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages) m USING (topic, "partition", "offset")
GROUP BY ALL HAVING count(*) FILTER (WHERE status <> 'ok') > 0
""")

RECORDS_IN_ORDER_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM messages),
n AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM r)
SELECT topic, "partition", "offset", rn - 1 AS batch_id, key, value, ts FROM n
"""
