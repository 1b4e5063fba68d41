"""Streams over the message log: ingest, clean copy, running counts, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.functions.payload import STATUS_OK
from sentiflow.operators import messages as msg
from sentiflow.session import list_names
from sentiflow.streaming.runner import run_available, write_batch

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "ts"]


def distinct_stream(source: DataFrame) -> DataFrame:
    """Keep the first arrival of each (topic, partition, offset).

    The keys seen so far live in the checkpointed state store, so copies that
    arrive in later micro-batches, or again after a restart, are dropped. Log
    records have no bounded lateness, so no watermark prunes this state; use a
    RocksDB state store for large logs.
    """
    return source.dropDuplicates(msg.RECORD_KEY)


def ingest(source: DataFrame, out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Validate and unpack the log into ``out_dir/examples`` and ``out_dir/rejects``.

    Each micro-batch writes its own folders (overwritten if the micro-batch is
    replayed), and the query's checkpoint and de-duplication state make a
    restart continue where it stopped.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        c = msg.classify_records(batch).persist()
        try:
            write_batch(msg.unpack_examples(c), f"{out_dir}/examples", batch_id)
            write_batch(msg.rejects(c), f"{out_dir}/rejects", batch_id)
        finally:
            c.unpersist()

    writer = distinct_stream(source).writeStream.foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def clean_copy(source: DataFrame, out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Append each distinct record once to a Parquet table partitioned by topic.

    The file sink commits every micro-batch in its own log, so a restart or a
    replayed micro-batch adds no row.
    """
    writer = (distinct_stream(source).select(*RECORD_COLUMNS).writeStream
              .format("parquet").partitionBy("topic").outputMode("append"))
    return run_available(writer, f"{out_dir}/_checkpoint", path=f"{out_dir}/table",
                         continuous_every=continuous_every)


def topic_counts(source: DataFrame, out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Running records, rejected records and accepted examples per topic.

    The counts are a streaming aggregation whose state is checkpointed; every
    micro-batch writes the complete, current table to its own folder.
    """
    c = msg.classify_records(distinct_stream(source))
    counts = c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum((F.col("status") != STATUS_OK).cast("long")).alias("n_rejected"),
        F.sum(F.col("n_examples").cast("long")).alias("n_examples"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/snapshots", batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def hourly_counts(source: DataFrame, out_dir: str, delay: str = "1 hour",
                  continuous_every: str | None = None) -> StreamingQuery:
    """Records per topic and UTC hour of create time, emitted once per hour.

    A watermark of ``delay`` behind the latest create time closes an hour; records
    arriving after their hour closed are dropped. Spark judges lateness against
    the watermark reached by the previous micro-batch, so a record counts as late
    from the micro-batch after the one that moved the watermark past its hour.
    Copies of a record within the watermark count once.
    """
    w = (source.withWatermark("ts", delay)
         .dropDuplicatesWithinWatermark(msg.RECORD_KEY)
         .groupBy("topic", F.window("ts", "1 hour").alias("w"))
         .agg(F.count(F.lit(1)).alias("n_records"))
         .select("topic", F.col("w.start").alias("hour"), "n_records"))
    writer = w.writeStream.format("parquet").outputMode("append")
    return run_available(writer, f"{out_dir}/_checkpoint", path=f"{out_dir}/table",
                         continuous_every=continuous_every)


def hourly_rejects(source: DataFrame, out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Rejected and all records per topic and UTC hour of create time, corrected when late records arrive.

    The counts stay in the checkpointed state. Every micro-batch writes the hours it changed to
    its own folder; :func:`read_hourly_rejects` gives the newest row of each hour.
    """
    c = msg.classify_records(distinct_stream(source))
    counts = c.groupBy("topic", F.window("ts", "1 hour").alias("w")).agg(
        F.count_if(F.col("status") != STATUS_OK).alias("n_rejected"), F.count(F.lit(1)).alias("n_records"),
        F.max("ts").alias("last_ts"))
    counts = counts.select("topic", F.col("w.start").alias("hour"), "n_rejected", "n_records", "last_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/changes", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def read_hourly_rejects(spark: SparkSession, out_dir: str, delay: str | None = None) -> DataFrame:
    """Current counts of the hours with a rejected record: topic, hour, n_rejected, n_records.

    With ``delay`` (such as ``"1 hour"``) an hour shows once the newest record is that much later than
    its end, so alerts on a running stream do not judge half an hour's records.
    """
    changes = spark.read.parquet(f"{out_dir}/changes")
    newest = changes.groupBy("topic", "hour").agg(
        F.max_by(F.struct("n_rejected", "n_records"), "batch_id").alias("c"))
    if delay is not None:
        closed = changes.agg((F.max("last_ts") - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        newest = newest.join(F.broadcast(closed), F.col("hour") + F.expr("INTERVAL 1 HOUR") <= F.col("watermark"))
    return newest.select("topic", "hour", "c.*").filter(F.col("n_rejected") > 0)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The folder of the highest micro-batch id under ``root``."""
    ids = [int(n.split("=", 1)[1]) for n in list_names(spark, root) if n.startswith("batch_id=")]
    if not ids:
        raise FileNotFoundError(f"no snapshot under {root}")
    return spark.read.parquet(f"{root}/batch_id={max(ids)}")
