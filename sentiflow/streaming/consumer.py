"""A consumer group over the message log: start offsets, delivered records and commits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators import messages as msg
from sentiflow.session import broadcast_if_small
from sentiflow.streaming.log_streams import RECORD_COLUMNS, distinct_stream
from sentiflow.streaming.runner import run_available, write_batch

# "earliest", "latest", a moment, or an offset for each (topic, partition).
Start = str | dt.datetime | dict[tuple[str, int], int]


def start_offsets(records: DataFrame, start: Start) -> DataFrame:
    """Where a reader of each partition begins: topic, partition, start.

    A moment gives the lowest offset whose ``ts`` is not before it, or the partition's end if there
    is none. Partitions left out of the result are read from their lowest offset.
    """
    if isinstance(start, dict):
        rows = [(topic, partition, offset) for (topic, partition), offset in start.items()]
        return records.sparkSession.createDataFrame(rows, "topic string, partition int, start long")
    end = F.max("offset") + 1
    if isinstance(start, dt.datetime):
        first = F.coalesce(F.min(F.when(F.col("ts") >= F.lit(start), F.col("offset"))), end)
    elif start in ("earliest", "latest"):
        first = end if start == "latest" else F.min("offset")
    else:
        raise ValueError(f"start must be 'earliest', 'latest', a datetime or offsets, not {start!r}")
    return records.groupBy(*msg.PARTITION_KEY).agg(first.alias("start"))


def from_offsets(source: DataFrame, starts: DataFrame) -> DataFrame:
    """The records of a stream at or above their partition's ``start``."""
    joined = source.join(broadcast_if_small(starts), msg.PARTITION_KEY, "left")
    return joined.filter(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")


def consume(source: DataFrame, group_id: str, out_dir: str, continuous_every: str | None = None) -> StreamingQuery:
    """Deliver each record once to ``out_dir/records`` and commit offsets after every micro-batch.

    Commits go to ``out_dir/commits`` with the columns of the commit table: one row per partition of
    the micro-batch, with the offset after the highest one delivered. They are written after the
    records, so a commit never covers a record that was not delivered in a partition read in order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            write_batch(b.select(*RECORD_COLUMNS), f"{out_dir}/records", batch_id)
            commits = b.groupBy(*msg.PARTITION_KEY).agg((F.max("offset") + 1).alias("committed_offset"))
            write_batch(commits.select(F.lit(group_id).alias("group_id"), "*", F.current_timestamp().alias("committed_at"),
                                       F.lit(None).cast("string").alias("metadata")), f"{out_dir}/commits", batch_id)
        finally:
            b.unpersist()

    writer = distinct_stream(source).writeStream.foreachBatch(handle)
    return run_available(writer, f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def read_consumed(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records delivered so far."""
    return spark.read.parquet(f"{out_dir}/records").select(*RECORD_COLUMNS)
