"""An examples table keyed by example_id, partitioned by split, updated by upserts.

The table is append-only: every merge writes one new delta folder
``delta=<sortable id>/split=<s>/`` holding the incoming rows (one per
example_id). Readers keep, for each example_id, the row of the newest delta.
Nothing is ever deleted or rewritten, so a failed merge leaves the table as it
was, a repeated merge changes no visible row, and the cost of a merge follows
the size of the delivery, not of the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = ["example_id", "split", "text", "label", "label_id"]


def _delta_id() -> str:
    """Sortable, unique id of a delta: microseconds since the epoch, then a random suffix."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:12]}"


def read_examples(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of the table: for each example_id the row of its newest delta."""
    rows = spark.read.option("basePath", table_path).parquet(table_path)
    rows = rows.withColumn("delta", F.col("delta").cast("string"))
    latest = rows.groupBy("example_id").agg(
        F.max_by(F.struct(*[c for c in COLUMNS if c != "example_id"]), F.col("delta")).alias("r"))
    return latest.select("example_id", "r.split", "r.text", "r.label", "r.label_id")


def merge_examples(spark: SparkSession, incoming: DataFrame, table_path: str) -> None:
    """Upsert ``incoming`` rows into the table at ``table_path`` (created when missing)."""
    new = incoming.select(*COLUMNS).dropDuplicates(["example_id"])
    target = f"{table_path.rstrip('/')}/delta={_delta_id()}"
    # Every task writes its own files into the split folders, so a split holding
    # most of the rows is still written in parallel.
    new.write.mode("errorifexists").partitionBy("split").parquet(target)
