"""A state table of consumer offsets, merged from the commit stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators.commits import COMMIT_KEY
from sentiflow.session import children_with_marker, write_marker
from sentiflow.streaming.runner import run_available

STATE_COLUMNS = [*COMMIT_KEY, "committed_offset", "committed_at", "metadata"]
# Each version is ``v=<micro-batch id>/table`` with a ``committed`` marker folder beside it.
MARKER = "committed"


def _committed_versions(spark: SparkSession, state_dir: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in children_with_marker(spark, state_dir, MARKER)
            if n.startswith("v=")]


def _latest_version(spark: SparkSession, state_dir: str) -> int | None:
    done = _committed_versions(spark, state_dir)
    return max(done) if done else None


def _committed_below(spark: SparkSession, state_dir: str, below: int) -> int | None:
    older = [v for v in _committed_versions(spark, state_dir) if v < below]
    return max(older) if older else None


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest committed version of the state table."""
    v = _latest_version(spark, state_dir)
    if v is None:
        raise FileNotFoundError(f"no committed state under {state_dir}")
    return spark.read.parquet(f"{state_dir}/v={v}/table").select(*STATE_COLUMNS)


def merge_commits(source: DataFrame, state_dir: str, checkpoint: str,
                  continuous_every: str | None = None) -> StreamingQuery:
    """Upsert the latest commit of each (group_id, topic, partition) into a versioned table.

    A streaming aggregation keeps the latest commit per key (greatest
    committed_at, then committed_offset) in checkpointed state and emits the
    keys a micro-batch changed. Those rows replace their keys in the previous
    version; the result is written as version ``v=<micro-batch id>`` and marked
    committed last, so readers only see complete versions and a replayed
    micro-batch rewrites the same version.
    """
    spark = source.sparkSession
    order = F.struct("committed_at", "committed_offset")
    latest = source.groupBy(*COMMIT_KEY).agg(
        F.max_by(F.struct("committed_offset", "committed_at", "metadata"), order).alias("c"))
    latest = latest.select(*COMMIT_KEY, "c.committed_offset", "c.committed_at", "c.metadata")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = _committed_below(spark, state_dir, batch_id)
        updates = batch.select(*STATE_COLUMNS)
        if prev is None:
            merged = updates
        else:
            old = spark.read.parquet(f"{state_dir}/v={prev}/table").select(*STATE_COLUMNS)
            merged = old.join(updates.select(*COMMIT_KEY), COMMIT_KEY, "left_anti").unionByName(updates)
        target = f"{state_dir}/v={batch_id}"
        merged.write.mode("overwrite").parquet(f"{target}/table")
        write_marker(spark, f"{target}/{MARKER}")

    writer = latest.writeStream.outputMode("update").foreachBatch(handle)
    return run_available(writer, checkpoint, continuous_every=continuous_every)

