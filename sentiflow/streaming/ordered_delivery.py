"""Handing records over in offset order although they arrive in any order.

Each micro-batch joins the records that wait with those that arrived. What follows a
partition's next offset without a gap is handed over. Records behind a gap wait until it
is filled or, since logs also have offsets that will never come, until they have waited for
``patience`` or the input is known to be complete.

The state of a partition is its next offset, the gaps that were passed and the waiting records:
a record delivered again lies below the next offset, so no list of all records is needed.
Every step writes its results and the state under its number and a marker last. A step that was
cut short is repeated from the state before it and overwrites its own folders. Partitions are
scanned in ranges of offsets, so a partition with most of the records is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators import messages as msg
from sentiflow.operators.ordered import range_bucket, scan_in_order
from sentiflow.session import broadcast_if_small, children_with_marker, write_marker
from sentiflow.sources.tables import MESSAGES_SCHEMA
from sentiflow.streaming.log_streams import RECORD_COLUMNS
from sentiflow.streaming.runner import run_available

MARKER = "committed"
POSITIONS = "topic string, partition int, next long, delivered long"
GAPS = "topic string, partition int, first long, last long"
# Micro-batch b is step 2b, so that a final release fits between it and the next one.
STEPS_PER_BATCH = 2


def _steps(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in children_with_marker(spark, f"{out_dir}/state", MARKER))


def _state(spark: SparkSession, out_dir: str, step: int | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Positions, passed gaps and waiting records after a step."""
    waiting = spark.createDataFrame([], MESSAGES_SCHEMA).withColumn("arrived", F.lit(None).cast("timestamp"))
    if step is None:
        return spark.createDataFrame([], POSITIONS), spark.createDataFrame([], GAPS), waiting
    folder = f"{out_dir}/state/step={step}"
    return (spark.read.schema(POSITIONS).parquet(f"{folder}/positions"), spark.read.schema(GAPS).parquet(f"{folder}/gaps"),
            spark.read.schema(waiting.schema).parquet(f"{folder}/waiting"))


def _take_step(arrived: DataFrame, group_id: str, out_dir: str, step: int, waited_enough: Column) -> None:
    """Hand over what is in order after ``arrived`` records came, or waits behind a gap and has ``waited_enough``."""
    spark, key = arrived.sparkSession, msg.PARTITION_KEY
    earlier = [s for s in _steps(spark, out_dir) if s < step]
    positions, gaps, waiting = _state(spark, out_dir, earlier[-1] if earlier else None)
    at = broadcast_if_small(positions)
    new = arrived.select(*RECORD_COLUMNS, F.current_timestamp().alias("arrived")).join(at, key, "left")
    is_new = F.coalesce(F.col("offset") >= F.col("next"), F.lit(True))
    pool = waiting.unionByName(new.filter(is_new).select(*waiting.columns)).dropDuplicates(msg.RECORD_KEY)
    scanned = scan_in_order(pool, key, ["offset"], range_bucket("offset"), index="place", previous={"before": "offset"}).persist()
    try:
        # One row for each partition: the last record that need not wait for gaps before it.
        passed = scanned.filter(waited_enough).groupBy(*key).agg(F.max("offset").alias("passed"), F.max("place").alias("passed_place"))
        placed = scanned.join(broadcast_if_small(passed), key, "left").join(at, key, "left")
        next_offset, delivered = F.coalesce("next", F.lit(0)), F.coalesce("delivered", F.lit(0))
        # Without gaps, offsets rise in step with places.
        in_order = F.col("offset") - F.col("place") == F.coalesce(F.col("passed") - F.col("passed_place"), next_offset)
        ready = F.coalesce(F.col("offset") <= F.col("passed"), F.lit(False)) | in_order
        released, begin = placed.filter(ready), F.coalesce(F.col("before") + 1, next_offset)
        (released.select("topic", "partition", "offset", (delivered + F.col("place")).alias("batch_id"), "key", "value", "ts")
         .write.mode("overwrite").parquet(f"{out_dir}/records/step={step}"))
        late = new.filter(~is_new).join(gaps, [*(new[c] == gaps[c] for c in key), F.col("offset").between(F.col("first"), F.col("last"))], "left_semi")
        late.select(*RECORD_COLUMNS).dropDuplicates(msg.RECORD_KEY).write.mode("overwrite").parquet(f"{out_dir}/late/step={step}")
        folder = f"{out_dir}/state/step={step}"
        placed.filter(~ready).select(*waiting.columns).write.mode("overwrite").parquet(f"{folder}/waiting")
        (gaps.unionByName(released.filter(F.col("offset") > begin).select(*key, begin.alias("first"), (F.col("offset") - 1).alias("last")))
         .write.mode("overwrite").parquet(f"{folder}/gaps"))
        moved = released.groupBy(*key).agg((F.max("offset") + 1).alias("next"), F.count(F.lit(1)).alias("delivered"))
        (positions.unionByName(moved).groupBy(*key).agg(F.max("next").alias("next"), F.sum("delivered").alias("delivered"))
         .write.mode("overwrite").parquet(f"{folder}/positions"))
        (moved.select(F.lit(group_id).alias("group_id"), *key, F.col("next").alias("committed_offset"),
                      F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"))
         .write.mode("overwrite").parquet(f"{out_dir}/commits/step={step}"))
    finally:
        scanned.unpersist()
    write_marker(spark, f"{folder}/{MARKER}")


def deliver(source: DataFrame, group_id: str, out_dir: str, patience: str | None = None,
            continuous_every: str | None = None) -> StreamingQuery:
    """Hand each record of a log stream over once, in offset order within its partition, and commit after each micro-batch.

    ``patience`` (for example ``"10 minutes"``) is how long a record waits for lower offsets. Records that come
    after their place was passed go to ``out_dir/late``. Without it, gaps are passed by :func:`release_waiting` alone.
    """
    waited = F.lit(False) if patience is None else F.col("arrived") <= F.current_timestamp() - F.expr(f"INTERVAL {patience}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _take_step(batch, group_id, out_dir, STEPS_PER_BATCH * batch_id, waited)

    return run_available(source.writeStream.foreachBatch(handle), f"{out_dir}/_checkpoint", continuous_every=continuous_every)


def release_waiting(spark: SparkSession, group_id: str, out_dir: str) -> None:
    """Hand over all records that wait, once the input is complete and the stream has stopped."""
    done = _steps(spark, out_dir)
    if done and done[-1] % STEPS_PER_BATCH == 0:
        _take_step(spark.createDataFrame([], MESSAGES_SCHEMA), group_id, out_dir, done[-1] + 1, F.lit(True))


def read_delivered(spark: SparkSession, out_dir: str, first: int | None = None) -> DataFrame:
    """The records handed over so far with their place ``batch_id`` in each partition; only the ``first`` ones, if given."""
    steps = [f"{out_dir}/records/step={s}" for s in _steps(spark, out_dir)]
    schema = "topic string, partition int, offset long, batch_id long, key binary, value binary, ts timestamp"
    records = spark.read.schema(schema).parquet(*steps) if steps else spark.createDataFrame([], schema)
    return records if first is None else records.filter(F.col("batch_id") < first)
