"""Fine-tuning a linear token classifier on the log as it arrives.

Every micro-batch is one Adam step. Its gradient is summed on the executors, so
no example reaches the driver, only the model-sized gradient. After the step the
weights, both moments and the step's log row are written to
``state_dir/update=<micro-batch id>/``, with a ``committed`` marker last.

The query's checkpoint decides which records a micro-batch holds, and its
de-duplication state drops copies, so every example is used exactly once in
whatever order its record arrives. A restart on the same checkpoint and state
folder goes on after the last finished update; a micro-batch that was cut short
starts again from the state before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentiflow.operators import messages as msg
from sentiflow.operators.encoding import encode_text
from sentiflow.operators.training import AdamState, adam_update, token_counts
from sentiflow.session import children_with_marker, write_marker
from sentiflow.settings import NUM_CLASSES
from sentiflow.streaming.log_streams import distinct_stream
from sentiflow.streaming.runner import run_available

MARKER = "committed"
# One row per update: the flattened (row-major) arrays, the number of Adam steps so far and the log.
STATE_SCHEMA = ("step long, n_classes int, weight array<double>, m array<double>, v array<double>, "
                "n long, lr double, loss double")
EXAMPLE_KEY = [*msg.RECORD_KEY, "position", "label_id"]


def initial_weights(weights: DataFrame, size: int, num_classes: int = NUM_CLASSES) -> np.ndarray:
    """Dense ids-by-classes weights of one model (missing rows are 0).

    The model's rows are gathered into three arrays by one aggregation, so a
    single row of model size reaches the driver.
    """
    w = np.zeros((size, num_classes))
    packed = weights.agg(F.collect_list("token_id").alias("t"), F.collect_list("class_id").alias("c"),
                         F.collect_list("weight").alias("w")).first()
    if packed is not None and packed.t:
        w[np.asarray(packed.t), np.asarray(packed.c)] = np.asarray(packed.w)
    return w


def _updates(spark: SparkSession, state_dir: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in children_with_marker(spark, state_dir, MARKER)
                  if n.startswith("update="))


def read_state(spark: SparkSession, state_dir: str, before: int | None = None) -> AdamState | None:
    """The state after the last finished update (with an id below ``before``, if given); None without one."""
    done = [u for u in _updates(spark, state_dir) if before is None or u < before]
    if not done:
        return None
    row = spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/update={done[-1]}/state").first()
    arrays = [np.asarray(a, dtype=np.float64).reshape(-1, row.n_classes) for a in (row.weight, row.m, row.v)]
    return AdamState(*arrays, step=int(row.step))


def read_update_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """Finished updates that used examples: step (from 1), n examples, lr, and loss before the update."""
    paths = [f"{state_dir}/update={u}/state" for u in _updates(spark, state_dir)]
    if not paths:
        return spark.createDataFrame([], "step long, n long, lr double, loss double")
    return (spark.read.schema(STATE_SCHEMA).parquet(*paths).filter(F.col("n") > 0)
            .select("step", "n", "lr", "loss"))


def train_stream(source: DataFrame, vocab: DataFrame, start: np.ndarray, state_dir: str, checkpoint: str,
                 lr: float, continuous_every: str | None = None) -> StreamingQuery:
    """Take one Adam step per micro-batch of log records, from weights ``start`` or the state reached so far."""
    spark = source.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        state = read_state(spark, state_dir, before=batch_id) or AdamState(start.copy())
        examples = msg.scoring_examples(msg.classify_records(batch))
        encoded = encode_text(examples.select(*EXAMPLE_KEY, "text"), vocab, keys=EXAMPLE_KEY)
        counts = token_counts(encoded, EXAMPLE_KEY).persist()
        try:
            n, loss = adam_update(counts, EXAMPLE_KEY, state, lr)
        finally:
            counts.unpersist()
        row = (state.step, state.weights.shape[1], state.weights.ravel().tolist(), state.m.ravel().tolist(),
               state.v.ravel().tolist(), n, lr, loss)
        folder = f"{state_dir}/update={batch_id}"
        spark.createDataFrame([row], STATE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/state")
        write_marker(spark, f"{folder}/{MARKER}")

    writer = distinct_stream(source).writeStream.foreachBatch(handle)
    return run_available(writer, checkpoint, continuous_every=continuous_every)
