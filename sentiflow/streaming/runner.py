"""Starting streaming queries: run to the end of the available input, or keep running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str,
                  path: str | None = None, continuous_every: str | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint.

    By default all available input is processed and the query stops; it raises
    when the query fails. With
    ``continuous_every`` (a processing-time interval such as ``"30 seconds"``)
    the query keeps running and is returned at once; the caller stops it with
    ``StreamingQuery.stop()``, and a later start from the same checkpoint
    resumes where it stopped.
    """
    w = writer.option("checkpointLocation", checkpoint)
    if continuous_every:
        w = w.trigger(processingTime=continuous_every)
        return w.start(path) if path else w.start()
    w = w.trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; a repeated micro-batch overwrites its own folder."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
