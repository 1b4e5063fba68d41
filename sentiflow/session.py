"""Session helpers: shared working folders and size-checked broadcasts."""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Small sides of a join are broadcast only when their row count is at most this.
BROADCAST_MAX_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, state and intermediate tables go here, never to a
    machine-local temporary folder, so that they survive the loss of an executor.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job inside the shared folder."""
    return f"{shared_dir(spark)}/sentiflow/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder inside the shared folder and read it back, so that later steps start from there."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it has at most ``max_rows`` rows.

    Above the bound the DataFrame is returned unmarked and the planner falls back
    to a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def _files_under(spark: SparkSession, path: str) -> list[str] | None:
    """Paths of the visible files below ``path`` (listed on the driver, no job); None if missing."""
    try:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    except AnalysisException:
        return None
    return list(found.inputFiles())


def _without_scheme(path: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", path).strip("/")


def _relative(root: str, file_path: str) -> str:
    """The part of ``file_path`` below folder ``root``, whatever URI form either uses."""
    root_tail = _without_scheme(root)
    full = _without_scheme(file_path)
    i = full.find(root_tail)
    return full[i + len(root_tail):].lstrip("/") if i >= 0 else full


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible file."""
    files = _files_under(spark, path)
    return bool(files)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` that hold files (empty when missing)."""
    files = _files_under(spark, path) or []
    return sorted({_relative(path, f).split("/", 1)[0] for f in files})


def children_with_marker(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Names of the folders directly inside ``path`` that contain the commit marker ``marker``.

    One listing of the whole folder answers the question for every child.
    """
    names = set()
    for f in _files_under(spark, path) or []:
        parts = _relative(path, f).split("/")
        if len(parts) >= 3 and parts[1] == marker:
            names.add(parts[0])
    return sorted(names)


def write_marker(spark: SparkSession, path: str) -> None:
    """Write a commit marker (a one-line folder), the last step of a commit."""
    spark.createDataFrame([("committed",)], "value string").coalesce(1).write.mode("overwrite").text(path)
