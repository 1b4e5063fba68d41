"""Intermediate tables in the cluster's shared folder, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.session import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared folder and read it back.

    Later steps then start from files that every executor can reach, so losing an
    executor never repeats the work before this point.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of ``df`` (all when it has fewer): those whose key has a small hash, the same in every run."""
    n, parts = df.count(), 1 << 40
    return df if n <= size else df.where(F.pmod(F.xxhash64(key), F.lit(parts)) < F.lit(parts * size // n))
