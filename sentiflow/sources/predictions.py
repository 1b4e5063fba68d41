"""Prediction files: CSV with the header ``,gt,pred`` and a row index from 0."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_predictions_csv(df: DataFrame, path: str, index: str = "row_idx", files: int | None = None) -> None:
    """Write ``(index, gt, pred)`` as CSV whose header is ``,gt,pred``.

    Rows are range-partitioned on the index and sorted inside each file, so the
    files in name order hold the rows in index order; each file has the header. Without
    ``files`` their number follows the amount of data.
    """
    out = df.select(F.col(index).alias(""), "gt", "pred")
    out = out.repartitionByRange(files, F.col("")) if files else out.repartitionByRange(F.col(""))
    (out.sortWithinPartitions(F.col("")).write.mode("errorifexists")
     .option("header", True).option("emptyValue", "").csv(path))
