"""Scans in a fixed order within groups, without sending a whole group to one task.

A window over ``partitionBy(group).orderBy(order)`` sorts each group inside a
single task, so a hot group (say, one log partition holding a third of all
records) becomes one huge task. The scan here splits every group into ordered
buckets of bounded size:

1. rows get a bucket id that never decreases along the order (an offset range,
   an id range, or the high bits of a hash order key);
2. a window inside each (group, bucket) gives the local results;
3. one summary row per (group, bucket) carries its count, last row and maxima;
   a window over these summaries (a small table) gives what precedes each bucket;
4. the summaries are joined back and combined with the local results.

It gives the dense position of every row, the previous row's values and running
maxima over the rows before, exactly as a single window would.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket stay below this for range buckets over unique integer keys.
DEFAULT_BUCKET_WIDTH = 1 << 20


def range_bucket(order_col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integer order key: consecutive ranges of ``width`` values."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def with_quantile_bucket(df: DataFrame, order_col: str, out: str,
                         target_rows: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add bucket ``out`` of a unique number, cut at quantiles so that a bucket has about ``target_rows`` rows.

    Quantiles follow the rows, not the range of the numbers, so a few far ones leave the rest spread
    out. ``df`` is read once to count it and, above ``target_rows`` rows, once for the quantiles.
    """
    buckets = math.ceil(df.count() / target_rows)
    if buckets <= 1:
        return df.withColumn(out, F.lit(0.0))
    cuts = df.approxQuantile(order_col, [i / buckets for i in range(1, buckets)], 0.25 / buckets)
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=out).transform(df)


def hash_bucket(hash_col: str, bits: int = 20) -> Column:
    """Bucket of a 64-bit hash order key: its top ``bits`` bits (order preserving)."""
    return F.shiftright(F.col(hash_col), 64 - bits)


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    *,
    index: str | None = None,
    previous: dict[str, str] | None = None,
    has_previous: str | None = None,
    max_before: dict[str, str] | None = None,
) -> DataFrame:
    """Order-dependent columns within each group of ``keys``.

    ``order`` must be unique within a group and ``bucket`` must not decrease
    along it. ``keys`` and ``bucket`` must be non-null (the tables promise it
    for every key used here); rows with a null there are left out.

    * ``index``: name of a 0-based dense position column.
    * ``previous``: ``{out: col}``, the value of ``col`` on the previous row.
    * ``has_previous``: name of a flag column, true when a previous row exists.
    * ``max_before``: ``{out: col}``, the greatest ``col`` over all earlier rows.
    """
    keys = list(keys)
    order = list(order)
    previous = dict(previous or {})
    max_before = dict(max_before or {})

    # Keys and buckets are required to be non-null. Stating it on the shared input
    # gives both branches the same filters, so the optimizer infers none that
    # would make them differ, and Spark computes the input once.
    b = df.withColumn("_bucket", bucket)
    b = b.filter(F.col("_bucket").isNotNull())
    for k in keys:
        b = b.filter(F.col(k).isNotNull())
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(local))
    for out, c in previous.items():
        b = b.withColumn(f"_lag_{out}", F.lag(c).over(local))
    earlier = local.rowsBetween(Window.unboundedPreceding, -1)
    for out, c in max_before.items():
        b = b.withColumn(f"_lmax_{out}", F.max(c).over(earlier))

    # The summary reads the window's output, which is already partitioned by
    # (keys, bucket): it needs no exchange of its own, and both branches share
    # the one exchange, so the input is computed once.
    aggs = [F.max("_rn").alias("_n")]
    if previous:
        last = F.struct(*[F.col(c).alias(out) for out, c in previous.items()])
        order_key = F.struct(*order)
        aggs.append(F.max_by(last, order_key).alias("_last"))
    for out, c in max_before.items():
        aggs.append(F.max(c).alias(f"_bmax_{out}"))
    summary = b.groupBy(*keys, "_bucket").agg(*aggs)

    across = Window.partitionBy(*keys).orderBy("_bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, "_bucket",
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before")]
    if previous:
        cols.append(F.lag("_last").over(across).alias("_prev_last"))
    for out in max_before:
        cols.append(F.max(f"_bmax_{out}").over(before).alias(f"_pmax_{out}"))
    summary = summary.select(*cols)

    # The summary is usually broadcast (checked at run time by adaptive
    # execution); when it is too large the join is sort-merge, and since the rows
    # are already partitioned by (keys, bucket) only the summary is shuffled.
    j = b.join(summary, on=[*keys, "_bucket"], how="left")
    first_in_bucket = F.col("_rn") == 1
    # The coalesce keeps later filters on the results from turning the outer join
    # into an inner one, which would add inferred filters to one branch only and
    # keep the two branches' shared input from being reused.
    if index:
        j = j.withColumn(index, (F.col("_rn") - 1 + F.coalesce(F.col("_n_before"), F.lit(0))).cast("long"))
    for out in previous:
        j = j.withColumn(out, F.when(first_in_bucket, F.col("_prev_last")[out])
                         .otherwise(F.col(f"_lag_{out}")))
    if has_previous:
        j = j.withColumn(has_previous, ~first_in_bucket | F.col("_prev_last").isNotNull()
                         if previous else (F.col("_rn") - 1 + F.col("_n_before")) > 0)
    for out in max_before:
        j = j.withColumn(out, F.greatest(F.col(f"_lmax_{out}"), F.col(f"_pmax_{out}")))
    drop = ["_bucket", "_rn", "_n_before", "_prev_last"]
    drop += [f"_lag_{o}" for o in previous] + [f"_lmax_{o}" for o in max_before]
    drop += [f"_pmax_{o}" for o in max_before]
    return j.drop(*drop)
