"""Consumer groups: how far behind they are, and which of their commits are wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import commits as cm
from sentiflow.operators import messages as msg
from sentiflow.operators.ordered import DEFAULT_BUCKET_WIDTH
from sentiflow.sources import tables


def consumer_lag(spark: SparkSession, tables_dir: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """How far each consumer group is behind the end of each partition it reads.

    Columns: group_id, topic, partition, committed_offset, log_end, lag, remaining.
    Records are counted once per offset range of ``width``; a group's remaining
    records are the counts of the ranges above its resume point plus the records
    at or above that point in its own range, so no record is paired with every
    group that reads its partition.
    """
    records = msg.distinct_records(tables.messages(spark, tables_dir)).select("topic", "partition", "offset")
    records = records.withColumn("_r", F.floor(F.col("offset") / F.lit(width)).cast("long"))
    per_range = records.groupBy("topic", "partition", "_r").agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    bounds = per_range.groupBy("topic", "partition").agg(
        F.min("_lo").alias("log_start"), (F.max("_hi") + 1).alias("log_end"))
    latest = cm.latest_commits(tables.offset_commits(spark, tables_dir))
    lag = latest.join(bounds, ["topic", "partition"], "inner")
    lag = lag.withColumn("_from", F.greatest("committed_offset", "log_start"))
    lag = lag.withColumn("_fr", F.floor(F.col("_from") / F.lit(width)).cast("long"))
    above = (lag.select(*cm.COMMIT_KEY, "_fr").join(per_range, ["topic", "partition"], "inner")
             .filter(F.col("_r") > F.col("_fr"))
             .groupBy(*cm.COMMIT_KEY).agg(F.sum("_n").alias("_above")))
    inside = (records.join(lag.select(*cm.COMMIT_KEY, "_from", F.col("_fr").alias("_r")),
                           ["topic", "partition", "_r"], "inner")
              .filter(F.col("offset") >= F.col("_from"))
              .groupBy(*cm.COMMIT_KEY).agg(F.count(F.lit(1)).alias("_inside")))
    out = lag.join(above, cm.COMMIT_KEY, "left").join(inside, cm.COMMIT_KEY, "left")
    remaining = F.coalesce(F.col("_above"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
    return out.select(
        *cm.COMMIT_KEY, "committed_offset", "log_end",
        F.greatest(F.col("log_end") - F.col("_from"), F.lit(0)).cast("long").alias("lag"),
        remaining.cast("long").alias("remaining"))


def commit_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that point past the log end, below the log start, or move backwards.

    Columns: group_id, topic, partition, committed_at, committed_offset, kind.
    """
    records = msg.distinct_records(tables.messages(spark, tables_dir)).select("topic", "partition", "offset")
    bounds = msg.partition_bounds(records)
    scanned = cm.commits_with_previous(tables.offset_commits(spark, tables_dir))
    j = scanned.join(bounds, ["topic", "partition"], "inner")
    kind = (F.when(F.col("committed_offset") > F.col("log_end"), F.lit("past_end"))
            .when(F.col("committed_offset") < F.col("log_start"), F.lit("below_start"))
            .when(F.col("has_prev") & (F.col("committed_offset") < F.col("prev_offset")), F.lit("backwards")))
    return (j.withColumn("kind", kind).filter(F.col("kind").isNotNull())
            .select(*cm.COMMIT_KEY, "committed_at", "committed_offset", "kind"))


# Reference SQL (DuckDB dialect) of the consumer jobs above.

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
b AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM r GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rk
      FROM offset_commits),
j AS (SELECT c.group_id, c.topic, c."partition", c.committed_offset, b.log_end,
             greatest(c.committed_offset, b.log_start) AS f
      FROM c JOIN b ON c.topic = b.topic AND c."partition" = b."partition" WHERE c.rk = 1)
SELECT group_id, topic, "partition", committed_offset, log_end, greatest(log_end - f, 0) AS lag,
       (SELECT count(*) FROM r WHERE r.topic = j.topic AND r."partition" = j."partition"
                                 AND r."offset" >= j.f) AS remaining
FROM j
"""

COMMIT_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset" FROM messages),
b AS (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM r GROUP BY ALL),
c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, committed_offset FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                            ORDER BY committed_at, committed_offset) AS prev FROM c),
k AS (SELECT l.*, CASE WHEN committed_offset > log_end THEN 'past_end'
                       WHEN committed_offset < log_start THEN 'below_start'
                       WHEN committed_offset < prev THEN 'backwards' END AS kind
      FROM l JOIN b ON l.topic = b.topic AND l."partition" = b."partition")
SELECT group_id, topic, "partition", committed_at, committed_offset, kind FROM k WHERE kind IS NOT NULL
"""
