"""Consumer offset commits against the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.ordered import scan_in_order

COMMIT_KEY = ["group_id", "topic", "partition"]

# Commits are ordered by time; a day of one group's commits on one partition is one scan bucket.
DAY_MICROS = 86_400_000_000


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit of each (group_id, topic, partition).

    Latest means greatest committed_at, ties to the greater committed_offset.
    Columns: group_id, topic, partition, committed_offset, committed_at, metadata.
    """
    order = F.struct("committed_at", "committed_offset")
    last = F.max_by(F.struct("committed_offset", "committed_at", "metadata"), order)
    return (commits.groupBy(*COMMIT_KEY).agg(last.alias("c"))
            .select(*COMMIT_KEY, "c.committed_offset", "c.committed_at", "c.metadata"))


def commits_with_previous(commits: DataFrame) -> DataFrame:
    """Distinct commits with the previous commit's offset of the same group and partition."""
    distinct = commits.dropDuplicates([*COMMIT_KEY, "committed_at", "committed_offset"])
    bucket = F.floor(F.unix_micros("committed_at") / F.lit(DAY_MICROS)).cast("long")
    return scan_in_order(distinct, COMMIT_KEY, ["committed_at", "committed_offset"], bucket,
                         previous={"prev_offset": "committed_offset"}, has_previous="has_prev")
