"""Exact de-duplication that takes frequent texts out of the shuffle.

A Misra-Gries summary per partition finds the digests that may be frequent. Their
groups are then counted exactly, and the resulting winners, at most ``counters``
rows, are broadcast, so the copies of a frequent text are settled where they lie.
All other digests occur in at most about ``2 / counters`` of the rows and go
through an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.llm.saved import saved
from sentiflow.sources.tables import read_table

COUNTERS = 10_000


def misra_gries(held: pd.Series, new: pd.Series, counters: int) -> pd.Series:
    """Add the counts ``new`` to the summary ``held``, keeping at most ``counters`` entries.

    When there are more, the largest count that does not fit is taken off all of
    them. A count is then too low by at most ``total / (counters + 1)``.
    """
    both = held.add(new, fill_value=0)
    if len(both) > counters:
        both = both - np.partition(both.to_numpy(), -counters - 1)[-counters - 1]
        both = both[both > 0]
    return both


def _frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, with every digest that has over ``2 / counters`` of the rows."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.Series(dtype="float64")
        for batch in batches:
            found = batch.column("digest").value_counts()
            held = misra_gries(held, pd.Series(found.field("counts").to_numpy(), index=found.field("values").to_pylist()),
                               counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(held.index), pa.binary()),
                                          pa.array(held.to_numpy().astype("int64"))], ["digest", "n"])

    parts = digests.select("digest").mapInArrow(summarize, "digest binary, n long")
    # The summaries' counts add up to at most the number of rows, so no more than ``counters`` digests reach this share.
    return (parts.groupBy("digest").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= digests.count() / counters).select("digest"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, digest`` (SHA-256 of the text).

    Rows with the same text form a group, whose largest id stays. A null text counts
    as the empty text. A null id is smaller than any other; a group without any id
    keeps all its rows. Rows that repeat the id that stays are the same document and
    stay too. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = saved(docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest")),
                    "text-digests")
    frequent = (digests.join(F.broadcast(_frequent_digests(digests, counters)), "digest")
                .groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                .where("group_size > 1"))
    winners = F.broadcast(saved(frequent, "frequent-texts"))
    group = Window.partitionBy("digest")
    settled = digests.join(winners, "digest")
    others = (digests.join(winners, "digest", "left_anti")
              .select("*", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")))
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"]
    return settled.select(*columns).unionByName(others.select(*columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another one, and which row of each group stays."""
    found = exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
