"""From raw documents to token ids: the stages of the corpus pipeline and a function that runs them.

Each stage takes the documents that the stage before it kept and returns a DataFrame,
which is written and read again before the next one. All but the last return the columns
of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import bpe
from sentiflow.llm.decontamination import benchmark_matches
from sentiflow.llm.line_dedup import drop_recurring_lines
from sentiflow.llm.near_dedup import near_duplicates
from sentiflow.llm.saved import saved
from sentiflow.llm.toxicity import fit_toxicity, toxicity
from sentiflow.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, judged by a model of the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(docs, model)["score"] < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    cleaned = drop_recurring_lines(docs)
    columns = [F.col("text") if c == "text" else F.char_length("text").cast("long").alias(c) if c == "n_chars"
               else F.col("record")[c].alias(c) for c in docs.columns]
    return cleaned.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("matches") == 0).select("record.*")


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document."""
    tokenizer = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return docs.select("doc_id", bpe.encoded(docs, tokenizer).alias("ids"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
