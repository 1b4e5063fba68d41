"""Input tables, one Parquet dataset per name inside a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("example_id", T.LongType()),
    T.StructField("split", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("label_id", T.IntegerType()),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
])

COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])

VOCAB_SCHEMA = T.StructType([
    T.StructField("token_id", T.IntegerType()),
    T.StructField("token", T.StringType()),
    T.StructField("kind", T.StringType()),
])

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("token_id", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
])

SCHEMAS = {
    "feedback": FEEDBACK_SCHEMA,
    "messages": MESSAGES_SCHEMA,
    "offset_commits": COMMITS_SCHEMA,
    "vocab": VOCAB_SCHEMA,
    "weights": WEIGHTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feedback")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def offset_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")


def vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vocab")


def weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weights")


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream, whether it is one file or a folder of part files.

    Part files that appear in a folder are picked up. ``max_files_per_trigger`` bounds the
    work of one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A file stream takes a single file only through a pattern.
    return reader.parquet(table_path(tables_dir, f"[{name[0]}]{name[1:]}"))
