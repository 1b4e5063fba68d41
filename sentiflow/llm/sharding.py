"""A uniformly random order of a table, written as shards, by a two-pass external shuffle.

Pass one scatters the rows into buckets by a seeded hash; there are enough buckets
that each fits in memory. Pass two gives the rows of each bucket their places by a
Fisher-Yates shuffle and writes them. Buckets follow one another in the final order,
so a shard is a run of whole buckets but for its ends, and is written as a few files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.session import run_dir
from sentiflow.sources.tables import read_table

BUCKET_BYTES = 64 << 20


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a text (0 for null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shuffled_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 17, id_col: str = "doc_id",
                          text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` to ``path`` in random order, in ``n_shards`` shards whose row counts differ by one at most.

    The table at ``path`` has the columns ``shard``, ``slot`` (the row's place in its
    shard, from 0 without gaps) and ``record`` (the input row, with all its columns).
    The order depends on the seed, the ids, the texts and ``bucket_bytes`` only.
    Nulls, empty texts and repeated rows are rows like any other. An empty table
    gives an empty table. A bucket is sorted and passed on in batches, so one that many
    equal rows have made too large slows its task but does not fill its memory.
    """
    spark = docs.sparkSession
    total = docs.select(text_bytes(text_col).alias("b")).agg(F.sum("b"), F.count("*")).first()
    n_rows, n_buckets = total[1], max(1, -(-(total[0] or 0) // bucket_bytes))
    mixed = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))
    rows = docs.select(F.struct("*").alias("record"), mixed.alias("mixed"))
    rows = rows.withColumn("bucket", F.pmod("mixed", F.lit(n_buckets)).cast("int"))
    # One number per bucket comes to the driver.
    sizes = np.zeros(n_buckets, "int64")
    for bucket, n in rows.groupBy("bucket").count().collect():
        sizes[bucket] = n
    layout = spark.sparkContext.broadcast((sizes, np.cumsum(sizes) - sizes))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, starts = layout.value
        now, places = -1, np.zeros(0, "int64")
        for batch in batches:
            found = []
            for bucket, n in zip(*np.unique(batch.column("bucket").to_numpy(), return_counts=True), strict=True):
                if bucket != now:
                    # NumPy's permutation is a Fisher-Yates shuffle.
                    now, places = bucket, starts[bucket] + np.random.default_rng([seed, bucket]).permutation(sizes[bucket])
                found.append(places[:n])
                places = places[n:]
            at = np.concatenate(found) if found else places[:0]
            shard = ((at + 1) * n_shards - 1) // n_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("record"), pa.array(shard.astype("int32")), pa.array(at - shard * n_rows // n_shards)],
                ["record", "shard", "slot"])

    placed = (rows.repartitionById(n_buckets, F.col("bucket"))
              .sortWithinPartitions("bucket", "mixed", f"record.{id_col}")
              .mapInArrow(place, T.StructType([rows.schema["record"]]).add("shard", "integer").add("slot", "long")))
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, record_type: T.StructType) -> DataFrame:
    """The shards written to ``path``; ``record_type`` is the schema of the table that was written."""
    return spark.read.schema(T.StructType().add("record", record_type).add("slot", "long").add("shard", "integer")).parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards and report where each one lies."""
    docs = read_table(spark, tables_dir, "documents")
    path = run_dir(spark, "shards")
    write_shuffled_shards(docs, path, n_shards=8)
    written = read_shards(spark, path, docs.schema)
    return written.select(
        "record.doc_id", text_bytes("record.text").alias("size"),
        F.crc32(F.coalesce("record.text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
