"""The message log: records, their payloads and per-partition order.

A record is identified by ``(topic, partition, offset)``; the log may hold the
same record more than once, so every job starts from :func:`distinct_records`.
Order-dependent jobs (gaps, retries, late records, batch numbering) use the
bucketed scan of :mod:`sentiflow.operators.ordered`, so a hot partition is split
into bounded offset ranges instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.payload import is_accepted, with_payload
from sentiflow.functions.text import valid_class
from sentiflow.operators.ordered import DEFAULT_BUCKET_WIDTH, range_bucket, scan_in_order

RECORD_KEY = ["topic", "partition", "offset"]
PARTITION_KEY = ["topic", "partition"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies of a record are identical."""
    return df.dropDuplicates(RECORD_KEY)


def in_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.filter(F.col("topic") == F.lit(topic))


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``status``, ``n_examples`` and the parsed arrays to each record."""
    return with_payload(records)


def unpack_examples(classified: DataFrame) -> DataFrame:
    """One row per array position of accepted records.

    Columns: topic, partition, offset, position, text, label, label_id, ts.
    Records with empty arrays give no rows.
    """
    # Exploding a null array gives no rows, so rejected records drop out inside the
    # generator instead of through a filter on the status, which the optimizer
    # would push below the projection and evaluate a second time.
    zipped_arrays = F.when(is_accepted(), F.arrays_zip("sentences", "labels", "label_ids"))
    zipped = classified.select(*RECORD_KEY, "ts",
                               F.posexplode(zipped_arrays).alias("position", "e"))
    return zipped.select(*RECORD_KEY, F.col("position").cast("int").alias("position"),
                         F.col("e.sentences").alias("text"), F.col("e.labels").alias("label"),
                         F.col("e.label_ids").alias("label_id"), "ts")


def scoring_examples(classified: DataFrame) -> DataFrame:
    """Unpacked examples ready for a model: known class ids only, null text as empty."""
    ex = unpack_examples(classified).filter(valid_class("label_id"))
    return ex.withColumn("text", F.coalesce(F.col("text"), F.lit("")))


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason: topic, partition, offset, reason."""
    reason = F.when(~is_accepted(), F.array(F.col("status")))
    return classified.select(*RECORD_KEY, F.explode(reason).alias("reason"))


def decode_key(key: str = "key"):
    """The message key as text (null stays null)."""
    return F.col(key).cast("string")


def batch_number(key: str = "key"):
    """The message key read as an ASCII decimal batch number, null if it is not one or exceeds 64 bits."""
    text = F.col(key).cast("string")
    return F.when(text.rlike(r"^[0-9]+\z"), F.regexp_replace(text, "^0+(?=[0-9])", "").try_cast("long"))


def with_prev_record(records: DataFrame, cols: dict[str, str], has_previous: str = "has_prev",
                     width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add the previous distinct record's columns within each partition of each topic."""
    return scan_in_order(records, PARTITION_KEY, ["offset"], range_bucket("offset", width),
                         previous=cols, has_previous=has_previous)


def number_records(records: DataFrame, out: str = "batch_id",
                   width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Dense 0-based position of each distinct record within its partition, in offset order."""
    return scan_in_order(records, PARTITION_KEY, ["offset"], range_bucket("offset", width), index=out)


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): log_start (lowest offset), log_end (highest + 1), n_records."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end"),
        F.count(F.lit(1)).alias("n_records"))
