"""A log partition that several producers append to at the same time, each batch exactly once.

A producer first writes its records under a name of their own, which no reader looks at. It then
adds a manifest that gives them the offsets after the last manifest's. Manifests are numbered, and only one
producer can create each number; the others try the next one. So offsets have neither gaps
nor repeats, and a producer that fails before its manifest leaves no trace in the log.

A publication has a name. Publishing under a name that the log has already changes nothing, so
a run can be repeated after any failure.
"""

from __future__ import annotations

import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.batching import index_rows
from sentiflow.session import list_names
from sentiflow.sources.message_log import encode_batches

MANIFEST = "number long, publication string, folder string, first long, records long"
# Local file systems cannot refuse to replace a file, so producers of one application take turns there.
_TURN = threading.Lock()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text at once; False if it exists."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    target, part = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}-{uuid.uuid4().hex}.part"))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    out = target.getFileSystem(conf).create(part, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    kinds = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kinds, 1)
    options[0] = kinds.NONE
    try:
        with _TURN:
            files.rename(part, target, options)
    except Py4JJavaError as error:
        files.delete(part, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True


def manifests(spark: SparkSession, log_path: str) -> list[dict]:
    """The log's manifests in order, one for each publication."""
    names = [n for n in list_names(spark, f"{log_path}/manifests") if n.endswith(".json")]
    if not names:
        return []
    rows = spark.read.schema(MANIFEST).json([f"{log_path}/manifests/{n}" for n in names]).collect()
    return sorted((r.asDict() for r in rows), key=lambda m: m["number"])


def publish_once(spark: SparkSession, batches: DataFrame, topic: str, log_path: str, publication: str) -> None:
    """Append one record per batch, in the order of ``batch_id``, unless the log has this ``publication``.

    ``batches`` holds ``batch_id, sentences, labels, label_ids``. A failed write raises, and the call can be repeated.
    """
    if any(m["publication"] == publication for m in manifests(spark, log_path)):
        return
    folder = f"{log_path}/data/{uuid.uuid4().hex}"
    ordered = index_rows(encode_batches(batches, topic).select("topic", "_seq", "key", "value"), "_seq", "place")
    ordered.select("topic", "place", "key", "value", F.current_timestamp().alias("ts")).write.parquet(folder)
    records = spark.read.parquet(folder).count()
    while True:
        known = manifests(spark, log_path)
        if any(m["publication"] == publication for m in known):
            return
        last = known[-1] if known else {"number": -1, "first": 0, "records": 0}
        own = {"number": last["number"] + 1, "publication": publication, "folder": folder, "first": last["first"] + last["records"],
               "records": records}
        if create_file(spark, f"{log_path}/manifests/{own['number']:012d}.json", json.dumps(own)):
            return


def read_shared_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The log's records with the message table's columns."""
    known = manifests(spark, log_path)
    schema = "topic string, place long, key binary, value binary, ts timestamp"
    files = spark.read.schema(schema).parquet(*(m["folder"] for m in known)) if known else spark.createDataFrame([], schema)
    # One row for each publication.
    starts = spark.createDataFrame([(m["folder"].rsplit("/", 1)[1], m["first"]) for m in known], "folder string, first long")
    named = files.withColumn("folder", F.regexp_extract(F.input_file_name(), "([^/]+)/[^/]+$", 1))
    return named.join(F.broadcast(starts), "folder").select(
        "topic", F.lit(0).alias("partition"), (F.col("first") + F.col("place")).alias("offset"), "key", "value", "ts")
