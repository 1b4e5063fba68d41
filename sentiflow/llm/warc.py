"""WARC archives: a deterministic sharded writer and a reader.

Records are sorted by page id across shards. A shard is written as files that are
rolled when their compressed size reaches a limit. Each file is written under a
temporary name and renamed when complete, and the manifest, a table written last, names
the files that belong to the archive. The bytes of the files depend on the pages and the
settings only, so a task that runs again writes the same files.

Files are written through Arrow's file systems, which know local paths and the common
object stores.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.saved import hash_sample, saved
from sentiflow.session import run_dir
from sentiflow.sources.tables import read_table

SHARD_BYTES = 64 << 20
FILE_BYTES = 32 << 20
READ_BYTES = 1 << 20
# Pages carry no fetch time; all records of an archive have this one.
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
          "payload binary")


def _id_bounds(pages: DataFrame, id_col: str, n_shards: int) -> np.ndarray:
    """Ids that part the pages into about equal shards.

    They come from a sample of bounded size that is the same in every run.
    """
    size = max(10_000, 20 * n_shards)
    ids = pages.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    sample = np.sort([r.id for r in hash_sample(ids, "id", size).collect()])
    return np.unique(sample[np.arange(1, n_shards) * len(sample) // n_shards]) if len(sample) else np.zeros(0, "int64")


def _header(pairs: list[tuple[str, object]]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in pairs if v is not None).encode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
                revisit: bool) -> bytes:
    """One record with its headers: the response, or a revisit that names the response with the same payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _header([("Content-Type", "text/html; charset=utf-8"),
                                            ("Content-Length", len(payload))]) + b"\r\n"
    block = http if revisit else http + payload
    # Control characters and spaces would break the header line.
    target = re.sub(r"[\x00-\x20\x7f-\xa0\u2028\u2029]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")
    head = b"WARC/1.1\r\n" + _header([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", ARCHIVE_DATE), ("WARC-Target-URI", target),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))])
    return head + b"\r\n" + block + b"\r\n\r\n"


class _RollingFiles:
    """Writes gzip members to numbered files, each renamed into place when complete."""

    def __init__(self, path: str, shard: int, file_bytes: int) -> None:
        self.store, self.root = fs.FileSystem.from_uri(path)
        self.shard, self.file_bytes, self.done = shard, file_bytes, []
        self.out, self.temporary = None, ""

    def write(self, record: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.root}/incomplete-{uuid.uuid4().hex}"
            self.out, self.records, self.bytes, self.sha256 = self.store.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        pack = zlib.compressobj(wbits=31)
        member = pack.compress(record) + pack.flush()
        self.out.write(member)
        self.sha256.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)
        if self.bytes >= self.file_bytes:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"{self.shard:06d}-{len(self.done):06d}.warc.gz"
            self.store.move(self.temporary, f"{self.root}/{name}")
            self.done.append((name, self.records, self.bytes, self.sha256.hexdigest()))
            self.out = None


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per row to WARC files in the folder URI ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest id is the response and the others are revisits that refer to it. A null
    payload is empty. Rows without an id come first and never serve as a response for
    others unless no row of the group has an id. If the responding row is repeated, its
    repetitions are revisits of it. An empty table gives an archive without files.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("payload"),
                        F.unhex(F.sha1(html)).alias("digest"))
    digests = saved(rows.select("id", "digest", F.octet_length("payload").alias("size")), "payload-digests")
    n_shards = max(1, -(-(digests.agg(F.sum("size")).first()[0] or 0) // shard_bytes))
    bounds = _id_bounds(digests, "id", n_shards)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(bounds, ids.fillna(0).astype("int64"), side="right")))

    shared = (digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # What a page refers to travels as a row just before the page, so payloads are shuffled once.
    notes = digests.join(shared, "digest").select("id", F.lit(None).cast("string").alias("url"),
                                                  F.lit(None).cast("string").alias("payload"), "digest", "refers_to").distinct()
    both = notes.unionByName(rows.withColumn("refers_to", F.lit(None).cast("long")))
    sorted_rows = (both.withColumn("shard", shard_of("id")).repartitionById(n_shards, F.col("shard"))
                   .sortWithinPartitions("shard", "id", "digest", F.col("payload").isNotNull(), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, note, responded = None, None, False
        for batch in batches:
            for page_id, url, payload, digest, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if files is None:
                    files = _RollingFiles(path, shard, file_bytes)
                if payload is None:
                    note, responded = (page_id, digest, refers_to), False
                    continue
                noted = note is not None and note[:2] == (page_id, digest)
                revisit = noted and (responded or note[2] != page_id)
                responded = True
                files.write(warc_record(page_id, url, payload.encode(), base64.b32encode(digest).decode(),
                                        note[2] if noted else None, revisit))
        if files is not None:
            files.close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files.done, strict=True)],
                                             ["file", "records", "bytes", "sha256"])

    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(root, recursive=True)
    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{path}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    unpack, parts, data = zlib.decompressobj(wbits=31), [], stream.read(READ_BYTES)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(wbits=31), []
        data = data or stream.read(READ_BYTES)


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return None if number in ("", "None") else int(number)


def parse_record(record: bytes) -> dict:
    """The fields of one record written by :func:`warc_record`; raises where a digest does not fit."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    if fields["WARC-Block-Digest"] != f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": _page_number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _page_number(fields.get("WARC-Refers-To")),
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload": None if revisit else payload}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archive in the folder URI ``path``, one row each; a revisit has no payload."""
    files = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    n_files = max(1, files.count())
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for record in _members(stream):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("file").repartition(n_files, "file").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all crawled pages to a WARC archive and list its records as read back."""
    path = run_dir(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), path)
    return read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
