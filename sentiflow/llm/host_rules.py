"""Quality rules for whole hosts: a document goes when it fails itself, or when its host's documents usually do.

How often a host's documents fail each rule says little when it has few of them. Each rate
is therefore drawn towards the rate of all documents, as far as a beta distribution fitted to
the rates of all hosts says: little where hosts differ much or have many documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.saved import saved
from sentiflow.llm.words import slices
from sentiflow.sources.tables import read_table

MIN_WORDS = 20
WINDOW = 8
# A host goes when at least this share of its documents is expected to fail one rule.
HOST_LIMIT = 0.5
# A host with so many documents counts half as much for the prior as one with very many.
FULL_HOST = 10
# Hosts with this share of all documents are looked up in a broadcast table, so it has at most as many rows as the share's inverse.
LARGE_HOST = 1 / 10_000

_SPACES, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"


def rules() -> dict[str, Column]:
    """Whether a document fails, by rule. The first two decide on the document itself, all of them on its host."""
    n = F.col("n_words")
    return {
        "short": n < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > 30 * n,
        "repeated_lines": 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
        "symbols": 10 * F.col("n_symbols") > n,
        "word_length": ~F.col("word_chars").between(3 * n, 10 * n),
    }


def repeated_words(words: list[list[bytes]], window: int = WINDOW) -> np.ndarray:
    """For each text, how many of its words lie in runs of ``window`` words that the text has more than once."""
    text = np.repeat(np.arange(len(words)), [len(w) for w in words])
    every = np.empty(len(text), dtype=object)
    every[:] = list(chain.from_iterable(words))
    code = pd.factorize(every)[0].astype(np.int64)
    # Numbers of longer and longer runs, each made of two shorter ones. A run may reach into the next text until texts are told apart.
    length = 1
    while length < window and len(code) > length:
        step = min(length, window - length)
        code = np.unique(code[:-step] * (len(every) + 1) + code[step:], return_inverse=True)[1]
        length += step
    if length < window or not len(code):
        return np.zeros(len(words), np.int64)
    inside = np.flatnonzero(text[:len(code)] == text[window - 1:])
    _, place, times = np.unique(text[inside] * (len(every) + 1) + code[inside], return_inverse=True, return_counts=True)
    found = inside[times[place] > 1]
    # Covered words lie behind more starts than ends of such runs.
    change = np.bincount(found, minlength=len(text) + 1) - np.bincount(found + window, minlength=len(text) + 1)
    return np.bincount(text[np.cumsum(change)[:-1] > 0], minlength=len(words))


def _measure(texts: list[str | None]) -> list[pa.Array]:
    """The columns of :data:`MEASURES`."""
    data = [(t or "").encode() for t in texts]
    words = [d.split() for d in data]
    lines = [[line for line in d.split(b"\n") if line.strip()] for d in data]
    found = [
        [len(w) for w in words],
        [len(t or "") - len(d) + len(d.translate(None, _SPACES)) for t, d in zip(texts, data, strict=True)],
        [len(d) - len(d.translate(None, _SYMBOLS)) for d in data],
        [len(own) for own in lines],
        [len(own) - len(set(own)) for own in lines],
        repeated_words(words),
    ]
    return [pa.array(f, pa.int64()) for f in found]


def host_rates(measured: DataFrame) -> DataFrame:
    """``host, n_docs`` and each rule's expected failure rate, for rows with a host and a true or false column for each rule."""
    names = list(rules())
    hosts = measured.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.sum(F.col(r).cast("long")).alias(r) for r in names))
    # Every host counts about the same, those with few documents less.
    n = F.col("n_docs")
    weight = n / (n + FULL_HOST)
    totals = hosts.agg(F.sum(weight).alias("w"), F.sum(weight * weight).alias("ww"), F.sum(weight / n).alias("w_n"),
                       F.sum(weight * weight / n).alias("ww_n"), *(F.sum(weight * F.col(r) / n).alias(r) for r in names),
                       *(F.sum(weight * (F.col(r) / n) ** 2).alias(f"{r}_squared") for r in names)).first()
    w, rates = totals["w"] or 1.0, []
    hosts_left, noise_left = w - (totals["ww"] or 0) / w, (totals["w_n"] or 0) - (totals["ww_n"] or 0) / w
    for rule in names:
        mean = (totals[rule] or 0) / w
        noise = mean * (1 - mean)
        # The variance between hosts beyond what chance gives; ``trust`` is one over the number of documents that the prior counts for.
        spread = (totals[f"{rule}_squared"] or 0) - w * mean * mean - noise * noise_left
        between = max(0.0, spread / (hosts_left - noise_left)) if hosts_left > noise_left else 0.0
        trust = between / (noise - min(between, 0.999 * noise)) if noise > 0 else 0.0
        rates.append(((F.col(rule) * trust + mean) / (n * trust + 1)).alias(rule))
    return hosts.select("host", "n_docs", *rates)


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                  host_limit: float = HOST_LIMIT) -> DataFrame:
    """One row per input row: ``id, host``, the columns of :data:`MEASURES`, ``base_failed``, ``host_rejected`` and ``kept``.

    Words are runs of characters other than space and the control characters 9 to 13. Null and empty texts
    have none and fail. Rows without a host are judged by themselves alone, and repeated rows count as often as they
    occur. An empty table gives an empty result.
    """
    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("host", docs.schema[host_col].dataType)]
    schema = T.StructType([*fields, *T._parse_datatype_string(MEASURES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, whole.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("host"), *_measure(batch.column("text").to_pylist())],
                                                 schema.names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    measured = saved(rows.mapInArrow(run, schema).withColumns(rules()), "text-measures")
    rates = host_rates(measured)
    rejected = saved(rates.where(F.greatest(*rules()) >= host_limit).select(F.col("host").alias("bad_host"), "n_docs"), "rejected-hosts")
    large = F.col("n_docs") >= measured.count() * LARGE_HOST
    is_host = F.col("host") == F.col("bad_host")
    frequent = measured.join(F.broadcast(rejected.where(large)), is_host, "left")
    others = rejected.where(~large).select(F.col("bad_host").alias("rare_host"))
    found = frequent.join(others, F.when(F.col("bad_host").isNull(), F.col("host")) == F.col("rare_host"), "left")
    base_failed = F.col("short") | F.col("repetitive")
    host_rejected = F.col("bad_host").isNotNull() | F.col("rare_host").isNotNull()
    return found.select(*schema.names, base_failed.alias("base_failed"), host_rejected.alias("host_rejected"),
                        (~base_failed & ~host_rejected).alias("kept"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by themselves and by their source."""
    found = judge_by_host(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "host_rejected", "kept")
