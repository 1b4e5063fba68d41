"""Alignment of two tokenizers: which of their tokens cover the same bytes, in each text and across a corpus.

Both tokenizers cut a text into tokens. Byte offsets where tokens of both end part the text
into groups, and each token of a group is linked with each of the other tokenizer's.

Most groups hold one token of each, and nearly always the pair is the one that a fixed map
gives: the second tokenizer's token with the same bytes. In how many documents such pairs
stand is counted in arrays as long as the first vocabulary. Only the other pairs are shuffled.

No token of either tokenizer reaches over a space that follows a visible character, so texts
are cut there and each distinct piece is tokenized and aligned once for many texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from sentiflow.llm.bpe import TOKENIZER_FILE, ByteBpe
from sentiflow.llm.saved import saved
from sentiflow.llm.words import distinct_words, slices
from sentiflow.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Pairs that make up this share of all are looked up in a broadcast table, so it has at most as many rows as the share's inverse.
FREQUENT_PAIR = 1 / 100_000
# Bytes of text that a task aligns at a time, and pieces that are tokenized together.
SLICE_BYTES = 1 << 20
JOINED_PIECES = 256
# Groups with more links are rare, runs of one sign for example.
LARGE_GROUP = 1024

# How byte-level BPE tokenizers of this family split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers: the bytes of each id, the first one's ids in the order of merging, the second one's model file, and
    for each id of the first that of the second with the same bytes, or -1."""

    first: list[bytes]
    merged: list[int]
    second: list[bytes]
    model: bytes
    same: np.ndarray


def read_tokenizer_pair(first_path: str, second_path: str) -> TokenizerPair:
    """A byte-level BPE tokenizer file and a SentencePiece model with an added leading space, on paths that the driver can open."""
    with open(first_path, encoding="utf-8") as file:
        bpe = ByteBpe(file.read())
    with open(second_path, "rb") as file:
        model_file = file.read()
    model = SentencePieceProcessor(model_proto=model_file)
    second = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    number: dict[bytes, int] = {}
    for i, token in enumerate(second):
        # A token of its own goes before the one that stands for a single byte.
        if not model.is_control(i) and not model.is_unknown(i) and (token not in number or model.is_byte(number[token])):
            number[token] = i
    merged = [*bpe.bytes, *(new for _, new in bpe.merges.values())]
    return TokenizerPair(bpe.pieces, merged, second, model_file, np.array([number.get(token, -1) for token in bpe.pieces]))


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class Pieces:
    """What is known of distinct pieces of text: numbers of tokens, groups and links of each, its groups as text, and its links.

    The links of piece ``i`` and their frequencies are at ``link_at[i]`` to ``link_at[i + 1]``.
    """

    counts: np.ndarray
    shown: list[str]
    link_at: np.ndarray
    links: np.ndarray
    times: np.ndarray
    bad: np.ndarray


class Aligner:
    """Aligns texts on an executor."""

    def __init__(self, pair: TokenizerPair) -> None:
        self.pair = pair
        self.first = Encoding("first", pat_str=WORDS, mergeable_ranks={pair.first[i]: rank for rank, i in enumerate(pair.merged)},
                              special_tokens={})
        self.merged = np.array(pair.merged)
        self.second = SentencePieceProcessor(model_proto=pair.model)
        self.sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (pair.first, pair.second)]
        # Ids as text with the sign that follows them: within a group, and at the end of their half of it.
        self.shown = [np.array([f"{i}{sign}" for sign in ("," + end) for i in range(len(tokens))], dtype=object)
                      for tokens, end in ((pair.first, "|"), (pair.second, ";"))]

    def _tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        first = [self.merged[self.first.encode_ordinary(" " + t)].tolist() for t in texts]
        return first, self.second.encode(texts, num_threads=1)

    def _same_bytes(self, text: str, first: list[int], second: list[int]) -> bool:
        data = b" " + text.encode()
        return b"".join(map(self.pair.first.__getitem__, first)) == data == b"".join(map(self.pair.second.__getitem__, second))

    def tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all pieces by both tokenizers, one after another, and which pieces lack tokens because the bytes differ."""
        bad = np.zeros(len(pieces), bool)
        # White space at the end of a piece would form tokens with the space that joins it to the next one.
        open_ends = [i for i, t in enumerate(pieces[:-1], 1) if t[-1].isspace()]
        starts = sorted({*range(0, len(pieces), JOINED_PIECES), *open_ends})
        ends = [*starts, len(pieces)][1:]
        joined = [" ".join(pieces[i:j]) for i, j in zip(starts, ends, strict=True)]
        first, second = self._tokens(joined)
        for k, (i, j) in enumerate(zip(starts, ends, strict=True)):
            if not self._same_bytes(joined[k], first[k], second[k]):
                own = pieces[i:j]
                found = list(zip(*self._tokens(own), strict=True))
                good = [self._same_bytes(t, *ids) for t, ids in zip(own, found, strict=True)]
                bad[i:j] = ~np.array(good)
                first[k], second[k] = ([t for ids, g in zip(found, good, strict=True) if g for t in ids[side]] for side in (0, 1))
        return *(np.fromiter(chain.from_iterable(ids), np.int64) for ids in (first, second)), bad

    def pieces(self, texts: list[str]) -> Pieces:
        """Tokenize and align distinct pieces of text."""
        first, second, bad = self.tokenize(texts)
        size = np.where(bad, 0, [len(t.encode()) + 1 for t in texts])
        ends = [np.cumsum(s[ids]) for s, ids in zip(self.sizes, (first, second), strict=True)]
        shared = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        piece = np.searchsorted(np.cumsum(size), shared)
        group = [np.searchsorted(shared, e) for e in ends]
        n = [np.bincount(g, minlength=len(shared)) for g in group]
        begin = [np.cumsum(x) - x for x in n]
        # All pairs of each group. In the few large groups, equal pairs are counted before they are made.
        n_links = n[0] * n[1]
        small = np.flatnonzero(n_links <= LARGE_GROUP)
        times = n[1][small]
        a = _gather(begin[0][small], n[0][small])
        per_a = np.repeat(times, n[0][small])
        links = np.repeat(first[a], per_a) * len(self.pair.second) + second[_gather(np.repeat(begin[1][small], n[0][small]), per_a)]
        link_piece, link_times = np.repeat(piece[small], n_links[small]), np.ones(len(links), np.int64)
        for g in np.flatnonzero(n_links > LARGE_GROUP):
            (i, i_times), (j, j_times) = (np.unique(ids[b[g]:b[g] + x[g]], return_counts=True)
                                          for ids, b, x in zip((first, second), begin, n, strict=True))
            links = np.append(links, np.add.outer(i * len(self.pair.second), j))
            link_times = np.append(link_times, np.outer(i_times, j_times))
            link_piece = np.append(link_piece, np.full(len(i) * len(j), piece[g]))
        if len(small) < len(shared):
            order = np.argsort(link_piece, kind="stable")
            links, link_times, link_piece = links[order], link_times[order], link_piece[order]
        # Tokens as text in the order of groups, the first tokenizer's half before the second's.
        text, before = np.empty(len(first) + len(second), dtype=object), begin[0] + begin[1]
        for side, (ids, g) in enumerate(zip((first, second), group, strict=True)):
            last = np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool)
            text[before[g] + np.arange(len(ids)) - begin[side][g] + side * n[0][g]] = self.shown[side][ids + last * len(self.shown[side]) // 2]
        counts = np.array([np.bincount(piece, x, len(texts)) for x in (n[0], n[1], np.ones(len(shared)), n_links)]).astype(np.int64)
        at = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        text = text.tolist()
        return Pieces(counts, ["".join(text[i:j]) for i, j in zip(at[:-1], at[1:], strict=True)],
                      np.searchsorted(link_piece, np.arange(len(texts) + 1)), links, link_times, bad)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of :data:`ALIGNED` for each text."""
        split = [_CUT.split(t) if t else [] for t in texts]
        code, distinct = distinct_words(list(chain.from_iterable(split)))
        doc = np.repeat(np.arange(len(texts)), np.array([len(s) for s in split], np.int64))
        known = self.pieces(distinct)
        bad = np.zeros(len(texts), bool)
        bad[doc[known.bad[code]]] = True
        code, doc = code[~bad[doc]], doc[~bad[doc]]
        sums = [np.bincount(doc, n[code], len(texts)).astype(np.int64) for n in known.counts]
        at = np.searchsorted(doc, np.arange(len(texts) + 1)).tolist()
        every = code.tolist()
        groups = ["".join(map(known.shown.__getitem__, every[i:j]))[:-1] for i, j in zip(at[:-1], at[1:], strict=True)]
        # Each document's distinct pieces with their frequency, then its distinct links.
        own, times = np.unique(doc * len(distinct) + code, return_counts=True)
        doc, code = np.divmod(own, max(1, len(distinct)))
        n = np.diff(known.link_at)[code]
        link = _gather(known.link_at[code], n)
        all_links = len(self.pair.first) * len(self.pair.second)
        key, place = np.unique(np.repeat(doc, n) * all_links + known.links[link], return_inverse=True)
        weight = np.bincount(place, known.times[link] * np.repeat(times, n), len(key)).astype(np.int64)
        doc, links = np.divmod(key, all_links)
        first, second = np.divmod(links, len(self.pair.second))
        mapped = self.pair.same[first] == second
        columns = []
        for chosen, ids in ((mapped, first), (~mapped, links)):
            ends = pa.array(np.searchsorted(doc[chosen], np.arange(len(texts) + 1)).astype(np.int32))
            columns += [pa.ListArray.from_arrays(ends, pa.array(ids[chosen])), pa.ListArray.from_arrays(ends, pa.array(weight[chosen]))]
        return [*map(pa.array, sums), pa.array(groups, pa.string()), *columns]


ALIGNED = ("n_first long, n_second long, n_groups long, n_links long, groups string, "
           "mapped array<long>, mapped_times array<long>, others array<long>, others_times array<long>")


def align_tokens(docs: DataFrame, pair, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and the columns of :data:`ALIGNED`; ``pair`` is a broadcast :class:`TokenizerPair`.

    ``groups`` lists the ids of each group, as in ``5,9|3;7|4``. ``mapped`` has the first ids of distinct links
    to the token of the same bytes, ``others`` all other links as ``first id * size of the second vocabulary +
    second id``, each with its frequency in the text. Special tokens' names inside texts are plain text. Null and empty texts, and
    texts that a tokenizer does not give back byte for byte, have no tokens. An empty table gives an empty result.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T._parse_datatype_string(ALIGNED).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(pair.value)
        for whole in batches:
            for batch in slices(whole, whole.column("text"), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column("id"), *aligner.align(batch.column("text").to_pylist())], schema.names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def link_counts(aligned: DataFrame, pair) -> DataFrame:
    """``first_id, second_id, mapped, documents, best``: in how many rows of ``aligned`` each pair of ids is linked.

    ``best`` tells whether no other link of the first id is in more documents.
    """
    size, n_second = len(pair.value.first), len(pair.value.second)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(pair.value.same[ids]), pa.array(total[ids])],
                                         ["first_id", "second_id", "documents"])

    mapped = (aligned.select("mapped").mapInArrow(count, "first_id long, second_id long, documents long")
              .groupBy("first_id", "second_id").agg(F.sum("documents").alias("documents")))
    others = aligned.select(F.explode("others").alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    counts = saved(mapped.withColumn("mapped", F.lit(True)).unionByName(others.select(
        F.expr(f"link div {n_second}").alias("first_id"), (F.col("link") % n_second).alias("second_id"), "documents",
        F.lit(False).alias("mapped"))), "link-counts")
    # One row for each id of the first vocabulary.
    highest = counts.groupBy("first_id").agg(F.max("documents").alias("highest"))
    return counts.join(F.broadcast(highest), "first_id").select(
        "first_id", "second_id", "mapped", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_link_sums(aligned: DataFrame, counts: DataFrame, pair) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are their first id's best, and ``count_sum``, the documents of all its links.

    ``row`` must tell the rows of ``aligned`` apart.
    """
    size, n_second = len(pair.value.first), len(pair.value.second)
    # At most one row for each id of the first vocabulary.
    known = counts.where("mapped").select("first_id", "documents", "best").toPandas()
    documents, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    documents[known["first_id"]], best[known["first_id"]] = known["documents"], known["best"]

    @F.arrow_udf("struct<n_best:long,count_sum:long>")
    def mapped_sums(ids: pa.Array, times: pa.Array) -> pa.Array:
        doc = np.repeat(np.arange(len(ids)), np.diff(ids.offsets.to_numpy()))
        own, weight = ids.flatten().to_numpy(), times.flatten().to_numpy()
        sums = [np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)]
        for total, value in zip(sums, (best, documents), strict=True):
            np.add.at(total, doc, value[own] * weight)
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], ["n_best", "count_sum"])

    links = aligned.select("row", F.explode(F.arrays_zip("others", "others_times")).alias("l")).select(
        "row", F.col("l.others").alias("link"), F.col("l.others_times").alias("times"))
    others = counts.where("NOT mapped").select((F.col("first_id") * n_second + F.col("second_id")).alias("link"), "documents", "best")
    all_links = others.agg(F.sum("documents")).first()[0] or 0
    frequent = F.broadcast(others.where(F.col("documents") > all_links * FREQUENT_PAIR))
    looked_up = links.join(frequent, "link").unionByName(
        links.join(frequent, "link", "left_anti").join(others.where(F.col("documents") <= all_links * FREQUENT_PAIR), "link"))
    sums = looked_up.groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("other_best"),
                                        F.sum(F.col("times") * F.col("documents")).alias("other_sum"))
    own = aligned.select("*", mapped_sums("mapped", "mapped_times").alias("s")).drop("mapped", "mapped_times", "others", "others_times")
    return own.join(sums, "row", "left").select(
        *(c for c in own.columns if c != "s"), (F.col("s.n_best") + F.coalesce("other_best", F.lit(0))).alias("n_best"),
        (F.col("s.count_sum") + F.coalesce("other_sum", F.lit(0))).alias("count_sum"))


def align_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align a byte-level BPE and a SentencePiece tokenizer on all documents, and report how usual each document's links are.

    ``tokenizer_dir`` defaults to the folder named by the environment variable ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = spark.sparkContext.broadcast(read_tokenizer_pair(os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_MODEL_FILE)))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), pair).select(
        F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups")
    aligned = saved(aligned, "aligned-tokens")
    found = with_link_sums(aligned, link_counts(aligned, pair), pair)
    return found.select(F.col("id").cast("long").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups",
                        "n_links", "n_best", "count_sum", "groups_sha256")
