"""Byte-level BPE encoding and decoding with a compiled lexicon of frequent words.

The corpus's frequent words are merged once and compiled into a minimal acyclic
transducer that leads to their ids. Executors memory-map it. Words that it lacks are
merged by the tokenizer's rules, so ids never depend on the lexicon.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import lexicon
from sentiflow.llm.exact_dedup import misra_gries
from sentiflow.llm.saved import saved
from sentiflow.llm.words import distinct_words
from sentiflow.session import run_dir
from sentiflow.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 100_000
# Longer words are merged one by one.
SHORT_WORD = 64
NO_MERGE = 1 << 30
# Characters of text that are encoded together, which bounds a worker's memory.
PIECE_CHARS = 1 << 19

_SPACE = r"\t-\r \x85\xa0  -     　"
# How byte-level BPE tokenizers of this family split a text into words.
_WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer's file: printable ones for themselves, others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """The vocabulary and merge rules of a tokenizer file."""

    def __init__(self, file_text: str) -> None:
        data = json.loads(file_text)
        letters, vocab = _byte_letters(), data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.bytes = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        rules = sorted((a << 32 | b, rank, new) for (a, b), (rank, new) in self.merges.items())
        self.pair_keys, self.pair_ranks, self.pair_ids = np.array(rules, np.int64).reshape(-1, 3).T.copy()
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word: the adjacent pair of lowest rank is merged first, the leftmost of equal ones."""
        ids = [self.bytes[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        get = self.merges.get
        queue = [(*m, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (m := get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            _, new, i, a, b = heapq.heappop(queue)
            j = after[i]
            # Skip pairs of which a part has been merged since.
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], k = new, -1, after[j]
            after[i] = k
            if k < len(ids):
                before[k] = i
                if m := get((new, ids[k])):
                    heapq.heappush(queue, (*m, i, new, ids[k]))
            h = before[i]
            if h >= 0 and (m := get((ids[h], new))):
                heapq.heappush(queue, (*m, h, ids[h], new))
        return [i for i in ids if i >= 0]

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair of ids; the rank is ``NO_MERGE`` where there is no rule."""
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == key
        return np.where(hit, self.pair_ranks[at], NO_MERGE), self.pair_ids[at]

    def merge_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many non-empty words, one after another, and the number of ids of each.

        All words take their steps together: in each step, every word merges the pair that
        :meth:`merge` would merge next.
        """
        size = np.array([len(w) for w in words], np.int64)
        ids = np.array(self.bytes, np.int64)[np.frombuffer(b"".join(words), np.uint8)]
        first = np.cumsum(size) - size
        rank, merged = np.full(len(ids), NO_MERGE), np.zeros(len(ids), np.int64)
        rank[:-1], merged[:-1] = self._pairs(ids[:-1], ids[1:])
        rank[first + size - 1] = NO_MERGE
        while len(ids):
            # The leftmost of the pairs of lowest rank.
            best = np.minimum.reduceat(rank << 32 | np.arange(len(ids)), first)
            at = best[best < NO_MERGE << 32] & 0xFFFFFFFF
            if not len(at):
                break
            ids[at] = merged[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            size = size - (best < NO_MERGE << 32)
            is_last = np.zeros(len(ids), bool)
            is_last[first[1:] - 1] = True
            is_last[-1] = True
            is_last[at] = is_last[at + 1]
            is_first = np.zeros(len(ids), bool)
            is_first[first] = True
            at = (np.cumsum(keep) - 1)[at]
            ids, rank, merged, is_last, is_first = ids[keep], rank[keep], merged[keep], is_last[keep], is_first[keep]
            first = np.flatnonzero(is_first)
            left = at[~is_first[at]] - 1
            rank[at[is_last[at]]] = NO_MERGE
            i = np.concatenate([at[~is_last[at]], left])
            rank[i], merged[i] = self._pairs(ids[i], ids[i + 1])
        return ids, size

    def words(self, text: str) -> list[str]:
        """The words of a text in order; special tokens are words of their own."""
        if self.split_special is None or not any(s in text for s in self.special):
            return _WORDS.findall(text)
        found = []
        for i, part in enumerate(self.split_special.split(text)):
            found += [part] if i % 2 else _WORDS.findall(part)
        return found


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Encoder:
    """Encodes texts on an executor; ``files`` are the names of the lexicon's arrays, which stay mapped to memory."""

    def __init__(self, bpe: ByteBpe, files: list[str]) -> None:
        self.bpe = bpe
        *self.arcs, self.ids, self.first = (np.load(SparkFiles.get(f), mmap_mode="r") for f in files)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that the lexicon lacks, and the number of ids of each."""
        plain = [w.encode() for w in words]
        odd = [i for i, w in enumerate(plain) if len(w) > SHORT_WORD or words[i] in self.bpe.special]
        own = {i: [self.bpe.special[words[i]]] if words[i] in self.bpe.special else self.bpe.merge(plain[i]) for i in odd}
        short = np.setdiff1d(np.arange(len(plain)), odd)
        ids, size = self.bpe.merge_all([plain[i] for i in short]) if len(short) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        sizes, begin = np.zeros(len(plain), np.int64), np.zeros(len(plain), np.int64)
        sizes[short], begin[short] = size, np.cumsum(size) - size
        sizes[odd] = [len(own[i]) for i in odd]
        begin[odd] = len(ids) + np.cumsum(sizes[odd]) - sizes[odd]
        return np.concatenate([ids, np.array([t for i in odd for t in own[i]], np.int64)])[_gather(begin, sizes)], sizes

    def encode(self, texts: list[str]) -> pa.Array:
        """The ids of each text."""
        split = [self.bpe.words(t) for t in texts]
        n_words = np.array([len(w) for w in split], np.int64)
        code, distinct = distinct_words([w for s in split for w in s])
        number = lexicon.find(*self.arcs, [w.encode() for w in distinct])
        unseen = np.flatnonzero(number < 0)
        merged, merged_size = self.merge([distinct[i] for i in unseen])
        # This piece's distinct words, those of the lexicon before the unseen ones.
        known = np.flatnonzero(number >= 0)
        begin, size = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        first = self.first[number[known]]
        size[known], size[unseen] = self.first[number[known] + 1] - first, merged_size
        order = np.concatenate([known, unseen])
        begin[order] = np.cumsum(size[order]) - size[order]
        table = np.concatenate([self.ids[_gather(first, size[known])], merged.astype(np.int32)])
        sizes = size[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(n_words)])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(table[_gather(begin[code], sizes)]))


def _pieces(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded total length (or of one text)."""
    held, length = [], 0
    for text in texts.to_pylist():
        if held and length + len(text or "") > PIECE_CHARS:
            yield held
            held, length = [], 0
        held.append(text or "")
        length += len(text or "")
    yield held


def _frequent_words(docs: DataFrame, text_col: str, n_words: int) -> DataFrame:
    """About the ``n_words`` most frequent words of the whole corpus, from a summary of each partition.

    Words are of letters only and have the space before them, the form that most words have.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update((text or "").split())
                if len(held) > 10 * n_words:
                    held = Counter(misra_gries(pd.Series(dtype="float64"), pd.Series(held), n_words).to_dict())
        words = [(w, n) for w, n in held.items() if n > 1 and w.isalpha() and len(w) < SHORT_WORD]
        yield pa.RecordBatch.from_arrays([pa.array([" " + w for w, _ in words], pa.string()), pa.array([int(n) for _, n in words], pa.int64())],
                                         ["word", "n"])

    return (docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "word").limit(n_words).select("word"))


def compile_lexicon(docs: DataFrame, bpe, text_col: str = "text", n_words: int = LEXICON_WORDS) -> list[str]:
    """Merge and compile frequent words; returns the names of the files sent to the executors."""
    spark = docs.sparkSession

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([w.encode() for w in words], pa.binary()),
                                              pa.array([bpe.value.merge(w.encode()) for w in words], pa.list_(pa.int32()))],
                                             ["word", "ids"])

    frequent = saved(_frequent_words(docs, text_col, n_words), "frequent-words")
    # At most n_words rows.
    rows = sorted((bytes(r.word), r.ids) for r in frequent.repartition(8).mapInArrow(merge, "word binary, ids array<int>").collect())
    arcs = lexicon.build([w for w, _ in rows])
    ids = np.array([i for _, own in rows for i in own], np.int32)
    first = np.concatenate([[0], np.cumsum([len(own) for _, own in rows], dtype=np.int64)])
    folder = run_dir(spark, "lexicon")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    names = []
    for kind, array in zip(("keys", "targets", "outputs", "accepts", "ids", "first"), (*arcs, ids, first), strict=True):
        names.append(f"{os.path.basename(folder)}-{kind}.npy")
        with store.open_output_stream(f"{root}/{names[-1]}") as out:
            np.save(out, array)
        spark.sparkContext.addFile(f"{folder}/{names[-1]}")
    return names


def read_tokenizer(spark: SparkSession, path: str):
    """A broadcast :class:`ByteBpe` from a tokenizer file on a path that the driver can open."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(ByteBpe(file.read()))


def encoded(docs: DataFrame, bpe, text_col: str = "text", n_words: int = LEXICON_WORDS) -> Column:
    """A column with the token ids of each text, the same as the tokenizer's own.

    Null counts as empty, and an empty text has no ids. Texts are encoded whole, whatever their length, and repeated
    rows alike. An empty table gives an empty column.
    """
    files = compile_lexicon(docs, bpe, text_col, n_words)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(bpe.value, files)
        for batch in batches:
            yield pa.concat_arrays([encoder.encode(texts) for texts in _pieces(batch)])

    return encode(F.col(text_col))


def _decode(pieces: list[bytes], ids: np.ndarray) -> str:
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


def decoded(bpe, ids: str | Column) -> Column:
    """A column with the text of each array of ids; bytes that are not UTF-8 become replacement characters."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = bpe.value.pieces
        for batch in batches:
            yield pa.array([_decode(pieces, i.values.to_numpy()) if i.is_valid else None for i in batch], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, bpe, text_col: str = "text", n_words: int = LEXICON_WORDS) -> Column:
    """A column with the number of ids of each text and the digests of the ids and of the text decoded from them.

    Texts are encoded and decoded in the same step, so that their ids never leave it. Null counts as empty.
    """
    files = compile_lexicon(docs, bpe, text_col, n_words)
    fields = ["n_tokens", "ids_sha256", "decoded_sha256"]

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, pieces = Encoder(bpe.value, files), bpe.value.pieces
        names = [str(i) for i in range(len(pieces))]
        for batch in batches:
            found: list[list] = [[], [], []]
            for texts in _pieces(batch):
                for own in encoder.encode(texts):
                    ids = own.values.to_numpy()
                    found[0].append(len(ids))
                    found[1].append(hashlib.sha256(",".join(map(names.__getitem__, ids)).encode()).hexdigest())
                    found[2].append(hashlib.sha256(_decode(pieces, ids).encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(found[0], pa.int64()), pa.array(found[1], pa.string()), pa.array(found[2], pa.string())],
                                             fields)

    return digests(F.col(text_col))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents, decode the ids, and report digests of both.

    ``tokenizer_dir`` defaults to the folder named by the environment variable ``TOKENIZER_DIR``.
    """
    bpe = read_tokenizer(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", round_trip(docs, bpe).alias("t")).select("doc_id", "t.*")
