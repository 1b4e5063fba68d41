"""Benchmark items inside training documents, found by BM25 and verified word for word.

The benchmark is the index and every passage of every document is a query. An item's
score is the share of its BM25 weight whose words the passage has, so 1 means all of
them. Upper bounds decide what is looked at: a passage whose rare words cannot reach the
threshold in any block of items is passed over, and so are a passage's other blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sentiflow.llm.saved import saved
from sentiflow.llm.words import PUNCTUATION, shingle_hashes, slices, word_hashes
from sentiflow.sources.tables import read_table

K1, B = 1.2, 0.75
MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
OVERLAP_WORDS = 5
BLOCK_ITEMS = 4
# Items indexed and broadcast at a time; a larger benchmark takes several passes.
INDEX_ITEMS = 10_000
# Common words may make up this much of any item's score without being looked at first.
COMMON_SHARE = 0.3
SLICE_BYTES = 1 << 20
# Numbers held at a time while passages are compared with blocks, whatever the length of a text.
TABLE_CELLS = 1 << 22
# Sums of rounded weights may fall short of the true bound by this much.
ROUNDING = 1e-9
MATCHES = "array<struct<item_id:long,score:double,start:int,stop:int>>"

_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line of an item is its answer; an item of one sentence is both."""
    parts = [p for p in _SENTENCE_END.split(text) if p.strip()]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class BenchmarkStatistics:
    """What BM25 needs to know of all items, also of those outside an index: how many there are, their mean and
    largest number of words, and in how many of them each word is."""

    n_items: int
    mean_length: float
    longest: int
    uses: dict[int, int]


@dataclass
class BenchmarkIndex:
    """An inverted index whose postings are grouped into blocks of items with their largest scores."""

    ids: list[int]
    parts: list[tuple[np.ndarray, np.ndarray]]
    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_first: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    bounds: np.ndarray
    longest: int

    @staticmethod
    def build(ids: list[int], texts: list[str], known: BenchmarkStatistics) -> BenchmarkIndex:
        words, at = word_hashes(pa.array(texts, pa.string()), PUNCTUATION)
        length = np.diff(at)
        item = np.repeat(np.arange(len(ids)), length)
        pairs, count = np.unique(np.column_stack([words, item.astype(np.uint64)]), axis=0, return_counts=True)
        terms, term = np.unique(pairs[:, 0], return_inverse=True)
        item, frequency = pairs[:, 1].astype(np.int64), np.bincount(term)
        uses = np.array([known.uses[t] for t in terms.view(np.int64).tolist()])
        rarity = np.log(1 + (known.n_items - uses + 0.5) / (uses + 0.5))
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / known.mean_length))
        weight /= np.bincount(item, weight, len(ids))[item]
        n_blocks = -(-len(ids) // BLOCK_ITEMS)
        block_keys, place = np.unique(term * n_blocks + item // BLOCK_ITEMS, return_inverse=True)
        block_weight = np.zeros(len(block_keys))
        np.maximum.at(block_weight, place, weight)
        bounds = np.zeros(len(terms) + 1)
        np.maximum.at(bounds, term, weight)
        common = np.zeros(len(ids))
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        for t in np.argsort(-frequency):
            own = slice(first[t], first[t + 1])
            if (common[item[own]] + weight[own]).max() > COMMON_SHARE:
                break
            common[item[own]] += weight[own]
            bounds[t] = 0
        parts = []
        for text in texts:
            pair, where = word_hashes(pa.array(question_and_answer(text), pa.string()), PUNCTUATION)
            parts.append((pair[:where[1]], pair[where[1]:]))
        return BenchmarkIndex(ids, parts, terms, first, item, weight,
                              np.searchsorted(block_keys, np.arange(len(terms) + 1) * n_blocks), block_keys % n_blocks, block_weight, bounds, known.longest)

    def search(self, terms: np.ndarray) -> list[tuple[int, float]]:
        """Items that score at least ``MIN_SCORE`` for a passage with these distinct terms."""
        begin = self.block_first[terms]
        at = _ranges(begin, self.block_first[terms + 1] - begin)
        reach = np.bincount(self.blocks[at], self.block_weights[at])
        good = reach >= MIN_SCORE
        if not good.any():
            return []
        begin = self.first[terms]
        at = _ranges(begin, self.first[terms + 1] - begin)
        at = at[good[self.items[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[at], self.weights[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= MIN_SCORE)]

    def verified(self, item: int, passage: np.ndarray) -> bool:
        """Whether the passage has enough of the item's question and of its answer word for word."""
        for part in self.parts[item]:
            size = min(OVERLAP_WORDS, len(part))
            if size and np.isin(shingle_hashes(part, size), shingle_hashes(passage, size)).mean() < MIN_OVERLAP:
                return False
        return True

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, its benchmark items with the word range of the best passage."""
        words, at = word_hashes(texts, PUNCTUATION)
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        if not len(words):
            return [[] for _ in found]
        term = np.searchsorted(self.terms, words)
        term[term == len(self.terms)] = 0
        term[self.terms[term] != words] = len(self.terms)
        # Texts are cut into cells as long as the longest item. A passage is two neighbouring cells, so that
        # every run of as many words as an item has lies in one.
        cells = np.maximum(1, -(-np.diff(at) // self.longest))
        first_cell = np.cumsum(cells) - cells
        rare = np.flatnonzero(self.bounds[term] > 0)
        own_text = np.searchsorted(at, rare, side="right") - 1
        cell = first_cell[own_text] + (rare - at[own_text]) // self.longest
        begin = self.block_first[term[rare]]
        size = self.block_first[term[rare] + 1] - begin
        n_blocks = -(-len(self.ids) // BLOCK_ITEMS)
        n = np.maximum(1, cells - 1)
        text = np.repeat(np.arange(len(n)), n)
        number = _ranges(np.zeros(len(n), np.int64), n)
        left = first_cell[text] + number
        right = np.minimum(left + 1, first_cell[text] + cells[text] - 1)
        start = at[text] + self.longest * number
        stop = np.minimum(start + 2 * self.longest, at[text + 1])
        spent = np.concatenate([[0], np.cumsum(n_blocks + np.bincount(cell, size, cells.sum()))])
        best_block, k = np.empty(len(text)), 0
        while k < len(text):
            end = max(k + 1, int(np.searchsorted(spent[right + 1], spent[left[k]] + TABLE_CELLS, side="right")))
            low, high = left[k], right[end - 1] + 1
            own = slice(*np.searchsorted(cell, [low, high]))
            posting = _ranges(begin[own], size[own])
            reach = np.bincount(np.repeat(cell[own] - low, size[own]) * n_blocks + self.blocks[posting], self.block_weights[posting],
                                (high - low) * n_blocks).reshape(-1, n_blocks)
            two = (right[k:end] > left[k:end])[:, None]
            best_block[k:end] = (reach[left[k:end] - low] + np.where(two, reach[right[k:end] - low], 0)).max(axis=1)
            k = end
        for k in np.flatnonzero(best_block >= MIN_SCORE - COMMON_SHARE - ROUNDING):
            own = np.unique(term[start[k]:stop[k]])
            for item, score in self.search(own[own < len(self.terms)]):
                best = found[text[k]].get(item)
                if (best is None or score > best["score"]) and self.verified(item, words[start[k]:stop[k]]):
                    found[text[k]][item] = {"item_id": self.ids[item], "score": score, "start": int(start[k] - at[text[k]]),
                                            "stop": int(stop[k] - at[text[k]])}
        return [list(f.values()) for f in found]


def _matches(docs: DataFrame, index: BenchmarkIndex, text_col: Column) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf(MATCHES)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts = pa.array(texts, pa.large_string())
            yield pd.Series([m for part in slices(texts, texts, SLICE_BYTES) for m in shared.value.matches(part)], dtype=object)

    return run(text_col)


@F.pandas_udf(ArrayType(LongType()))
def _distinct_words(texts: pd.Series) -> pd.Series:
    words, at = word_hashes(pa.array(texts, pa.large_string()), PUNCTUATION)
    return pd.Series([np.unique(words[a:b]).view(np.int64) for a, b in zip(at, at[1:])], dtype=object)


@F.pandas_udf(LongType())
def _n_words(texts: pd.Series) -> pd.Series:
    return pd.Series(np.diff(word_hashes(pa.array(texts, pa.large_string()), PUNCTUATION)[1]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", index_items: int = INDEX_ITEMS) -> DataFrame:
    """The input's rows as ``record``, with ``matches``: items found, their scores and word ranges.

    Items without letters or digits are left out; a null or empty document has no matches. Repeated
    items are found each. Without items, nothing matches. Texts of any length are searched whole, a bounded
    number of passages at a time. The scores do not depend on ``index_items``, the number of items searched at once.
    """
    rows = docs.select(F.struct("*").alias("record"), F.array().cast(MATCHES).alias("matches"))
    items = saved(benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
                  .where(r"text RLIKE '[A-Za-z0-9\\x{80}-\\x{10FFFF}]'")
                  .select("id", "text", _distinct_words("text").alias("words"), _n_words("text").alias("n_words")), "benchmark-items")
    n_items, mean_length, longest = items.agg(F.count(F.lit(1)), F.avg("n_words"), F.max("n_words")).first()
    uses = items.select(F.explode("words").alias("word")).groupBy("word").count()
    n_parts = max(1, -(-n_items // index_items))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(n_parts))
    for k in range(n_parts):
        # About index_items rows, and as many words as they have.
        own = items.where(part == k).orderBy("id", "text").select("id", "text").collect()
        if own:
            own_words = items.where(part == k).select(F.explode("words").alias("word")).distinct()
            known = BenchmarkStatistics(n_items, mean_length, longest, dict(uses.join(own_words, "word", "left_semi").collect()))
            index = BenchmarkIndex.build([r.id for r in own], [r.text for r in own], known)
            rows = rows.select("record", F.concat("matches", _matches(docs, index, F.col("record")[text_col])).alias("matches"))
            if k < n_parts - 1:
                rows = saved(rows, "benchmark-matches")
    return rows


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the benchmark items that it contains."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("record.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches")
