"""Benchmark search against a plain BM25 that scores every passage with every item, on made-up texts."""

from __future__ import annotations

import collections
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sentiflow.llm import decontamination as found_items
from sentiflow.llm.words import PUNCTUATION, word_hashes

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pra", "sto", "vi") for b in ("ra", "ten", "dil", "fo", "gus", "sh")]
SCHEMA = "id long, text string"


def words_of(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def prose(rng, n):
    return " ".join(rng.choices(WORDS, [1 / (i + 2) for i in range(len(WORDS))], k=n))


def runs(words):
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}, size


def plain_matches(text, items):
    """Item ids and their best scores over all passages, each twice as long as the longest item."""
    split = {i: words_of(t) for i, t in items}
    mean, longest = sum(map(len, split.values())) / len(split), max(map(len, split.values()))
    uses = collections.Counter(w for words in split.values() for w in set(words))
    weights = {}
    for i, words in split.items():
        part = {w: math.log(1 + (len(split) - uses[w] + 0.5) / (uses[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w, n in collections.Counter(words).items()}
        weights[i] = {w: x / sum(part.values()) for w, x in part.items()}
    words, best = words_of(text), {}
    for start in range(0, max(1, len(words) - longest), longest):
        passage = words[start:start + 2 * longest]
        for i, item in items:
            score = sum(x for w, x in weights[i].items() if w in passage)
            sides = [words_of(side) for side in found_items.question_and_answer(item)]
            whole = all(sum(r in {tuple(passage[k:k + size]) for k in range(len(passage))} for r in own) >= len(own) / 2
                        for own, size in map(runs, sides) if size)
            if score >= 0.6 and whole:
                best[i] = max(best.get(i, 0), score)
    return best


def test_matches_equal_a_plain_bm25_however_the_items_are_dealt(spark):
    rng = random.Random(5)
    items = [(i, f"{prose(rng, rng.randint(6, 20))}. {prose(rng, rng.randint(1, 8))}.") for i in range(40)]
    texts = [(0, None), (1, ""), (2, "..."), (3, items[0][1])]
    for i in range(4, 150):
        copy = rng.choice(items)[1].split()
        for k in rng.sample(range(len(copy)), rng.randint(0, len(copy) // 3)):
            copy[k] = rng.choice(WORDS)
        texts.append((i, f"{prose(rng, rng.randint(0, 150))} {' '.join(copy)} {prose(rng, rng.randint(0, 150))}"))
    docs, benchmark = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, SCHEMA)
    expected = {i: plain_matches(t, items) for i, t in texts}
    assert sum(map(len, expected.values())) > 20
    for size in (7, 1000):
        rows = found_items.benchmark_matches(docs, benchmark, item_col="id", index_items=size).select("record.id", "matches").collect()
        assert {r.id: {m.item_id for m in r.matches} for r in rows} == {i: set(m) for i, m in expected.items()}
        for r in rows:
            for m in r.matches:
                assert m.score == pytest.approx(expected[r.id][m.item_id])


def test_a_long_text_is_compared_in_bounded_memory():
    rng = random.Random(6)
    items = [f"{prose(rng, 15)} {i}" for i in range(2000)]
    own = [word_hashes(pa.array([t]), PUNCTUATION)[0] for t in items]
    uses = collections.Counter(w for words in own for w in np.unique(words).view(np.int64).tolist())
    index = found_items.BenchmarkIndex.build(list(range(2000)), items, found_items.BenchmarkStatistics(2000, 16.0, 16, uses))
    # Other words than the items have, but for one whole item at the end.
    text = "sun moon tide " * 400_000 + items[9]
    tracemalloc.start()
    found = index.matches(pa.array([text], pa.large_string()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [m["item_id"] for m in found[0]] == [9]
    # A table of all cells and blocks would take 300 MB.
    assert peak < 200e6
