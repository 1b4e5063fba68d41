"""Sketches of texts against the similarity of their full sets of word runs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from sentiflow.llm.text_sketch import BINS, RUN_WORDS, sketch_texts


def runs(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + RUN_WORDS]) for i in range(len(words) - RUN_WORDS + 1)}


def test_sketches_estimate_the_similarity():
    rng = random.Random(3)
    errors = []
    for n_words in (8, 30, 300, 3000):
        for changed in (0, 1, n_words // 100, n_words // 20):
            words = [f"w{rng.randrange(10**6)}" for _ in range(n_words)]
            other = list(words)
            for i in rng.sample(range(n_words), changed):
                other[i] = "other"
            texts = [" ".join(words), " ".join(other)]
            sketches, known = sketch_texts(pa.array(texts))
            a, b = map(runs, texts)
            estimate = (sketches[0] == sketches[1]).mean()
            assert known.all()
            assert changed or estimate == 1
            if n_words >= 300:
                errors.append(estimate - len(a & b) / len(a | b))
    assert max(map(abs, errors)) < 4 * (0.25 / BINS) ** 0.5


def test_sketches_of_odd_texts():
    sketches, known = sketch_texts(pa.array([None, "", "one two three four", "a b c d e", "A  b\nc d E", "a b c d e f"]))
    assert sketches.shape == (6, BINS)
    assert known.tolist() == [False, False, False, True, True, True]
    assert np.array_equal(sketches[3], sketches[4])
    assert not np.array_equal(sketches[3], sketches[5])
    # A text's sketch does not depend on its neighbours in the batch.
    assert np.array_equal(sketch_texts(pa.array(["a b c d e f"]))[0][0], sketches[5])
    assert sketch_texts(pa.array([], pa.string()))[0].shape == (0, BINS)
