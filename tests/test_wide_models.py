"""Classifiers over words and word pairs, vocabulary pieces and drift against plain Python. The small texts are made up."""

from __future__ import annotations

import collections
import datetime
import math
import random
import re

import numpy as np
import pyarrow as pa

from sentiflow.functions.subwords import PieceTree, piece_ids
from sentiflow.operators import examples as ex

TEXTS = [("good", 2), ("not good", 0), ("not bad at all", 2), ("bad bad  bad", 0), (None, 1), (" \t", 1), ("so so", 1), ("good good", 2)]


def features(text):
    words = re.findall(r"[^ \t\n\r]+", text or "")[:30]
    return collections.Counter(["", *words, *(f"{a} {b}" for a, b in zip(words, words[1:]))])


def expected_pieces(word, pieces):
    ids = []
    while word:
        fits = [p for p in pieces if p and word.startswith(p)]
        longest = max(fits, key=len, default=None)
        if longest or not ids or ids[-1] != 3:
            ids.append(pieces[longest] if longest else 3)
        word = word[len(longest) if longest else 1:]
    return ids


def test_pieces_are_the_longest_that_fit(spark):
    rng = random.Random(2)
    pieces = {"".join(rng.choice("abạ🙂") for _ in range(rng.randint(1, 4))): i for i in range(4, 24)} | {"": 30}
    words = ["".join(rng.choice("abạ🙂cd") for _ in range(rng.randint(1, 12))) for _ in range(500)]
    tree = PieceTree(pieces.items())
    assert [tree.split(w) for w in words] == [expected_pieces(w, pieces) for w in words]
    df = spark.createDataFrame([(0, " ".join(words)), (1, None), (2, " \n"), (3, words[0] + " " + words[1])], "i int, text string")
    found = {r.i: r.ids for r in df.select("i", piece_ids("text", spark.createDataFrame(list(pieces.items()), "token string, token_id int")).alias("ids")).collect()}
    assert found == {0: [i for w in words for i in expected_pieces(w, pieces)], 1: [], 2: [], 3: expected_pieces(words[0] + " " + words[1], pieces)}
