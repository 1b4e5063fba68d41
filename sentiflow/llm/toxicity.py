"""Toxic passages by maximum-scoring segments over token log-odds.

Tokens are the first letters of words, so that inflected forms count together. A token
that toxic documents use more than clean ones scores its log-odds under a Dirichlet
prior; every other token costs a little. A linear-time scan then finds all maximal
scoring segments of a text. How surprising a segment is in a clean text of that length
follows an extreme-value distribution fitted on clean documents, and a logistic curve
turns the summed surprise into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.saved import hash_sample, saved
from sentiflow.llm.words import slices
from sentiflow.sources.tables import read_table

# Labelled documents that the model learns from, which bounds its size too.
MAX_LABELLED = 20_000
TOKEN_LETTERS = 4
PRIOR_DOCUMENTS = 10.0
MIN_Z = 1.5
MIN_SCORE = 1.0
CALIBRATION_PART = 4
SIGNIFICANT = 0.01

_WORD = re.compile(r"\w+")
TOXICITY = "struct<score:double,passages:array<struct<start:int,stop:int,p_value:double>>>"


def tokens(text: str) -> list[str]:
    return [w[:TOKEN_LETTERS].lower() for w in _WORD.findall(text)]


def maximal_segments(scores: list[tuple[int, float]], cost: float) -> list[tuple[float, int, int]]:
    """``(score, first, last)`` of every maximal scoring segment (Ruzzo and Tompa's scan).

    ``scores`` holds position and score of the tokens with a positive score; each token
    between them costs ``cost``.
    """
    # Sum before, sum after, first, last, and the nearest earlier segment with a smaller sum before it. Searches
    # go from one to the next of these, so each segment is passed over once.
    found: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for place, score in scores:
        total -= cost * (place - at)
        at = place + 1
        before, after, first = total, total + score, place
        total = after
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= after:
                break
            before, first = found[k][0], found[k][2]
            del found[k:]
        else:
            k = -1
        found.append((before, after, first, place, k))
    return [(b - a, first, last) for a, b, first, last, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the extreme-value distribution of clean texts, and the logistic curve."""

    scores: dict[str, float]
    cost: float
    decay: float = 1.0
    location: float = 0.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = -5.0

    def segments(self, text: str) -> tuple[list[tuple[float, int, int]], int]:
        words = tokens(text)
        get = self.scores.get
        hits = [(i, s) for i, s in enumerate(map(get, words)) if s is not None]
        return maximal_segments(hits, self.cost), len(words)

    def surprise(self, score: float, n_tokens: int) -> float:
        """Minus the log-probability that a clean text of this length has such a segment."""
        x = (self.decay * score - math.log(n_tokens) - self.location) / self.scale
        return -math.log(-math.expm1(-math.exp(-min(x, 500.0)))) if x > -30 else 0.0

    def evidence(self, found: list[tuple[float, int, int]], n_tokens: int) -> float:
        each = (self.surprise(s, n_tokens) for s, _, _ in found)
        return sum(e for e in each if e > -math.log(SIGNIFICANT))

    def judge(self, text: str) -> dict:
        """The probability that the text is toxic, and the character ranges of its significant passages."""
        found, n = self.segments(text)
        evidence = self.evidence(found, n)
        passages = []
        if evidence:
            words = [m.span() for m in _WORD.finditer(text)]
            for score, first, last in found:
                e = self.surprise(score, n)
                if e > -math.log(SIGNIFICANT):
                    passages.append({"start": words[first][0], "stop": words[last][1], "p_value": math.exp(-e)})
        x = self.slope * math.log1p(evidence) + self.intercept
        return {"score": 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))), "passages": passages}


def _token_scores(labelled: DataFrame) -> tuple[dict[str, float], float, float]:
    """Token scores, the cost of other tokens, and the decay rate of segment scores in clean texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bool, Counter] = {False: Counter(), True: Counter()}
        uses: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                found = tokens(text)
                seen[toxic].update({"", *found})
                if not toxic:
                    uses.update(found)
                    uses[""] += len(found)
        words = list(seen[False].keys() | seen[True].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in (seen[True], seen[False], uses))],
            ["token", "toxic", "clean", "uses"])

    # The empty token counts documents, and all tokens of clean ones.
    counts = saved(labelled.mapInArrow(count, "token string, toxic long, clean long, uses long").groupBy("token")
                   .agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "uses"))), "toxicity-tokens")
    totals = counts.where("token = ''").first()
    if totals is None or not totals.toxic or not totals.clean:
        return {}, 1.0, 1.0
    prior = PRIOR_DOCUMENTS * (F.col("toxic") + F.col("clean")) / (totals.toxic + totals.clean)

    def log_odds(n: str, total: int) -> Column:
        return F.log((F.col(n) + prior) / (total + PRIOR_DOCUMENTS - F.col(n) - prior))

    difference = log_odds("toxic", totals.toxic) - log_odds("clean", totals.clean)
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    kept = (counts.where("token != '' AND toxic > 1")
            .select("token", difference.alias("score"), (difference / spread).alias("z"),
                    ((F.col("uses") + prior) / (totals.uses + PRIOR_DOCUMENTS)).alias("chance"))
            .where((F.col("z") >= MIN_Z) & (F.col("score") >= MIN_SCORE)).collect())
    chances = np.array([r.chance for r in kept])
    scores = np.array([r.score for r in kept])
    # Twice what a clean text gains per token, so that its segments end.
    cost = 2 * float(chances @ scores) + 0.05
    low, high = 0.0, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = float(chances @ np.exp(np.minimum(decay * scores, 500))) + (1 - chances.sum()) * math.exp(-decay * cost)
        low, high = (decay, high) if mean < 1 else (low, decay)
    return {r.token: r.score for r in kept}, cost, high


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularized logistic regression with one input."""
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.1 * beta
        beta += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn a model from about ``max_labelled`` labelled documents, the same ones in every run, or from all if there are fewer.

    An id with several labels is toxic if one of them says so. Null labels, ids and
    texts are left out. Without both toxic and clean documents, the model calls nothing toxic.
    """
    chosen = hash_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
                         .agg((F.max(label_col) == 1).alias("toxic")), "id", max_labelled)
    part = F.pmod(F.xxhash64(F.lit("part"), F.col("id")), F.lit(CALIBRATION_PART)) == 0
    labelled = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                     .join(F.broadcast(chosen), "id").select("text", "toxic", part.alias("calibrates")), "labelled-texts")
    scores, cost, decay = _token_scores(labelled.where("NOT calibrates").select("text", "toxic"))
    model = ToxicityModel(scores, cost, decay)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.segments(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for _, n in found], pa.int64()),
                 pa.array([[s for s, _, _ in f] for f, _ in found], pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    # As many rows as there are calibrating documents, which max_labelled bounds.
    rows = labelled.where("calibrates").select("text", "toxic").mapInArrow(
        segments, "toxic boolean, n long, scores array<double>").where("n > 0").collect()
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    if not scores or not toxic.any() or toxic.all():
        return model
    best = np.array([decay * max(r.scores, default=0.0) - math.log(r.n) for r in rows])[~toxic]
    # Mean and deviation give location and scale of the extreme-value (Gumbel) distribution.
    scale = max(0.1, float(best.std()) * math.sqrt(6) / math.pi)
    fitted = ToxicityModel(scores, cost, decay, float(best.mean()) - np.euler_gamma * scale, scale)
    evidence = np.array([fitted.evidence([(s, 0, 0) for s in r.scores], r.n) for r in rows])
    slope, intercept = _logistic(np.log1p(evidence), toxic.astype(float))
    return ToxicityModel(scores, cost, decay, fitted.location, scale, slope, intercept)


def toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """A column with the score (0 to 1) and the significant passages of each text; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct(
        [("start", pa.int32()), ("stop", pa.int32()), ("p_value", pa.float64())])))])

    @F.arrow_udf(TOXICITY)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array([shared.value.judge(t or "") for t in part.to_pylist()], kind) for part in slices(texts, texts)])

    return judged(F.col(text_col))


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    judged = docs.select("doc_id", toxicity(docs, fit_toxicity(docs, labels)).alias("t"))
    return judged.select("doc_id", held_out().alias("held_out"), "t.score",
                         F.when(F.col("t.score") >= 0.5, 1).otherwise(0).alias("predicted"), "t.passages")
