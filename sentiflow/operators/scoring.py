"""Linear token classifiers: logits, probabilities and predictions.

A model is a table ``(model_id, token_id, class_id, weight)``; a missing row
means weight 0. The logit of class k is the sum of the weights of (id, k) over
the id sequence of the text. Scoring explodes the sequence, looks up ids and
weights with broadcast hash joins against the (model-sized, checked) tables and
sums per example, all inside one stage when the input is partitioned by its keys.
Tables too large to broadcast are shuffled, but for frequent tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.encoding import explode_sequence, vocab_lookup
from sentiflow.operators.lookups import Lookup
from sentiflow.settings import MAX_TOKENS, NUM_CLASSES


def logit_cols(num_classes: int = NUM_CLASSES) -> list[str]:
    return [f"logit_{k}" for k in range(num_classes)]


def wide_weights(weights: DataFrame, model_ids: Sequence[str] | None = None,
                 num_classes: int = NUM_CLASSES) -> DataFrame:
    """``(model_id, token_id, w_0 .. w_k)``: one row per model and token with any weight."""
    w = weights
    if model_ids is not None:
        w = w.filter(F.col("model_id").isin(list(model_ids)))
    aggs = [F.sum(F.when(F.col("class_id") == k, F.col("weight"))).alias(f"_w_{k}")
            for k in range(num_classes)]
    return w.groupBy("model_id", "token_id").agg(*aggs)


class ModelLookups:
    """Size-checked vocabulary and weight lookups of some models, prepared once.

    Scoring a stream reuses them in every micro-batch, so their size checks run
    once per query instead of once per micro-batch.
    """

    def __init__(self, vocab: DataFrame, weights: DataFrame, model_ids: Sequence[str],
                 num_classes: int = NUM_CLASSES):
        self.vocab = vocab
        self.model_ids = list(model_ids)
        self.num_classes = num_classes
        self.tokens = vocab_lookup(vocab)
        table = wide_weights(weights, self.model_ids, num_classes)
        self.weights = Lookup.of(table.drop("model_id") if len(self.model_ids) == 1 else table)


def score_text(df: DataFrame, vocab: DataFrame, weights: DataFrame, keys: Sequence[str],
               model_ids: Sequence[str], text: str = "text", max_tokens: int = MAX_TOKENS,
               num_classes: int = NUM_CLASSES, lookups: ModelLookups | None = None) -> DataFrame:
    """Rows of ``keys`` (plus ``model_id`` when scoring several models) with ``logit_k``.

    ``keys`` must identify a row of ``df``; columns to carry along go into ``keys``.
    With one model the ``model_id`` column is dropped. ``lookups`` reuses
    prepared lookups of the same vocabulary, weights and models.
    """
    keys = list(keys)
    model_ids = list(model_ids)
    if lookups is None:
        lookups = ModelLookups(vocab, weights, model_ids, num_classes)
    seq = explode_sequence(df.select(*keys, text), vocab, text, max_tokens, lookup=lookups.tokens)
    if len(model_ids) == 1:
        joined = lookups.weights.join(seq, ["token_id"])
        group = keys
    else:
        # Every sequence element meets every model, also where a model lacks the token.
        models = F.array(*[F.lit(m) for m in model_ids])
        seq = seq.withColumn("model_id", F.explode(models))
        joined = lookups.weights.join(seq, ["model_id", "token_id"])
        group = [*keys, "model_id"]
    sums = [F.sum(F.coalesce(F.col(f"_w_{k}"), F.lit(0.0))).alias(f"logit_{k}")
            for k in range(num_classes)]
    return joined.groupBy(*group).agg(*sums)


def predicted_class(logits: Sequence[str]) -> Column:
    """Index of the largest logit; the lowest index wins ties."""
    arr = F.array(*[F.col(c) for c in logits])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def log_sum_exp(logits: Sequence[str]) -> Column:
    """ln(sum of exp(logit)), computed stably around the largest logit."""
    top = F.greatest(*[F.col(c) for c in logits])
    return top + F.log(sum((F.exp(F.col(c) - top) for c in logits), F.lit(0.0)))


def softmax_cols(logits: Sequence[str], prefix: str = "prob_") -> list[Column]:
    """Probability columns exp(logit_k) / sum_j exp(logit_j)."""
    lse = log_sum_exp(logits)
    return [F.exp(F.col(c) - lse).alias(f"{prefix}{i}") for i, c in enumerate(logits)]


def confidence(logits: Sequence[str], pred: str = "pred") -> Column:
    """Softmax probability of the predicted class."""
    arr = F.array(*[F.col(c) for c in logits])
    return F.exp(F.element_at(arr, F.col(pred) + 1) - log_sum_exp(logits))


def cross_entropy(logits: Sequence[str], label: str = "label_id") -> Column:
    """ln(sum exp(logit)) - logit of the true class."""
    arr = F.array(*[F.col(c) for c in logits])
    return log_sum_exp(logits) - F.element_at(arr, F.col(label) + 1)


def top_two_margin(logits: Sequence[str]) -> Column:
    """Largest logit minus the second largest."""
    arr = F.sort_array(F.array(*[F.col(c) for c in logits]), asc=False)
    return arr[0] - arr[1]
