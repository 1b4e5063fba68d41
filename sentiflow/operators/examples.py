"""Labelled examples: de-duplication, checks and selection.

Examples are rows of ``(example_id, split, text, label, label_id)``. A record
delivered more than once repeats the same row, so de-duplication keeps one row
per ``example_id``; partial aggregation collapses copies before the shuffle, so
even a heavily repeated id costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.text import class_name, is_blank, normalized_label, valid_class

REASON_NULL_TEXT = "null_text"
REASON_BLANK_TEXT = "blank_text"
REASON_BAD_LABEL_ID = "bad_label_id"
REASON_NULL_LABEL = "null_label"
REASON_LABEL_MISMATCH = "label_mismatch"


def distinct_examples(df: DataFrame) -> DataFrame:
    """One row per ``example_id``."""
    return df.dropDuplicates(["example_id"])


def select_split(df: DataFrame, split: str) -> DataFrame:
    return df.filter(F.col("split") == F.lit(split))


def labelled_examples(df: DataFrame) -> DataFrame:
    """Distinct examples whose ``label_id`` is a known class (the evaluation set)."""
    return distinct_examples(df).filter(valid_class("label_id"))


def publishable(df: DataFrame) -> DataFrame:
    """Examples a producer may send: text present and a known class id."""
    return df.filter(F.col("text").isNotNull() & valid_class("label_id"))


def publish_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reason`` why an example is held back from publishing (null when it is sent)."""
    return df.withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit(REASON_NULL_TEXT))
        .when(~valid_class("label_id"), F.lit(REASON_BAD_LABEL_ID)))


def check_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``, the first failed check of an example, null when all pass.

    Checks in order: text null, text blank (only space, tab, line feed, carriage
    return), label id null or unknown, label null, label (trimmed, lower case)
    different from the class name of the id.
    """
    return df.withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit(REASON_NULL_TEXT))
        .when(is_blank("text"), F.lit(REASON_BLANK_TEXT))
        .when(~valid_class("label_id"), F.lit(REASON_BAD_LABEL_ID))
        .when(F.col("label").isNull(), F.lit(REASON_NULL_LABEL))
        .when(normalized_label("label") != class_name("label_id"), F.lit(REASON_LABEL_MISMATCH)))


def project_examples(df: DataFrame, text: str = "Sentence", label: str = "Sentiment",
                     label_id: str = "Encoded_sentiment", keep: Sequence[str] = ()) -> DataFrame:
    """The three example fields of an export under their common names, after the columns to ``keep``."""
    return df.select(*keep, F.col(text).alias("text"), F.col(label).alias("label"),
                     F.col(label_id).alias("label_id"))
