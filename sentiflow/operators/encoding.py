"""Text to vocabulary ids.

The sequence of a text is the start id, the vocabulary id of each of its first
30 tokens (the unknown id when no vocabulary entry has exactly that text) and
the end id. Lookups are a broadcast hash join against the vocabulary, whose
size is checked before broadcasting; the join keeps the input's partitioning, so
regrouping by example needs no extra shuffle when the input is already
partitioned by its keys. A larger vocabulary is shuffled, but for frequent words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.text import all_tokens, head_tokens
from sentiflow.operators.lookups import Lookup
from sentiflow.settings import END_ID, MAX_TOKENS, PAD_ID, START_ID, UNK_ID


def vocab_lookup(vocab: DataFrame) -> Lookup:
    """``(_tok, _vid)``: the tokens of the vocabulary and their ids."""
    return Lookup.of(vocab.select(F.col("token").alias("_tok"), F.col("token_id").alias("_vid")))


def explode_sequence(df: DataFrame, vocab: DataFrame, text: str = "text",
                     max_tokens: int = MAX_TOKENS, lookup: Lookup | None = None) -> DataFrame:
    """One row per sequence element: all input columns plus ``seq_pos`` and ``token_id``.

    Null text is read as empty and gives the sequence ``[start, end]``.
    ``lookup`` is a prepared :func:`vocab_lookup` to reuse (for example across
    the micro-batches of a stream); without it one is built from ``vocab``.
    """
    framed = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("tok"), F.lit(START_ID).alias("sid"))),
        F.transform(head_tokens(text, max_tokens),
                    lambda t: F.struct(t.alias("tok"), F.lit(None).cast("int").alias("sid"))),
        F.array(F.struct(F.lit(None).cast("string").alias("tok"), F.lit(END_ID).alias("sid"))),
    )
    exploded = df.select("*", F.posexplode(framed).alias("seq_pos", "_el"))
    exploded = exploded.withColumn("_tok", F.col("_el.tok")).withColumn("_sid", F.col("_el.sid"))
    joined = (lookup if lookup is not None else vocab_lookup(vocab)).join(exploded, ["_tok"])
    return (joined.withColumn("token_id", F.coalesce(F.col("_sid"), F.col("_vid"), F.lit(UNK_ID)))
            .drop("_el", "_tok", "_sid", "_vid"))


def encode_text(df: DataFrame, vocab: DataFrame, keys: Sequence[str], text: str = "text",
                max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Rows of ``keys`` with ``input_ids`` (the full sequence), ``n_tokens`` and ``truncated``.

    ``keys`` must identify a row; extra columns to keep go into ``keys`` too.
    """
    keys = list(keys)
    with_counts = df.select(*keys, text, F.size(all_tokens(text)).alias("_all_n"))
    exploded = explode_sequence(with_counts, vocab, text, max_tokens)
    grouped = exploded.groupBy(*keys, "_all_n").agg(
        F.array_sort(F.collect_list(F.struct("seq_pos", "token_id"))).alias("_seq"))
    return grouped.select(
        *keys,
        F.transform("_seq", lambda e: e["token_id"]).alias("input_ids"),
        F.least(F.col("_all_n"), F.lit(max_tokens)).cast("int").alias("n_tokens"),
        (F.col("_all_n") > max_tokens).alias("truncated"),
    )


def pad_to_group_max(df: DataFrame, group: Sequence[str], ids: str = "input_ids",
                     pad_id: int = PAD_ID) -> DataFrame:
    """Pad ``ids`` on the right to the longest sequence of its group; add ``attention_mask``.

    Groups are message batches, so each holds only a handful of rows.
    """
    longest = F.max(F.size(ids)).over(Window.partitionBy(*group))
    pad_len = longest - F.size(ids)
    return (df.withColumn("_pad", pad_len)
            .withColumn("attention_mask", F.concat(F.array_repeat(F.lit(1), F.size(ids)),
                                                   F.array_repeat(F.lit(0), F.col("_pad"))))
            .withColumn(ids, F.concat(F.col(ids), F.array_repeat(F.lit(pad_id), F.col("_pad"))))
            .drop("_pad"))
