"""Short sketches of texts that estimate how many runs of five words two texts have in common."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.key_filter import may_have
from sentiflow.llm.words import mix, slices, word_hashes

RUN_WORDS = 5
BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
SIMILARITY = 0.8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``BINS`` numbers of 16 bits for each text, and which texts have any.

    Every run of words falls into one bin, which keeps its smallest hash. An empty bin takes the
    value of the next filled one. Texts with fewer words than a run have no sketch.
    """
    words, at = word_hashes(texts)
    n = len(texts)
    filled = np.full(n * BINS, _EMPTY)
    runs = np.maximum(np.diff(at) - RUN_WORDS + 1, 0)
    if runs.any():
        sums = np.zeros(len(words) - RUN_WORDS + 1, np.uint64)
        for k in range(RUN_WORDS):
            sums = sums * _FACTOR + words[k:k + len(sums)]
        own = np.repeat(np.arange(n), runs)
        start = np.arange(len(own)) - np.repeat(np.cumsum(runs) - runs, runs) + at[own]
        h = mix(sums[start])
        bins = ((h >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
        np.minimum.at(filled, own * BINS + bins.astype(np.int64), mix(h))
    filled = filled.reshape(n, BINS)
    twice = np.concatenate([filled, filled], axis=1)
    place = np.where(twice != _EMPTY, np.arange(2 * BINS), 2 * BINS - 1)
    place = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    return np.take_along_axis(twice, place, axis=1).astype(np.uint16), runs > 0


def text_sketches(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
    """``id, text_hash, sketch, bands`` of each row of ``id, text_hash, text``, or of those whose hash may be in the filter ``wanted``.

    Texts that are at least 80 % alike share one of their ``bands`` but for one pair in ten thousand.
    Null texts and those of fewer than five words have no bands.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            if wanted is not None:
                whole = whole.filter(may_have(wanted, whole.column("text_hash")))
            for batch in slices(whole, whole.column("text")):
                sketches, known = sketch_texts(batch.column("text"))
                h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), BANDS))
                for row in range(ROWS):
                    h = mix(h * _FACTOR + sketches[:, row::ROWS])
                bands = [b if k else [] for b, k in zip(h.view(np.int64), known, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_hash"), pa.array([s.tobytes() for s in sketches], pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))], ["id", "text_hash", "sketch", "bands"])

    schema = T.StructType([texts.schema["id"]]).add("text_hash", "long").add("sketch", "binary").add("bands", T.ArrayType(T.LongType()))
    return texts.select("id", "text_hash", "text").mapInArrow(run, schema)


@F.arrow_udf(T.BooleanType())
def nearly_equal(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether two sketches agree in 80 % of their bins."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, BINS) for x in (a, b))
    return pa.array((a == b).mean(axis=1) >= SIMILARITY)
