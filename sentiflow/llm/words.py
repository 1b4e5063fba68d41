"""Word hashes of whole Arrow batches of texts, computed on their bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time, which bounds the memory for intermediate arrays.
PIECE_BYTES = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the whole 64-bit number."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


# A random number for each byte; capitals A to Z have those of small letters.
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, _FACTOR)]))


_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_POWERS = _powers(2 * PIECE_BYTES)
_INVERSES = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(2 * PIECE_BYTES, _INVERSE)]))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts: a hash and the first byte of each, the number of the first word of each text (and
    the number of all), and the texts' bytes."""

    hashes: np.ndarray
    starts: np.ndarray
    at: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray = SPACE) -> Words:
    """The words of all texts.

    ``separators`` tells for each byte value whether it parts words: :data:`SPACE` (space and
    the control characters 9 to 13) or :data:`PUNCTUATION`. A to Z count as small letters. A
    null text has no words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts) or texts.buffers()[2] is None:
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), none, np.zeros(len(texts) + 1, np.int64), none.view(np.uint8), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space, value = separators[data], np.where(separators, np.uint64(0), _BYTE)
    begins = np.concatenate([[True], space[:-1]]) if len(data) else space
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        low, high = starts[at], starts[end] if end < len(starts) else len(data)
        own = starts[at:end] - low
        powers = _POWERS if high - low <= len(_POWERS) else _powers(int(high - low))
        sums = np.add.reduceat(value[data[low:high]] * powers[:high - low], own)
        hashes[at:end] = sums * _INVERSES[own]
        at = end
    return Words(mix(hashes), starts, np.searchsorted(starts, offsets), data, offsets)


def word_hashes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the number of each text's first word (one more entry than texts)."""
    words = split_words(texts, separators)
    return words.hashes, words.at


def distinct_words(words: list[str]) -> tuple[np.ndarray, list[str]]:
    """The place of each word among the distinct ones, and these in the order in which they appear.

    Unlike with ``pandas.factorize``, words that are equal up to a NUL character are told apart.
    """
    found = pa.array(words, pa.large_string()).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary.to_pylist()


def slices(batch: pa.RecordBatch | pa.Array, texts: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator:
    """``batch`` in slices whose ``texts`` have at most ``max_bytes``, or of a single row."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    total, start = np.concatenate([[0], np.cumsum(size)]), 0
    while start < len(size):
        end = max(start + 1, int(np.searchsorted(total, total[start] + max_bytes, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, without words there is none."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    hashes = words[:n]
    for k in range(1, size):
        hashes = mix(hashes * _FACTOR + words[k:k + n])
    return np.unique(hashes)
