"""A minimal acyclic transducer from words to numbers, as arrays that can be memory-mapped.

Words share prefixes and suffixes. The number of a word, its rank in sorted order, is the
sum of the outputs on its path, so equal suffixes share states whatever their words' numbers.
"""

from __future__ import annotations

import numpy as np

_START = 0


def build(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arcs (keys of state and byte in ascending order, target states, outputs) and accepting states, for distinct words in sorted order."""
    known: dict[tuple, int] = {}
    arcs: list[tuple[int, int, int, int]] = []
    size, accepts = [0], [False]
    # The path of the last word: (is a word, [(byte, state, words below)]) for each open state.
    path: list[list] = [[False, []]]

    def close(node: list) -> tuple[int, int]:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = state = len(size)
            below = int(node[0])
            for byte, target, n in node[1]:
                arcs.append((state, byte, target, below))
                below += n
            size.append(below)
            accepts.append(node[0])
        return known[key], size[known[key]]

    last = b""
    for word in [*words, None]:
        same = 0
        if word is not None:
            while same < min(len(word), len(last)) and word[same] == last[same]:
                same += 1
        while len(path) > same + 1:
            state, n = close(path.pop())
            path[-1][1].append((last[len(path) - 1], state, n))
        if word is not None:
            path.extend([False, []] for _ in word[same:])
            path[-1][0] = True
            last = word
    # State 0 is the start.
    below = int(path[0][0])
    for byte, target, n in path[0][1]:
        arcs.append((_START, byte, target, below))
        below += n
    accepts[_START] = path[0][0]
    found = np.array(sorted((s << 8 | b, t, o) for s, b, t, o in arcs), np.int64).reshape(-1, 3)
    return found[:, 0].copy(), found[:, 1].astype(np.int32), found[:, 2].astype(np.int32), np.array(accepts)


def find(keys: np.ndarray, targets: np.ndarray, outputs: np.ndarray, accepts: np.ndarray, words: list[bytes]) -> np.ndarray:
    """The number of each word, or -1; all words advance through the transducer together."""
    length = np.array([len(w) for w in words], np.int64)
    data = np.frombuffer(b"".join(words), np.uint8)
    start = np.cumsum(length) - length
    state, number = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    alive = np.arange(len(words)) if len(keys) else np.zeros(0, np.int64)
    if not len(keys):
        number[length > 0] = -1
    depth = 0
    while len(alive := alive[length[alive] > depth]):
        key = state[alive] << 8 | data[start[alive] + depth]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        hit = keys[at] == key
        number[alive[~hit]] = -1
        alive, at = alive[hit], at[hit]
        state[alive] = targets[at]
        number[alive] += outputs[at]
        depth += 1
    return np.where((number >= 0) & accepts[state], number, -1)
