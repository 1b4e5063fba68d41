"""Words to vocabulary pieces: the longest piece that fits comes first."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.settings import TOKEN_PATTERN, UNK_ID

# The pieces are sent to every executor, so their number is checked.
MAX_PIECES = 1_000_000
# Words whose pieces a task remembers, and the length up to which it does.
KEPT_WORDS, KEPT_LENGTH = 200_000, 40


class PieceTree:
    """Vocabulary pieces by their characters; an empty key holds the id of the piece that ends there."""

    def __init__(self, pieces: Iterable[tuple[str, int]]) -> None:
        self.root: dict = {}
        for piece, number in pieces:
            node = self.root
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = number
        # An empty piece would fit everywhere.
        self.root.pop("", None)

    def split(self, word: str) -> list[int]:
        """The ids of a word's pieces; characters that no piece begins with are unknown, neighbouring ones together."""
        ids, at = [], 0
        while at < len(word):
            node, end, found, i = self.root, at + 1, UNK_ID, at
            while i < len(word) and (node := node.get(word[i])) is not None:
                i += 1
                if "" in node:
                    end, found = i, node[""]
            if found != UNK_ID or not ids or ids[-1] != UNK_ID:
                ids.append(found)
            at = end
        return ids


def piece_ids(text: str | Column, pieces: DataFrame) -> Column:
    """A column with the piece ids of all words of a text; null has none.

    ``pieces`` holds ``token, token_id``. No piece reaches over two words.
    """
    rows = pieces.select("token", "token_id").limit(MAX_PIECES + 1).collect()
    if len(rows) > MAX_PIECES:
        raise ValueError(f"a vocabulary may have at most {MAX_PIECES} pieces")
    tree = pieces.sparkSession.sparkContext.broadcast(PieceTree((r.token, r.token_id) for r in rows))
    words = re.compile(TOKEN_PATTERN)

    @F.arrow_udf("array<int>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, list[int]] = {}
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                ids: list[int] = []
                for word in words.findall(text or ""):
                    own = known.get(word)
                    if own is None:
                        own = tree.value.split(word)
                        if len(word) <= KEPT_LENGTH and len(known) < KEPT_WORDS:
                            known[word] = own
                    ids += own
                found.append(ids)
            yield pa.array(found, pa.list_(pa.int32()))

    return split(text)
