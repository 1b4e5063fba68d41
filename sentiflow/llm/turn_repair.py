"""Repair of conversations whose turns do not alternate.

A conversation should be empty, or an optional system turn followed by pairs of a user and
an assistant turn. Its turns are aligned with such a sequence of each length that can be
cheapest, by the Wagner-Fischer table of edit costs. The best cost found so far bounds how far
an alignment may stray from the diagonal, so only a band of the table is filled. Of equally
cheap edits, those whose letters come first in ASCII win.

Conversations are aligned in blocks of turns, for each role that a block can follow. A block's
edits are settled once all ways to go on agree on them, so long conversations take no more
memory than short ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK_TURNS = 8
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# Which role letters may follow the last one; the empty one stands before the first turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# A conversation may end here.
COMPLETE = ("", "a")
VISIBLE = r"[^\x20\x09-\x0D]"

# What stands for a turn in a block: the letter of its role (``x`` for others), a capital if its text is cut off, or this.
UNUSABLE = "-"


def _off_diagonal(offset: int) -> int:
    """The least cost of ``offset`` more insertions than deletions."""
    return INSERT_COST * offset if offset > 0 else -DELETE_COST * offset


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits of a block into the ``target`` roles: cost and letters, or None if they cost over ``limit``.

    The last edit of a block is never an insertion; those belong to the next block.
    """
    n, size, far = len(turns), len(target), limit + 1
    # Cost of the edits from turn i and target letter j on, for cells that edits within the limit can touch.
    cost = [{} for _ in range(n + 1)]
    cost[n][size] = 0
    band = [d for d in range(-n, size + 1) if _off_diagonal(d) + _off_diagonal(size - n - d) <= limit]
    if not band:
        return None

    def choices(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in ASCII order, with the cost up to the end and the next cell."""
        turn, below = turns[i], cost[i + 1]
        yield DELETE, DELETE_COST + below.get(j, far), i + 1, j
        if j < size:
            if target[j] != "s":
                yield INSERT, INSERT_COST + cost[i].get(j + 1, far), i, j + 1
            if turn != UNUSABLE:
                after = TRUNCATED_COST * turn.isupper() + below.get(j + 1, far)
                if turn.lower() == target[j]:
                    yield KEEP, after, i + 1, j + 1
                elif target[j] != "s":
                    yield REROLE, REROLE_COST + after, i + 1, j + 1

    for i in range(n - 1, -1, -1):
        for j in range(min(size, i + band[-1]), max(0, i + band[0]) - 1, -1):
            cost[i][j] = min(c for _, c, _, _ in choices(i, j))
    total = cost[0].get(0, far)
    if total > limit:
        return None
    i, j, edits = 0, 0, []
    while i < n:
        edit, _, i, j = next(c for c in choices(i, j) if c[1] == cost[i][j])
        edits.append(edit)
    return total, "".join(edits)


@lru_cache(maxsize=50_000)
def block_edits(turns: str, last: str) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a block after role ``last``, for each role that can then be the last one."""
    best: dict[str, tuple[int, str]] = {}
    for first in NEXT[last]:
        # Lengths from the block's own on, to both sides, until no role at the end can get cheaper.
        for distance in range(2 * len(turns) + 3):
            open_ends = False
            for size in {len(turns) - distance, len(turns) + distance}:
                if size < 0:
                    continue
                target = first
                while len(target) < size:
                    target += NEXT[target[-1]]
                target = target[:size]
                end = target[-1:] or last
                limit = best[end][0] if end in best else DELETE_COST * len(turns) + INSERT_COST * size
                if _off_diagonal(size - len(turns)) > limit:
                    continue
                open_ends = True
                found = align(turns, target, limit)
                if found and (end not in best or found < best[end]):
                    best[end] = found
            if not open_ends:
                break
    return best


@dataclass(frozen=True)
class Turn:
    number: int | None
    role: str | None
    text: str | None
    fault: str | None

    def code(self) -> str:
        if self.fault in ("blank", "duplicate"):
            return UNUSABLE
        letter = (self.role or "")[:1]
        letter = letter if letter in ROLES else "x"
        return letter.upper() if self.fault == "truncated" else letter


# An edited turn: the original one (None if inserted), the edit and the role after it (None if deleted).
_Edited = tuple[Turn | None, str, str | None]


class Repair:
    """Takes the turns of one conversation in order and gives them back edited as soon as their edits are settled."""

    def __init__(self) -> None:
        self.block: list[Turn] = []
        self.waiting: list[list[Turn]] = []
        # For each last role: cost, and the edits of each waiting block with the role before it.
        self.ways: dict[str, tuple[int, tuple[tuple[str, str], ...]]] = {"": (0, ())}

    def add(self, turn: Turn) -> Iterator[_Edited]:
        self.block.append(turn)
        if len(self.block) == BLOCK_TURNS:
            yield from self._align()

    def _align(self) -> Iterator[_Edited]:
        turns, ways = "".join(t.code() for t in self.block), {}
        for last, (cost, edits) in self.ways.items():
            for end, (more, own) in block_edits(turns, last).items():
                way = cost + more, (*edits, (own, last))
                ways[end] = min(way, ways.get(end, way))
        self.waiting.append(self.block)
        # From any last role, at most an insertion and a deletion make up for having another one.
        worst = min(cost for cost, _ in ways.values()) + INSERT_COST + DELETE_COST
        self.ways, self.block = {end: way for end, way in ways.items() if way[0] <= worst}, []
        while self.waiting and len({edits[0] for _, edits in self.ways.values()}) == 1:
            yield from self._settle()

    def _settle(self) -> Iterator[_Edited]:
        """Give back the first waiting block, on whose edits all ways agree."""
        edits, last = next(iter(self.ways.values()))[1][0]
        self.ways = {end: (cost, rest[1:]) for end, (cost, rest) in self.ways.items()}
        turns = iter(self.waiting.pop(0))
        for edit in edits:
            turn = None if edit == INSERT else next(turns)
            if edit == DELETE:
                yield turn, edit, None
                continue
            last = turn.role[0] if edit == KEEP else NEXT[last][-1]
            yield turn, edit, turn.role if edit == KEEP else ROLES[last]

    def finish(self) -> Iterator[_Edited]:
        if self.block:
            yield from self._align()
        missing = {"": "", "s": "ua", "u": "a", "a": ""}
        _, edits, last = min((cost + INSERT_COST * len(missing[last]), (*edits, (INSERT * len(missing[last]), last)), last)
                             for last, (cost, edits) in self.ways.items())
        self.ways = {last: (0, edits[:-1])}
        while self.waiting:
            yield from self._settle()
        for letter in missing[last]:
            yield None, INSERT, ROLES[letter]


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """``conv_id, turn, role, text, fault, edit, new_role``: the turns of each conversation with their edits, in order.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted, without text). The repaired
    conversation has the rows that are not deleted, under ``new_role``. ``fault`` is the first that holds:
    ``blank`` (null, or without a visible character), ``duplicate`` (role and text as in an earlier turn) or
    ``truncated`` (the last visible character ends no sentence). Blank and duplicate turns are always deleted.

    Turns are ordered by ``turn_col``, nulls first, and equal numbers by role and text. A null role fits
    nowhere. Rows without a conversation id form one conversation. An empty table gives an empty result.
    Rows of a conversation follow each other in one partition and pass through its task one by one.
    """
    visible_end = F.regexp_extract(F.col("text"), rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    rows = (turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                         F.col(text_col).alias("text"))
            .repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .withColumn("fault", F.when(F.coalesce(visible_end, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~visible_end.isin(".", "!", "?"), "truncated"))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy").drop("copy"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema]).add("edit", "string").add("new_role", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair, out = None, None, []

        def made(edited: Iterator[_Edited]) -> None:
            for turn, edit, role in edited:
                turn = turn or Turn(None, None, "", None)
                out.append((conversation, turn.number, turn.role, turn.text, turn.fault, edit, role))

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        types = None
        for batch in batches:
            types = [*batch.schema.types, pa.string(), pa.string()]
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv_id != conversation:
                    if repair:
                        made(repair.finish())
                    conversation, repair = conv_id, Repair()
                made(repair.add(Turn(*turn)))
            if out:
                yield batch_of(out)
                out.clear()
        if repair:
            made(repair.finish())
            if out:
                yield batch_of(out)

    return rows.mapInArrow(run, schema)


REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and report on each id in ``conversations``: gaps in the turn numbers, faults, neighbouring
    turns whose roles do not alternate, and the cost, letters and digest of the repair.

    A conversation without turns has zeros and an empty repair.
    """
    repaired = repair_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None

        def row() -> dict:
            gaps = held["last"] - held["first"] + 1 - held["numbers"] if held["numbers"] else 0
            return {"conv_id": current, "gaps": gaps, **{k: held[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost")},
                    "audit": "".join(held["edits"]), "repaired_sha256": held["digest"].hexdigest()}

        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *((n, pa.int64()) for n in (
                "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])
            done = []
            for conv_id, number, role, text, fault, edit, new_role in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held is None or conv_id != current:
                    if held:
                        done.append(row())
                    current = conv_id
                    held = {"first": None, "last": None, "numbers": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                            "edits": [], "digest": hashlib.sha256(), "role": None, "begun": False}
                held["edits"].append(edit)
                held["cost"] += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
                if edit != INSERT:
                    if number is not None and number != held["last"]:
                        held["numbers"] += 1
                        held["last"] = number
                        held["first"] = number if held["first"] is None else held["first"]
                    if fault:
                        held[fault] += 1
                    letter = (role or "")[:1]
                    held["illegal"] += held["role"] is not None and held["role"] + letter not in ("su", "ua", "au")
                    held["role"] = letter
                if edit != DELETE:
                    held["cost"] += TRUNCATED_COST * (fault == "truncated")
                    held["digest"].update(("\n" * held["begun"] + f"{new_role}:{text}").encode())
                    held["begun"] = True
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([row()], schema)

    schema = T.StructType([repaired.schema["conv_id"], *T._parse_datatype_string(REPORT).fields])
    found = repaired.mapInArrow(run, schema).withColumnRenamed("conv_id", "id")
    ids = conversations.select("conv_id").distinct()
    names = [f.name for f in schema.fields[1:]]
    missing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        "conv_id", *(F.coalesce(n, F.lit(missing.get(n, 0))).alias(n) for n in names))
