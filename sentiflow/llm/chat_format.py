"""Chat formatting: typed content parts become one training text per conversation.

A visitor turns each part into text: text parts are escaped, attachments become
placeholders in their place, and their references and token counts are recorded.

Every mark of the template starts with ``<``, which escaped text never contains, so
no text can imitate a mark and the conversation can be read back exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<turn>", "<body>", "</turn>"

PART = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
FORMATTED = ("formatted string, loss_spans array<struct<start:int,stop:int>>, "
             "attachments array<struct<type:string,uri:string,tokens:int>>")

IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 512
MAX_PART_TOKENS = 2**31 - 1


def escape(text: str) -> str:
    """Text without ``<``; :func:`unescape` gives it back."""
    return text.replace("\\", "\\b").replace("<", "\\l")


def unescape(text: str) -> str:
    return text.replace("\\l", "<").replace("\\b", "\\")


@dataclass
class Formatter:
    """Visits the parts of a conversation in order and gathers its text, loss mask and attachments."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def text(self, part: dict) -> None:
        self.add(escape(part["text"] or ""))

    def _attach(self, part: dict, tokens: float) -> None:
        self.add(f"<{part['type']}>")
        tokens = min(math.ceil(tokens), MAX_PART_TOKENS) if 0 < tokens < math.inf else 0
        self.attachments.append({"type": part["type"], "uri": part["uri"], "tokens": tokens})

    def other(self, part: dict) -> None:
        self.add("<unknown>")
        self.attachments.append({"type": part["type"], "uri": part["uri"], "tokens": 0})

    def image(self, part: dict) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / IMAGE_PATCH) * math.ceil((part["height"] or 0) / IMAGE_PATCH))

    def audio(self, part: dict) -> None:
        self._attach(part, (part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)

    def document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * TOKENS_PER_PAGE)

    def visit(self, part: dict | None) -> None:
        visits: dict[str, Callable[[dict], None]] = {
            "text": self.text, "image": self.image, "audio": self.audio, "document": self.document}
        if part:
            visits.get(part["type"], self.other)(part)

    def turn(self, role: str | None, parts: list[dict], loss_role: str) -> None:
        self.add(TURN + escape(role or "") + BODY)
        start = self.length
        for part in parts:
            self.visit(part)
        if role == loss_role:
            self.spans.append({"start": start, "stop": self.length})
        self.add(END)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         content_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans, attachments``: one row per conversation.

    ``content_col`` is a text or an array of typed parts (:data:`PART`). ``loss_spans``
    are character ranges of ``formatted`` that the model learns to write. Turns are in
    the order of ``turn_col``; ties and repeated rows are ordered by role and content
    and all kept. A null text is empty, a null role has no name, and rows without a
    conversation id form one conversation. An empty table gives an empty result.

    A null part adds nothing. A part of another or no type becomes the placeholder ``<unknown>``, and its
    reference is recorded. Sizes that are missing, negative or no number count as no tokens.
    """
    content = F.col(content_col)
    if turns.schema[content_col].dataType.typeName() == "string":
        nothing = F.lit(None)
        content = F.array(F.struct(F.lit("text").alias("type"), content.alias("text"), nothing.alias("uri"),
                                   nothing.alias("width"), nothing.alias("height"), nothing.alias("seconds"),
                                   nothing.alias("pages")))
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                    F.coalesce(content.cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>")).alias("parts"))
    gathered = (turns.groupBy(F.col(conv_col).alias("conv_id"))
                .agg(F.array_sort(F.collect_list(turn)).alias("turns")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.column("turns"):
                f = Formatter()
                for t in row.as_py():
                    f.turn(t["role"], t["parts"], loss_role)
                found.append({"formatted": "".join(f.pieces), "loss_spans": f.spans, "attachments": f.attachments})
            out = pa.array(found, pa.struct([
                ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                ("attachments", pa.list_(pa.struct([("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int32())])))]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *out.flatten()],
                                             ["conv_id", "formatted", "loss_spans", "attachments"])

    id_type = turns.schema[conv_col].dataType.simpleString()
    return gathered.mapInArrow(run, f"conv_id {id_type}, {FORMATTED}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation; attachments stay as placeholders."""
    turns = [t[len(TURN):].split(BODY, 1) for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the result back and report digests of turns and learnt text."""
    made = format_conversations(turns)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            found = [read_turns(t) for t in texts]
            learnt = [unescape("".join(t[s["start"]:s["stop"]] for s in spans))
                      for t, spans in zip(texts, batch.column("loss_spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([len(t) for t in found], pa.int64()),
                 pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in found], pa.string()),
                 pa.array(learnt, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["conv_id", "n_turns", "turns", "learnt", "formatted_chars"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    read = made.mapInArrow(digest, f"conv_id {id_type}, n_turns long, turns string, learnt string, formatted_chars long")
    return read.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       "formatted_chars")
