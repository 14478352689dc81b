"""Turning conversations into training text with turn markers, attachments and a loss mask.

A message is a list of typed parts.  A visitor walks them in order: text is
escaped and written out, every other part becomes a placeholder and is
recorded as an attachment with the number of tokens it will expand to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PART = "struct<type:string,text:string,ref:string,size:bigint>"
FORMATTED = (
    "conv_id bigint, formatted string, n_turns bigint, n_attachment_tokens bigint, "
    "loss_spans array<struct<start:bigint,end:bigint>>, "
    "attachments array<struct<turn:bigint,type:string,ref:string,tokens:bigint>>"
)
# Tokens an attachment takes up: one per so many units of its size (pixels, milliseconds, characters).
UNITS_PER_TOKEN = {"image": 28 * 28, "audio": 40, "document": 4}


def escape(text: str) -> str:
    """``text`` without any control string: ``<|`` becomes ``<\\|``, reversibly."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: line feeds and backslashes are written as escapes."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class PartVisitor:
    """Flattens the parts of a conversation and keeps track of what they refer to."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, turn: int, part: dict) -> str:
        kind = part["type"] or "text"
        return escape(part["text"] or "") if kind == "text" else self.attach(turn, kind, part)

    def attach(self, turn: int, kind: str, part: dict) -> str:
        tokens = max(1, -(-(part["size"] or 0) // UNITS_PER_TOKEN.get(kind, 1)))
        self.attachments.append({"turn": turn, "type": kind, "ref": part["ref"], "tokens": tokens})
        return f"<|attachment:{len(self.attachments) - 1}|>"


def format_turns(turns: list[dict]) -> dict:
    """One conversation as text, with the code point spans of what the assistant said."""
    visitor, pieces, spans, at = PartVisitor(), [], [], 0
    for number, turn in enumerate(turns):
        head = f"{START}{escape_role(turn['role'] or '')}\n"
        body = "".join(visitor.visit(number, part) for part in turn["parts"] or [])
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces.append(f"{head}{body}{END}\n")
        at += len(pieces[-1])
    return {
        "formatted": "".join(pieces),
        "n_turns": len(turns),
        "n_attachment_tokens": sum(a["tokens"] for a in visitor.attachments),
        "loss_spans": spans,
        "attachments": visitor.attachments,
    }


class Turn(NamedTuple):
    role: str
    text: str


def parse_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation; placeholders stay in the text."""
    turns = []
    for block in formatted.split(START)[1:]:
        role, _, rest = block.partition("\n")
        turns.append(Turn(unescape_role(role), unescape(rest.rpartition(END)[0])))
    return turns


def text_part(text: Column) -> Column:
    """A message that is only text, as a list of parts."""
    part = F.struct(
        F.lit("text").alias("type"), text.alias("text"), F.lit(None).alias("ref"), F.lit(None).alias("size")
    )
    return F.array(part.cast(PART))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with the columns of :data:`FORMATTED`.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of
    :data:`PART`); other columns are ignored.  Turns are put in order of
    ``turn`` (null first), ties by role and content, and repeated rows are
    repeated turns.  A null role, text or list of parts counts as empty.  A
    conversation is one text, so it is put together in one task.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", F.col("parts").cast(f"array<{PART}>").alias("parts"))))
    grouped = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(ordered.alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500).to_pylist()
                rows = [{"conv_id": row["conv_id"], **format_turns(row["turns"])} for row in part]
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    return grouped.mapInArrow(run, FORMATTED)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_ATTACHMENT = pa.struct([("turn", pa.int64()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
_ARROW = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("n_turns", pa.int64()),
        ("n_attachment_tokens", pa.int64()),
        ("loss_spans", pa.list_(_SPAN)),
        ("attachments", pa.list_(_ATTACHMENT)),
    ]
)
