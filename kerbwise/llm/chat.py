"""Chat transcripts from event logs: fold streamed events into final messages, then render them.

An event log has the columns conv_id, seq, kind, message, role and text. `message` names the message
an event belongs to. The kinds are
  message     opens a message with a role and its first text,
  delta       appends streamed text,
  edit        replaces the text,
  regenerate  drops the text, which later deltas stream anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
EVENT_COLUMNS = ("conv_id", "seq", "message", "kind", "role", "text")


def escape(text: str) -> str:
    """Break up every control string: one backslash more between `<` and `|`."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def fold(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Final (role, text) messages of one conversation, in the order they were opened. An event of
    a message that was never opened opens it. Null roles and texts are empty."""
    messages: dict[int | None, tuple[str, list[str]]] = {}
    for event in events:
        role, parts = messages.setdefault(event["message"], (event["role"] or "", []))
        if event["kind"] in ("edit", "regenerate"):
            parts.clear()
        if event["kind"] != "regenerate":
            parts.append(event["text"] or "")
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The training text of a conversation and its loss mask: start and length, in code points, of
    every assistant text."""
    out, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{TURN_START}{_role_line(role)}\n", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "length": len(body)})
        out += head, body, TURN_END
        at += len(head) + len(body) + len(TURN_END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a rendered conversation."""
    turns = (turn.removeprefix(TURN_START).partition("\n") for turn in formatted.split(TURN_END)[:-1])
    return [(_role_of(role), unescape(text)) for role, _, text in turns]


def render_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted (its training text) and loss (the mask).

    Logs are dealt out by conversation and sorted by sequence number on disk if need be; a task
    streams over them and holds one conversation's final text at a time. Events with equal sequence
    numbers follow each other by message, kind and text. Rows without conv_id form a conversation
    of their own. Other columns are ignored.
    """

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, own in groupby(rows, key=itemgetter("conv_id")):
            formatted, loss = render(fold(own))
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, "formatted": formatted, "loss": loss}], schema=_RENDERED
            )

    return (
        events.select(*EVENT_COLUMNS)
        .repartition("conv_id")
        .sortWithinPartitions(*EVENT_COLUMNS)
        .mapInArrow(rendered, "conv_id long, formatted string, loss array<struct<start: long, length: long>>")
    )


_RENDERED = pa.schema([
    ("conv_id", pa.int64()),
    ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
])
