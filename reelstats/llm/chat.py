"""Training text from conversation logs.

A log holds events: streamed pieces of a message, edits and regenerations.
Folding a conversation's events in order gives its final messages, which are
rendered with marked turns. Strings in a text that would read as a mark are
escaped so that the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

TURN, END = "### ", "</turn>\n"
_CODES = {"\\": "\\\\", "#": "\\h", "<": "\\l", "\n": "\\n"}
_MARKS = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ROLE_MARKS = re.compile(r"\\|#(?=##)|<(?=/turn>)|\n")
_PLAIN = {v[1]: k for k, v in _CODES.items()}
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)

RENDERED = "conv_id bigint, formatted string, loss array<struct<start:bigint,stop:bigint>>"


def escape(text: str, marks: re.Pattern = _MARKS) -> str:
    return marks.sub(lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """Format (role, text) turns; also return where the assistant's texts stand."""
    parts, loss, at = [], [], 0
    for role, text in messages:
        head, body = f"{TURN}{escape(role, _ROLE_MARKS)}\n", escape(text)
        if role == "assistant":
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = [t.removeprefix(TURN).partition("\n") for t in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def _fold(events: Iterator[dict]) -> list[tuple[str, str]]:
    """Final messages, in the order in which they began."""
    messages: dict[int | None, tuple[str, list[str]]] = {}
    for event in events:
        role, pieces = messages.setdefault(event["message"], (event["role"] or "", []))
        if event["kind"] != "delta":
            pieces.clear()
        if event["kind"] != "regenerate":
            pieces.append(event["text"] or "")
    return [(role, "".join(pieces)) for role, pieces in messages.values()]


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from batch.slice(at, 256).to_pylist()


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, events in groupby(_events(batches), lambda e: e["conv_id"]):
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("conv_id", "formatted", "loss"), (conversation, *render(_fold(events))), strict=True))],
            pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))]))


def format_conversations(events: DataFrame) -> DataFrame:
    """Render every conversation of an event log.

    ``events`` needs conv_id, seq (its order within the conversation),
    message (which message it belongs to), role, kind and text. A ``delta``
    adds to the message, an ``edit`` replaces it, a ``regenerate`` empties it
    for the deltas that follow. Null texts and roles are empty; events without
    a conversation id are one conversation. Returns conv_id, formatted and
    loss, the character ranges to train on: the assistant's texts. Events
    stream through a task in order; it holds one conversation at a time, as
    the result does.
    """
    return (events.select("conv_id", "seq", "message", "role", "kind", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "seq", "message", "kind", "text").mapInArrow(_format, RENDERED))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            turns = read_back(row["formatted"])
            trained = "".join(unescape(row["formatted"][s["start"]:s["stop"]]) for s in row["loss"])
            rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                         "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         "loss_chars": len(trained), "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
                         "formatted_chars": len(row["formatted"])})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
             ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def digest_conversations(rendered: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in counts and hashes.

    Two renderings of a log can be compared by these rows, whatever their marks.
    """
    return rendered.select("conv_id", "formatted", "loss").mapInArrow(
        _digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
