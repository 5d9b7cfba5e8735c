"""Chat formatting by schema fingerprint.

Sources lay out conversations differently: a prompt with a response, an
instruction with an output, or a list of messages under various names. The
hash of a record's nested field paths selects a declarative mapping, which
turns the record into turns of a role and a text; one template writes them.

Template: each turn is ``<|role|>``, a line feed, the text, ``<|end|>`` and a
line feed, with special characters of a role in percent form. Inside texts,
``<|`` becomes ``<\\|`` and every ``<\\..\\|`` gets one more backslash, so
nothing in a text reads as a mark and all of it can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


class Fields(NamedTuple):
    """A layout of single fields: (role, field) in order of the turns."""

    turns: tuple[tuple[str, str], ...]


class Messages(NamedTuple):
    """A layout with a list of messages, the names of their fields and other
    names that it uses for roles."""

    items: str
    role: str
    text: str
    roles: dict[str, str] = {}


#: Field paths of the known layouts and how to read them.
LAYOUTS: dict[tuple[str, ...], Fields | Messages] = {
    ("prompt", "response"): Fields((("user", "prompt"), ("assistant", "response"))),
    ("prompt", "completion"): Fields((("user", "prompt"), ("assistant", "completion"))),
    ("instruction", "output"): Fields((("user", "instruction"), ("assistant", "output"))),
    ("instruction", "output", "system"): Fields((("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    ("instruction", "input", "output"): Fields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    ("messages[].content", "messages[].role"): Messages("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): Messages(
        "conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
}


def paths(value: Any, at: str = "") -> set[str]:
    """Paths of all fields of a record; items of a list share theirs."""
    if isinstance(value, dict) and value:
        return set().union(*(paths(inner, f"{at}.{name}" if at else name) for name, inner in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(paths(inner, f"{at}[]") for inner in value))
    return {at}


def fingerprint(field_paths: set[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(field_paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(names): layout for names, layout in LAYOUTS.items()}


def turns(record: dict, layout: Fields | Messages) -> list[tuple[str, str]]:
    """Canonical turns; a NULL role or text is empty."""
    if isinstance(layout, Fields):
        return [(role, record[field] or "") for role, field in layout.turns]
    return [(layout.roles.get(item[layout.role], item[layout.role] or ""), item[layout.text] or "")
            for item in record[layout.items]]


def escape(text: str) -> str:
    return MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def write(conversation: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and its loss mask: the character ranges of
    the assistant's texts."""
    parts, loss, at = [], [], 0
    for role, text in conversation:
        head, body = f"<|{quote(role, safe=' ')}|>\n", escape(text)
        if role == "assistant":
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + len("<|end|>\n")
    return "".join(parts), loss


def read(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation; the inverse of :func:`write`."""
    return [(unquote(found[1]), unescape(found[2])) for found in TURN.finditer(formatted)]


def _formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = []
        for record in batch.column("record").to_pylist():
            try:
                value = json.loads(record or "null")
            except ValueError:
                value = None
            mark = fingerprint(paths(value))
            layout = MAPPINGS.get(mark)
            text, loss = write(turns(value, layout)) if layout else (None, None)
            rows.append((mark, text, None if loss is None else [{"start": a, "end": b} for a, b in loss]))
        marks, texts, losses = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(marks, pa.string()), pa.array(texts, pa.string()), pa.array(losses, span)],
            ["conv_id", "fingerprint", "formatted", "loss"])


def format_chats(records: DataFrame) -> DataFrame:
    """``conv_id``, layout ``fingerprint``, ``formatted`` text and ``loss`` mask
    of every JSON ``record``. Records of an unknown layout, malformed and NULL
    ones keep their fingerprint and have no text, so that new layouts can be
    counted and added."""
    kind = records.schema["conv_id"].dataType.simpleString()
    return records.select("conv_id", "record").mapInArrow(
        _formatted, f"conv_id {kind}, fingerprint string, formatted string, loss array<struct<start: int, end: int>>")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: dict[str, list] = {name: [] for name in (
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")}
        for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
            conversation = read(text or "")
            learned = "".join(unescape(text[span["start"]:span["end"]]) for span in loss or [])
            whole = "".join(f"{role}\n{said}\n" for role, said in conversation)
            for name, value in zip(columns, (
                    len(conversation), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                    hashlib.sha256(learned.encode()).hexdigest(), len(text or ""))):
                columns[name].append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *[pa.array(values, pa.string() if "sha256" in name else pa.int64())
                                        for name, values in columns.items()]], ["conv_id", *columns])


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: number of turns,
    digest of all turns, size and digest of the text under the loss mask."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _digested, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
