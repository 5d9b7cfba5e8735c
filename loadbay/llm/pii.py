"""Personal data: patterns propose spans, checksums confirm them, and nearby
words adjust their score. A doubtful span, such as digits in groups without a
country code, counts only if a word before it says what it is."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![A-Za-z0-9+.,-])\(?[0-9]{2,5}\)?(?:[ /-][0-9]{2,5}){1,4}(?![A-Za-z0-9])")

#: Words that make a kind likelier when they stand shortly before a span.
CONTEXT = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "telephone", "tel", "call", "mobile", "fax"),
    "local_phone": ("phone", "telephone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
}
CONTEXT_WORDS = {kind: re.compile(rf"(?<![^\W_])(?:{'|'.join(near)})(?![^\W_])", re.IGNORECASE) for kind, near in CONTEXT.items()}
CONTEXT_CHARACTERS = 40
#: How sure a confirmed span of each kind is without context, and what context adds.
CERTAINTY = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.4}
CONTEXT_ADDS = 0.2
#: Spans below this score are not reported.
MIN_SCORE = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number in IBAN form has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: around each ``@``, the longest local part
    after the last address and a domain with a dot."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            yield start, last
        at = text.find("@", last)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that fit a pattern and its check. A span that fails its check is
    dropped, and the search goes on after it."""
    yield from (("email", *span) for span in emails(text))
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found[0].split(".")):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", *found.span()
    for found in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield "phone", *found.span()
    for found in IBAN.finditer(text):
        if mod97(found[0].replace(" ", "")):
            yield "iban", *found.span()
    for found in LOCAL_PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 13:
            yield "local_phone", *found.span()


def spans(text: str) -> list[Span]:
    """All spans by start, then kind. Ends are exclusive; positions count
    characters. A doubtful span inside or across another one is left out."""
    out = []
    for kind, start, end in candidates(text):
        near = CONTEXT_WORDS[kind].search(text, max(0, start - CONTEXT_CHARACTERS), start) is not None
        score = round(min(1.0, CERTAINTY[kind] + CONTEXT_ADDS * near), 2)
        doubtful = CERTAINTY[kind] < MIN_SCORE
        if score >= MIN_SCORE and not (doubtful and any(s.start < end and start < s.end for s in out)):
            out.append(Span(kind, start, end, score))
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str, found: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of spans that
    overlap, the first names the whole stretch."""
    out, last = [], 0
    for span in found:
        if span.start >= last:
            out += [text[last:span.start], f"[{span.kind.upper()}]"]
        last = max(last, span.end)
    return "".join([*out, text[last:]])


def _suspects(texts: pa.Array) -> list[int]:
    """Texts that hold a digit or an ``@``, without which no pattern fits."""
    return pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)).to_pylist()


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``spans`` of every whole text; a NULL text has none."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            texts, out = batch.column("text"), [[] for _ in range(batch.num_rows)]
            for i in _suspects(texts):
                out[i] = [span._asdict() for span in spans(texts[i].as_py())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        found, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int, score: double>>")


def mask(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked where
    its score is at least ``min_score``."""

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts, new = batch.column(at), {}
            for i in _suspects(texts):
                text = texts[i].as_py()
                if found := [span for span in spans(text) if span.score >= min_score]:
                    new[i] = masked(text, found)
            if new:
                values = pa.array([new.get(i) for i in range(len(texts))], texts.type)
                texts = pc.if_else(pc.is_valid(values), values, texts)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(rewritten, docs.schema)
