"""Batches of texts as arrays of word hashes.

A table gives each byte a kind, 0 for separators; a word is a run of bytes of
one kind, and its 64-bit hash depends on its bytes alone. All steps are array operations over the UTF-8
bytes of a slice of texts, so the cost is a few nanoseconds a byte and the
memory is bounded by the slice, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 400_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))

#: Everything but ASCII white space.
NOT_SPACE = np.array([b not in b" \t\n\v\f\r" for b in range(256)], np.uint8)
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
#: Runs of letters and digits (1) and runs of symbols (2) are words of their own.
WITH_SYMBOLS = np.where(ALPHANUMERIC == 1, 1, 2 * NOT_SPACE).astype(np.uint8)


class Words(NamedTuple):
    """Words of a slice of texts, in order. ``doc`` is the text's index in the
    slice; ``start`` and ``end`` are byte offsets into ``data``; ``bounds``
    are the byte offsets of the texts."""

    doc: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes with the index of their
    first text; a NULL text is empty, and a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a ``large_string`` array and the bounds of its texts."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


@lru_cache(maxsize=32)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64; computed for rounded-up sizes
    so that slices share them."""
    return _powers(int(base), 1 << max(10, int(n).bit_length()))[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information in 64-bit integers over all of their bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run ``values[start:end]``, whatever its position."""
    if not len(start):
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(MULTIPLIER, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(INVERSE, len(values) + 1)[start]
               + (end - start).astype(np.uint64))


def words(texts: pa.Array, kinds: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of a slice of texts from :func:`slices`."""
    data, bounds = text_bytes(texts)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[bounds] = True
    inside = kind > 0
    start, end = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside) + 1
    doc = np.searchsorted(bounds, start, side="right") - 1
    return Words(doc, span_hashes(data, start, end), start, end, data, bounds)


def ngrams(doc: np.ndarray, hashes: np.ndarray, n: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First-word indexes and hashes of all runs of ``n`` words of one text.
    With ``whole``, a text of fewer words gives one run of all its words."""
    start = np.arange(max(0, len(doc) - n + 1))
    start = start[doc[start] == doc[start + n - 1]]
    end = start + n
    if whole and len(doc):
        first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
        stop = np.r_[first[1:], len(doc)]
        short = stop - first < n
        start, end = np.r_[start, first[short]], np.r_[end, stop[short]]
        order = np.argsort(start, kind="stable")
        start, end = start[order], end[order]
    return start, span_hashes(hashes, start, end)


def characters_before(data: np.ndarray) -> np.ndarray:
    """Characters before each byte offset, the end included."""
    return np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
