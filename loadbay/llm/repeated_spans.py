"""Substring deduplication over runs of consecutive sentences.

From every sentence on, the shortest run of at least ``MIN_SENTENCES``
sentences and ``MIN_WORDS`` words is hashed, and so is the shortest one that
ends with each sentence. Runs with the same words meet in
one global aggregate; all sentences of a run that is not the first of its kind
go.

Sentences of ``LONG`` words and more, such as lists, code and loops of words, are
split into pieces that count as sentences in runs. A piece ends with the word
that has the smallest hash of some ``WINDOW`` neighbours, so equal passages have
equal pieces wherever they stand, and any shared passage of 51 words holds a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.tables import stored
from loadbay.llm.words import mix, slices, span_hashes, words

MIN_SENTENCES = 2
MIN_WORDS = 20
LONG = 16
WINDOW = 8

SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


class Runs(NamedTuple):
    """Pieces of a slice of texts (text index, index of the first word, sentence)
    and runs of them in order: first piece, end, 128-bit hash, and the first run
    with the same words that starts in the same sentence."""

    doc: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    check: np.ndarray
    same: np.ndarray


def _piece_ends(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each word has the smallest hash, the last of equal ones, of some
    ``WINDOW`` words in a row of its text."""
    ends = np.zeros(len(doc), bool)
    if len(doc) >= WINDOW:
        least = WINDOW - 1 - np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1].argmin(axis=1)
        start = np.flatnonzero(doc[:len(least)] == doc[WINDOW - 1:])
        ends[start + least[start]] = True
    return ends


def runs(texts: pa.Array) -> Runs:
    """A sentence ends with a word that ends in ``.``, ``!`` or ``?``, before a
    line feed, and with its text. Words count without case."""
    found = words(pc.utf8_lower(texts))
    if not len(found.doc):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none, none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    feeds = np.r_[0, np.cumsum(found.data == 10)]
    last = np.r_[(found.doc[1:] != found.doc[:-1]) | (feeds[found.start[1:]] > feeds[found.end[:-1]]), True]
    last |= SENTENCE_END[found.data[found.end - 1]]
    sentence = np.r_[0, np.cumsum(last)[:-1]]
    last |= _piece_ends(found.doc, found.hash) & (np.bincount(sentence)[sentence] >= LONG)
    stop = np.flatnonzero(last) + 1  # words of piece i: begin[i] to stop[i]
    begin = np.r_[0, stop[:-1]]
    sentence = sentence[begin]
    doc = found.doc[begin]
    first = np.arange(len(begin))
    final = np.maximum(first + MIN_SENTENCES - 1, np.searchsorted(stop, begin + MIN_WORDS))
    whole = final < len(begin)
    whole[whole] = doc[final[whole]] == doc[whole]
    first, final = first[whole], final[whole]
    end = np.flatnonzero(np.r_[sentence[1:] != sentence[:-1], True])
    tail = np.minimum(np.searchsorted(begin, stop[end] - MIN_WORDS, side="right") - 1, end - MIN_SENTENCES + 1)
    whole = (tail >= 0) & (doc[tail] == doc[end])
    first, final = np.divmod(np.unique(np.r_[first, tail[whole]] * len(begin) + np.r_[final, end[whole]]), len(begin))
    hashes = span_hashes(found.hash, begin[first], stop[final])
    order = np.lexsort((hashes, sentence[first]))  # stable, so the first of equal runs leads
    new = np.r_[True, (np.diff(hashes[order]) != 0) | (np.diff(sentence[first][order]) != 0)][:len(order)]
    same = np.empty(len(order), np.int64)
    same[order] = order[new][np.cumsum(new) - 1]
    return Runs(doc, begin, sentence, first, final + 1, hashes,
                span_hashes(mix(found.hash), begin[first], stop[final]), same)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            found = runs(texts)
            own = np.flatnonzero(found.same == np.arange(len(found.same)))  # a sentence does not repeat itself
            doc = found.doc[found.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at + doc[own])),
                 pa.array(_rank(doc)[own].astype(np.int32)),
                 pa.array(found.hash[own].view(np.int64)), pa.array(found.check[own].view(np.int64))],
                ["doc_id", "run", "hash", "check"])


def _rank(doc: np.ndarray) -> np.ndarray:
    """Each run's place among the runs of its text."""
    return np.arange(len(doc)) - np.searchsorted(doc, doc)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the sentences of each text's ``repeated`` runs."""
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            found, own = runs(texts), words(texts)  # lower case can be longer, so positions come from the text itself
            repeated = batch.column("repeated").slice(at, len(texts))
            run = (np.repeat(np.searchsorted(found.doc[found.first], np.arange(len(texts))), pc.list_value_length(repeated))
                   + repeated.flatten().to_numpy())
            run = np.flatnonzero(np.isin(found.same, run))
            gone = _covered(found.first[run], found.stop[run], len(found.doc))
            # a piece reaches to the next one, or to the end of its text
            low = own.start[found.word]
            high = np.minimum(np.r_[low[1:], len(own.data)], own.bounds[found.doc + 1])
            keep = ~_covered(low[gone], high[gone], len(own.data))
            offsets = np.r_[0, np.cumsum(keep)][own.bounds]
            cut = np.flatnonzero(gone)
            cut = cut[np.unique(found.sentence[cut], return_index=True)[1]]  # one piece of each sentence
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(texts)),
                 pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)),
                                                  pa.py_buffer(own.data[keep])).cast(pa.string()),
                 pa.array(np.bincount(found.doc[cut], minlength=len(texts)).astype(np.int32))],
                ["doc_id", "text", "removed_sentences"])


def _covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions some range covers."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the number of
    ``removed_sentences``, whole or in part, of every document that loses any.

    The first of equal runs, by document id and position, stays; so of exact
    copies all but the first end up empty. Runs repeated within one document
    count as well, but not those within one sentence. Other documents, NULL and empty texts among them, do not
    appear: they stay as they are.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        _hashed, f"doc_id {kind}, run int, hash bigint, check bigint")
    place = F.struct("doc_id", "run")
    # stored, so that the join below reads both sides anew and a very common
    # passage is split over several tasks
    repeated = stored(found.groupBy("hash", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("hash", "check", "first"), "repeated")
    again = (found.join(repeated, ["hash", "check"]).where(place != F.col("first"))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list("run")).alias("repeated")))
    return (docs.select("doc_id", "text").join(again, "doc_id")
            .mapInArrow(_cut, f"doc_id {kind}, text string, removed_sentences int"))
