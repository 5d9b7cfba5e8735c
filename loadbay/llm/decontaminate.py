"""Benchmark decontamination: rare word n-grams find passages that may stem
from a test item, and Smith-Waterman alignment scores them.

The test items are small next to the corpus, so they travel to the corpus: a
part of at most ``PART_CHARACTERS`` at a time, each with one pass over the
documents. The texts themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.words import ALPHANUMERIC, Words, ngrams, slices, words

PART_CHARACTERS = 8_000_000
SEED_WORDS = 3
#: Of so many consecutive n-grams of an item, the rarest becomes a seed.
SEED_SPAN = 3
MATCH, MISMATCH, GAP = 1.0, 1.0, 1.0
#: Aligned share of a test item from which a document counts as contaminated.
MIN_SCORE = 0.5
#: An alignment of so many words counts however long the item is.
LONG_WORDS = 50


class Items(NamedTuple):
    """Word hashes of test items, one after the other, and their seeds:
    sorted hashes with the index of the seed's first word."""

    ids: list
    bounds: np.ndarray
    hash: np.ndarray
    seed: np.ndarray
    seed_at: np.ndarray


def _words(texts: pa.Array) -> Words:
    return words(pc.utf8_lower(texts), ALPHANUMERIC)


def _in(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` occur in ``sorted_values``, and where."""
    at = np.minimum(np.searchsorted(sorted_values, values), max(0, len(sorted_values) - 1))
    return np.flatnonzero(sorted_values[at] == values) if len(sorted_values) else at[:0], at


def _frequency(docs: DataFrame, grams: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``grams`` occurs in the whole corpus."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(grams), np.int64)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                found = _words(texts)
                hit, at = _in(grams, ngrams(found.doc, found.hash, SEED_WORDS, whole=True)[1])
                total += np.bincount(at[hit], minlength=len(grams))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    sums = (docs.select("text").mapInArrow(counted, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(len(grams), np.int64)
    out[sums.column("gram").to_numpy()] = sums.column("n").to_numpy()
    return out


def _items(docs: DataFrame, benchmark: pa.Table) -> Items:
    """Pick each item's seeds: in every run of ``SEED_SPAN`` n-grams the one
    that is rarest in the corpus, so any intact stretch of
    ``SEED_WORDS + SEED_SPAN - 1`` words of an item has a seed."""
    texts = pc.fill_null(benchmark.column("text").combine_chunks().cast(pa.large_string()), "")
    found = _words(texts)
    first, gram = ngrams(found.doc, found.hash, SEED_WORDS, whole=True)
    distinct, which = np.unique(gram, return_inverse=True)
    rarity = _frequency(docs, distinct)[which] if len(distinct) else which
    owner, chosen = found.doc[first], set()
    for at in range(len(first)):
        run = np.arange(at, min(at + SEED_SPAN, len(first)))
        run = run[owner[run] == owner[at]]
        if len(run) == SEED_SPAN or at == 0 or owner[at - 1] != owner[at]:
            chosen.add(int(run[np.lexsort((gram[run], rarity[run]))[0]]))
    keep = np.array(sorted(chosen, key=lambda i: (gram[i], i)), np.int64)
    return Items(benchmark.column("item_id").to_pylist(), np.searchsorted(found.doc, np.arange(len(texts) + 1)),
                 found.hash, gram[keep], first[keep])


def align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences as a share of the item.

    A row of the score table needs its left neighbours only for gaps, which a
    running maximum covers, so each row is a few array operations.
    """
    row, best = np.zeros(len(passage) + 1), 0.0
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        step = np.zeros_like(row)
        step[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP)
        row = np.maximum.accumulate(np.maximum(step, 0) + slope) - slope
        best = max(best, row.max())
    return best / (MATCH * len(item))


def _matches(found: Words, items: Items) -> Iterator[tuple[int, int, float]]:
    """Text index, item index and score of each text and item that share a seed."""
    first, gram = ngrams(found.doc, found.hash, SEED_WORDS, whole=True)
    low = np.searchsorted(items.seed, gram, side="left")
    times = np.searchsorted(items.seed, gram, side="right") - low
    hit = np.flatnonzero(times)
    if not len(hit):
        return
    word = np.repeat(first[hit], times[hit])  # a seed may stand in several items
    seed = np.repeat(low[hit], times[hit]) + np.concatenate([np.arange(n) for n in times[hit]])
    item = np.searchsorted(items.bounds, items.seed_at[seed], side="right") - 1
    length = np.diff(items.bounds)[item]
    text = found.doc[word]
    starts = np.searchsorted(found.doc, np.arange(found.doc[-1] + 2))
    begin = word - (items.seed_at[seed] - items.bounds[item])  # where the item would begin
    low, high = np.maximum(begin - length // 2, starts[text]), np.minimum(begin + length + length // 2, starts[text + 1])
    order = np.lexsort((low, item, text))
    best: dict[tuple[int, int], float] = {}
    last = None
    for i in order:  # windows that overlap become one
        key = int(text[i]), int(item[i])
        if last and last[0] == key and low[i] <= last[2]:
            last = key, last[1], max(last[2], high[i])
            continue
        if last:
            best[last[0]] = max(best.get(last[0], 0), _score(found, items, last))
        last = key, low[i], high[i]
    best[last[0]] = max(best.get(last[0], 0), _score(found, items, last))
    yield from ((*key, score) for key, score in best.items())


def _score(found: Words, items: Items, window: tuple) -> float:
    (_, item), low, high = window
    return align(items.hash[items.bounds[item]:items.bounds[item + 1]], found.hash[low:high])


def contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE,
                 part_characters: int = PART_CHARACTERS) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` of every document that holds at
    least ``min_score`` of a test item, edited or not, or whose alignment with
    the item is worth ``LONG_WORDS`` matching words, however long the item is.

    Words are compared without case and punctuation. Repeated items count
    once each; NULL and empty texts on either side match nothing.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = max(1, math.ceil(size / part_characters))
    return reduce(DataFrame.unionByName, [
        _contaminated_by(docs, benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part), min_score)
        for part in range(parts)])


def _contaminated_by(docs: DataFrame, benchmark: DataFrame, min_score: float) -> DataFrame:
    items = _items(docs, benchmark.toArrow())
    length = np.maximum(np.diff(items.bounds), 1)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                rows = [(at + text, items.ids[item], score) for text, item, score in _matches(_words(texts), items)
                        if score >= min(min_score, LONG_WORDS * MATCH / length[item])]
                text, item, score = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text, pa.int64())), pa.array(item, item_type),
                     pa.array(score, pa.float64())], ["doc_id", "item_id", "score"])

    item_type = benchmark.limit(0).toArrow().schema.field("item_id").type
    kinds = [f"{name} {df.schema[name].dataType.simpleString()}" for df, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    return docs.select("doc_id", "text").mapInArrow(matched, ", ".join([*kinds, "score double"]))
