"""Quality classifier: hashed word n-grams, logistic regression, FTRL."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from loadbay.llm import linear
from loadbay.llm.words import WITH_SYMBOLS, ngrams, slices, words

FEATURES = 1 << 18
SAMPLE_ROWS = 6000
REPEATED = np.uint64(1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed feature of every word and word pair of a slice.

    Runs of symbols are words of their own, and a word that repeats the last
    or last but one is replaced by one marker, so that shouting, symbol noise
    and loops look alike whatever words they use.
    """
    found = words(texts, WITH_SYMBOLS)
    hashes = found.hash.copy()
    for back in (1, 2):
        again = (found.hash[back:] == found.hash[:-back]) & (found.doc[back:] == found.doc[:-back])
        hashes[back:][again] = REPEATED
    first, pairs = ngrams(found.doc, hashes, 2)
    return (np.r_[found.doc, found.doc[first]],
            (np.r_[hashes, pairs] % np.uint64(FEATURES)).astype(np.int32))


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            owner, feature, share = linear.shares(*features(texts))
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("target").slice(at, len(texts)),
                 pa.ListArray.from_arrays(bounds, feature), pa.ListArray.from_arrays(bounds, share)],
                ["target", "feature", "share"])


def train(docs: DataFrame, labels: DataFrame, target: Column | str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> linear.Model:
    """Fit the classifier on at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and the 0/1 column ``target``; rows where it is
    NULL are left out. The sample is the rows with the smallest id hashes, so
    it is random but the same in every run. Both classes get the same total
    weight. Without labels the model scores everything 0.5.
    """
    target = F.col(target) if isinstance(target, str) else target
    sample = (labels.select("doc_id", target.cast("int").alias("target")).where("target in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "target").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "target")
            .mapInArrow(_training_rows, "target int, feature array<int>, share array<float>").toArrow())
    if not rows.num_rows:
        return linear.Model(np.zeros((FEATURES, 1), np.float32), np.zeros(1, np.float32))
    targets = rows.column("target").to_numpy()
    size = np.maximum(np.bincount(targets, minlength=2), 1)
    return linear.fit(
        [(f.values.to_numpy(), s.values.to_numpy()) for f, s in zip(rows.column("feature"), rows.column("share"))],
        targets[:, None].astype(float), FEATURES, row_weights=(len(targets) / 2 / size)[targets])


def score(docs: DataFrame, model: linear.Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.
    NULL, empty and blank texts get the model's prior."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                value = linear.probability(linear.margins(model, *features(texts), len(texts))[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(value)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")
