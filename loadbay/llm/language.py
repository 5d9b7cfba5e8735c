"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier on letter
3-grams learns each bit; a text gets the language whose codeword costs the
least when each bit's loss counts by how reliable its classifier is, so one
wrong bit does not change the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loadbay.llm import linear
from loadbay.llm.words import ALPHANUMERIC, slices, text_bytes

UNDETERMINED = "und"
FEATURES = 1 << 14
SAMPLE_PER_LANGUAGE = 1200
#: A text is ambiguous when its best language is less than this ahead of the next.
MARGIN = 0.1

#: Bytes as the classifier sees them: digits, symbols and white space are blanks.
LETTERS = np.array([b if ALPHANUMERIC[b] and not chr(b).isdigit() else 32 for b in range(256)], np.uint8)


class LanguageModel(NamedTuple):
    languages: list[str]
    code: np.ndarray  # (languages, bits), -1 or 1
    trust: np.ndarray  # (bits,), how much each bit's loss counts
    bits: linear.Model


def codewords(languages: int) -> np.ndarray:
    """Distinct codewords with many differing bits: every way to split up to
    four languages in two, random balanced splits beyond that."""
    if languages < 5:
        splits = range(1, 2 ** max(0, languages - 1))
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)]
                        ).reshape(languages, len(splits))
    bits = 7 * int(np.ceil(np.log2(languages)))
    order = np.random.default_rng(11)
    half = np.where(np.arange(languages) % 2 == 0, 1, -1)
    best = max((np.stack([order.permutation(half) for _ in range(bits)], axis=1) for _ in range(50)),
               key=lambda code: np.min((bits - code @ code.T + 2 * bits * np.eye(languages)) / 2))
    return best


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hashed 3-gram of lower-case letter bytes, words padded
    with blanks; grams around a blank are left out."""
    padded = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.utf8_lower(texts),
                                         pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, bounds = text_bytes(padded)
    data = LETTERS[data].astype(np.uint32)
    gram = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    keep = data[1:-1] != 32  # which also drops grams that span two texts
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))[:-2][keep]
    gram = gram[keep] * np.uint32(2654435761)
    return doc, (gram >> np.uint32(18)).astype(np.int32)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            owner, feature, share = linear.shares(*features(texts))
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").slice(at, len(texts)),
                 pa.ListArray.from_arrays(bounds, feature), pa.ListArray.from_arrays(bounds, share)],
                ["lang", "feature", "share"])


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn languages from ``text`` and ``lang``; rows without either are
    left out. About ``per_language`` documents of each language take part,
    chosen by the hash of their id, so a common language is thinned out and
    a rare one is used whole."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    code = codewords(len(languages))
    if code.shape[1] == 0:
        return LanguageModel(languages, code, np.zeros(0), linear.Model(np.zeros((FEATURES, 0), np.float32), np.zeros(0)))
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))])
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = (known.where(chance < part[F.col("lang")])
            .mapInArrow(_training_rows, "lang string, feature array<int>, share array<float>").toArrow())
    number = {lang: k for k, lang in enumerate(languages)}
    truth = np.array([number[lang] for lang in rows.column("lang").to_pylist()])
    sparse = [(f.values.to_numpy(), s.values.to_numpy()) for f, s in zip(rows.column("feature"), rows.column("share"))]
    targets = (code[truth] + 1) / 2
    size = np.maximum(np.bincount(truth, minlength=len(languages)), 1)
    bits = linear.fit(sparse, targets, FEATURES, row_weights=(len(truth) / len(languages) / size)[truth])
    guess = np.stack([(bits.weights[f] * s[:, None]).sum(axis=0) + bits.bias for f, s in sparse])
    right = ((guess > 0) == (targets > 0.5)).mean(axis=0)
    return LanguageModel(languages, code, np.maximum(right - 0.5, 0.01) / np.maximum(right - 0.5, 0.01).sum(), bits)


def decode(model: LanguageModel, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its score (0 to 1) and its lead over the next, from the
    bits' raw scores: the weighted logistic loss of every codeword."""
    loss = np.stack([(np.logaddexp(0, -margin * word) * model.trust).sum(axis=1) for word in model.code], axis=1)
    likely = np.exp(-(loss - loss.min(axis=1, keepdims=True)) * 2)
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    second = ranked[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
    return likely.argmax(axis=1), ranked[:, -1], ranked[:, -1] - second


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every whole text.

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text when nothing was learned. Only the text decides.
    """

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for at, texts in slices(batch.column("text")):
                known = lettered[at:at + len(texts)] & (len(model.languages) > 0)
                best, score, lead = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
                if known.any():
                    best, score, lead = decode(model, linear.margins(model.bits, *features(texts), len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(names[np.where(known, best, -1)], pa.string()),
                     pa.array(np.where(known, score, 0.0)), pa.array(known & (lead < MARGIN))],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(
        identified, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
