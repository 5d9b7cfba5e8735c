"""Prepare a document corpus for training, stage by stage.

The stages run in the order of ``STAGES``. Each takes ``(spark, docs,
data_dir)``, works on everything that its predecessor kept and returns
documents with the same columns; the last one adds how each document was drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadbay.llm import decontaminate, language, mixing, near_duplicates, pii
from loadbay.llm.tables import read, stored

#: Below this score no language fits; an even guess among four has 0.25.
MIN_LANGUAGE_SCORE = 0.3


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits. NULL
    and empty texts go too."""
    found = language.identify(docs, language.train(docs))
    return _without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED)
                                      | (F.col("score") < MIN_LANGUAGE_SCORE)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near copies."""
    return _without(docs, near_duplicates.duplicate_classes(docs).where(~F.col("kept")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, decontaminate.contaminated(docs, read(spark, data_dir, "benchmark")))


def masked_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind. No document goes."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target
    shares of all tokens."""
    return mixing.sample_to_targets(docs.withColumns({"topic": mixing.text_form(), "tokens": mixing.tokens()}))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", masked_personal_data),
    ("source mix", mixed_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to
    the shared folder and read back as the next stage's input."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
