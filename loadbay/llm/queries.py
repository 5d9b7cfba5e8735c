"""Corpus jobs over the tables of a data folder.

Each function takes ``(spark, data_dir)`` and applies one operator with its
production settings to the whole of its table.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadbay.llm import (
    decontaminate, exact_duplicates, language, language_model, mixing, near_duplicates, near_vectors, pii, quality,
    repeated_spans, vector_codes,
)
from loadbay.llm.tables import fold, read, stored


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language with a classifier learned from the
    texts and languages outside the held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.where(fold("doc_id") != 0))
    return language.identify(docs, model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold a passage of a benchmark item, also edited."""
    return decontaminate.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in every document. ``base_sha256`` digests the spans
    of the four basic kinds, ``spans`` lists all of them."""
    basic = ["email", "ip", "card", "phone"]

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    return pii.find(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in basic],
        F.sha2(listed("filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"), 256).alias("base_sha256"),
        listed("spans").alias("spans"), F.col("spans.score").alias("scores"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into classes of near copies and mark the one to keep."""
    return near_duplicates.duplicate_classes(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere in the corpus, but for the first of each."""
    return repeated_spans.without_repeats(read(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all embeddings that are linked by a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet tempered
    target shares of all tokens."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", mixing.text_form().alias("topic"), mixing.tokens().alias("tokens"))
    return mixing.sample_to_targets(docs)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model that has not seen the
    held-out fold."""
    docs = read(spark, data_dir, "documents")
    model = language_model.train(docs.where(fold("doc_id") != 1))
    return language_model.score(docs, model).select(
        "doc_id", (fold("doc_id") == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier learned from the
    labelled documents outside the held-out fold."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = quality.train(docs, labels.where(fold("doc_id") != 0))
    return quality.score(docs, model).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents of equal text and mark the one to keep."""
    return exact_duplicates.exact_duplicates(read(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 codebook indexes. ``label_error`` sums the
    errors of a label, ``codebooks_sha256`` digests the codebooks used."""
    codes, books = vector_codes.compress(read(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    digests = [(n, sha256(",".join(map(str, entries.flatten().tolist())).encode()).hexdigest()) for n, entries in books.items()]
    lengths = spark.createDataFrame(digests, "length int, codebooks_sha256 string")
    errors = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).join(F.broadcast(lengths), "length")
            .select("vec_id", F.expr("array_join(transform(code, c -> lpad(lower(hex(c)), 2, '0')), '')").alias("code"),
                    "error", "label_error", "codebooks_sha256"))
