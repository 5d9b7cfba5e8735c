"""Near-duplicate documents with ProbMinHash.

A document is its five-word shingles, weighted by how often each occurs. Every
shingle sends out arrivals at a rate equal to its weight; each arrival hits a
random register, and a register keeps the shingle that came first. Two
documents agree in a register with their probability Jaccard similarity.
Documents that agree in a whole band of registers are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.components import components
from loadbay.llm.tables import stored
from loadbay.llm.words import mix, ngrams, slices, span_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
BLOCK_TEXTS = 500


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every shingle of a slice of texts, by text. Case
    does not count; a text of fewer than five words is one shingle."""
    found = words(pc.utf8_lower(texts))
    first, gram = ngrams(found.doc, found.hash, SHINGLE_WORDS, whole=True)
    return found.doc[first], gram


def signatures(doc: np.ndarray, gram: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first in each register, one row per text.

    All shingles advance together, in steps of 1, 1, 2, 4, ... arrivals. A
    shingle stops once its next arrival comes after every register of its text
    has been hit for good, which most do after one or two arrivals.
    """
    order = np.lexsort((gram, doc))
    doc, gram = doc[order], gram[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (gram[1:] != gram[:-1])]) if len(doc) else order
    weight = np.diff(np.r_[new, len(doc)])
    doc, gram = doc[new], gram[new]
    time = np.zeros(len(doc))
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    drawn, step = 0, 1
    while len(doc):
        draws = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64)
        chance = mix(gram[:, None] + draws * np.uint64(0xD1B54A32D192ED03))
        wait = -np.log(((chance >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
        arrival = time[:, None] + np.cumsum(wait, axis=1) / weight[:, None]
        slot = doc[:, None] * registers + (mix(chance) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot.ravel(), arrival.ravel())
        won = arrival == first[slot]
        winner[slot[won]] = np.broadcast_to(gram[:, None], won.shape)[won]
        time = arrival[:, -1]
        going = time < first.reshape(texts, registers).max(axis=1)[doc]
        doc, gram, weight, time = doc[going], gram[going], weight[going], time[going]
        drawn += step
        step = min(drawn, 256)
    return winner.reshape(texts, registers)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            signature = signatures(*shingles(texts), len(texts)).ravel()
            start = np.arange(0, len(signature), ROWS)
            bands = span_hashes(signature, start, start + ROWS).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(at, len(texts)), batch.column("content").slice(at, len(texts)),
                 pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands)],
                ["doc_id", "content", "bands"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs of texts whose shingle sets have the wanted Jaccard similarity."""
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for at, left in slices(batch.column("text_a")):
            right = pc.fill_null(batch.column("text_b").slice(at, len(left)).cast(pa.large_string()), "")
            (doc_a, gram_a), (doc_b, gram_b) = shingles(left), shingles(right)
            bounds_a, bounds_b = (np.searchsorted(doc, np.arange(len(left) + 1)) for doc in (doc_a, doc_b))
            for i in range(len(left)):
                a = np.unique(gram_a[bounds_a[i]:bounds_a[i + 1]])
                b = np.unique(gram_b[bounds_b[i]:bounds_b[i + 1]])
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep[at + i] = common >= SIMILARITY * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked_in_block(table: pa.Table) -> pa.Table:
    """Links between texts of different classes in the blocks ``i`` and ``j``
    of a bucket, one for each two classes that a text brings together."""
    ids, classes, block = (table.column(name).to_numpy() for name in ("id", "class", "block"))
    found = []
    for at, texts in slices(table.column("text")):
        doc, gram = shingles(texts)
        found.append(np.unique(np.rec.fromarrays([gram, doc + at], names="gram,doc")))
    found = np.sort(np.concatenate(found), order=["gram", "doc"])
    gram, doc = np.ascontiguousarray(found["gram"]), np.ascontiguousarray(found["doc"])
    size = np.bincount(doc, minlength=len(ids))
    by_text, ends = np.argsort(doc, kind="stable"), np.cumsum(size)
    i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
    a, b = [], []
    for x in np.flatnonzero(block == i):
        own = gram[by_text[ends[x] - size[x]:ends[x]]]
        low, high = np.searchsorted(gram, own), np.searchsorted(gram, own, side="right")
        times = high - low  # every place where one of the text's shingles stands
        places = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        common = np.bincount(doc[places], minlength=len(ids))
        near = (common >= SIMILARITY * (size[x] + size - common)) & (block == j) & (classes != classes[x])
        _, one = np.unique(classes[near], return_index=True)
        b += ids[near][one].tolist()
        a += [ids[x]] * len(one)
    kind = table.schema.field("id").type
    return pa.table({"a": pa.array(a, kind), "b": pa.array(b, kind)})


def _remaining_links(members: DataFrame, text: DataFrame, found: DataFrame, kind: str) -> DataFrame:
    """Links between texts that share a bucket but no class yet.

    ``members`` are a bucket's texts without its first and last one. Most
    buckets hold one class and need nothing; the others are compared in blocks
    of bounded size, and only links leave a block.
    """
    members = stored(members.join(found.toDF("id", "component"), "id", "left").select(
        "band", "key", "id", F.coalesce("component", "id").alias("class")), "members")
    mixed = (members.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                                F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
             .where("low <> high").select("band", "key", "blocks"))
    own, other = F.col("block"), F.col("other")
    return (members.join(mixed, ["band", "key"]).join(text.toDF("id", "text"), "id")
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("band", "key", "id", "class", "text", "block",
                    F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
            .groupBy("band", "key", "i", "j").applyInArrow(_linked_in_block, f"a {kind}, b {kind}"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``kept`` of every document.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more; a class is what links connect, named by its
    smallest id, and that document is kept. NULL and blank texts are classes
    of their own.

    Copies are folded into one text first. In each band's bucket every text is
    compared with the bucket's first and last text, so a bucket of many near
    copies gives a number of pairs in proportion to its size. Texts of a bucket
    that are in different classes after that are compared with each other.
    """
    content = F.when(F.regexp_like("text", F.lit(r"\S")), F.md5(F.lower("text").cast("binary")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    banded = stored(docs.select("doc_id", "text", content.alias("content")).where("content is not null")
                    .mapInArrow(_banded, f"doc_id {kind}, content string, bands array<bigint>"), "bands")
    texts = banded.groupBy("content").agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"))
    texts = stored(texts, "texts")

    member = texts.select("id", F.posexplode("bands").alias("band", "key"))
    bucket = stored(member.groupBy("band", "key").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                                      F.count("*").alias("size")).where("low <> high"), "buckets")
    shared = stored(member.join(bucket, ["band", "key"]), "shared")
    pairs = (shared.select("id", F.explode(F.array("low", "high")).alias("other")).where("id <> other")
             .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    # Later joins read only texts that share a bucket. Stored ids have a known
    # size: Spark broadcasts them while they are few, or else moves texts once.
    ids = stored(shared.select(F.col("id").alias("doc_id")).distinct(), "candidate-ids")
    text = stored(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"), "candidates")
    links = (pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b")
             .mapInArrow(_similar, f"a {kind}, b {kind}"))
    found = stored(components(links), "classes")
    inner = shared.where("size > 3 and id <> low and id <> high").select("band", "key", "id")
    further = _remaining_links(inner, text, found, kind)
    # links between classes, each named by its smallest id
    for end in ("a", "b"):
        further = (further.join(found.toDF(end, "class"), end, "left")
                   .withColumn(end, F.coalesce("class", end)).drop("class"))
    joined = components(further).toDF("component", "joined")
    linked = found.join(joined, "component", "full").select(
        F.coalesce("id", "component").alias("id"), F.coalesce("joined", "component").alias("class_id"))
    classes = texts.select("content", "id").join(linked, "id", "left")
    return (docs.select("doc_id", content.alias("content"))
            .join(classes.select("content", F.coalesce("class_id", "id").alias("class_id")), "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))
