"""Exact deduplication by Grace hash partitioning.

Distinct texts are dealt by a hash into buckets small enough for an
open-addressing table in memory, which compares whole texts (Python's ``dict``
is such a table: equal hashes are followed by a comparison of the keys). What
does not fit a bucket's table is written out and dealt again by another hash,
until nothing is left.

Each task that reads the documents first keeps one text of those it meets again,
so a text with any number of copies is sent about once a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.tables import stored
from loadbay.llm.words import slices

TABLE_BYTES = 32_000_000
TASK_BYTES = 8_000_000

#: A document names its text by ``key``; one row a text follows with the
#: ``text``, its number of ``copies`` in the task and their largest id.
TEXTS = "doc_id long, key long, text string, bytes long, copies long, largest long"
GROUPS = "key long, keep_id long, group_size long, text_sha256 string, text string, bytes long, copies long, largest long"


def _larger(a: int | None, b: int | None) -> int | None:
    return a if b is None else b if a is None else max(a, b)


def _record(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema`` whose other columns are NULL."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(","))])


def _texts_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each document's text; send a text once until the table is full."""
    schema, table, size = _schema(TEXTS), {}, 0
    key = TaskContext.get().partitionId() << 33

    def emptied() -> pa.RecordBatch:
        keys, copies, largest = zip(*table.values())
        batch = _record({"key": keys, "text": [t.decode() for t in table], "bytes": [len(t) for t in table],
                         "copies": copies, "largest": largest}, schema)
        table.clear()
        return batch

    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for at, part in slices(batch.column("text")):
            keys = []
            for doc_id, text in zip(ids[at:], pc.ascii_lower(part).cast(pa.large_binary()).to_pylist()):
                known = table.get(text)
                if known is None:
                    known = table[text] = [key, 0, None]
                    key, size = key + 1, size + len(text)
                known[1] += 1
                known[2] = _larger(known[2], doc_id)
                keys.append(known[0])
            yield _record({"doc_id": ids[at:at + len(keys)], "key": keys}, schema)
            if size > TASK_BYTES:
                yield emptied()
                size = 0
    if table:
        yield emptied()


def _grouped(batches: Iterator[pa.RecordBatch], table_bytes: int) -> Iterator[pa.RecordBatch]:
    """Group the equal texts of each bucket; rows come sorted by bucket. Rows
    whose text does not fit the table are passed on with it."""
    schema, table, size, bucket = _schema(GROUPS), {}, 0, None

    def groups() -> Iterator[pa.RecordBatch]:
        rows = {"key": [], "keep_id": [], "group_size": [], "text_sha256": []}
        for text, (copies, largest, keys) in table.items():
            digest = sha256(text.encode()).hexdigest()
            for name, values in zip(rows, (keys, [largest] * len(keys), [copies] * len(keys), [digest] * len(keys))):
                rows[name] += values
        table.clear()
        if rows["key"]:
            yield _record(rows, schema)

    for batch in batches:
        left = []
        for at, part in slices(batch.column("text")):
            columns = [batch.column(c).slice(at, len(part)).to_pylist() for c in ("bucket", "key", "bytes", "copies", "largest")]
            for i, (text, (dealt, key, n, copies, largest)) in enumerate(zip(part.to_pylist(), zip(*columns)), at):
                if dealt != bucket:
                    yield from groups()
                    size, bucket = 0, dealt
                known = table.get(text)
                if known is None:
                    if size and size + n > table_bytes:
                        left.append(i)
                        continue
                    known = table[text] = [0, None, []]
                    size += n
                known[0] += copies
                known[1] = _larger(known[1], largest)
                known[2].append(key)
        if left:
            rest = batch.take(pa.array(left))
            yield _record({c: rest.column(c) for c in ("key", "text", "bytes", "copies", "largest")}, schema)
    yield from groups()


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of
    every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if they are identical but for the case of A to Z; NULL
    counts as empty. ``keep_id`` is the largest ``doc_id`` among equal texts,
    ``text_sha256`` the digest of the text in lower case. Rows that repeat a
    ``doc_id`` count each, and all rows with the ``keep_id`` are ``kept``. A row
    without ``doc_id`` is kept only if no equal text has one. ``table_bytes``
    bounds the texts that a task holds at once.
    """
    texts = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                   .mapInArrow(_texts_of_task, TEXTS), "texts")
    left, levels = texts.where("text is not null").drop("doc_id"), []
    while total := left.agg(F.sum(F.col("bytes") + 1)).first()[0]:
        buckets = 1 + 2 * total // table_bytes
        dealt = left.withColumn("bucket", F.pmod(F.xxhash64(F.lit(len(levels)), "text"), F.lit(buckets)))
        levels.append(stored(
            dealt.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _grouped(batches, table_bytes), GROUPS), "text-groups"))
        left = levels[-1].where("text is not null").select("key", "text", "bytes", "copies", "largest")
    found = docs.sparkSession.createDataFrame([], GROUPS)
    for level in levels:
        found = found.unionByName(level.where("text is null"))
    return (texts.where("text is null").select("doc_id", "key")
            .join(found.select("key", "keep_id", "group_size", "text_sha256"), "key")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
