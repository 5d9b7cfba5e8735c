"""Compression of embeddings to short codes: one codebook entry for each part
of a vector, found with LAESA pivots.

Vectors become integers, so sums and distances are exact and the codes do not
depend on how rows are spread over tasks. The distances of every part to a few
fixed pivots are computed once and stored. In each round, the pivots' distances
to the codebook's entries give lower bounds for those between parts and entries
(the difference of two sides of a triangle is at most the third); entries are
tried in the order of their bounds until none can be nearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
SCALE = 256
#: Sums over larger components might not fit 64 bits.
LARGEST = 2**24
BATCH_ROWS = 2048


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def spread_pivots(entries: np.ndarray, pivots: int) -> np.ndarray:
    """For each part, entries that lie far from each other: the first, then
    always the one farthest from those chosen."""
    chosen = np.zeros((len(entries), pivots), int)
    nearest = _squares(entries, entries[:, :1])
    for i in range(1, pivots):
        chosen[:, i] = nearest.argmax(axis=1)
        nearest = np.minimum(nearest, _squares(entries, np.take_along_axis(entries, chosen[:, i, None, None], axis=1)))
    return np.take_along_axis(entries, chosen[:, :, None], axis=1)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (ties: the lower index) and its squared
    distance. ``parts`` and ``to_pivots`` hold one part position of many vectors."""
    entry_to_pivots = np.sqrt(_squares(entries[:, None], pivots[None]))
    least = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        a, b = to_pivots[:, p, None], entry_to_pivots[None, :, p]
        # the last term is more than what rounding can add to a difference
        np.maximum(least, np.abs(a - b) - 1e-15 * (a + b), out=least)
    order = least.argsort(axis=1)
    least = np.take_along_axis(least, order, axis=1) ** 2
    best, index = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    for k in range(len(entries)):
        rows = rows[least[rows, k] <= best[rows]]
        if not len(rows):
            break
        tried = order[rows, k]
        exact = _squares(parts[rows], entries[tried])
        better = (exact < best[rows]) | ((exact == best[rows]) & (tried < index[rows]))
        best[rows[better]], index[rows[better]] = exact[better], tried[better]
    return index, best


def _cube(column: pa.Array, parts: int) -> np.ndarray:
    """A list column as an array by row, part and position."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), parts, -1)


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down, with zeros up to ``width``."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) * SCALE)
    if np.abs(values).max(initial=0) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST // SCALE} cannot be compressed")
    return np.pad(values.astype(np.int64), ((0, 0), (0, width - values.shape[1])))


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Codes of all ``vectors`` (``vec_id``, ``embedding``, ``label``), and the
    codebooks that they refer to.

    Returns ``vec_id``, ``label``, ``length`` (of the vector), ``code`` (an entry's
    index for each part) and ``error`` (squared distances between parts and
    entries, summed), and for each length the integer entries by part, entry and
    position. Components are ``floor(256 x)``. Each codebook starts with the parts
    of the vectors of smallest ``vec_id`` (NULL last) and moves ``rounds`` times to
    its parts' means, rounded down; fewer vectors than ``entries`` give fewer
    entries. Vectors of different lengths have codebooks of their own; a length
    that ``parts`` does not divide is filled up with zeros. Vectors that are NULL,
    empty or hold NULL or non-finite components are left out; components beyond
    65,536 are an error.
    """
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    usable = vectors.select("vec_id", "label", "embedding", F.size("embedding").alias("length")).where(sound & (F.col("length") > 0))
    lengths = sorted(row["length"] for row in usable.select("length").distinct().collect())
    coded = {n: _compress(usable.where(F.col("length") == n), n, parts, entries, rounds) for n in lengths}
    if not coded:
        return usable.select("vec_id", "label", "length", F.expr("cast(array() as array<int>) code"), F.lit(0).cast("long").alias("error")), {}
    return reduce(DataFrame.unionByName, [codes for codes, _ in coded.values()]), {n: books for n, (_, books) in coded.items()}


def _compress(vectors: DataFrame, length: int, parts: int, entries: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    first = vectors.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).toArrow()
    ids = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    width = -(-length // parts) * parts
    books = _integers(first.column("embedding").combine_chunks(), width).reshape(first.num_rows, parts, -1).swapaxes(0, 1)
    pivots = spread_pivots(books, min(PIVOTS, first.num_rows))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            numbers = _integers(batch.column("embedding"), width)
            cube = numbers.reshape(len(numbers), parts, -1)
            distances = np.sqrt(_squares(cube[:, :, None], pivots[None])).reshape(len(numbers), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(list(numbers), pa.list_(pa.int64())),
                 pa.array(list(distances), pa.list_(pa.float64()))], ["vec_id", "label", "numbers", "to_pivots"])

    table = stored(vectors.mapInArrow(measured, f"{ids}, numbers array<long>, to_pivots array<double>"), "pivot-distances")

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cube, near = _cube(batch.column("numbers"), parts), _cube(batch.column("to_pivots"), parts)
        found = [nearest_entries(cube[:, p], near[:, p], books[p], pivots[p]) for p in range(parts)]
        return cube, np.stack([index for index, _ in found], axis=1), sum(best for _, best in found)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in _small(batches):
            cube, code, _ = assigned(batch)
            place = np.broadcast_to(np.arange(parts), code.shape)
            np.add.at(totals, (place, code), cube)
            np.add.at(counts, (place, code), 1)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    for _ in range(rounds):
        # as many rows as there are codebook components, whatever the number of vectors
        sums = (table.select("numbers", "to_pivots").mapInArrow(summed, "part long, entry long, n long, total array<long>")
                .select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
                .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
        books = books.copy()
        for row in sums:
            books[row["part"], row["entry"], row["at"]] = row["total"] // row["n"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            _, code, error = assigned(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(np.full(len(code), length, np.int32)),
                 pa.array(list(code.astype(np.int32)), pa.list_(pa.int32())), pa.array(error)],
                ["vec_id", "label", "length", "code", "error"])

    return table.mapInArrow(coded, f"{ids}, length int, code array<int>, error long"), books
