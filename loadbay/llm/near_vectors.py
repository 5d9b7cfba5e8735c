"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products
within them, and one vector kept per group.

A vector lives in the cell of its nearest centroid and also visits every cell
whose border is so close that a partner may live there, so no link is lost at
cell borders. Only a cell's inhabitants are compared with its inhabitants and
visitors, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from loadbay.llm.components import components
from loadbay.llm.tables import stored

COSINE = 0.95
CELL_VECTORS = 4096
SAMPLE_VECTORS = 20_000
MAX_CELLS = 1000


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(vectors: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Spherical k-means: cells meet halfway between unit centroids."""
    centres = vectors[np.random.default_rng(5).permutation(len(vectors))[:cells]]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return np.unique(centres, axis=0)


def _groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[list, list]:
    """A few links that connect what the ``linked`` matrix connects: each id
    with the first id of its group, not every pair."""
    a, b = [], []
    open_rows = linked.any(axis=1)
    while open_rows.any():
        row = np.zeros(len(rows), bool)
        row[open_rows.argmax()] = True
        column, size = np.zeros(len(columns), bool), 0
        while size != (size := int(row.sum() + column.sum())) or not column.any():
            column = linked[row].any(axis=0)
            row = row | linked[:, column].any(axis=1)
        members = np.unique(np.r_[rows[row], columns[column]])
        a += [members[0]] * (len(members) - 1)
        b += members[1:].tolist()
        open_rows &= ~row
    return a, b


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE,
                           cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors at ``cosine`` or above),
    ``component_id`` (smallest id that links reach) and ``kept`` of every vector.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    link with nothing; others link with vectors of their own length.
    ``vec_id`` is an integer and unique.
    """
    vectors = vectors.select("vec_id", "embedding")
    sound = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                   " and exists(embedding, x -> x <> 0)")
    usable = vectors.where(sound)
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    if not sizes:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = reduce(DataFrame.unionByName, [
        _links(usable.where(F.size("embedding") == size), size, count, cosine, cell_vectors) for size, count in sizes])
    counts = found.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    group = components(found.where("b is not null")).toDF("vec_id", "component_id")
    component = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(group, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def _links(usable: DataFrame, size: int, count: int, cosine: float, cell_vectors: int) -> DataFrame:
    """Links among ``count`` vectors of one ``size``: rows with ``n`` count a vector's
    links in one block, rows with ``b`` connect what belongs together."""
    spark = usable.sparkSession
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("embedding").toArrow()
    centres = centroids(unit_vectors(sample.column(0), size), min(MAX_CELLS, max(1, count // cell_vectors)))
    reach = np.sqrt(2 - 2 * cosine)  # how far apart linked unit vectors can be
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = unit_vectors(batch.column("embedding"), size) @ centres.T
            home = near.argmax(axis=1)
            # (own - near) / apart is the distance to the border between two cells
            visits = near[np.arange(len(home)), home][:, None] - near <= reach * apart[home] + 1e-7
            row, cell = np.nonzero(visits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), batch.column("embedding").take(pa.array(row)),
                 pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                ["vec_id", "embedding", "cell", "home"])

    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("vec_id", "embedding")}
    members = usable.mapInArrow(
        placed, f"vec_id {kinds['vec_id']}, embedding {kinds['embedding']}, cell int, home boolean")
    members = stored(members, "cells")
    blocks = {row["cell"]: (row["homes"], row["all"]) for row in members.groupBy("cell").agg(
        F.ceil(F.count_if("home") / cell_vectors).alias("homes"), F.ceil(F.count("*") / cell_vectors).alias("all"),
    ).collect()}
    plan = F.broadcast(spark.createDataFrame([(cell, *n) for cell, n in blocks.items()], "cell int, homes int, alls int"))
    part = F.xxhash64("vec_id")
    sided = members.join(plan, "cell")
    # every block of inhabitants meets every block of the cell's vectors
    left = sided.where("home").select(
        "cell", F.pmod(part, "homes").cast("int").alias("i"), F.explode(F.expr("sequence(0, alls - 1)")).alias("j"),
        F.lit(True).alias("inhabitant"), "vec_id", "embedding")
    right = sided.where("homes > 0").select(
        "cell", F.explode(F.expr("sequence(0, homes - 1)")).alias("i"), F.pmod(part, "alls").cast("int").alias("j"),
        F.lit(False).alias("inhabitant"), "vec_id", "embedding")

    def compared(table: pa.Table) -> pa.Table:
        side = table.column("inhabitant").to_numpy()
        ids = table.column("vec_id").to_numpy()
        every = unit_vectors(table.column("embedding"), size)
        linked = every[side] @ every[~side].T >= cosine
        linked &= ids[side][:, None] != ids[~side][None]
        n = linked.sum(axis=1)
        a, b = _groups(linked, ids[side], ids[~side])
        some = n > 0
        return pa.table({"a": pa.array(np.r_[ids[side][some], a].astype(np.int64)),
                         "b": pa.array([None] * int(some.sum()) + b, pa.int64()),
                         "n": pa.array(n[some].tolist() + [None] * len(a), pa.int64())})

    return stored(left.unionByName(right).groupBy("cell", "i", "j")
                   .applyInArrow(compared, "a long, b long, n long"), "vector-links")
