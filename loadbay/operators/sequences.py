"""Ordered per-key sequences: transitions between consecutive values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def transitions(df: DataFrame, key: str, order: Sequence[str], value: str,
                segment: Sequence[str]) -> DataFrame:
    """Count (from, to) pairs of consecutive differing ``value``s per ``key``
    in ``order``.

    A key's rows are cut into segments by ``segment`` (a prefix of
    ``order``), so a key with very many rows is spread over many tasks:
    transitions inside a segment come from a window over (key, segment),
    and those across segment borders from a second window over the
    segments' first and last values, whose number per key is bounded by
    the number of segments rather than rows.
    """
    ordering = F.struct(*order)
    seg_keys = [key, *segment]
    inner_w = Window.partitionBy(*seg_keys).orderBy(*order)
    inner = (df.withColumn("_prev", F.lag(value).over(inner_w))
             .where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col(value)))
             .select(F.col("_prev").alias("from_value"), F.col(value).alias("to_value")))
    ends = df.groupBy(*seg_keys).agg(F.min_by(value, ordering).alias("_first"),
                                     F.max_by(value, ordering).alias("_last"))
    outer_w = Window.partitionBy(key).orderBy(*segment)
    borders = (ends.withColumn("_prev_last", F.lag("_last").over(outer_w))
               .where(F.col("_prev_last").isNotNull() & (F.col("_prev_last") != F.col("_first")))
               .select(F.col("_prev_last").alias("from_value"), F.col("_first").alias("to_value")))
    return (inner.unionByName(borders).groupBy("from_value", "to_value")
            .agg(F.count(F.lit(1)).alias("transitions")))


def number_rows(df: DataFrame, group: str, order: Sequence[str], path: str, number: str = "row_number") -> DataFrame:
    """Number each ``group``'s rows from 1 in ``order``, which must be unique
    within it, without bringing a group into one task: rows are sorted over all
    tasks and kept under ``path``, and each task's numbers are moved behind those
    of the tasks before it."""
    (df.orderBy(group, *order).withColumn("_serial", F.monotonically_increasing_id())
     .withColumn("_task", F.shiftright("_serial", 33)).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = rows.groupBy(group, "_task").agg(F.min("_serial").alias("_first"), F.count(F.lit(1)).alias("_n")).withColumn(
        "_shift", F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).drop("_first", "_n")
    return (rows.join(tasks, [group, "_task"]).withColumn(number, F.col("_serial") + F.col("_shift"))
            .drop("_serial", "_task", "_shift"))
