"""Lookup joins: fill a reference field with another table's key, found by
a business value. Lookups are left equi-joins, so rows are never lost.

Size decides the strategy: a dimension below Spark's broadcast threshold is
broadcast (the planner checks its size, and adaptive execution re-checks
the real size at run time); a large one is joined by sort-merge, where
adaptive execution splits a hot key's partition on the feed side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from loadbay.spec import Lookup


def lookup_join(df: DataFrame, table: DataFrame, source: str, search: str,
                returned: str, target: str, broadcast: bool = False) -> DataFrame:
    """Left lookup: ``target`` = ``table.returned`` where ``table.search`` equals
    ``df.source``. Every match gives a row, so a value held by two records
    gives two rows; no match or a NULL value gives NULL. An existing
    ``target`` column is replaced. ``broadcast=True`` forces a broadcast and
    is only for tables whose size is known to be small."""
    dim = table.select(F.col(search).alias("_lk_search"), F.col(returned).alias("_lk_value"))
    if broadcast:
        dim = F.broadcast(dim)
    base = df.drop(target) if target in df.columns else df
    joined = base.join(dim, base[source] == dim["_lk_search"], "left")
    return joined.select(*[F.col(c) for c in base.columns], F.col("_lk_value").alias(target))


def unique_matches(table: DataFrame, search: str, returned: Sequence[str]) -> DataFrame:
    """One row per ``search`` value held by exactly one record, with that
    record's ``returned`` columns. Values held by several records are left
    out, so lookups through them stay unresolved instead of multiplying rows.
    The count is an aggregate with a map-side partial step, so a value held
    by many records costs no more than any other."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.min(c).alias(c) for c in returned]
    return (table.where(F.col(search).isNotNull())
            .groupBy(search).agg(*aggs)
            .where(F.col("_n") == 1).drop("_n"))


def lookup_unique(df: DataFrame, table: DataFrame, source: str, search: str,
                  returned: Sequence[str], targets: Sequence[str] | None = None) -> DataFrame:
    """Left lookup that resolves only unambiguous values: one output row per
    input row; NULL where no record or several records match."""
    targets = list(targets or returned)
    dim = unique_matches(table, search, returned).select(
        F.col(search).alias("_lk_search"),
        *[F.col(r).alias(f"_lk_{i}") for i, r in enumerate(returned)])
    base = df.drop(*[t for t in targets if t in df.columns])
    joined = base.join(dim, base[source] == dim["_lk_search"], "left")
    return joined.select(*[F.col(c) for c in base.columns],
                         *[F.col(f"_lk_{i}").alias(t) for i, t in enumerate(targets)])


def visibility_windows(table: DataFrame, search: str, created: str,
                       carry: Sequence[str], tiebreak: str) -> DataFrame:
    """For each ``search`` value, the time window in which exactly one record
    is visible, a record being visible once its ``created`` time is past.

    Output: ``search``, the first record's ``carry`` columns, ``unique_from``
    (its creation) and ``unique_until`` (the second record's creation, NULL
    if there is none). At time T the value resolves uniquely iff
    ``unique_from < T <= unique_until`` (or ``unique_until`` is NULL). Only the
    first two records of a value are needed, so each task keeps no more than
    these before the one shuffle, however many records share a value.
    """
    earliest = Window.partitionBy(search).orderBy(created, tiebreak)
    first_two = (table.where(F.col(search).isNotNull()).withColumn("_rank", F.row_number().over(earliest))
                 .where(F.col("_rank") <= 2))
    return first_two.groupBy(search).agg(
        *[F.max(F.when(F.col("_rank") == 1, F.col(c))).alias(c) for c in carry],
        F.max(F.when(F.col("_rank") == 1, F.col(created))).alias("unique_from"),
        F.max(F.when(F.col("_rank") == 2, F.col(created))).alias("unique_until"))


def unique_at(windows: DataFrame, at: Column, within: str = "") -> Column:
    """Condition on ``visibility_windows`` rows: exactly one record visible at ``at``.
    ``within`` is put before the columns' names, for windows kept in a struct."""
    start, end = F.col(f"{within}unique_from"), F.col(f"{within}unique_until")
    return (start < at) & (end.isNull() | (at <= end))


def resolved_as_of(windows: DataFrame, at: Column) -> DataFrame:
    """The values that resolve to exactly one record at time ``at``."""
    return windows.where(unique_at(windows, at)).drop("unique_from", "unique_until")


def resolve_chain(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Apply a job's lookups in the declared order; a lookup may search with
    a field an earlier lookup filled. A lookup's table is a DataFrame or a
    catalog table name."""
    out = df
    for lk in lookups:
        table = lk.table if isinstance(lk.table, DataFrame) else df.sparkSession.table(lk.table)
        out = lookup_join(out, table, source=lk.source, search=lk.search,
                          returned=lk.returned, target=lk.target)
    return out
