"""Applying INSERT / UPDATE / DELETE rows to a target table.

There is no row-level UPDATE or MERGE on plain Parquet, so a change set is
applied by writing a new snapshot: the target's untouched rows (an anti
join on the key) plus the upserted rows. The change set is usually much
smaller than the target; adaptive execution broadcasts it when its real
size is small and falls back to a sort-merge join when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from loadbay.functions.actions import is_known_action, normalize_action


def reject_unknown_actions(df: DataFrame, action: str = "action") -> DataFrame:
    """Rows whose action, trimmed and ignoring case, is not INSERT, UPDATE or
    DELETE (NULL and empty included). A target load rejects these."""
    return df.where(~is_known_action(action))


def last_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last row per key in ``order`` (ascending columns; the last wins).

    Written as ``row_number() = 1`` so Spark adds a partial group limit before
    the shuffle: each task keeps one row per key, and a key with many rows
    sends one row per task rather than all of them.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[c.desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def apply_changes(target: DataFrame, changes: DataFrame, key: str, change_key: str,
                  fields: Mapping[str, Column], action: str = "action",
                  order: Sequence[Column] = ()) -> DataFrame:
    """Apply a change set to ``target`` and return the new target.

    ``changes`` holds rows with a known action. Per ``change_key`` the last
    row in ``order`` wins. DELETE removes the target row with that key (an
    absent key changes nothing); INSERT and UPDATE both upsert the whole row,
    so replaying a change set is harmless. ``fields`` builds each target
    column from the winning change row; target rows without a change keep
    all their values.
    """
    last = last_per_key(changes.where(F.col(change_key).isNotNull()), change_key, order)
    last = last.select(*[expr.alias(name) for name, expr in fields.items()],
                       normalize_action(action).alias("_action"))
    upserts = last.where(F.col("_action") != F.lit("DELETE")).drop("_action")
    kept = target.join(last.select(key), on=key, how="left_anti")
    return kept.unionByName(upserts.select(*target.columns))


def null_safe_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """All pairs equal, NULL equal to NULL."""
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond
