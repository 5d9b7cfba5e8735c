"""Required-field checks and the routing of a run's rows into ready,
pending and superseded rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from loadbay.functions.fields import is_present

VALID = "VALID"
READY, PENDING, SUPERSEDED = "ready", "pending", "superseded"
# Before keys are compared, a row is ready, waiting, or rejected for its action.
WAITING, REJECTED = "waiting", "rejected"
# A repaired row that comes after a newer delivery for its record.
OVERTAKEN = "overtaken"


def all_present(required: Sequence[str]) -> Column:
    """True if every required field is present (an empty list: always)."""
    if not required:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [is_present(c) for c in required])


def validate_required(df: DataFrame, required: Sequence[str], flag: str = "valid") -> DataFrame:
    """Add ``flag`` = 'VALID' when every required field is present, else NULL.
    No row is dropped."""
    return df.withColumn(flag, F.when(all_present(required), F.lit(VALID)))


def filter_valid(df: DataFrame, flag: str = "valid") -> DataFrame:
    """Keep rows flagged 'VALID'. Unflagged rows have a NULL flag and are
    dropped by the comparison itself; the complement is ``flag IS NULL``."""
    return df.where(F.col(flag) == F.lit(VALID))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``key`` (partial aggregate before the shuffle)."""
    return df.select(key).distinct()


def drain(staged: DataFrame, ready: DataFrame, key: str) -> DataFrame:
    """Remove every staged row whose key occurs among the ready rows. NULL
    keys never match, so they stay. The ready side is reduced to distinct
    keys first, which also collapses a hot key to one row."""
    return staged.join(distinct_keys(ready, key), on=key, how="left_anti")


def settle_waiting(waiting: DataFrame, ready: DataFrame, key: str, outcome: str = "outcome") -> DataFrame:
    """Label rows that cannot load yet: 'superseded' if a ready row has the same
    key, else 'pending'. Only these rows meet the ready rows' distinct keys."""
    keys = distinct_keys(ready, key).toDF("_ready_key")
    label = F.when(F.col("_ready_key").isNotNull(), SUPERSEDED).otherwise(PENDING)
    return waiting.join(keys, F.col(key) == F.col("_ready_key"), "left").withColumn(outcome, label).drop("_ready_key")


def route(df: DataFrame, ready_when: Column, key: str, outcome: str = "outcome") -> DataFrame:
    """Label each row 'ready' (``ready_when`` holds), 'superseded' (not ready,
    but its key equals a ready row's key) or 'pending'. One output row per
    input row, so ready + pending + superseded is the input as a multiset."""
    is_ready = F.coalesce(ready_when, F.lit(False))
    ready = df.where(is_ready)
    return ready.withColumn(outcome, F.lit(READY)).unionByName(settle_waiting(df.where(~is_ready), ready, key, outcome))
