"""Data-quality checks on delivered feed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from loadbay.functions.text import strip_ws


def reasons(checks: Mapping[str, Column]) -> Column:
    """The names of the failed checks, in the order given (empty if none)."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))


def quarantine(df: DataFrame, checks: Mapping[str, Column], key: Sequence[str],
               reasons_col: str = "reasons") -> DataFrame:
    """One row per distinct ``key`` failing at least one check, with the
    list of failed check names. Only failing rows reach the de-duplication."""
    flagged = df.select(*key, reasons(checks).alias(reasons_col))
    return flagged.where(F.size(reasons_col) > 0).dropDuplicates(list(key))


def count_failures(df: DataFrame, checks: Mapping[str, Column], group: str,
                   line_key: Sequence[str], lines_col: str = "lines") -> DataFrame:
    """Per ``group``: the distinct lines, and per check the lines failing it.
    Repeated lines are first reduced to one (a shuffle on the line key that
    spreads even a hot group), then a small aggregate counts."""
    flags = df.select(*line_key, *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()])
    once = flags.dropDuplicates(list(line_key))
    return once.groupBy(group).agg(
        F.count(F.lit(1)).alias(lines_col),
        *[F.count_if(F.col(n)).alias(n) for n in checks])


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks (empty after trimming white space),
    distinct non-NULL values and the longest value in code points.

    The columns are unpivoted to (column_name, value); a first aggregate per
    (column, value) collapses repeats map-side, a second one per column
    counts. No distinct set is ever held in one place."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & (strip_ws("value") == F.lit("")),
                                F.col("_n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.max(F.length("value")).cast("int").alias("max_length"))
