"""Mapping feed rows to entity fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

from loadbay.spec import Converter


def map_columns(df: DataFrame, mappers: Mapping[str, Column]) -> DataFrame:
    """Add or replace the mapped fields in ONE projection, keeping every raw
    column, so a bad value keeps its text next to its NULL result."""
    return df.withColumns(dict(mappers))


def apply_converter(df: DataFrame, target: str, converter: Converter) -> DataFrame:
    """Run a job's own converter once, while the plan is built. It receives
    the frame and the target column name and returns the new frame; this is
    the hook for mappings the built-in mappers don't cover."""
    return df.transform(converter, target)


def join_option_set(df: DataFrame, labels: DataFrame, source: str, target: str,
                    set_name: str | None = None, label_col: str = "label",
                    code_col: str = "code", set_col: str = "set_name") -> DataFrame:
    """Map ``source`` labels to codes kept in an option-set table, by exact
    label match; unknown or NULL labels give NULL.

    The table must hold each (set, label) once. It is a small dimension, so
    the planner broadcasts it by its measured size and the mapping runs in
    the same stage as the scan, with no shuffle of the feed.
    """
    dim = labels
    if set_name is not None:
        dim = dim.where(F.col(set_col) == F.lit(set_name))
    dim = dim.select(F.col(label_col).alias("_opt_label"), F.col(code_col).alias("_opt_code"))
    joined = df.join(dim, df[source] == dim["_opt_label"], "left")
    kept = [F.col(c) for c in df.columns if c != target]
    return joined.select(*kept, F.col("_opt_code").alias(target))


def project_entity(df: DataFrame, fields: Sequence[str], action_column: str = "action") -> DataFrame:
    """Keep only the entity's fields and the action column.

    Names are compared ignoring case; the input's order and spelling are
    kept. A field missing from the input is neither added nor reported.
    """
    wanted = {f.lower() for f in fields} | {action_column.lower()}
    return df.select(*[F.col(c) for c in df.columns if c.lower() in wanted])
