"""Catalog tables and the choice of a run's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame:
    """Read a catalog table or view by name, ignoring case. An absent table
    gives an empty DataFrame (with ``schema`` if given) instead of an error."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], schema or StructType([]))


def source_with_fallback(feed: DataFrame, staged: DataFrame, run: int,
                         run_column: str = "run_no", counter: str = "retry_count") -> DataFrame:
    """A run's input: the feed rows of ``run`` with ``counter`` = 0 if any were
    delivered, else the staged rows as stored. The choice costs one small
    action that stops at the first matching row."""
    delivered = feed.where(F.col(run_column) == F.lit(run))
    if delivered.isEmpty():
        return staged
    return delivered.withColumn(counter, F.lit(0).cast("int")).select(*staged.columns)
