"""A folder of per-run snapshots with a commit marker per run.

Layout under the store's root (a folder under ``spark.checkpoint.dir``)::

    <dataset>/load_run=<r>/attempt=<a>/   Parquet written by one attempt of run r
    commits/run=<r>/                      one JSON row naming the finished attempt

An attempt writes its datasets into its own folder and then commits by
writing run r's marker. Readers only follow markers, so the outputs of a
stopped attempt are never read, the previous snapshot stays readable until
the new one is complete, and re-running a run simply commits a new attempt.
Every read is a fresh scan of Parquet, which also cuts the lineage between
runs: a lost executor costs at most the current run's stage.

Of a table that is kept in parts, a run writes only those that it changes; its
marker names, for every part, the run that wrote it last.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

COMMIT_SCHEMA = "attempt STRING, parts ARRAY<INT>, committed_at TIMESTAMP_NTZ, run INT"
RUN_FIELDS = [StructField("load_run", IntegerType()), StructField("attempt", StringType())]


class Commit(NamedTuple):
    """A finished run's attempt and, by part, the run that wrote it last."""

    attempt: str
    parts: tuple[int, ...] = ()


class RunStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self, run: int) -> str:
        """A fresh attempt id for ``run``."""
        return f"a{uuid.uuid4().hex[:12]}"

    def path(self, run: int, attempt: str, dataset: str) -> str:
        return f"{self.root}/{dataset}/load_run={run}/attempt={attempt}"

    def commit(self, run: int, attempt: str, parts: Iterable[int] = ()) -> None:
        """Mark ``run`` finished with ``attempt``; called after all its writes."""
        marker = self.spark.range(1).select(
            F.lit(attempt).alias("attempt"), F.array(*map(F.lit, parts)).cast("array<int>").alias("parts"),
            F.localtimestamp().alias("committed_at"))
        marker.write.mode("overwrite").json(f"{self.root}/commits/run={run}")

    def commits(self) -> dict[int, Commit]:
        """Finished runs with what they committed (one small row per run)."""
        try:
            rows = (self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/commits")
                    .select("run", "attempt", "parts").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {int(r["run"]): Commit(r["attempt"], tuple(r["parts"] or ())) for r in rows}

    def finished(self) -> dict[int, str]:
        """Finished runs and their committed attempts."""
        return {run: commit.attempt for run, commit in self.commits().items()}

    def read(self, run: int, dataset: str, schema: StructType,
             finished: dict[int, str] | None = None) -> DataFrame:
        """Read a committed run's dataset with an explicit schema, so an
        empty snapshot still has its columns."""
        done = finished if finished is not None else self.finished()
        if run not in done:
            raise KeyError(f"run {run} has not finished")
        path = self.path(run, done[run], dataset)
        return self.spark.read.schema(schema).option("basePath", path).parquet(path)

    def read_runs(self, dataset: str, schema: StructType, finished: dict[int, str]) -> DataFrame:
        """One scan over a dataset of many runs, with the run as ``load_run``."""
        paths = [self.path(run, attempt, dataset) for run, attempt in sorted(finished.items())]
        return (self.spark.read.schema(StructType(schema.fields + RUN_FIELDS))
                .option("basePath", f"{self.root}/{dataset}").parquet(*paths).drop("attempt"))

    def write(self, df: DataFrame, run: int, attempt: str, dataset: str,
              partition_by: list[str] | None = None) -> str:
        path = self.path(run, attempt, dataset)
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path
