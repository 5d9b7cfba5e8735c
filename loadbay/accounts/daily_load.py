"""The daily loads over the account feed: accounts, and notes beside them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, StringType

from loadbay.accounts import schema as S
from loadbay.accounts.job import NOTE, NOTE_COLUMNS, account_job, notes_job
from loadbay.plans.job_load import JobLoad, RunStopped
from loadbay.spec import Job

__all__ = ["DailyLoad", "LoadTables", "NotesLoad", "RunStopped", "run_schedule"]


@dataclass
class LoadTables:
    feed: DataFrame
    staged: DataFrame
    option_labels: DataFrame
    policies: DataFrame
    accounts: DataFrame
    load_runs: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "LoadTables":
        return cls(*(S.read(spark, data_dir, name) for name in (
            "account_feed", "staged_rows", "option_labels", "policies", "accounts", "load_runs")))


def run_schedule(load_runs: DataFrame) -> dict[int, str]:
    """run_no -> scheduled_at as text. The run log has one row per attempt,
    a handful per day, so it is read to the driver to drive the runs."""
    rows = (load_runs.groupBy("run_no").agg(F.min("scheduled_at").cast("string").alias("at"))
            .collect())
    return {int(r["run_no"]): r["at"] for r in rows}


class DailyLoad(JobLoad):
    """The account job over the load's tables."""

    def __init__(self, spark: SparkSession, tables: LoadTables, state_dir: str,
                 first_run: int = 6, job: Job | None = None, stage_feed: bool = True, apply: bool = True):
        super().__init__(
            spark, job or account_job(), state_dir, tables.feed, run_schedule(tables.load_runs),
            {"option_labels": tables.option_labels, "policies": tables.policies},
            staged=tables.staged, target=tables.accounts, first_run=first_run, stage_feed=stage_feed, apply=apply)
        self.source = tables


class NotesLoad(JobLoad):
    """The notes job beside an account load, whose accounts it looks up as each
    run leaves them."""

    def __init__(self, accounts: DailyLoad, state_dir: str):
        columns = [StructField(NOTE.key, StringType()), *NOTE.schema.fields, StructField("modified_at", TimestampNTZType())]
        super().__init__(
            accounts.spark, notes_job(), state_dir, accounts.feed.select(*NOTE_COLUMNS), accounts.schedule,
            {"accounts": lambda run: accounts.target(run, [])}, target=accounts.spark.createDataFrame([], StructType(columns)),
            first_run=accounts.first_run)

    def notes(self, last: int) -> DataFrame:
        """Every remark delivered up to run ``last``, with the run that loaded it
        or NULL if it still waits."""
        loaded = self.history(last).select(*NOTE.fields, F.col("valid_from_run").alias("loaded_run"))
        return loaded.unionByName(self.pending(last).select(*NOTE.fields, F.lit(None).cast("int").alias("loaded_run")))
