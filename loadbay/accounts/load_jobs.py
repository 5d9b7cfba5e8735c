"""Jobs of the daily account load: single runs, the retry cycle over runs
6 to 17, upserts into the accounts table and the reports on its state.

Each job takes ``(spark, data_dir)``, builds a ``DailyLoad`` over a fresh
folder under ``spark.checkpoint.dir`` and returns a DataFrame read back
from what the runs wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadbay.accounts.daily_load import DailyLoad, LoadTables, NotesLoad
from loadbay.functions import concat_key, norm_upper
from loadbay.operators.lookups import lookup_unique
from loadbay.operators.routing import PENDING, READY, REJECTED, SUPERSEDED, drain
from loadbay.plans.job_load import run_jobs
from loadbay.session import new_state_dir

FIRST_RUN, LAST_RUN = 6, 17
ROUTED_COLUMNS = ["file_name", "line_no", "run_no", "retry_count", "action", "batch_key",
                  "status", "salary", "value_code", "account_number", "policy_id", "outcome"]


def open_load(spark: SparkSession, data_dir: str, name: str = "accounts-load",
              apply: bool = True) -> DailyLoad:
    """A load over a fresh state folder; ``apply=False`` for jobs that only
    need the routed rows, not the accounts table."""
    return DailyLoad(spark, LoadTables.from_dir(spark, data_dir), new_state_dir(spark, name),
                     first_run=FIRST_RUN, apply=apply)


def load_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 6 of the daily load: every input row (pending rows carried in and
    the run's new feed rows) with its mapped fields, policy and outcome."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    return load.rows(FIRST_RUN).select(*ROUTED_COLUMNS)


def split_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest table of run 6: ready rows cut to entity fields and action.
    Pending rows are the run's staging snapshot; superseded rows are read
    with ``superseded_rows``."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    return load.ingest(FIRST_RUN).select(
        "action", "batch_key", "status", "salary", "value_code", "account_number", "policy_id")


def superseded_rows(load: DailyLoad, run: int) -> DataFrame:
    """Side output of a run: invalid rows whose batch key a ready row shares."""
    return load.rows(run).where(F.col("outcome") == F.lit(SUPERSEDED))


def distinct_ready_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct batch keys among run 6's ready rows (compared exactly)."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    return load.rows(FIRST_RUN).where(F.col("outcome") == F.lit(READY)).select("batch_key").distinct()


def drain_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 6's input rows minus every row whose raw policy_no equals a ready
    row's: what would wait if the drain were keyed on the policy number."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    rows = load.rows(FIRST_RUN)
    ready = rows.where(F.col("outcome") == F.lit(READY))
    return drain(rows, ready, "policy_no").select(
        "file_name", "line_no", "run_no", "retry_count", "policy_no", "account_number")


def retry_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs 6 to 17 in order; the rows still pending after run 17."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    return load.pending(LAST_RUN).select(
        "file_name", "line_no", "run_no", "action", "policy_no", "account_no", "batch_key",
        "retry_count")


def run_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows carried in, delivered, ready, superseded and pending; a run
    without any row has zeros."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    counts = {"carried_rows": F.col("retry_count") > 0, "new_rows": F.col("retry_count") == 0,
              "ready_rows": F.col("outcome") == READY, "superseded_rows": F.col("outcome") == SUPERSEDED,
              "pending_rows": F.col("outcome") == PENDING}
    counted = load.all_rows(LAST_RUN).groupBy(F.col("load_run").alias("run_no")).agg(
        *[F.count_if(condition).alias(name) for name, condition in counts.items()])
    runs = spark.range(FIRST_RUN, LAST_RUN + 1).select(F.col("id").cast("int").alias("run_no"))
    return runs.join(counted, "run_no", "left").select(
        "run_no", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts])


def waiting_reasons(load: DailyLoad, run: int) -> DataFrame:
    """The rows pending after ``run`` with the first ``reason`` that keeps each out:
    no account number, unknown policy number, ambiguous policy number, or a
    policy not yet created at the run's schedule."""
    at = load.scheduled_at(run)
    counts = (load.source.policies.where(F.col("policy_no").isNotNull()).groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(F.col("created_at") < at).alias("_visible")))
    reason = (F.when(F.col("account_number").isNull(), F.lit("no_account_number"))
              .when(F.col("_records").isNull(), F.lit("unknown_policy"))
              .when(F.col("_visible") >= 2, F.lit("ambiguous_policy"))
              .otherwise(F.lit("policy_not_visible")))
    return (load.pending(run).join(counts, on="policy_no", how="left").withColumn("reason", reason)
            .drop("_records", "_visible"))


def pending_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backlog after run 17, counted by reason and retry count."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    return (waiting_reasons(load, LAST_RUN).groupBy("reason", "retry_count")
            .agg(F.count(F.lit(1)).alias("rows")))


def stuck_pending_rows(spark: SparkSession, data_dir: str, min_retries: int = 5) -> DataFrame:
    """Rows pending after run 17 that have waited ``min_retries`` runs or more."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    return (load.pending(LAST_RUN).where(F.col("retry_count") >= F.lit(min_retries))
            .select("file_name", "line_no", "run_no", "retry_count", "batch_key"))


def resolved_after_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that became ready only after waiting at least one run."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    rows = load.all_rows(LAST_RUN)
    return (rows.where((F.col("outcome") == F.lit(READY)) & (F.col("retry_count") >= 1))
            .select("file_name", "line_no", "run_no", F.col("load_run").cast("int").alias("ready_run"),
                    "retry_count"))


def apply_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts table after applying run 6's ready changes."""
    load = open_load(spark, data_dir)
    load.run(FIRST_RUN)
    return load.target(FIRST_RUN)


def rejected_rows(load: DailyLoad, run: int) -> DataFrame:
    """Side output of a run: ready rows with an unknown action."""
    return load.rejected(run)


def load_and_apply_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load over runs 6 to 17: the accounts table after run 17."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    return load.target(LAST_RUN)


def restart_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-enact the run log, where run 12's first attempt stopped part way
    and a second attempt finished it; the final accounts table equals that
    of an uninterrupted load."""
    load = open_load(spark, data_dir, "accounts-restart")
    load.replay(load.source.load_runs, last=LAST_RUN)
    load.run_through(LAST_RUN)
    return load.target(LAST_RUN)


def account_snapshot_as_of(spark: SparkSession, data_dir: str, run: int = 11) -> DataFrame:
    """The accounts table as it stood after ``run`` (5 = before the load)."""
    load = open_load(spark, data_dir)
    if run >= FIRST_RUN:
        load.run_through(run)
    return load.target(run)


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every account over runs 6 to 17."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    return load.history(LAST_RUN)


def target_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts inserted, updated or deleted between before run 6 and after
    run 17 (modified_at ignored; NULL equal to NULL)."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    return change_log(load.target(FIRST_RUN - 1), load.target(LAST_RUN))


def change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    fields = ["batch_key", "policy_id", "status", "salary", "value_code"]
    b = before.select("account_no", *[F.col(c).alias(f"b_{c}") for c in fields],
                      F.lit(True).alias("_in_b"))
    a = after.select("account_no", *[F.col(c).alias(f"a_{c}") for c in fields],
                     F.lit(True).alias("_in_a"))
    j = b.join(a, on="account_no", how="full")
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    change = (F.when(F.col("_in_b").isNull(), F.lit("inserted"))
              .when(F.col("_in_a").isNull(), F.lit("deleted"))
              .when(~same, F.lit("updated")))
    return j.select("account_no", change.alias("change")).where(F.col("change").isNotNull())


def superseded_rows_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 6's superseded rows: not ready, but sharing the batch key of a
    ready row, so they leave staging without loading (the side output of
    the split that a data team reviews)."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    return superseded_rows(load, FIRST_RUN).select(*ROUTED_COLUMNS[:-1])


def rejected_rows_of_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 6's ready rows whose action the target rejects (not INSERT,
    UPDATE or DELETE), as written beside the ingest table."""
    load = open_load(spark, data_dir, apply=False)
    load.run(FIRST_RUN)
    return rejected_rows(load, FIRST_RUN).select(*ROUTED_COLUMNS[:-1])


def load_account_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes job beside the accounts job over runs 6 to 17: every remark in
    the feed with the run in which its account existed, or NULL."""
    accounts = open_load(spark, data_dir)
    notes = NotesLoad(accounts, new_state_dir(spark, "notes-load"))
    run_jobs([accounts, notes], LAST_RUN)
    return notes.notes(LAST_RUN)


def reload_repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the backlog after run 17 and load it as run 18: a policy number that
    one visible record carries but for case and outer white space becomes that
    record's. Returns the accounts table afterwards; no newer change is undone."""
    load = open_load(spark, data_dir, "repaired-load")
    load.run_through(LAST_RUN)
    run = LAST_RUN + 1
    load.schedule_next(run)
    waiting = load.mapped(load.carried_rows(run), run).withColumn("_number", norm_upper("policy_no"))
    visible = load.source.policies.where(F.col("created_at") < load.scheduled_at(run)).select(
        norm_upper("policy_no").alias("_number"), "policy_no", "policy_id")
    found = lookup_unique(waiting, visible, "_number", "_number", ["policy_no", "policy_id"], ["_policy_no", "_policy_id"])
    repaired = F.col("account_number").isNotNull() & F.col("_policy_id").isNotNull()
    load.repair(run, found.withColumns({
        "policy_no": F.when(repaired, F.col("_policy_no")).otherwise(F.col("policy_no")),
        "batch_key": F.when(repaired, concat_key("_policy_no", "account_no")).otherwise(F.col("batch_key")),
        "policy_id": F.when(repaired, F.col("_policy_id")),
    }).drop("_number", "_policy_no", "_policy_id"))
    return load.target(run)


def settled_lines(load: DailyLoad, last: int) -> DataFrame:
    """Every line that the feed delivered up to run ``last``, once, with the run that
    settled it and its outcome there: 'ready', 'rejected' (unknown action),
    'superseded', or still 'pending' after ``last``."""
    settled = (F.col("outcome") != PENDING) | (F.col("load_run") == last)
    rows = load.all_rows(last).where((F.col("run_no") >= load.first_run) & settled)
    outcome = F.when(F.col("step") == REJECTED, REJECTED).otherwise(F.col("outcome"))
    return rows.select("file_name", "line_no", "run_no", "load_run", outcome.alias("outcome")).dropDuplicates(
        ["file_name", "line_no"])  # copies of a line share its fate


def line_outcomes(load: DailyLoad, last: int) -> DataFrame:
    """What became of every line that the feed delivered up to run ``last``, and in
    which run: 'applied' (its account's winning change), 'overtaken' (another row
    won), 'rejected' (unknown action), 'superseded' or still 'pending'."""
    winners = load.changes(last).select("delivery.file_name", "delivery.line_no", "load_run", F.lit(True).alias("won"))
    outcome = F.when(F.col("outcome") != READY, F.col("outcome")).when(F.col("won"), "applied").otherwise("overtaken")
    return settled_lines(load, last).join(winners, ["file_name", "line_no", "load_run"], "left").select(
        "file_name", "line_no", "run_no", outcome.alias("outcome"),
        F.when(F.col("outcome") != PENDING, F.col("load_run")).alias("outcome_run"))


def feed_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fate of every delivered line after runs 6 to 17, for its sender."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    return line_outcomes(load, LAST_RUN)
