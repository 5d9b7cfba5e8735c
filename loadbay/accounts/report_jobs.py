"""Reports on the feed, the accounts table and the run log: checks before
loading, change statistics, skew and approximate profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadbay.accounts import schema as S
from loadbay.accounts.field_jobs import ACCOUNT_NUMBER_SQL_EXPR, SALARY_SQL_EXPR, _TRIM
from loadbay.functions import (
    is_known_action, norm_lower, norm_upper, normalize_action, parse_decimal, parse_int32,
)
from loadbay.operators.changes import last_per_key
from loadbay.operators.lookups import unique_at, visibility_windows
from loadbay.operators.sequences import transitions

DELIVERY = ["run_no", "file_name", "line_no"]
_NORM_ACTION_SQL = f"upper({_TRIM.format(x='action')})"
_NORM_POLICY_SQL = f"upper({_TRIM.format(x='policy_no')})"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read(spark, data_dir, "account_feed")


def updates_to_unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPDATE and DELETE rows for accounts neither in the target nor
    inserted earlier in delivery order."""
    feed = _feed(spark, data_dir).select(
        *DELIVERY, parse_int32("account_no").alias("account_number"),
        normalize_action("action").alias("action")).where(F.col("account_number").isNotNull())
    position = F.struct(*DELIVERY)
    first_insert = (feed.where(F.col("action") == F.lit("INSERT")).groupBy("account_number")
                    .agg(F.min(position).alias("_first_insert")))
    changes = feed.where(F.col("action").isin("UPDATE", "DELETE"))
    accounts = S.read(spark, data_dir, "accounts").select(
        F.col("account_no").alias("account_number"))
    unknown = changes.join(accounts, "account_number", "left_anti")
    j = unknown.join(first_insert, "account_number", "left")
    listed = j.where(F.col("_first_insert").isNull() | (F.col("_first_insert") > position))
    return (listed.select("file_name", "line_no", "run_no", "account_number", "action")
            .dropDuplicates(["file_name", "line_no"]))


UPDATES_TO_UNKNOWN_ACCOUNTS_SQL = f"""
WITH f AS (SELECT file_name, line_no, run_no, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number,
                  {_NORM_ACTION_SQL} AS action FROM account_feed)
SELECT DISTINCT file_name, line_no, run_no, account_number, action FROM f
WHERE account_number IS NOT NULL AND action IN ('UPDATE', 'DELETE')
  AND account_number NOT IN (SELECT account_no FROM accounts)
  AND NOT EXISTS (SELECT 1 FROM f i WHERE i.account_number = f.account_number AND i.action = 'INSERT'
                  AND (i.run_no, i.file_name, i.line_no) < (f.run_no, f.file_name, f.line_no))
"""


def policy_mismatch_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed changes naming another policy than the account's current one."""
    accounts = S.read(spark, data_dir, "accounts").select("account_no", "policy_id")
    policies = S.read(spark, data_dir, "policies").select("policy_id", "policy_no")
    current = (accounts.join(policies, "policy_id")
               .select("account_no", norm_upper("policy_no").alias("current_policy_no"))
               .where(F.col("current_policy_no").isNotNull()))
    feed = _feed(spark, data_dir).select(
        "file_name", "line_no", parse_int32("account_no").cast("bigint").alias("account_no"),
        norm_upper("policy_no").alias("feed_policy_no"))
    j = feed.join(current, "account_no")
    return (j.where((F.col("feed_policy_no") != F.lit("")) &
                    (F.col("feed_policy_no") != F.col("current_policy_no")))
            .select("file_name", "line_no", "account_no", "feed_policy_no", "current_policy_no")
            .dropDuplicates(["file_name", "line_no"]))


POLICY_MISMATCH_ACCOUNTS_SQL = f"""
SELECT DISTINCT f.file_name, f.line_no, a.account_no,
       {_NORM_POLICY_SQL.replace('policy_no', 'f.policy_no')} AS feed_policy_no,
       {_NORM_POLICY_SQL.replace('policy_no', 'p.policy_no')} AS current_policy_no
FROM (SELECT *, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number FROM account_feed) f
JOIN accounts a ON a.account_no = f.account_number
JOIN policies p ON p.policy_id = a.policy_id
WHERE p.policy_no IS NOT NULL
  AND {_NORM_POLICY_SQL.replace('policy_no', 'f.policy_no')} <> ''
  AND {_NORM_POLICY_SQL.replace('policy_no', 'f.policy_no')} <> {_NORM_POLICY_SQL.replace('policy_no', 'p.policy_no')}
"""


def salary_change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered salaries more than half away from the account's current one."""
    accounts = S.read(spark, data_dir, "accounts").select(
        "account_no", F.col("salary").alias("current_salary"))
    feed = _feed(spark, data_dir).select(
        "file_name", "line_no", parse_int32("account_no").cast("bigint").alias("account_no"),
        parse_decimal("salary_text").alias("new_salary"))
    j = feed.join(accounts, "account_no")
    cur, new = F.col("current_salary"), F.col("new_salary")
    listed = j.where(cur.isNotNull() & new.isNotNull() & (cur > 0) &
                     (F.abs(new - cur) * F.lit(2) > cur))
    return (listed.select("file_name", "line_no", "account_no", "current_salary", "new_salary",
                          (new.cast("double") / cur.cast("double")).alias("ratio"))
            .dropDuplicates(["file_name", "line_no"]))


SALARY_CHANGE_OUTLIERS_SQL = f"""
SELECT DISTINCT file_name, line_no, account_no, current_salary, new_salary,
       new_salary::DOUBLE / current_salary::DOUBLE AS ratio FROM (
  SELECT f.file_name, f.line_no, a.account_no, a.salary AS current_salary, f.new_salary
  FROM (SELECT *, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number, {SALARY_SQL_EXPR} AS new_salary
        FROM account_feed) f
  JOIN accounts a ON a.account_no = f.account_number)
WHERE current_salary IS NOT NULL AND new_salary IS NOT NULL AND current_salary > 0
  AND abs(new_salary - current_salary) > 0.5 * current_salary
"""


def _run_schedule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return (S.read(spark, data_dir, "load_runs").groupBy("run_no")
            .agg(F.min("scheduled_at").alias("_run_at")))


def inactive_policy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed changes whose policy, resolved as of the row's own run, is not Active."""
    feed = _feed(spark, data_dir).select("file_name", "line_no", "run_no", "policy_no")
    timed = feed.join(_run_schedule_table(spark, data_dir), "run_no", "left")
    windows = visibility_windows(S.read(spark, data_dir, "policies"), "policy_no", "created_at",
                                 ["policy_id", "state"], "policy_id")
    j = timed.join(windows, "policy_no").where(unique_at(windows, F.col("_run_at")))
    return (j.where(F.col("state") != F.lit("Active"))
            .select("file_name", "line_no", "run_no", "policy_id", "state")
            .dropDuplicates(["file_name", "line_no"]))


INACTIVE_POLICY_CHANGES_SQL = """
WITH sched AS (SELECT run_no, min(scheduled_at) AS at FROM load_runs GROUP BY run_no),
f AS (SELECT DISTINCT f.file_name, f.line_no, f.run_no, f.policy_no, s.at
      FROM account_feed f LEFT JOIN sched s ON s.run_no = f.run_no),
m AS (SELECT f.file_name, f.line_no, f.run_no, count(p.policy_id) AS n,
             min(p.policy_id) AS policy_id, min(p.state) AS state
      FROM f JOIN policies p ON p.policy_no = f.policy_no AND p.created_at < f.at
      GROUP BY ALL)
SELECT file_name, line_no, run_no, policy_id, state FROM m WHERE n = 1 AND state <> 'Active'
"""


def _minutes(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, stops, start, finish, duration and delay of each run."""
    runs = S.read(spark, data_dir, "load_runs")
    g = runs.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("finished_at").isNull()).alias("stopped"),
        F.min("started_at").alias("first_start"), F.max("finished_at").alias("finished_at"),
        F.min("scheduled_at").alias("_scheduled"))
    return g.select("run_no", "attempts", "stopped", "first_start", "finished_at",
                    _minutes(F.col("first_start"), F.col("finished_at")).alias("minutes"),
                    _minutes(F.col("_scheduled"), F.col("first_start")).alias("delay_minutes"))


RUN_LOG_SUMMARY_SQL = """
SELECT run_no, count(*) AS attempts, count(*) FILTER (WHERE finished_at IS NULL) AS stopped,
  min(started_at) AS first_start, max(finished_at) AS finished_at,
  date_diff('microsecond', min(started_at), max(finished_at)) / 60000000.0 AS minutes,
  date_diff('microsecond', min(scheduled_at), min(started_at)) / 60000000.0 AS delay_minutes
FROM load_runs GROUP BY run_no
"""


def policy_account_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and insured salary under each policy record (0 / NULL if none)."""
    policies = S.read(spark, data_dir, "policies").select("policy_id", "policy_no")
    per_policy = (S.read(spark, data_dir, "accounts").where(F.col("policy_id").isNotNull())
                  .groupBy("policy_id").agg(F.count(F.lit(1)).alias("_n"),
                                            F.sum("salary").alias("_total")))
    j = policies.join(per_policy, "policy_id", "left")
    return j.select("policy_id", "policy_no",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("accounts"),
                    F.col("_total").cast("decimal(38,2)").alias("total_salary"))


POLICY_ACCOUNT_COUNTS_SQL = """
SELECT p.policy_id, p.policy_no, count(a.account_no) AS accounts,
       sum(a.salary)::DECIMAL(38,2) AS total_salary
FROM policies p LEFT JOIN accounts a ON a.policy_id = p.policy_id
GROUP BY p.policy_id, p.policy_no
"""


def last_change_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's latest delivered change with a known action."""
    feed = _feed(spark, data_dir).select(
        *DELIVERY, "changed_at", parse_int32("account_no").alias("account_number"),
        normalize_action("action").alias("action"))
    known = feed.where(F.col("account_number").isNotNull() & is_known_action("action"))
    last = last_per_key(known, "account_number", [F.col(c) for c in DELIVERY])
    return last.select("account_number", "action", "run_no", "file_name", "line_no", "changed_at")


LAST_CHANGE_PER_ACCOUNT_SQL = f"""
SELECT account_number, action, run_no, file_name, line_no, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_number
                               ORDER BY run_no DESC, file_name DESC, line_no DESC) AS rn
  FROM (SELECT run_no, file_name, line_no, changed_at,
               {ACCOUNT_NUMBER_SQL_EXPR} AS account_number, {_NORM_ACTION_SQL} AS action
        FROM account_feed)
  WHERE account_number IS NOT NULL AND action IN ('INSERT', 'UPDATE', 'DELETE'))
WHERE rn = 1
"""


def account_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How accounts move between statuses across successive feed changes."""
    feed = (_feed(spark, data_dir)
            .select(*DELIVERY, parse_int32("account_no").alias("account_number"),
                    norm_lower("status").alias("status"))
            .where(F.col("account_number").isNotNull() & F.col("status").isNotNull())
            .dropDuplicates(["file_name", "line_no"]))
    t = transitions(feed, "account_number", DELIVERY, "status", segment=["run_no", "file_name"])
    return t.select(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status"),
                    "transitions")


ACCOUNT_STATUS_TRANSITIONS_SQL = f"""
SELECT prev AS from_status, status AS to_status, count(*) AS transitions FROM (
  SELECT status, lag(status) OVER (PARTITION BY account_number
                                   ORDER BY run_no, file_name, line_no) AS prev
  FROM (SELECT DISTINCT run_no, file_name, line_no, {ACCOUNT_NUMBER_SQL_EXPR} AS account_number,
               lower({_TRIM.format(x='status')}) AS status FROM account_feed)
  WHERE account_number IS NOT NULL AND status IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> status GROUP BY ALL
"""


def _norm_policy_rows(feed: DataFrame) -> DataFrame:
    return (feed.withColumn("policy_no", norm_upper("policy_no"))
            .where(F.col("policy_no").isNotNull() & (F.col("policy_no") != F.lit(""))))


def changes_per_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes per normalised policy number by action, and accounts touched."""
    feed = _norm_policy_rows(_feed(spark, data_dir)).select(
        "policy_no", normalize_action("action").alias("action"),
        parse_int32("account_no").alias("account_number"))
    a = F.col("action")
    return feed.groupBy("policy_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("account_number").alias("accounts"),
        F.count_if(a == "INSERT").alias("inserts"),
        F.count_if(a == "UPDATE").alias("updates"),
        F.count_if(a == "DELETE").alias("deletes"),
        F.count_if(~F.coalesce(a.isin("INSERT", "UPDATE", "DELETE"), F.lit(False)))
        .alias("other_actions"))


CHANGES_PER_POLICY_SQL = f"""
SELECT policy_no, count(*) AS rows, count(DISTINCT account_number) AS accounts,
  count(*) FILTER (WHERE action = 'INSERT') AS inserts,
  count(*) FILTER (WHERE action = 'UPDATE') AS updates,
  count(*) FILTER (WHERE action = 'DELETE') AS deletes,
  count(*) FILTER (WHERE action IS NULL OR action NOT IN ('INSERT','UPDATE','DELETE')) AS other_actions
FROM (SELECT {_NORM_POLICY_SQL} AS policy_no, {_NORM_ACTION_SQL} AS action,
             {ACCOUNT_NUMBER_SQL_EXPR} AS account_number FROM account_feed)
WHERE policy_no IS NOT NULL AND policy_no <> '' GROUP BY policy_no
"""


def top_policies_by_changes(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Per run, the ``top`` policies with the most delivered changes."""
    counts = (_norm_policy_rows(_feed(spark, data_dir)).groupBy("run_no", "policy_no")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("run_no").orderBy(F.col("rows").desc(), F.col("policy_no").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("run_no", F.col("rank").cast("int"), "policy_no", "rows"))


TOP_POLICIES_BY_CHANGES_SQL = f"""
SELECT run_no, rank::INTEGER AS rank, policy_no, rows FROM (
  SELECT run_no, policy_no, rows,
         row_number() OVER (PARTITION BY run_no ORDER BY rows DESC, policy_no) AS rank
  FROM (SELECT run_no, {_NORM_POLICY_SQL} AS policy_no, count(*) AS rows FROM account_feed
        WHERE {_NORM_POLICY_SQL} IS NOT NULL AND {_NORM_POLICY_SQL} <> '' GROUP BY ALL))
WHERE rank <= 5
"""


def home_run(changed_at: Column, schedule: list[tuple[int, str]]) -> Column:
    """The smallest run scheduled after ``changed_at``, as one expression
    over the run calendar (a run log has one row per day): calendar times
    are sorted and each gap maps to the smallest run of the suffix."""
    ordered = sorted(schedule, key=lambda p: p[1])
    suffix_min: list[int] = []
    best = None
    for run, _ in reversed(ordered):
        best = run if best is None else min(best, run)
        suffix_min.append(best)
    suffix_min.reverse()
    expr = None
    for (run, at), smallest in zip(ordered, suffix_min):
        cond = changed_at < F.lit(at).cast("timestamp_ntz")
        expr = F.when(cond, F.lit(smallest)) if expr is None else expr.when(cond, F.lit(smallest))
    return expr if expr is not None else F.lit(None).cast("int")


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes delivered in a later run than the one whose window holds their time."""
    cal = (S.read(spark, data_dir, "load_runs").groupBy("run_no")
           .agg(F.max("scheduled_at").cast("string").alias("at")).collect())
    schedule = [(int(r["run_no"]), r["at"]) for r in cal]
    feed = _feed(spark, data_dir).select("file_name", "line_no", "run_no", "changed_at")
    with_home = feed.withColumn("home_run", home_run(F.col("changed_at"), schedule).cast("int"))
    late = with_home.where(F.col("home_run").isNotNull() & (F.col("run_no") > F.col("home_run")))
    return (late.withColumn("runs_late", (F.col("run_no") - F.col("home_run")).cast("int"))
            .dropDuplicates(["file_name", "line_no"]))


LATE_CHANGES_SQL = """
WITH cal AS (SELECT run_no, max(scheduled_at) AS at FROM load_runs GROUP BY run_no),
f AS (SELECT DISTINCT file_name, line_no, run_no, changed_at FROM account_feed),
h AS (SELECT f.*, (SELECT min(c.run_no) FROM cal c WHERE c.at > f.changed_at) AS home_run FROM f)
SELECT file_name, line_no, run_no, changed_at, home_run::INTEGER AS home_run,
       (run_no - home_run)::INTEGER AS runs_late
FROM h WHERE home_run IS NOT NULL AND run_no > home_run
"""


def salary_by_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and salaries by product and line of business, with
    subtotals per line and a grand total (one rollup)."""
    accounts = S.read(spark, data_dir, "accounts").select("policy_id", "salary")
    policies = S.read(spark, data_dir, "policies").select("policy_id", "product_code")
    products = S.read(spark, data_dir, "products").select("product_code", "line_of_business")
    j = accounts.join(policies, "policy_id", "left").join(products, "product_code", "left")
    unassigned = F.col("line_of_business").isNull()
    keyed = j.select(
        F.when(unassigned, F.lit("unassigned")).otherwise(F.col("line_of_business"))
        .alias("line_of_business"),
        F.when(unassigned, F.lit("unassigned")).otherwise(F.col("product_code")).alias("product_code"),
        "salary")
    g = keyed.rollup("line_of_business", "product_code").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("accounts"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast("decimal(38,2)").alias("total_salary"))
    level = (F.when(F.col("_gid") == 0, F.lit("product")).when(F.col("_gid") == 1, F.lit("line"))
             .otherwise(F.lit("all")))
    return g.select(level.alias("level"), "line_of_business", "product_code", "accounts",
                    "total_salary",
                    (F.col("total_salary").cast("double") / F.col("accounts")).alias("avg_salary"))


SALARY_BY_PRODUCT_ROLLUP_SQL = """
WITH k AS (
  SELECT CASE WHEN pr.line_of_business IS NULL THEN 'unassigned' ELSE pr.line_of_business END AS lob,
         CASE WHEN pr.line_of_business IS NULL THEN 'unassigned' ELSE pr.product_code END AS pc,
         a.salary
  FROM accounts a LEFT JOIN policies p ON p.policy_id = a.policy_id
  LEFT JOIN products pr ON pr.product_code = p.product_code)
SELECT CASE grouping(lob, pc) WHEN 0 THEN 'product' WHEN 1 THEN 'line' ELSE 'all' END AS level,
       lob AS line_of_business, pc AS product_code, count(*) AS accounts,
       coalesce(sum(salary), 0)::DECIMAL(38,2) AS total_salary,
       coalesce(sum(salary), 0)::DOUBLE / count(*) AS avg_salary
FROM k GROUP BY ROLLUP (lob, pc)
"""


def approx_distinct_accounts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts per run (1 % standard error)."""
    feed = _feed(spark, data_dir).select("run_no", parse_int32("account_no").alias("a"))
    return feed.groupBy("run_no").agg(
        F.approx_count_distinct("a", rsd=0.01).cast("double").alias("approx_accounts"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of delivered salaries per normalised status."""
    feed = (_feed(spark, data_dir)
            .select(norm_lower("status").alias("status"),
                    parse_decimal("salary_text").cast("double").alias("salary"))
            .where(F.col("status").isNotNull() & F.col("salary").isNotNull()))
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], 10000)
    g = feed.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("status", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def approx_heavy_policies(spark: SparkSession, data_dir: str, share: float = 0.045) -> DataFrame:
    """Policies carrying at least ``share`` of all feed rows. Counts are
    exact: a grouped count pre-aggregates map-side, so the hot policy costs
    one row per task, and the threshold needs only the total row count."""
    feed = _feed(spark, data_dir)
    total = feed.count()
    counts = (_norm_policy_rows(feed).groupBy("policy_no")
              .agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    return counts.where(F.col("approx_rows") >= F.lit(share * total))
