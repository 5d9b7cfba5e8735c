"""Jobs on what the load did to the portfolio: balances by product, values over
time, billing corrections, merged policies and the upload of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadbay.accounts import schema as S
from loadbay.accounts.daily_load import DailyLoad
from loadbay.accounts.job import VERSION_FIELDS
from loadbay.accounts.load_jobs import FIRST_RUN, LAST_RUN, open_load, waiting_reasons
from loadbay.functions import normalize_action
from loadbay.operators.changes import null_safe_equal
from loadbay.operators.sequences import number_rows
from loadbay.session import new_state_dir

MONEY = "decimal(38,2)"
# A movement adds to a product's balance or takes from it.
MOVEMENTS = {"joined": 1, "moved_in": 1, "departed": -1, "moved_out": -1}


def crm_upload_batches(spark: SparkSession, data_dir: str, batch_size: int = 1000) -> DataFrame:
    """Each run's account changes as requests to the CRM in batches of at most
    ``batch_size``, by account number. Every batch is a folder of its own, so a
    failed one can be sent again; deletes of absent accounts are left out."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    deleted = F.col("change_action") == "DELETE"
    given = load.target(FIRST_RUN - 1).select("account_no").distinct().withColumn("given", F.lit(True))
    before = F.lag("change_action").over(Window.partitionBy("account_no").orderBy("load_run"))
    changes = load.changes(LAST_RUN).withColumn("before", before).join(given, "account_no", "left")
    existed = F.coalesce(F.col("before") != "DELETE", "given", F.lit(False))
    requests = changes.where(~deleted | existed).select(
        F.col("load_run").alias("run_no"), "account_no", F.when(deleted, "DELETE").otherwise("UPSERT").alias("operation"),
        *[F.when(~deleted, F.col(c)).alias(c) for c in VERSION_FIELDS])
    root = new_state_dir(spark, "upload")
    place = F.col("row_number") - 1
    numbered = number_rows(requests, "run_no", ["account_no"], f"{root}/requests").withColumns({
        "batch_no": (F.floor(place / batch_size) + 1).cast("long"), "position": (place % batch_size + 1).cast("int")})
    columns = ["run_no", "batch_no", "position", "account_no", "operation", *VERSION_FIELDS]
    batches = numbered.select(*columns)
    batches.repartition("run_no", "batch_no").write.partitionBy("run_no", "batch_no").parquet(f"{root}/batches")
    return spark.read.schema(batches.schema).parquet(f"{root}/batches").select(*columns)


def _product(accounts: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each record's ``product_code``; without a known policy or product it is
    'unassigned'."""
    policies = S.read(spark, data_dir, "policies").select("policy_id", "product_code")
    products = S.read(spark, data_dir, "products").select("product_code")
    known = policies.join(products, "product_code", "left_semi")
    return accounts.join(known, "policy_id", "left").withColumn("product_code", F.coalesce("product_code", F.lit("unassigned")))


def portfolio_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening to closing balance of each product's accounts and salaries, run by
    run. Only versions that a run ended or started are compared; balances are
    running totals of these movements."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    versions = _product(load.history(LAST_RUN, ["policy_id", "salary"]), spark, data_dir).withColumn("salary", F.coalesce("salary", F.lit(0)))
    value = F.struct("product_code", "salary")
    before = versions.where(F.col("valid_to_run").isNotNull()).select("account_no", F.col("valid_to_run").alias("run_no"), value.alias("old"))
    after = versions.where(F.col("valid_from_run") >= FIRST_RUN).select("account_no", F.col("valid_from_run").alias("run_no"), value.alias("new"))
    old, new, same = F.col("old"), F.col("new"), F.col("old.product_code") == F.col("new.product_code")

    def moved(kind: str | Column, side: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(f"{side}.product_code").alias("product_code"),
                        F.col(f"{side}.salary").cast(MONEY).alias("salary"))

    stayed = F.struct(F.lit("stayed").alias("kind"), F.col("new.product_code").alias("product_code"),
                      (F.col("new.salary") - F.col("old.salary")).cast(MONEY).alias("salary"))
    events = before.join(after, ["account_no", "run_no"], "full").select("run_no", F.inline(
        F.when(old.isNull(), F.array(moved("joined", "new"))).when(new.isNull(), F.array(moved("departed", "old")))
        .when(same, F.array(stayed)).otherwise(F.array(moved("moved_out", "old"), moved("moved_in", "new")))))
    first = versions.where(F.col("valid_from_run") < FIRST_RUN).select(
        F.lit(FIRST_RUN - 1).alias("run_no"), F.lit("first").alias("kind"), "product_code", F.col("salary").cast(MONEY).alias("salary"))
    by_kind = events.unionByName(first).groupBy("product_code", "run_no").agg(*[
        total.alias(name) for kind in [*MOVEMENTS, "stayed", "first"] for name, total in (
            (kind, F.count_if(F.col("kind") == kind)),
            (f"{kind}_salary", F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("salary"))), F.lit(0)).cast(MONEY)))])
    runs = by_kind.select("product_code").distinct().select(
        "product_code", F.explode(F.sequence(F.lit(FIRST_RUN - 1), F.lit(LAST_RUN))).alias("run_no"))
    filled = runs.join(by_kind, ["product_code", "run_no"], "left").na.fill(0)
    until = Window.partitionBy("product_code").orderBy("run_no")  # one row a run
    net = F.col("first") + sum(F.col(kind) * sign for kind, sign in MOVEMENTS.items())
    net_salary = F.col("first_salary") + F.col("stayed_salary") + sum(F.col(f"{kind}_salary") * sign for kind, sign in MOVEMENTS.items())
    balances = filled.withColumns({
        "closing": F.sum(net).over(until), "closing_salary": F.sum(net_salary).over(until).cast(MONEY)}).withColumns({
            "opening": F.lag("closing").over(until), "opening_salary": F.lag("closing_salary").over(until)})
    counts = ["opening", "joined", "moved_in", "departed", "moved_out", "closing"]
    return balances.where((F.col("run_no") >= FIRST_RUN) & ((F.col("opening") > 0) | (F.col("closing") > 0))).select(
        F.col("run_no").cast("int").alias("run_no"), "product_code", *[F.col(c).cast("long").alias(c) for c in counts],
        *[F.col(f"{c}_salary").cast(MONEY).alias(f"{c}_salary") for c in counts], F.col("stayed_salary").alias("salary_change"))


def effective_versions(load: DailyLoad, *known: int) -> DataFrame:
    """The values that held for each account at any moment at the source, as known
    after each run in ``known`` (column ``known_run``). Late deliveries stand where
    their own time puts them. Rows are moved once, by account."""
    rows = load.all_rows(max(known)).where(F.col("step") == "ready")
    runs = load.source.load_runs.groupBy("run_no").agg(F.min("scheduled_at").alias("scheduled_at"))
    position = F.struct("run_no", "file_name", "line_no")
    delivered = rows.join(runs, "run_no", "left").select(
        F.col("account_number").cast("long").alias("account_no"), F.coalesce("changed_at", "scheduled_at").alias("valid_from"), "load_run",
        position.alias("delivery"), F.struct((normalize_action("action") != "DELETE").alias("live"), *VERSION_FIELDS).alias("record"))
    given = load.target(load.first_run - 1).select(
        "account_no", F.col("modified_at").alias("valid_from"), F.lit(load.first_run - 1).alias("load_run"),
        F.struct(F.lit(-1).alias("run_no"), F.lit("").alias("file_name"), F.lit(0).cast("long").alias("line_no")).alias("delivery"),
        F.struct(F.lit(True).alias("live"), *VERSION_FIELDS).alias("record"))
    known_in = F.explode(F.filter(F.array(*map(F.lit, known)), lambda run: run >= F.col("load_run")))
    by_account = delivered.unionByName(given).repartition("account_no").withColumn("known_run", known_in)
    moments = by_account.groupBy("account_no", "known_run", "valid_from").agg(F.max_by("record", "delivery").alias("record"))
    in_time = Window.partitionBy("account_no", "known_run").orderBy("valid_from")
    live, was_live = F.col("record.live"), F.coalesce(F.col("before.live"), F.lit(False))
    same = null_safe_equal([F.col(f"record.{c}") for c in VERSION_FIELDS], [F.col(f"before.{c}") for c in VERSION_FIELDS])
    turns = moments.withColumn("before", F.lag("record").over(in_time)).where((live != was_live) | (live & ~same))
    return turns.withColumn("valid_to", F.lead("valid_from").over(in_time)).where(live).select(
        "known_run", "account_no", "valid_from", "valid_to", *[F.col(f"record.{c}").alias(c) for c in VERSION_FIELDS])


def account_effective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's values over the source's own time after runs 6 to 17."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    return effective_versions(load, LAST_RUN).drop("known_run")


def premium_base_corrections(spark: SparkSession, data_dir: str, first_day: str = "2026-03-01",
                             last_day: str = "2026-03-04", billed_after: int = 11) -> DataFrame:
    """Policies that were billed on a wrong salary base, because changes arrived or
    loaded after the bill, with the amount to correct."""
    load = open_load(spark, data_dir, apply=False)
    load.run_through(LAST_RUN)
    days = F.sequence(F.lit(first_day).cast("timestamp_ntz"), F.lit(last_day).cast("timestamp_ntz"), F.expr("interval 1 day"))
    held = F.filter(days, lambda day: (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))

    def base(known: int, name: str) -> Column:
        amount = F.when(F.col("known_run") == known, F.col("salary") * F.size(held))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias(name)

    bases = effective_versions(load, billed_after, LAST_RUN).where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        base(billed_after, "billed_base"), base(LAST_RUN, "due_base"))
    return bases.where(F.col("billed_base") != F.col("due_base")).withColumn(
        "correction", (F.col("due_base") - F.col("billed_base")).cast(MONEY))


def merge_duplicate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge policy records of the same number into the one created first. Accounts
    move to the survivor, and rows that waited because the number was ambiguous
    load unless a later delivery was applied. Returns the accounts afterwards; the
    merged policies and each merged record's survivor are written beside them."""
    load = open_load(spark, data_dir, "merged-policies")
    load.run_through(LAST_RUN)
    run = LAST_RUN + 1
    load.schedule_next(run)
    policies = load.source.policies
    survivors = policies.where(F.col("policy_no").isNotNull()).groupBy("policy_no").agg(
        F.min_by("policy_id", F.struct("created_at", "policy_id")).alias("survivor"))
    merged = policies.join(survivors, "policy_no").where(F.col("policy_id") != F.col("survivor")).select("policy_id", "survivor")
    root = f"{load.store.root}/merged"
    merged.write.parquet(f"{root}/records")
    merged = spark.read.schema("policy_id string, survivor string").parquet(f"{root}/records")
    policies.join(merged, "policy_id", "left_anti").write.parquet(f"{root}/policies")

    waiting = waiting_reasons(load, LAST_RUN).join(survivors, "policy_no", "left")
    columns = load.pending(LAST_RUN).drop("outcome").columns
    load.repair(run, waiting.withColumns({
        "policy_id": F.when(F.col("reason") == "ambiguous_policy", F.col("survivor")),
        "retry_count": (F.col("retry_count") + 1).cast("int")}).select(*columns))
    accounts = load.target(run).join(merged, "policy_id", "left").withColumns({
        "policy_id": F.coalesce("survivor", "policy_id"),
        "modified_at": F.when(F.col("survivor").isNotNull(), load.scheduled_at(run)).otherwise(F.col("modified_at"))})
    accounts.select(*S.ACCOUNTS_SCHEMA.fieldNames()).write.parquet(f"{root}/accounts")
    return spark.read.schema(S.ACCOUNTS_SCHEMA).parquet(f"{root}/accounts")
