"""Jobs that answer the feed's senders after a load: where accounts differ from
what was last delivered, which lines to correct, and what a withdrawn delivery
leaves behind."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loadbay.accounts.daily_load import DailyLoad, LoadTables
from loadbay.accounts.job import map_feed
from loadbay.accounts.load_jobs import FIRST_RUN, LAST_RUN, open_load, settled_lines, waiting_reasons
from loadbay.functions import is_known_action, normalize_action
from loadbay.operators.changes import last_per_key
from loadbay.operators.routing import READY
from loadbay.plans.job_load import DELIVERY_ORDER
from loadbay.session import new_state_dir

# The feed's text columns under the names that delivered files give them.
RETURNED = {"ACTION": "action", "POLICENR": "policy_no", "STATUS": "status", "VALUE": "value_label",
            "SALARY": "salary_text", "ID": "account_no", "REMARK": "remark"}
COMPARED = ["batch_key", "status", "salary", "value_code"]


def withdraw_delivery(spark: SparkSession, data_dir: str, run: int = 9) -> DataFrame:
    """The accounts table after the last run had ``run`` delivered nothing. The
    load goes through all runs again in a folder of its own, because rows of
    other runs may fare differently; the earlier load stays readable."""
    tables = LoadTables.from_dir(spark, data_dir)
    kept = replace(tables, feed=tables.feed.where(F.col("run_no") != run))
    load = DailyLoad(spark, kept, new_state_dir(spark, "withdrawn-delivery"), first_run=FIRST_RUN)
    load.run_through(LAST_RUN)
    return load.target(LAST_RUN)


def reconcile_accounts_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose record after the load is not what their sender delivered
    last, with the differing fields and the fate of that last line."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    delivered = map_feed(load.source.feed, load.source.option_labels).where(
        is_known_action("action") & F.col("account_number").isNotNull()).select(
        F.col("account_number").cast("long").alias("account_no"), *DELIVERY_ORDER, normalize_action("action").alias("action"),
        F.struct(*COMPARED).alias("sent"))
    last = last_per_key(delivered, "account_no", [F.col(c) for c in DELIVERY_ORDER])
    records = load.target(LAST_RUN).select("account_no", F.struct(*COMPARED).alias("held"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"sent.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in COMPARED]))
    deleted, absent = F.col("action") == "DELETE", F.col("held").isNull()
    finding = (F.when(deleted & ~absent, "not_deleted").when(~deleted & absent, "missing")
               .when(~deleted & (F.size(differing) > 0), "different"))
    found = last.join(records, "account_no", "left").withColumn("finding", finding).where(F.col("finding").isNotNull())
    # no later row can have overtaken an account's last line, so it was applied if it loaded
    outcome = F.when(F.col("outcome") == READY, "applied").otherwise(F.col("outcome")).alias("outcome")
    return found.join(settled_lines(load, LAST_RUN).drop("run_no"), ["file_name", "line_no"], "left").select(
        "account_no", "finding",
        F.when(F.col("finding") == "different", differing).otherwise(F.array().cast("array<string>")).alias("fields"),
        "file_name", "line_no", outcome)


def _field(column: str) -> Column:
    """A value as a delivered file writes it: quoted only where it must be."""
    text = F.coalesce(F.col(column), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[;"\\r\\n\\x{FEFF}]'), quoted).otherwise(text)


def return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that can never load as delivered, as files in the feed's own format:
    those without a usable account number, with an unknown policy number or an
    unknown action. Each delivered file with such lines gets one text file."""
    load = open_load(spark, data_dir)
    load.run_through(LAST_RUN)
    raw = ["file_name", "line_no", *RETURNED.values()]
    waiting = waiting_reasons(load, LAST_RUN).where(F.col("reason").isin("no_account_number", "unknown_policy"))
    rejected = load.rejected_rows(LAST_RUN).withColumn("reason", F.lit("unknown_action"))
    lines = waiting.select(*raw, "reason").unionByName(rejected.select(*raw, "reason")).dropDuplicates(["file_name", "line_no"])
    text = F.concat_ws(";", *[_field(column) for column in RETURNED.values()])
    in_file = Window.partitionBy("file_name").orderBy("line_no")  # a delivered file is never large
    body = lines.select("file_name", (F.row_number().over(in_file) + 1).cast("long").alias("to_line"), text.alias("text"),
                        F.col("line_no").alias("source_line_no"), "reason")
    head = lines.select("file_name").distinct().select(
        "file_name", F.lit(1).cast("long").alias("to_line"), F.lit(";".join(RETURNED)).alias("text"),
        F.lit(None).cast("long").alias("source_line_no"), F.lit(None).cast("string").alias("reason"))
    root = new_state_dir(spark, "return-files")
    body.unionByName(head).withColumnRenamed("to_line", "line_no").write.parquet(f"{root}/lines")
    written = spark.read.parquet(f"{root}/lines")
    (written.repartition("file_name").sortWithinPartitions("file_name", "line_no").select("file_name", "text")
     .write.partitionBy("file_name").text(f"{root}/files"))
    return written
