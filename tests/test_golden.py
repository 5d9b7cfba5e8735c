"""A five-row sample feed through one load run, with hand-derived results,
and results that must not depend on ANSI mode or partitioning."""

from datetime import datetime
from decimal import Decimal

import pytest

from loadbay.accounts import schema as S
from loadbay.accounts.daily_load import DailyLoad, LoadTables
from loadbay.session import new_state_dir

# made-up feed lines for the test: a half cent, a missing account number, an
# unknown label, a deletion and an unknown policy
FEED = [
    ("day.csv", 2, 6, "INSERT", "PX-1", "Open", "Low", "1000,5", "7"),
    ("day.csv", 3, 6, "UPDATE", "PX-2", "Closed", "High", "99,995", None),
    ("day.csv", 4, 6, " update", "PX-1", "Open", "low", "-0,125", "8"),
    ("day.csv", 5, 6, "DELETE", "PX-2", "Closed", "High", "12", "30"),
    ("day.csv", 6, 6, "INSERT", "PX-9", "Open", "Low", "5", "31"),
]
EXPECTED = {
    2: ("PX-17", Decimal("1000.50"), 10, 7, "K1", "ready"),
    3: ("PX-2", Decimal("100.00"), 20, None, "K2", "pending"),
    4: ("PX-18", Decimal("-0.13"), None, 8, "K1", "ready"),
    5: ("PX-230", Decimal("12.00"), 20, 30, "K2", "ready"),
    6: ("PX-931", Decimal("5.00"), 10, 31, None, "pending"),
}


@pytest.fixture(scope="module")
def sample_load(spark):
    at = datetime(2026, 1, 1)
    feed = spark.createDataFrame([(*r, at, None) for r in FEED], S.FEED_SCHEMA)
    tables = LoadTables(
        feed=feed,
        staged=spark.createDataFrame([], S.STAGED_SCHEMA),
        option_labels=spark.createDataFrame(
            [("value_tier", "Low", 10), ("value_tier", "High", 20)], S.OPTION_LABELS_SCHEMA),
        policies=spark.createDataFrame(
            [("K1", "PX-1", None, "P", "Active", at, None),
             ("K2", "PX-2", None, "P", "Active", at, None)], S.POLICIES_SCHEMA),
        accounts=spark.createDataFrame(
            [(30, "old", "K2", "x", Decimal("1.00"), 1, at), (99, "keep", None, "y", None, None, at)],
            S.ACCOUNTS_SCHEMA),
        load_runs=spark.createDataFrame(
            [(6, 1, datetime(2026, 2, 28, 2), datetime(2026, 2, 28, 2), None, "finished")],
            S.LOAD_RUNS_SCHEMA),
    )
    load = DailyLoad(spark, tables, new_state_dir(spark, "golden"), first_run=6)
    load.run(6)
    return load


def test_golden_rows(sample_load):
    got = {r["line_no"]: (r["batch_key"], r["salary"], r["value_code"], r["account_number"],
                          r["policy_id"], r["outcome"]) for r in sample_load.rows(6).collect()}
    assert got == EXPECTED


def test_golden_target(sample_load):
    got = {r["account_no"]: (r["batch_key"], r["salary"]) for r in sample_load.target(6).collect()}
    # 7 is inserted, 8 upserted, 30 deleted and 99 untouched
    assert got == {7: ("PX-17", Decimal("1000.50")), 8: ("PX-18", Decimal("-0.13")), 99: ("keep", None)}


def test_mapping_ignores_ansi_mode_and_partitioning(spark, sf001):
    from loadbay.accounts import field_jobs
    base = sorted(tuple(r) for r in field_jobs.map_feed(spark, sf001).collect())
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(tuple(r) for r in field_jobs.map_feed(spark, sf001).repartition(5).collect())
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert other == base


def test_runs_without_rows_keep_the_state(spark):
    at = datetime(2026, 1, 1)
    # made-up minimal tables for the test: one delivered row in run 6, nothing after
    feed = spark.createDataFrame([(*FEED[0], at, None)], S.FEED_SCHEMA)
    tables = LoadTables(
        feed=feed,
        staged=spark.createDataFrame([], S.STAGED_SCHEMA),
        option_labels=spark.createDataFrame([], S.OPTION_LABELS_SCHEMA),
        policies=spark.createDataFrame([], S.POLICIES_SCHEMA),
        accounts=spark.createDataFrame([], S.ACCOUNTS_SCHEMA),
        load_runs=spark.createDataFrame(
            [(r, 1, datetime(2026, 2, 20 + r, 2), datetime(2026, 2, 20 + r, 2), None, "finished")
             for r in (6, 7, 8)], S.LOAD_RUNS_SCHEMA),
    )
    load = DailyLoad(spark, tables, new_state_dir(spark, "empty-runs"), first_run=6)
    load.run_through(8)
    pending = load.pending(8).collect()
    assert [(r["line_no"], r["retry_count"]) for r in pending] == [(2, 2)]
    assert load.target(8).count() == 0
    assert load.history(8).count() == 0


def test_job_converters_run_in_the_load(spark):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from loadbay.accounts.job import account_job
    at = datetime(2026, 1, 1)
    # made-up minimal tables for the test
    tables = LoadTables(
        feed=spark.createDataFrame([(*FEED[0], at, None)], S.FEED_SCHEMA),
        staged=spark.createDataFrame([], S.STAGED_SCHEMA),
        option_labels=spark.createDataFrame([], S.OPTION_LABELS_SCHEMA),
        policies=spark.createDataFrame([], S.POLICIES_SCHEMA),
        accounts=spark.createDataFrame([], S.ACCOUNTS_SCHEMA),
        load_runs=spark.createDataFrame(
            [(6, 1, datetime(2026, 2, 28, 2), datetime(2026, 2, 28, 2), None, "finished")],
            S.LOAD_RUNS_SCHEMA),
    )
    job = replace(account_job(), converters={
        "status": lambda df, target: df.withColumn(target, F.lower(F.col("status")))})
    load = DailyLoad(spark, tables, new_state_dir(spark, "converter"), first_run=6, job=job)
    load.run(6)
    assert [r["status"] for r in load.rows(6).collect()] == ["open"]
