"""The streamed load against the batch load, on made-up feed rows."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadbay.accounts import schema as S
from loadbay.accounts.daily_load import DailyLoad, LoadTables
from loadbay.session import new_state_dir
from loadbay.streaming.feed_stream import ArrivingRuns, FULL_HOUR, feed_stream, start_feed_load

AT = datetime(2026, 1, 1)


def row(line, run, account):
    return (f"run{run}.csv", line, run, "INSERT", "PX-1", "Open", "Low", "5", account, AT, None)


@pytest.fixture()
def tables(spark):
    def build(feed):
        return LoadTables(
            feed=spark.createDataFrame(feed, S.FEED_SCHEMA),
            staged=spark.createDataFrame([], S.STAGED_SCHEMA),
            option_labels=spark.createDataFrame([("value_tier", "Low", 10)], S.OPTION_LABELS_SCHEMA),
            policies=spark.createDataFrame([("K1", "PX-1", None, "P", "Active", AT, None)], S.POLICIES_SCHEMA),
            accounts=spark.createDataFrame([], S.ACCOUNTS_SCHEMA),
            load_runs=spark.createDataFrame(
                [(r, 1, datetime(2026, 2, r, 2), datetime(2026, 2, r, 2), None, "finished") for r in (6, 7, 8, 9)],
                S.LOAD_RUNS_SCHEMA))
    return build


def test_run_split_over_batches_and_run_without_rows(spark, tables, tmp_path):
    parts = [[row(2, 6, "1")], [row(3, 6, "2"), row(4, 6, None)], [row(2, 8, "3")]]  # run 7 delivers nothing
    feed = [r for part in parts for r in part]
    batch = DailyLoad(spark, tables(feed), new_state_dir(spark, "batch"))
    batch.run_through(8)
    state = new_state_dir(spark, "stream")
    for i, part in enumerate(parts):  # a new process, so a new load object, takes each delivery
        spark.createDataFrame(part, S.FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        runs = ArrivingRuns(DailyLoad(spark, tables([]), state))
        start_feed_load(feed_stream(spark, f"{tmp_path}/in/*", 1), runs, f"{tmp_path}/cp").awaitTermination()
    load = DailyLoad(spark, tables([]), state)
    assert sorted(load.finished()) == [6, 7]  # run 8 may still get rows
    ArrivingRuns(load).load_through(8)
    assert Counter(load.target(8).collect()) == Counter(batch.target(8).collect())
    assert Counter(load.pending(8).collect()) == Counter(batch.pending(8).collect())

    # rows that arrive after their run was loaded go into the next one
    spark.createDataFrame([row(9, 6, "9")], S.FEED_SCHEMA).write.parquet(f"{tmp_path}/in/late")
    runs = ArrivingRuns(load)
    start_feed_load(feed_stream(spark, f"{tmp_path}/in/*", 1), runs, f"{tmp_path}/cp").awaitTermination()
    runs.load_through(9)
    assert {r["account_no"] for r in load.target(9).collect()} == {1, 2, 3, 9}


def test_full_hour_does_not_use_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:  # 02:30 does not exist there on this day
        at = spark.createDataFrame([("2026-03-29 02:30:12.345678",)], "t string").select(
            F.col("t").cast("timestamp_ntz").alias("changed_at"))
        assert at.select(F.expr(FULL_HOUR).cast("string")).first()[0] == "2026-03-29 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
