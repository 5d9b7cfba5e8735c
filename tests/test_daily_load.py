"""The Spark daily load against a row-by-row Python load on small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute_load import BruteLoad
from loadbay.accounts import load_jobs
from loadbay.accounts.load_jobs import FIRST_RUN, LAST_RUN, open_load

ROW_COLS = ["file_name", "line_no", "run_no", "retry_count", "batch_key", "salary", "value_code",
            "account_number", "policy_id", "outcome"]
TARGET_COLS = ["account_no", "batch_key", "policy_id", "status", "salary", "value_code", "modified_at"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loads(request, spark):
    from folders import data_root
    data_dir = f"{data_root()}/{request.param}"
    load = open_load(spark, data_dir, "test-load")
    load.run_through(LAST_RUN)
    return data_dir, load, BruteLoad(data_dir, FIRST_RUN, LAST_RUN)


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_every_run_routes_like_the_row_by_row_load(loads):
    _, load, brute = loads
    for run in range(FIRST_RUN, LAST_RUN + 1):
        expected = Counter(tuple(r[c] for c in ROW_COLS) for r in brute.routed[run])
        assert rows_of(load.rows(run), ROW_COLS) == expected, f"run {run}"


def test_every_input_row_has_exactly_one_outcome(loads):
    _, load, _ = loads
    for run in range(FIRST_RUN, LAST_RUN + 1):
        rows = load.rows(run)
        carried = load.carried_rows(run).count()
        new = load.new_rows(run).count()
        assert rows.count() == carried + new
        assert rows.where(F.col("outcome").isNull()).count() == 0


def test_targets_match_after_every_run(loads):
    _, load, brute = loads
    for run in range(FIRST_RUN, LAST_RUN + 1):
        assert rows_of(load.target(run), TARGET_COLS) == brute.target_rows(run), f"run {run}"


def test_history_versions_match(loads):
    _, load, brute = loads
    cols = ["account_no", "valid_from_run", "valid_to_run", "batch_key", "policy_id", "status",
            "salary", "value_code"]
    expected = Counter((k, f, t, *vals) for k, f, t, vals in brute.versions)
    assert rows_of(load.history(LAST_RUN), cols) == expected


def test_current_versions_equal_final_target(loads):
    _, load, _ = loads
    cur = load.history(LAST_RUN).where(F.col("valid_to_run").isNull()).drop(
        "valid_from_run", "valid_to_run")
    final = load.target(LAST_RUN).drop("modified_at")
    assert rows_of(cur, final.columns) == rows_of(final, final.columns)


def test_retry_law_holds_for_pending_rows(loads):
    _, load, _ = loads
    pending = load.pending(LAST_RUN)
    from_feed = pending.where(F.col("run_no") >= FIRST_RUN)
    assert from_feed.where(F.col("retry_count") != LAST_RUN - F.col("run_no")).count() == 0


def test_rerunning_a_run_gives_the_same_outputs(loads, spark):
    data_dir, load, _ = loads
    again = open_load(spark, data_dir, "test-rerun")
    again.run(FIRST_RUN)
    first = rows_of(again.rows(FIRST_RUN), ROW_COLS)
    again.run(FIRST_RUN)
    assert rows_of(again.rows(FIRST_RUN), ROW_COLS) == first
    assert rows_of(again.target(FIRST_RUN), TARGET_COLS) == rows_of(load.target(FIRST_RUN), TARGET_COLS)


def test_restart_after_a_stopped_run_equals_an_uninterrupted_load(loads, spark):
    data_dir, load, _ = loads
    restarted = load_jobs.restart_stopped_run(spark, data_dir)
    assert rows_of(restarted, TARGET_COLS) == rows_of(load.target(LAST_RUN), TARGET_COLS)


def test_stopped_attempt_is_never_read(loads, spark):
    from loadbay.accounts.daily_load import RunStopped
    data_dir, load, _ = loads
    partial = open_load(spark, data_dir, "test-stop")
    with pytest.raises(RunStopped):
        partial.run(FIRST_RUN, stop_after="target")
    assert FIRST_RUN not in partial.finished()
    partial.run(FIRST_RUN)
    assert rows_of(partial.target(FIRST_RUN), TARGET_COLS) == rows_of(load.target(FIRST_RUN), TARGET_COLS)


def test_side_outputs_partition_the_run(loads, spark):
    data_dir, load, brute = loads
    sup = load_jobs.superseded_rows_of_run(spark, data_dir).count()
    rej = load_jobs.rejected_rows_of_run(spark, data_dir).count()
    rows = brute.routed[FIRST_RUN]
    assert sup == sum(1 for r in rows if r["outcome"] == "superseded")
    known = ("INSERT", "UPDATE", "DELETE")
    assert rej == sum(1 for r in rows if r["outcome"] == "ready"
                      and (r["action"] or "").strip("".join(map(chr, range(33)))).upper() not in known)


def test_unstaged_feed_gives_the_same_load(loads, spark):
    from loadbay.accounts.daily_load import DailyLoad, LoadTables
    from loadbay.session import new_state_dir
    data_dir, load, _ = loads
    direct = DailyLoad(spark, LoadTables.from_dir(spark, data_dir), new_state_dir(spark, "direct"),
                       first_run=FIRST_RUN, stage_feed=False)
    direct.run_through(FIRST_RUN + 2)
    run = FIRST_RUN + 2
    assert rows_of(direct.rows(run), ROW_COLS) == rows_of(load.rows(run), ROW_COLS)
