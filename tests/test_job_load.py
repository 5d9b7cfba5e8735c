"""Jobs built on the daily load, against row-by-row results on small tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from brute_load import WS, BruteLoad, norm_action, parse_int
from loadbay.accounts import load_jobs, portfolio_jobs, schema as S
from loadbay.accounts.daily_load import DailyLoad, LoadTables, NotesLoad
from loadbay.accounts.load_jobs import FIRST_RUN, LAST_RUN
from loadbay.plans.job_load import run_jobs
from loadbay.session import new_state_dir

KNOWN = ("INSERT", "UPDATE", "DELETE")
FIELDS = ["batch_key", "policy_id", "status", "salary", "value_code"]
TARGET = ["account_no", *FIELDS, "modified_at"]


@pytest.fixture(scope="module")
def folder(odd):
    return odd


@pytest.fixture(scope="module")
def brute(folder):
    return BruteLoad(folder, FIRST_RUN, LAST_RUN)


def position(row):
    return row["run_no"], row["file_name"], row["line_no"]


def loadable(row):
    return row["outcome"] == "ready" and norm_action(row["action"]) in KNOWN


def rows_of(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_notes_wait_for_their_account(spark, folder, brute):
    lines = {position(r): r for r in brute.feed if (r["remark"] or "").strip(WS)}
    expected = Counter()
    for (run_no, name, line), row in lines.items():
        number = parse_int(row["account_no"])
        loaded = next((run for run in range(run_no, LAST_RUN + 1) if number in brute.targets[run]), None)
        expected[name, line, run_no, number, row["remark"], loaded] += 1
    got = load_jobs.load_account_notes(spark, folder)
    assert rows_of(got, ["file_name", "line_no", "run_no", "account_number", "note_text", "loaded_run"]) == expected
    published = {t.name for t in spark.catalog.listTables()}
    assert {"accounts_ingest", "accounts_transformed", "notes_ingest", "notes_transformed"} <= published
    waiting = spark.table("notes_transformed").select("run_no", "retry_count").collect()
    assert all(r["retry_count"] == LAST_RUN - r["run_no"] for r in waiting)
    assert len(waiting) == sum(n for key, n in expected.items() if key[-1] is None)


def test_every_line_has_one_fate(spark, folder, brute):
    expected = {}
    for run, rows in brute.routed.items():
        winners = {}
        for row in filter(loadable, rows):
            number = row["account_number"]
            winners[number] = max(winners.get(number, position(row)), position(row))
        for row in rows:
            if row["run_no"] < FIRST_RUN or row["outcome"] == "pending" and run < LAST_RUN:
                continue
            fate = row["outcome"]
            if fate == "ready":
                fate = ("rejected" if not loadable(row) else
                        "applied" if winners[row["account_number"]] == position(row) else "overtaken")
            expected[position(row)] = fate, None if fate == "pending" else run
    got = load_jobs.feed_line_outcomes(spark, folder).collect()
    assert {position(r): (r["outcome"], r["outcome_run"]) for r in got} == expected
    assert len(got) == len(expected) == len({position(r) for r in brute.feed})


def test_repaired_rows_never_undo_newer_changes(spark, folder, brute):
    at = brute.sched[LAST_RUN] + timedelta(days=1)
    numbers = defaultdict(list)
    for policy in brute.policies:
        if policy["policy_no"] is not None and policy["created_at"] < at:
            numbers[policy["policy_no"].strip(WS).upper()].append(policy)
    newest = {}
    for row in filter(loadable, (row for rows in brute.routed.values() for row in rows)):
        newest[row["account_number"]] = max(newest.get(row["account_number"], position(row)), position(row))
    repaired = {}
    for row in brute.pending_after(LAST_RUN):
        found = numbers.get((row["policy_no"] or "").strip(WS).upper(), []) if row["policy_no"] is not None else []
        known = norm_action(row["action"]) in KNOWN
        if row["account_number"] is None or len(found) != 1 or not known or newest.get(row["account_number"], position(row)) > position(row):
            continue
        fixed = row | {"policy_id": found[0]["policy_id"], "batch_key": found[0]["policy_no"] + row["account_no"]}
        last = repaired.setdefault(row["account_number"], fixed)
        if position(fixed) > position(last):
            repaired[row["account_number"]] = fixed
    target = dict(brute.targets[LAST_RUN])
    for number, row in repaired.items():
        target.pop(number, None)
        if norm_action(row["action"]) != "DELETE":
            target[number] = {"account_no": number, "modified_at": at, **{f: row[f] for f in FIELDS}}
    assert repaired
    assert rows_of(load_jobs.reload_repaired_rows(spark, folder), TARGET) == Counter(
        tuple(a[c] for c in TARGET) for a in target.values())


def small_load(spark, feed):
    """A load over made-up rows: one policy, no accounts, runs 6 to 8."""
    at = datetime(2026, 1, 1)
    return DailyLoad(spark, LoadTables(
        feed=spark.createDataFrame([(*row, at, None) for row in feed], S.FEED_SCHEMA),
        staged=spark.createDataFrame([], S.STAGED_SCHEMA),
        option_labels=spark.createDataFrame([], S.OPTION_LABELS_SCHEMA),
        policies=spark.createDataFrame([("K1", "PX-1", None, "P", "Active", at, None)], S.POLICIES_SCHEMA),
        accounts=spark.createDataFrame([(n, "old", None, None, None, None, at) for n in range(40)], S.ACCOUNTS_SCHEMA),
        load_runs=spark.createDataFrame([(r, 1, datetime(2026, 2, 20 + r), datetime(2026, 2, 20 + r), None, "finished")
                                         for r in (6, 7, 8)], S.LOAD_RUNS_SCHEMA)), new_state_dir(spark, "small"))


def test_an_older_repaired_row_changes_nothing(spark):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "px-1", "old", "", "1", "1"), ("f", 3, 6, "UPDATE", "px-1", "fixed", "", "1", "3"),
                              ("f", 2, 7, "DELETE", "PX-1", "x", "", "1", "1")])
    load.run_through(7)
    load.schedule_next(8)
    rows = load.resolved(load.carried_rows(8), 8).withColumn("policy_id", F.lit("K1"))
    load.repair(8, rows)
    after = {r["account_no"]: r["status"] for r in load.target(8).collect()}
    assert 1 not in after and after[3] == "fixed" and len(after) == 39


def test_a_run_writes_only_the_parts_it_changes(spark):
    load = small_load(spark, [("f", 2, 7, "UPDATE", "PX-1", "new", "", "1", "5")])
    load.run_through(8)
    written = {run: {r["part"] for r in spark.read.option("basePath", path).parquet(path).select("part").distinct().collect()}
               for run, attempt in load.finished().items() for path in [load.store.path(run, attempt, "target")]}
    assert len(written[6]) == load.parts and len(written[7]) == len(written[8]) == 1
    assert load.target(8).count() == 40 and load.target(8).where("status = 'new'").count() == 1


def test_the_first_run_lays_the_table_out_as_given(spark):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "PX-1", "new", "", "1", "5"), ("f", 3, 6, "DELETE", "PX-1", "", "", "1", "7"),
                              ("f", 2, 8, "UPDATE", "PX-1", "newer", "", "1", "7")])
    load.run_through(8)
    stored = spark.read.parquet(load.store.path(6, load.finished()[6], "target"))
    assert stored.count() == stored.where("batch_key = 'old' AND live").count() == 40
    after = {run: {r["account_no"]: r["status"] for r in load.target(run).where("batch_key != 'old' OR account_no = 7").collect()}
             for run in (6, 7, 8)}
    assert after == {6: {5: "new"}, 7: {5: "new"}, 8: {5: "new", 7: "newer"}} and load.target(7).count() == 39


def test_prepared_runs_look_up_and_apply_without_moving_the_tables(spark, capsys):
    load = small_load(spark, [("f", n, 7, "UPDATE", "PX-1", "new", "", "1", str(n)) for n in range(20)])
    load.run_through(8)
    load.resolved(load.new_rows(7), 7).explain()
    assert "/windows/" not in capsys.readouterr().out
    written = spark.read.parquet(load.store.path(7, load.finished()[7], "target"))
    assert written.select("part").distinct().count() == 1
    assert load.target(7).where("status = 'new'").count() == load.target(8).where("status = 'new'").count() == 20


def test_a_run_scans_and_maps_its_input_once(spark, folder, capsys):
    load = load_jobs.open_load(spark, folder, "plan")
    load.resolved(load.carried_rows(FIRST_RUN).unionByName(load.new_rows(FIRST_RUN)), FIRST_RUN).explain()
    plan = capsys.readouterr().out
    assert plan.count("account_feed.parquet") == plan.count("staged_rows.parquet") == 1


def test_values_over_time_move_the_rows_once(spark, capsys):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "PX-1", "new", "", "1", "5"), ("f", 2, 7, "DELETE", "PX-1", "", "", "1", "5")])
    load.run_through(8)
    versions = portfolio_jobs.effective_versions(load, 6, 8)
    versions.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(account_no" in line]
    assert len(moved) == 1
    assert {r["known_run"]: r["n"] for r in versions.where("valid_to IS NULL").groupBy("known_run").agg(
        F.count("*").alias("n")).collect()} == {6: 40, 8: 39}


def test_waiting_rows_are_stored_as_delivered(spark):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "PX-2", "new", "", "1,5", "5")])
    load.run_through(8)
    stored = spark.read.parquet(load.store.path(8, load.finished()[8], "resolved")).where("step = 'waiting'")
    assert [tuple(r) for r in stored.select("policy_no", "batch_key", "salary", "account_number").collect()] == [("PX-2", None, None, None)]
    assert [(r["batch_key"], str(r["salary"]), r["account_number"], r["retry_count"]) for r in load.pending(8).collect()] == [
        ("PX-25", "1.50", 5, 2)]


def test_loaded_rows_are_stored_as_delivered(spark):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "PX-1", "new", "", "1,5", "5")])
    load.run_through(8)
    stored = spark.read.parquet(load.store.path(6, load.finished()[6], "resolved")).where("step = 'ready'")
    assert [tuple(r) for r in stored.select("policy_id", "batch_key", "salary", "account_number").collect()] == [("K1", None, None, 5)]
    assert [(r["batch_key"], str(r["salary"]), r["account_number"]) for r in load.ingest(6).collect()] == [("PX-15", "1.50", 5)]


def test_the_target_table_is_joined_by_its_key_without_moving_it_again(spark, capsys):
    load = small_load(spark, [("f", 2, 7, "DELETE", "PX-1", "", "", "1", "5"), ("f", 2, 8, "UPDATE", "PX-1", "new", "", "1", "50")])
    load.run_through(8)
    joined = load.target(8).join(load.source.accounts.select("account_no").hint("merge"), "account_no", "left")
    joined.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(account_no" in line]
    assert len(moved) == 2  # the table with its changes, and the other side
    assert joined.count() == 40


def test_notes_keep_only_the_columns_they_are_made_of(spark):
    accounts = small_load(spark, [])
    accounts.feed = spark.createDataFrame(
        [("f", 2, 6, "UPDATE", "PX-1", "new", "", "1", "5", None, "call back")], S.FEED_SCHEMA)  # a remark made up for the test
    notes = NotesLoad(accounts, new_state_dir(spark, "small-notes"))
    run_jobs([accounts, notes], 7)
    stored = spark.read.parquet(notes.store.path(6, notes.finished()[6], "resolved"))
    assert not {"policy_no", "status", "salary_text", "changed_at"} & {*stored.columns}
    assert [(r["account_number"], r["note_text"], r["loaded_run"]) for r in notes.notes(7).collect()] == [(5, "call back", 6)]


def test_movements_follow_only_policy_and_salary(spark):
    load = small_load(spark, [("f", 2, 6, "UPDATE", "PX-1", "new", "", "1", "5"), ("f", 2, 7, "UPDATE", "PX-1", "newer", "", "1", "5")])
    load.run_through(8)
    changed = [(r["valid_from_run"], r["valid_to_run"]) for r in load.history(8, ["policy_id", "salary"]).where(
        "account_no = 5").orderBy("valid_from_run").collect()]
    assert changed == [(5, 6), (6, None)] and load.history(8).where("account_no = 5").count() == 3
