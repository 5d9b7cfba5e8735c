"""Physical plans: mapping stays in one stage, lookups broadcast small
dimensions, scans read only the needed columns, no Python evaluation."""

import re

from loadbay.accounts import field_jobs, report_jobs
from loadbay.operators.lookups import lookup_join


def plan_of(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_map_feed_has_no_shuffle_and_no_python(spark, sf01, capsys):
    plan = plan_of(field_jobs.map_feed(spark, sf01), capsys)
    shuffles = [line for line in plan.splitlines() if re.search(r"\bExchange\b", line)
                and "BroadcastExchange" not in line]
    assert not shuffles
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hinted_lookup_broadcasts(spark, sf01, capsys):
    feed = spark.read.parquet(f"{sf01}/account_feed.parquet")
    policies = spark.read.parquet(f"{sf01}/policies.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(lookup_join(feed, policies, "policy_no", "policy_no", "policy_id", "policy_id",
                                   broadcast=True), capsys)
        assert "BroadcastHashJoin" in plan
        plain = plan_of(lookup_join(feed, policies, "policy_no", "policy_no", "policy_id", "policy_id"),
                        capsys)
        assert "SortMergeJoin" in plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_are_pruned_and_filtered(spark, sf01, capsys):
    plan = plan_of(field_jobs.parse_salary(spark, sf01), capsys)
    assert "ReadSchema: struct<file_name:string,line_no:bigint,salary_text:string>" in plan
    plan = plan_of(report_jobs.updates_to_unknown_accounts(spark, sf01), capsys)
    assert "PushedFilters: [IsNotNull(account_no)]" in plan


def test_last_change_trims_before_the_shuffle(spark, sf01, capsys):
    plan = plan_of(report_jobs.last_change_per_account(spark, sf01), capsys)
    assert "WindowGroupLimit" in plan
