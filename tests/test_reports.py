"""Approximate reports against exact counts, and the load's side outputs."""

from collections import Counter

from pyspark.sql import functions as F

from loadbay.accounts import quality_jobs, report_jobs
from loadbay.functions import norm_lower, norm_upper, parse_decimal, parse_int32


def feed(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/account_feed.parquet")


def test_approx_distinct_within_five_percent(spark, sf01):
    exact = {r["run_no"]: r["n"] for r in feed(spark, sf01).groupBy("run_no").agg(
        F.count_distinct(parse_int32("account_no")).alias("n")).collect()}
    got = {r["run_no"]: r["approx_accounts"]
           for r in report_jobs.approx_distinct_accounts_per_run(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for run, n in exact.items():
        assert abs(got[run] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, odd):
    import math
    rows = (feed(spark, odd).select(norm_lower("status").alias("s"),
                                    parse_decimal("salary_text").cast("double").alias("v"))
            .where(F.col("s").isNotNull() & F.col("v").isNotNull()).collect())
    groups = {}
    for r in rows:
        groups.setdefault(r["s"], []).append(r["v"])
    got = {r["status"]: r for r in report_jobs.approx_salary_quantiles(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for status, values in groups.items():
        values.sort()
        n = len(values)
        assert got[status]["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = math.ceil(p * n)
            q = got[status][col]
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
            exact = values[target - 1]
            assert abs(q - exact) <= 0.03 * abs(exact) + 1e-9


def test_heavy_policies_bounds(spark, odd):
    df = feed(spark, odd)
    n = df.count()
    counts = Counter(r[0] for r in df.select(norm_upper("policy_no")).collect() if r[0])
    got = {r["policy_no"]: r["approx_rows"] for r in report_jobs.approx_heavy_policies(spark, odd).collect()}
    for policy, c in counts.items():
        if c >= 0.05 * n:
            assert policy in got
        if c < 0.04 * n:
            assert policy not in got
    for policy, est in got.items():
        assert abs(est - counts[policy]) <= 0.005 * n


def test_quarantine_and_error_counts_agree(spark, odd):
    q = quality_jobs.quarantine_feed_rows(spark, odd)
    per_file = Counter()
    for r in q.collect():
        for reason in r["reasons"]:
            per_file[(r["file_name"], reason)] += 1
    counts = quality_jobs.field_error_counts(spark, odd).collect()
    for r in counts:
        for check in quality_jobs.CHECK_NAMES:
            assert r[check] == per_file[(r["file_name"], check)]
