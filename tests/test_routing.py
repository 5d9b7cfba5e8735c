"""Properties of routing, draining and change application on generated rows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from loadbay.operators.changes import apply_changes, reject_unknown_actions
from loadbay.operators.routing import drain, route

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3", "", None]),
              st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.sampled_from(["p1", "p2"]))),
    max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_route_is_a_partition_of_the_input(spark, rows):
    df = spark.createDataFrame(rows, "key string, acct int, pol string")
    routed = route(df, F.col("acct").isNotNull() & F.col("pol").isNotNull(), "key").collect()
    assert Counter((r["key"], r["acct"], r["pol"]) for r in routed) == Counter(rows)
    ready_keys = {k for k, a, p in rows if a is not None and p is not None}
    for r in routed:
        ready = r["acct"] is not None and r["pol"] is not None
        expected = ("ready" if ready else
                    "superseded" if r["key"] is not None and r["key"] in ready_keys else "pending")
        assert r["outcome"] == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_drain_keeps_null_keys_and_unmatched(spark, rows):
    df = spark.createDataFrame(rows, "key string, acct int, pol string")
    ready = df.where(F.col("acct").isNotNull())
    kept = Counter(tuple(r) for r in drain(df, ready, "key").collect())
    ready_keys = {k for k, a, _ in rows if a is not None and k is not None}
    assert kept == Counter(r for r in rows if r[0] is None or r[0] not in ready_keys)


def test_apply_changes_last_wins_and_replay_is_harmless(spark):
    # made-up target and change rows for the test
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    changes = spark.createDataFrame(
        [(1, 1, "UPDATE", "a1"), (1, 2, " update ", "a2"), (2, 1, "delete", None),
         (4, 1, "INSERT", "d"), (5, 1, "DELETE", None), (3, 1, "NOOP", "zz"), (None, 3, "INSERT", "n")],
        "id bigint, seq int, action string, v string")
    known = changes.where(~F.col("action").isin("NOOP"))
    fields = {"id": F.col("id"), "v": F.col("v"), "action": F.col("action")}
    once = apply_changes(target, known, "id", "id", fields, order=[F.col("seq")])
    got = sorted(tuple(r) for r in once.collect())
    assert got == [(1, "a2"), (3, "c"), (4, "d")]
    twice = apply_changes(once, known, "id", "id", fields, order=[F.col("seq")])
    assert sorted(tuple(r) for r in twice.collect()) == got
    assert [r["action"] for r in reject_unknown_actions(changes).collect()] == ["NOOP"]


def test_lookup_chain_uses_earlier_results(spark):
    from loadbay.operators.lookups import lookup_join, resolve_chain
    from loadbay.spec import Lookup
    # made-up feed, policy and product rows for the test
    feed = spark.createDataFrame([("P1",), ("P2",), ("P9",), (None,)], "pno string")
    policies = spark.createDataFrame([("id1", "P1", "X"), ("id2", "P2", "Y"), ("id3", "P2", "X")],
                                     "pid string, pno string, code string")
    products = spark.createDataFrame([("X", "prod-x")], "code string, prod string")
    chain = [Lookup("code", policies, "pno", "pno", "code"), Lookup("prod", products, "code", "code", "prod")]
    got = sorted(resolve_chain(feed, chain).collect(), key=lambda r: (r["pno"] or "", r["code"] or ""))
    assert [tuple(r) for r in got] == [
        (None, None, None), ("P1", "X", "prod-x"), ("P2", "X", "prod-x"), ("P2", "Y", None),
        ("P9", None, None)]
    assert lookup_join(feed, policies, "pno", "pno", "pid", "pid", broadcast=True).count() == 5


def test_unique_lookup_leaves_ambiguous_values_unresolved(spark):
    from loadbay.operators.lookups import lookup_unique
    # made-up rows for the test
    feed = spark.createDataFrame([(1, "P1"), (2, "P2"), (3, "P3"), (4, None)], "n int, pno string")
    policies = spark.createDataFrame([("id1", "P1"), ("id2", "P2"), ("id3", "P2"), ("id4", None)],
                                     "pid string, pno string")
    got = {r["n"]: r["pid"] for r in lookup_unique(feed, policies, "pno", "pno", ["pid"]).collect()}
    assert got == {1: "id1", 2: None, 3: None, 4: None}


def test_visibility_windows(spark):
    from datetime import datetime as dt

    from loadbay.operators.lookups import resolved_as_of, visibility_windows
    # made-up policy records for the test: one number created twice, one tie
    rows = [("a", "N1", dt(2026, 1, 1)), ("b", "N1", dt(2026, 1, 5)), ("c", "N2", dt(2026, 1, 3)),
            ("d", "N3", dt(2026, 1, 2)), ("e", "N3", dt(2026, 1, 2))]
    policies = spark.createDataFrame(rows, "pid string, pno string, created timestamp_ntz")
    windows = visibility_windows(policies, "pno", "created", ["pid"], "pid")

    def at(day):
        ts = F.lit(f"2026-01-{day:02d} 00:00:00").cast("timestamp_ntz")
        return {r["pno"]: r["pid"] for r in resolved_as_of(windows, ts).collect()}

    assert at(1) == {}
    assert at(2) == {"N1": "a"}
    assert at(4) == {"N1": "a", "N2": "c"}
    assert at(5) == {"N1": "a", "N2": "c"}
    assert at(6) == {"N2": "c"}
