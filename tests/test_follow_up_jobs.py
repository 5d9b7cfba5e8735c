"""Jobs for senders and the portfolio, against row-by-row results."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from brute_load import BruteLoad, norm_action, parse_int, parse_salary, table
from loadbay.accounts import portfolio_jobs, sender_jobs
from loadbay.accounts.load_jobs import FIRST_RUN, LAST_RUN, feed_line_outcomes

KNOWN = ("INSERT", "UPDATE", "DELETE")
FIELDS = ["batch_key", "policy_id", "status", "salary", "value_code"]
TARGET = ["account_no", *FIELDS, "modified_at"]


@pytest.fixture(scope="module")
def brute(odd):
    return BruteLoad(odd, FIRST_RUN, LAST_RUN)


def position(row):
    return row["run_no"], row["file_name"], row["line_no"]


def winners(brute, run):
    last = {}
    for row in brute.routed[run]:
        if row["outcome"] == "ready" and norm_action(row["action"]) in KNOWN:
            other = last.setdefault(row["account_number"], row)
            if position(row) > position(other):
                last[row["account_number"]] = row
    return last


def rows_of(df, columns):
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


def values(row):
    return tuple(row[f] for f in FIELDS)


def test_withdrawn_delivery(spark, odd):
    class Without(BruteLoad):
        def _run_all(self):
            self.feed = [r for r in self.feed if r["run_no"] != 9]
            super()._run_all()

    got = sender_jobs.withdraw_delivery(spark, odd, run=9)
    assert rows_of(got, TARGET) == Without(odd, FIRST_RUN, LAST_RUN).target_rows(LAST_RUN)


def test_reconciliation_names_every_difference(spark, odd, brute):
    last, accounts = {}, brute.targets[LAST_RUN]
    for row in sorted(brute.feed, key=position):
        if parse_int(row["account_no"]) is not None and norm_action(row["action"]) in KNOWN:
            last[parse_int(row["account_no"])] = row
    expected = {}
    for number, row in last.items():
        held, deleted = accounts.get(number), norm_action(row["action"]) == "DELETE"
        sent = {"batch_key": (row["policy_no"] or "") + row["account_no"], "status": row["status"],
                "salary": parse_salary(row["salary_text"]), "value_code": brute.tiers.get(row["value_label"])}
        fields = [f for f in sent if held and sent[f] != held[f]] if not deleted else []
        if deleted and held:
            expected[number] = "not_deleted", [], position(row)[1:]
        elif not deleted and (not held or fields):
            expected[number] = "different" if held else "missing", fields, position(row)[1:]
    got = sender_jobs.reconcile_accounts_with_feed(spark, odd).collect()
    assert {r["account_no"]: (r["finding"], r["fields"], (r["file_name"], r["line_no"])) for r in got} == expected
    assert len(got) == len(expected) and all(r["outcome"] for r in got)


def test_reconciliation_tells_what_became_of_the_last_line(spark, odd, capsys):
    got = sender_jobs.reconcile_accounts_with_feed(spark, odd)
    got.explain()
    assert "lead(" not in capsys.readouterr().out  # an account's last line needs no search for the winning change
    fates = {(r["file_name"], r["line_no"]): r["outcome"] for r in feed_line_outcomes(spark, odd).collect()}
    found = {(r["file_name"], r["line_no"]): r["outcome"] for r in got.collect()}
    assert found and found == {line: fates[line] for line in found}


def test_uploaded_requests_rebuild_the_accounts(spark, odd, brute):
    got = sorted(portfolio_jobs.crm_upload_batches(spark, odd, batch_size=7).collect(),
                 key=lambda r: (r["run_no"], r["batch_no"], r["position"]))
    accounts = {number: values(a) for number, a in brute.targets[FIRST_RUN - 1].items()}
    at = 0
    for run in range(FIRST_RUN, LAST_RUN + 1):
        changes = {n: r for n, r in winners(brute, run).items() if norm_action(r["action"]) != "DELETE" or n in brute.targets[run - 1]}
        for i, number in enumerate(sorted(changes)):
            row, at = got[at], at + 1
            assert (row["run_no"], row["batch_no"], row["position"], row["account_no"]) == (run, i // 7 + 1, i % 7 + 1, number)
            if row["operation"] == "DELETE":
                assert values(row) == (None,) * 5
                del accounts[number]
            else:
                accounts[number] = values(row)
    assert at == len(got) and accounts == {n: values(a) for n, a in brute.targets[LAST_RUN].items()}


def test_movements_explain_each_balance(spark, odd, brute):
    products = {p["product_code"] for p in table(odd, "products")}
    of_policy = {p["policy_id"]: p["product_code"] for p in brute.policies if p["product_code"] in products}

    def state(run):
        return {n: (of_policy.get(a["policy_id"], "unassigned"), a["salary"] or Decimal(0)) for n, a in brute.targets[run].items()}

    expected = defaultdict(lambda: defaultdict(Decimal))
    for run in range(FIRST_RUN, LAST_RUN + 1):
        before, after = state(run - 1), state(run)
        for number in before.keys() | after.keys():
            old, new = before.get(number), after.get(number)
            found = [("opening", old), ("closing", new)]
            if not old or not new:
                found.append(("joined", new) if new else ("departed", old))
            elif old[0] != new[0]:
                found += [("moved_out", old), ("moved_in", new)]
            else:
                expected[run, new[0]]["salary_change"] += new[1] - old[1]
            for kind, record in found:
                if record:
                    expected[run, record[0]][kind] += 1
                    expected[run, record[0]][f"{kind}_salary"] += record[1]
    got = portfolio_jobs.portfolio_movements(spark, odd)
    measures = got.columns[2:]
    assert {(r["run_no"], r["product_code"]): [r[m] for m in measures] for r in got.collect()} == {
        key: [sums[m] for m in measures] for key, sums in expected.items()}


@dataclass
class Version:
    account: int
    start: datetime
    end: datetime | None
    record: tuple


def effective(brute, last):
    """Each account's versions by time at the source, from a walk over its changes."""
    events = defaultdict(dict)
    for number, a in brute.targets[FIRST_RUN - 1].items():
        events[number][a["modified_at"]] = (0, "", 0), values(a)
    for run in range(FIRST_RUN, last + 1):
        for row in brute.routed[run]:
            action = norm_action(row["action"])
            if row["outcome"] == "ready" and action in KNOWN:
                at = row["changed_at"] or brute.sched[row["run_no"]]
                told = position(row), None if action == "DELETE" else values(row)
                moments = events[row["account_number"]]
                moments[at] = max(moments.get(at, told), told, key=lambda t: t[0])
    for number, moments in events.items():
        current = None
        for at, (_, record) in sorted(moments.items()):
            if current and current.record != record:
                current.end = at
                yield current
                current = None
            if record and not current:
                current = Version(number, at, None, record)
        if current:
            yield current


def test_effective_history(spark, odd, brute):
    expected = Counter((v.account, v.start, v.end, *v.record) for v in effective(brute, LAST_RUN))
    got = portfolio_jobs.account_effective_history(spark, odd)
    assert rows_of(got, ["account_no", "valid_from", "valid_to", *FIELDS]) == expected


def test_billing_corrections(spark, odd, brute):
    days = [datetime(2026, 3, d) for d in range(1, 5)]

    def base(last):
        sums = defaultdict(Decimal)
        for v in effective(brute, last):
            if v.record[1]:
                sums[v.record[1]] += sum((v.record[3] or 0) for day in days if v.start <= day and (v.end is None or v.end > day))
        return sums

    billed, due = base(11), base(LAST_RUN)
    expected = {p: (billed[p], due[p], due[p] - billed[p]) for p in {*billed, *due} if billed[p] != due[p]}
    got = portfolio_jobs.premium_base_corrections(spark, odd).collect()
    assert expected and {r["policy_id"]: tuple(r)[1:] for r in got} == expected


def test_merged_policies_take_their_accounts_along(spark, odd, brute):
    at, cutoff = brute.sched[LAST_RUN] + timedelta(days=1), brute.sched[LAST_RUN]
    survivor = {no: min(ps, key=lambda p: (p["created_at"], p["policy_id"]))["policy_id"] for no, ps in brute.by_no.items()}
    merged = {p["policy_id"]: survivor[no] for no, ps in brute.by_no.items() for p in ps if p["policy_id"] != survivor[no]}
    newest = {}
    for run in brute.routed:
        for number, row in winners(brute, run).items():
            newest[number] = max(newest.get(number, position(row)), position(row))
    last = {}
    for row in sorted(brute.pending_after(LAST_RUN), key=position):
        ambiguous = sum(p["created_at"] < cutoff for p in brute.by_no.get(row["policy_no"], [])) >= 2
        if row["account_number"] is not None and ambiguous and norm_action(row["action"]) in KNOWN:
            last[row["account_number"]] = row | {"policy_id": survivor[row["policy_no"]]}
    accounts = {n: a | {"policy_id": merged[a["policy_id"]], "modified_at": at} if a["policy_id"] in merged else a
                for n, a in brute.targets[LAST_RUN].items()}
    for number, row in last.items():
        if newest.get(number, position(row)) <= position(row):
            accounts.pop(number, None)
            if norm_action(row["action"]) != "DELETE":
                accounts[number] = {"account_no": number, "modified_at": at, **{f: row[f] for f in FIELDS}}
    assert merged and last
    assert rows_of(portfolio_jobs.merge_duplicate_policies(spark, odd), TARGET) == Counter(
        tuple(a[c] for c in TARGET) for a in accounts.values())
