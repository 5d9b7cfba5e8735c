"""A plain-Python version of the daily account load, row by row, used as
the expected result for the Spark load on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

WS = "".join(chr(i) for i in range(0x21))
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT = re.compile(r"[+-]?[0-9]+")
FEED_COLS = ["file_name", "line_no", "run_no", "action", "policy_no", "status", "value_label",
             "salary_text", "account_no", "changed_at", "remark"]


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_salary(text):
    if text is None:
        return None
    t = text.replace(",", ".").strip(WS)
    if not DEC.fullmatch(t):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def parse_int(text):
    if text is None:
        return None
    t = text.strip(WS)
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def norm_action(a):
    return None if a is None else a.strip(WS).upper()


class BruteLoad:
    def __init__(self, data_dir, first=6, last=17):
        self.feed = table(data_dir, "account_feed")
        self.staged = table(data_dir, "staged_rows")
        self.policies = table(data_dir, "policies")
        self.accounts = {a["account_no"]: a for a in table(data_dir, "accounts")}
        self.tiers = {o["label"]: o["code"] for o in table(data_dir, "option_labels")
                      if o["set_name"] == "value_tier"}
        runs = table(data_dir, "load_runs")
        self.sched = {}
        for r in runs:
            s = self.sched.get(r["run_no"])
            self.sched[r["run_no"]] = r["scheduled_at"] if s is None else min(s, r["scheduled_at"])
        self.first, self.last = first, last
        self.by_no = defaultdict(list)
        for p in self.policies:
            if p["policy_no"] is not None:
                self.by_no[p["policy_no"]].append(p)
        self.routed = {}      # run -> list of row dicts with outcome
        self.targets = {first - 1: dict(self.accounts)}
        self.versions = []    # (account_no, from, to, fields)
        self._run_all()

    def resolve(self, policy_no, at):
        if policy_no is None:
            return None
        vis = [p for p in self.by_no.get(policy_no, []) if p["created_at"] < at]
        return vis[0]["policy_id"] if len(vis) == 1 else None

    def _run_all(self):
        pending = [dict({c: r[c] for c in FEED_COLS}, retry_count=(r["retry_count"] or 0) + 1)
                   for r in self.staged]
        target = dict(self.accounts)
        fields = ["batch_key", "policy_id", "status", "salary", "value_code"]
        current = {k: (self.first - 1, tuple(v[f] for f in fields)) for k, v in target.items()}
        for run in range(self.first, self.last + 1):
            at = self.sched[run]
            rows = pending + [dict({c: r[c] for c in FEED_COLS}, retry_count=0)
                              for r in self.feed if r["run_no"] == run]
            for r in rows:
                r["batch_key"] = (r["policy_no"] or "") + (r["account_no"] or "")
                r["salary"] = parse_salary(r["salary_text"])
                r["value_code"] = self.tiers.get(r["value_label"])
                r["account_number"] = parse_int(r["account_no"])
                r["policy_id"] = self.resolve(r["policy_no"], at)
                r["ready"] = r["account_number"] is not None and r["policy_id"] is not None
            ready_keys = {r["batch_key"] for r in rows if r["ready"]}
            for r in rows:
                r["outcome"] = ("ready" if r["ready"] else
                                "superseded" if r["batch_key"] in ready_keys else "pending")
            self.routed[run] = rows
            pending = [dict({c: r[c] for c in FEED_COLS}, retry_count=r["retry_count"] + 1)
                       for r in rows if r["outcome"] == "pending"]
            last = {}
            for r in rows:
                if r["outcome"] != "ready" or norm_action(r["action"]) not in ("INSERT", "UPDATE", "DELETE"):
                    continue
                k = r["account_number"]
                pos = (r["run_no"], r["file_name"], r["line_no"])
                if k not in last or pos > last[k][0]:
                    last[k] = (pos, r)
            target = dict(target)
            for k, (_, r) in last.items():
                act = norm_action(r["action"])
                vals = tuple(r[f] for f in fields)
                cur = current.get(k)
                if act == "DELETE":
                    target.pop(k, None)
                    if cur:
                        self.versions.append((k, cur[0], run, cur[1]))
                        del current[k]
                    continue
                target[k] = {"account_no": k, **dict(zip(fields, vals)), "modified_at": at}
                if cur is None or cur[1] != vals:
                    if cur:
                        self.versions.append((k, cur[0], run, cur[1]))
                    current[k] = (run, vals)
            self.targets[run] = target
        for k, (frm, vals) in current.items():
            self.versions.append((k, frm, None, vals))

    def pending_after(self, run):
        return [r for r in self.routed[run] if r["outcome"] == "pending"]

    def target_rows(self, run):
        cols = ["account_no", "batch_key", "policy_id", "status", "salary", "value_code", "modified_at"]
        return Counter(tuple(a[c] for c in cols) for a in self.targets[run].values())
