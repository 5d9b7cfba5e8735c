"""Run one account-load job from the command line.

    python -m loadbay.accounts JOB DATA_DIR [--out PATH] [--show N]

JOB is the name of a job function in this package (for example
``load_and_apply_accounts`` or ``field_error_counts``); DATA_DIR holds the
tables as ``<name>.parquet``. The result is written as Parquet to PATH, or
its first N rows are shown.
"""

from __future__ import annotations

import argparse

from loadbay.accounts import (
    export_jobs, field_jobs, landing_jobs, load_jobs, portfolio_jobs, quality_jobs, report_jobs, sender_jobs,
)
from loadbay.session import build_session

MODULES = (field_jobs, load_jobs, quality_jobs, report_jobs, landing_jobs, export_jobs, sender_jobs, portfolio_jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m loadbay.accounts")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(app=f"loadbay-{args.job}", master=args.master)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
