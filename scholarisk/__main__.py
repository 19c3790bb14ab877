"""Command line: run one job over a data folder and write or show its result.

    python -m scholarisk list
    python -m scholarisk run rule_risk_report /data/current --out /data/reports/risk
"""

from __future__ import annotations

import argparse

from scholarisk.plans.catalog import JOBS
from scholarisk.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scholarisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (default: show 20 rows)")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:32s} {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(f"scholarisk-{args.job}", args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
