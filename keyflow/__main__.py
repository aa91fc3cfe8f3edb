"""Command line: list the named jobs or run one over a data folder.

    python -m keyflow list
    python -m keyflow run <job> <data_dir> [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from keyflow.catalog import JOBS
from keyflow.session import create_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=0)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS:
        print(f"unknown job {args.job!r}", file=sys.stderr)
        return 2
    spark = create_session()
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
