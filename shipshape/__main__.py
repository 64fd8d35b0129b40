"""Run one job from the command line.

    python -m shipshape <job> <source_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is stored
as Parquet, replacing what was there.  ``python -m shipshape --list`` names
every job.
"""

from __future__ import annotations

import argparse
import sys

from shipshape.plans.catalog import JOBS
from shipshape.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shipshape")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source folder; see --list")
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
