"""Command line: run one job over a folder of raw feeds and print its result.

    python -m subscriber_analytics list
    python -m subscriber_analytics JOB SOURCE_DIR [--rows N] [--master local[*]]
    python -m subscriber_analytics JOB --from-tables     (reports over stored silver and gold)
    python -m subscriber_analytics JOB SOURCE_DIR --explain   (the physical plan)
    python -m subscriber_analytics full_refresh SOURCE_DIR --format csv
"""

from __future__ import annotations

import argparse

from subscriber_analytics.jobs import JOBS
from subscriber_analytics.plans.layers import Layers
from subscriber_analytics.session import build_session
from subscriber_analytics.sources.catalog import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="subscriber_analytics")
    parser.add_argument("job", help="job name, or 'list' to list the jobs")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw feed files")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None,
                        help="Spark master for a new session (default: the launcher's, else local)")
    parser.add_argument("--from-tables", action="store_true",
                        help="read the silver and gold tables stored by full_refresh")
    parser.add_argument("--explain", action="store_true",
                        help="print the physical plan instead of the rows")
    parser.add_argument("--format", default="parquet",
                        help="format of the raw feeds, for example csv (not for streaming jobs)")
    args = parser.parse_args(argv)
    if args.job == "list":
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:<{width}}  {doc[0] if doc else ''}")
        return
    if args.job not in JOBS or not (args.source_dir or args.from_tables):
        parser.error("give a known job name and a source folder (or --from-tables)")
    spark = build_session(master=args.master)
    source = TableStore(spark) if args.from_tables else args.source_dir
    if args.format != "parquet" and not args.from_tables:
        source = Layers(spark, args.source_dir, args.format)
    result = JOBS[args.job](spark, source)
    if args.explain:
        result.explain(mode="formatted")
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
