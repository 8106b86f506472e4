"""Command line: ``python -m vialflow.jobs list`` or
``python -m vialflow.jobs run NAME SOURCE_DIR [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse
import sys

from .catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vialflow.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job over a folder of landing tables")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("source_dir")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--master", help="Spark master; by default the session's own")
    run.add_argument("--partitions", type=int, help="number of shuffle partitions")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0

    from ..session import build_session
    spark = build_session(args.master, args.partitions)
    result = JOBS[args.name](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
