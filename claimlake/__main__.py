"""Command line: run the refresh or a report.

    python -m claimlake refresh  --landing <folder> --warehouse <folder> [--format csv]
    python -m claimlake report   <name> --landing <folder> [--output <folder>] [--show 20]
    python -m claimlake reports
"""

from __future__ import annotations

import argparse
import inspect
import sys

from claimlake.plans import refresh, reports
from claimlake.session import get_session
from claimlake.sources.storage import Warehouse, write_table


def report_names() -> list[str]:
    return sorted(n for n, f in vars(reports).items()
                  if callable(f) and not n.startswith("_") and inspect.isfunction(f)
                  and f.__module__ == reports.__name__ and list(inspect.signature(f).parameters) == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlake")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="landing -> bronze -> silver -> gold -> views")
    ref.add_argument("--landing", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    rep = sub.add_parser("report", help="run one report over a landing folder")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("--landing", required=True)
    rep.add_argument("--output", help="write the result here as Parquet instead of printing it")
    rep.add_argument("--show", type=int, default=20)
    sub.add_parser("reports", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(report_names()))
        return 0
    spark = get_session()
    if args.command == "refresh":
        written, checks = refresh.run_full_refresh(spark, args.landing, Warehouse(args.warehouse), args.format)
        for layer, name, n in written:
            print(f"{layer:7s} {name:20s} {n if n is not None else 'FAILED'}")
        return 0 if checks else 1
    df = getattr(reports, args.name)(spark, args.landing)
    if args.output:
        print(f"{write_table(df, args.output)} rows written to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
