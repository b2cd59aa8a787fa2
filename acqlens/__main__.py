"""Command line: list the analyses, run one over a warehouse folder, or refresh the report tables.

    python -m acqlens list
    python -m acqlens run cohort_ltv --warehouse /data/warehouse --show 20
    python -m acqlens run holdout_incrementality --warehouse /data/warehouse --output /data/out/lift
    python -m acqlens refresh --warehouse /data/warehouse --database reports
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _analyses() -> dict:
    from acqlens.plans import catalog

    skip = {"report_refresh", "warehouse_prepare"}
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and name not in skip
    }


def _summary(name: str, fn) -> str:
    """First docstring line of the operator behind an analysis (or of the analysis itself)."""
    from acqlens.operators import channels, cohorts, experiments, lifecycle, paid_social, prepare, quality

    for module in (cohorts, lifecycle, channels, paid_social, experiments, quality, prepare):
        op = getattr(module, name, None)
        if callable(op) and inspect.getdoc(op):
            return inspect.getdoc(op).splitlines()[0]
    doc = inspect.getdoc(fn)
    return doc.splitlines()[0] if doc else ""


def _session():
    from pyspark.sql import SparkSession

    from acqlens.session import configure

    return configure(SparkSession.builder.appName("acqlens")).getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="acqlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--warehouse", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    refresh = sub.add_parser("refresh", help="replace the twelve report tables")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--database")
    refresh.add_argument("--location", help="folder for the report tables' files")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_analyses().items()):
            print(f"{name:32s} {_summary(name, fn)}")
        return 0

    spark = _session()
    if args.command == "run":
        analyses = _analyses()
        if args.name not in analyses:
            parser.error(f"unknown analysis {args.name!r}; see 'list'")
        df = analyses[args.name](spark, args.warehouse)
        if args.output:
            if args.format == "csv":
                from acqlens.sources.csv_io import csv_export

                csv_export(df, args.output)
            else:
                df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0

    from acqlens.plans.jobs import report_refresh
    from acqlens.sources.warehouse import Warehouse

    report_refresh(Warehouse(spark, args.warehouse), database=args.database, location=args.location).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
