"""Run the load from the command line.

    python -m clickmill --clicks PATH --items PATH --contract PATH \\
        --jdbc-url URL [--option key=value ...] [--load-time 2026-06-01T12:00:00]

or write Parquet tables with ``--parquet-root FOLDER`` instead of ``--jdbc-url``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from clickmill import errors
from clickmill.plans.load import run_load
from clickmill.sources.sinks import JdbcSink, ParquetSink


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="clickmill", description="Clean, join, gate and load click logs.")
    p.add_argument("--clicks", required=True, nargs="+", help="landed click files or folders")
    p.add_argument("--items", required=True, nargs="+", help="landed catalogue files or folders")
    p.add_argument("--contract", help="Parquet table of the output contract (default: built-in contract)")
    p.add_argument("--format", default="parquet", help="input format: parquet, orc, csv or json")
    sink = p.add_mutually_exclusive_group(required=True)
    sink.add_argument("--jdbc-url", help="database to load the five tables into")
    sink.add_argument("--parquet-root", help="folder to write the five tables into as Parquet")
    p.add_argument("--option", action="append", default=[], help="JDBC option key=value (driver, user, ...)")
    p.add_argument("--load-time", help="ISO load time; default: now")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("clickmill-load").getOrCreate()
    if args.jdbc_url:
        options = dict(o.split("=", 1) for o in args.option)
        sink = JdbcSink(args.jdbc_url, options)
    else:
        sink = ParquetSink(args.parquet_root)
    load_ts = dt.datetime.fromisoformat(args.load_time) if args.load_time else None
    try:
        final = run_load(spark, args.clicks, args.items, args.contract, sink, load_ts=load_ts, fmt=args.format)
    except errors.LoadError as exc:
        print(f"load failed: {exc}", file=sys.stderr)
        return 1
    print(f"loaded {final.count()} rows into final_table")
    return 0


if __name__ == "__main__":
    sys.exit(main())
