"""Command line for the daily validation job.

    python -m tallyhall validate --root <input tables> --out <tracking folder> --brand CRSP \
        --first 20260301 --last 20260331 [--mode replace]
    python -m tallyhall resume   --root <input tables> --out <tracking folder> --brand CRSP --first ... --last ...
    python -m tallyhall summary  --out <tracking folder> --brand CRSP --first ... --last ...
    python -m tallyhall days     --out <tracking folder> --brand CRSP
    python -m tallyhall day      --out <tracking folder> --brand CRSP [--day 20260312]

``days`` lists the stored days, newest first; ``day`` shows the item differences of one, by default of the newest.

With spark-submit, pass this file as the application and the package with ``--py-files``. The session comes from
the submit configuration; ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.plans import daily, reports
from tallyhall.sources.tables import brand_days
from tallyhall.sources.tracking import APPEND, REPLACE, read_run_status, read_summary


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyhall", description="Daily sales-line validation against the legacy warehouse")
    sub = p.add_subparsers(dest="command", required=True)
    for name, needs_root in (("validate", True), ("resume", True), ("summary", False)):
        c = sub.add_parser(name)
        if needs_root:
            c.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
        c.add_argument("--out", required=True, help="folder of the stored tracking tables")
        c.add_argument("--brand", required=True)
        c.add_argument("--first", type=int, required=True, help="first business day, yyyyMMdd")
        c.add_argument("--last", type=int, required=True, help="last business day, yyyyMMdd (inclusive)")
        if name == "validate":
            c.add_argument("--mode", choices=[APPEND, REPLACE], default=APPEND)
    for name in ("days", "day"):
        c = sub.add_parser(name)
        c.add_argument("--out", required=True, help="folder of the stored tracking tables")
        c.add_argument("--brand", required=True)
        if name == "day":
            c.add_argument("--day", type=int, help="business day, yyyyMMdd (default: the newest stored one)")
    return p


def _print(df: DataFrame) -> None:
    """Every row; there is one for each day, or for each item of one day."""
    df.show(max(1, df.count()), truncate=False)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyhall {args.command}").getOrCreate()
    out = daily.TrackingPaths.under(args.out)
    if args.command == "days":
        _print(daily.stored_day_report(spark, out).where(F.col("brand") == args.brand))
        return 0
    if args.command == "day":
        _print(daily.stored_day(spark, out, args.brand, args.day))
        return 0
    if args.command == "validate":
        daily.validate_range(spark, args.root, args.brand, args.first, args.last, out, args.mode)
    elif args.command == "resume":
        daily.resume_range(spark, args.root, args.brand, args.first, args.last, out)
    days = brand_days(args.brand, args.first, args.last)
    _print(reports.summary_report(read_summary(spark, out.daily_summary).where(days)))
    if args.command != "summary":
        _print(read_run_status(spark, out.run_status).where(days).orderBy("date_skey"))
    return 0


if __name__ == "__main__":
    sys.exit(main())
