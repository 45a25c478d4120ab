"""Command-line entry points for each job.

Run with ``python -m chartlake.plans.cli <job> ...`` or through
``spark-submit chartlake/plans/cli.py <job> ...``; ``--help`` lists the
options of each job. The session comes from ``SparkSession.builder``, so
cluster settings are given to spark-submit as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chartlake.functions.cleaning import DEFAULT_DATE_FORMAT
from chartlake.plans import jobs
from chartlake.plans.compaction import TARGET_BYTES, compact_days
from chartlake.plans.inferred import ingest_inferred
from chartlake.plans.refresh import full_refresh
from chartlake.schema import GLOBAL_REGION, NULL_TOKENS, TOP200
from chartlake.session import use_utc
from chartlake.sinks.writers import qualified


def _report_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--region", default=GLOBAL_REGION)
    p.add_argument("--chart", default=TOP200)
    p.add_argument("--rank", type=int, default=1)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description="Chart data jobs on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="zipped CSV exports -> cleaned, staged CSV chunks")
    p.add_argument("--input", required=True, help="zip archives: a file, folder or glob")
    p.add_argument("--staging", required=True)
    p.add_argument("--max-rows-per-file", type=int, default=1_000_000)
    p.add_argument("--date-format", default=DEFAULT_DATE_FORMAT, help="for example dd/MM/yyyy")
    p.add_argument("--infer-dates", action="store_true", help="find each export's date format, refusing those that could be read in two ways")
    p.add_argument("--database", default="charts", help="with --infer-dates, where the formats found are saved")
    p.add_argument("--missing", nargs="*", default=NULL_TOKENS, help="texts that mean a missing value")
    p.add_argument("--number-rows", action="store_true", help="stage each row's source position as an unnamed first column")

    p = sub.add_parser("load", help="staged CSV chunks -> day-partitioned fact table")
    p.add_argument("--staged-glob", required=True, help="for example s3://bucket/staged/*.csv")
    p.add_argument("--database", default="charts")

    p = sub.add_parser("compact", help="merge the small files in the days of a table")
    p.add_argument("--database", default="charts")
    p.add_argument("--table", default=jobs.FACT_TABLE)
    p.add_argument("--file-bytes", type=int, default=TARGET_BYTES)

    p = sub.add_parser("report", help="fact table -> the four number-one report tables")
    p.add_argument("--database", default="charts")
    p.add_argument("--fact-table", default=jobs.FACT_TABLE)
    _report_args(p)

    p = sub.add_parser("refresh", help="ingest, load and report in order")
    p.add_argument("--input", required=True)
    p.add_argument("--staging", required=True)
    p.add_argument("--database", default="charts")
    p.add_argument("--max-rows-per-file", type=int, default=1_000_000)
    p.add_argument("--run-log")
    p.add_argument("--resume", action="store_true")
    _report_args(p)

    p = sub.add_parser("archive-ingest", help="archive table -> staged rows of valid archives, quarantine the rest")
    p.add_argument("--archives", required=True, help="Parquet table of (archive_id, file_name, payload, ...)")
    p.add_argument("--staging", required=True)
    p.add_argument("--database", default="charts")

    p = sub.add_parser("feed-upsert", help="merge the feed's current drops into the fact table")
    p.add_argument("--feed", required=True, help="Parquet files of delivered feed rows")
    p.add_argument("--database", default="charts")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = use_utc(SparkSession.builder.appName(f"chartlake-{args.job}").getOrCreate())
    if args.job == "compact":
        days = compact_days(spark, qualified(args.database, args.table), args.file_bytes)
        print(f"compact: {len(days)} days")
        return
    if args.job == "ingest" and args.infer_dates:
        out = ingest_inferred(spark, args.input, args.staging, args.database, tokens=tuple(args.missing))
    elif args.job == "ingest":
        out = jobs.ingest_job(
            spark, args.input, args.staging, args.max_rows_per_file, args.date_format, tuple(args.missing), args.number_rows
        )
    elif args.job == "load":
        out = jobs.load_job(spark, args.staged_glob, args.database)
    elif args.job == "report":
        out = jobs.report_job(
            spark, f"{args.database}.{args.fact_table}", args.database, args.region, args.chart, args.rank
        )
    elif args.job == "refresh":
        out = full_refresh(
            spark, args.input, args.staging, args.database, args.region, args.chart, args.rank,
            args.max_rows_per_file, run_log=args.run_log, resume=args.resume,
        )
    elif args.job == "archive-ingest":
        out = jobs.archive_ingest(spark, spark.read.parquet(args.archives), args.staging, args.database)
    else:
        out = jobs.feed_upsert_job(spark, spark.read.parquet(args.feed), args.database)
    print(f"{args.job}: {out.count()} rows")


if __name__ == "__main__":
    main()
