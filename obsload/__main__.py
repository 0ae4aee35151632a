"""Command line: run one load job with spark-submit or ``python -m obsload``.

    spark-submit obsload/__main__.py weekly   --tables DIR --target TABLE --location DIR --runs DIR --alerts DIR [--date D]
    spark-submit obsload/__main__.py reload   --tables DIR --target TABLE --location DIR --date D
    spark-submit obsload/__main__.py backfill --tables DIR --target TABLE --location DIR [--first D --last D] [--job DIR]

``--tables`` holds the landed tables as ``<name>.parquet``.  ``--target`` names the catalog
table to load and ``--location`` the folder for its files.  ``--date`` defaults to today.
``weekly --responses DIR`` first requests the week from the feed API, with the access key in
the environment variable ``CME_FEED_API_KEY`` if it is set, and keeps the answer in DIR;
without it, the job reads the week from the landed ``feed_responses``.
Staging and progress go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os
import sys
from functools import partial

from pyspark.sql import SparkSession

from obsload import spec
from obsload.plans import batches, feed_jobs, restart, target
from obsload.session import job_dir
from obsload.sinks.target import TargetTable
from obsload.sources.http import fetch_feed
from obsload.sources.tables import read_analyses, read_responses, read_rules


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="obsload")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("weekly", "reload", "backfill"):
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True)
        s.add_argument("--target", required=True, help="name of the table in the session's catalog")
        s.add_argument("--location", required=True, help="folder below which the table's batches are stored")
    weekly = sub.choices["weekly"]
    weekly.add_argument("--date", default=None)
    weekly.add_argument("--runs", required=True)
    weekly.add_argument("--alerts", required=True)
    weekly.add_argument("--profile", default=spec.DEFAULT_PROFILE)
    weekly.add_argument("--responses", default=None, help="fetch the week and keep the answer in this folder")
    sub.choices["reload"].add_argument("--date", default=None)
    backfill = sub.choices["backfill"]
    backfill.add_argument("--first", default=spec.DEFAULT_FIRST_DATE)
    backfill.add_argument("--last", default=spec.DEFAULT_LAST_DATE)
    backfill.add_argument("--job", default=None, help="progress folder; the same for every attempt")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> dict:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"obsload-{args.command}").getOrCreate()
    table = TargetTable(spark, args.target, args.location).ensure()
    date = spec.date_text(args.date) if getattr(args, "date", None) else dt.date.today().isoformat()
    if args.command == "weekly" and args.responses:
        result = feed_jobs.fetch_and_load(
            read_rules(spark, args.tables), table, date, args.responses, args.runs, args.alerts, args.profile,
            fetch=partial(fetch_feed, api_key=os.environ.get("CME_FEED_API_KEY")),
        )
    elif args.command == "weekly":
        result = feed_jobs.weekly_cme_etl(
            read_responses(spark, args.tables), read_rules(spark, args.tables), table, date, args.runs, args.alerts, args.profile
        )
    elif args.command == "reload":
        target.reload_batch(table, batches.clean_batch(read_analyses(spark, args.tables), date), date)
        result = {"status": "ok", "process_date": date}
    else:
        location = args.job or job_dir(spark, f"backfill-{args.first}-{args.last}")
        restart.restart_backfill(read_analyses(spark, args.tables), table, args.first, args.last, location)
        result = {"status": "ok", "first": args.first, "last": args.last}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
