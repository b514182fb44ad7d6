"""Command line: ``spark-submit -m skyfold <command> ...`` or ``python -m skyfold <command> ...``.

Commands:

* ``scheduled-run TABLES WAREHOUSE [--run-id ID] [--as-of DATE]``: both
  extracts, facts appended, the three reports refreshed; prints the counts.
* ``extract FEED TABLES ROOT [--run-id ID]``: one feed's extract and rejects.
* ``refresh TABLES REPORT [--as-of DATE]``: refresh the daily-average report.
* ``ingest TABLES STATE``: the next increment of the observation extract.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skyfold")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("scheduled-run")
    p.add_argument("tables")
    p.add_argument("warehouse")
    p.add_argument("--run-id")
    p.add_argument("--as-of")
    p = sub.add_parser("extract")
    p.add_argument("feed", choices=["current_weather", "forecast"])
    p.add_argument("tables")
    p.add_argument("root")
    p.add_argument("--run-id")
    p = sub.add_parser("refresh")
    p.add_argument("tables")
    p.add_argument("report")
    p.add_argument("--as-of")
    p = sub.add_parser("ingest")
    p.add_argument("tables")
    p.add_argument("state")
    args = parser.parse_args(argv)

    from skyfold.plans import jobs
    from skyfold.sources.tables import responses

    spark = SparkSession.builder.appName(f"skyfold {args.command}").getOrCreate()
    if args.command == "scheduled-run":
        jobs.scheduled_run(spark, args.tables, args.warehouse, args.run_id, args.as_of).show(truncate=False)
    elif args.command == "extract":
        out = jobs.run_extract(spark, responses(spark, args.tables), args.feed, args.root, args.run_id or jobs.new_run_id())
        print(out.extract_path, out.rejects_path)
    elif args.command == "refresh":
        jobs.refresh_daily_reports(spark, args.tables, args.report, args.as_of)
    elif args.command == "ingest":
        print(jobs.ingest_new_responses(spark, responses(spark, args.tables), args.state).count(), "rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
