"""Command-line entry point, for ``spark-submit`` or ``python -m shiftbridge``.

    python -m shiftbridge import --store ROOT --out OUT_DIR \\
        --employee-feed DIR --attendance-feed DIR --batch-ts "2024-10-08 12:00:00" [--details]
    python -m shiftbridge export --store ROOT --out DIR --from 2024-05-01 --to 2024-05-31 \\
        --run-ts "2024-10-08 12:30:00" [--strip-check-digit]
    python -m shiftbridge exchange --store ROOT --out NEW_DIR --employee-feed DIR --attendance-feed DIR \\
        --batch-ts "2024-10-08 12:00:00" --from 2024-05-01 --to 2024-05-31 --run-ts "2024-10-08 12:30:00"
    python -m shiftbridge report NAME --store ROOT --out DIR

An import skips files with a wrong header; with ``--all-or-nothing``, one such
file or a missing feed fails the whole run, as it does in an exchange, which
imports, exports and prints the four table counts.

Feed arguments name folders of delivered text files (read as UTF-8, split
on LF) or, with ``--line-tables``, Parquet tables of feed lines. The
session comes from ``SparkSession.builder``, so cluster settings are taken
from ``spark-submit``; on a cluster ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shiftbridge import schemas
from shiftbridge.plans import exports, feed_reports, id_reports, jobs, loads, payroll, quality, site_reports, store_reports
from shiftbridge.session import RECOMMENDED_CONF
from shiftbridge.sources import feeds, store

REPORT_MODULES = (feed_reports, id_reports, store_reports, quality, payroll, site_reports)


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("shiftbridge")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _lines(spark: SparkSession, path: str | None, line_tables: bool):
    if path is None:
        return None
    if line_tables:
        return spark.read.schema(schemas.FEED_LINES).parquet(path)
    return feeds.read_feed_text(spark, path)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftbridge")
    sub = parser.add_subparsers(dest="command", required=True)

    imp = sub.add_parser("import", help="import delivered feeds into new store tables")
    imp.add_argument("--store", required=True, help="store root holding the current tables")
    imp.add_argument("--out", required=True, help="folder for this run's outputs (reuse it to resume)")
    imp.add_argument("--employee-feed")
    imp.add_argument("--attendance-feed")
    imp.add_argument("--line-tables", action="store_true", help="feeds are Parquet line tables")
    imp.add_argument("--batch-ts", required=True, help="UTC time stamped on inserted and updated rows")
    imp.add_argument("--details", action="store_true", help="also load work schedules and timecards")
    imp.add_argument("--strict-ids", action="store_true", help="refuse numeric IDs of more than six digits")

    imp.add_argument("--all-or-nothing", action="store_true", help="fail if a file is refused or a feed has none")

    exc = sub.add_parser("exchange", help="import both feeds, export a period and count the tables")
    for name in ("--store", "--out", "--employee-feed", "--attendance-feed", "--batch-ts", "--run-ts"):
        exc.add_argument(name, required=True)
    exc.add_argument("--from", dest="date_from", required=True)
    exc.add_argument("--to", dest="date_to", required=True)
    exc.add_argument("--line-tables", action="store_true", help="feeds are Parquet line tables")

    exp = sub.add_parser("export", help="write the employee and attendance export files")
    exp.add_argument("--store", required=True)
    exp.add_argument("--out", required=True)
    exp.add_argument("--from", dest="date_from", required=True)
    exp.add_argument("--to", dest="date_to", required=True)
    exp.add_argument("--run-ts", required=True, help="time used in the file names")
    exp.add_argument("--parts", type=int)
    exp.add_argument("--strip-check-digit", action="store_true")

    rep = sub.add_parser("report", help="write a named report as Parquet")
    rep.add_argument("name")
    rep.add_argument("--store", required=True)
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session()
    feed_lines = {}
    if args.command in ("import", "exchange"):
        feed_lines = {
            schemas.EMPLOYEES_FEED: _lines(spark, args.employee_feed, args.line_tables),
            schemas.ATTENDANCES_FEED: _lines(spark, args.attendance_feed, args.line_tables),
        }
        if args.command == "exchange" or args.all_or_nothing:
            loads.check_deliveries(feed_lines)
    if args.command == "import":
        published = loads.run_import(
            spark,
            loads.store_table_paths(args.store),
            feed_lines[schemas.EMPLOYEES_FEED],
            feed_lines[schemas.ATTENDANCES_FEED],
            args.out,
            args.batch_ts,
            details=args.details,
            strict_ids=args.strict_ids,
        )
        for name, parts in sorted(published.items()):
            for month, path in sorted(parts.items()):
                print("\t".join(filter(None, (name, month, path))))
    elif args.command == "exchange":
        counts = jobs.exchange(spark, args.store, feed_lines, args.out, args.date_from, args.date_to, args.batch_ts, args.run_ts)
        for row in counts.collect():
            print(f"{row['table_name']}\t{row['row_count']}")
    elif args.command == "export":
        tables = store.read_store(spark, args.store)
        paths = exports.run_export(
            tables, args.date_from, args.date_to, args.out, args.run_ts, args.parts, args.strip_check_digit
        )
        for feed, path in sorted(paths.items()):
            print(f"{feed}\t{path}")
    else:
        _report(args.name)(spark, args.store).write.parquet(args.out)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
