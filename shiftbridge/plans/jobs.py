"""Ready-made runs of the import and export jobs over a store root.

Each function takes a session and a store root holding the four store
tables and both feed-line tables, writes its outputs to a new folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``)
and returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.operators import extract, merge
from shiftbridge.plans import exports, loads
from shiftbridge.plans.common import FeedLines
from shiftbridge.plans.store_reports import EXPORT_FROM, EXPORT_TO
from shiftbridge.session import new_work_dir, run_folder, shuffled_if_large, written
from shiftbridge.sources import feeds, sink, store

BATCH_TS = loads.BATCH_TS
RUN_TS = exports.RUN_TS
CHANGED_SINCE = "2024-06-01 00:00:00"
SINGLE_DELIVERY_SITE = "site_000"


def _feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return store.read_feed_lines(spark, root, feed)


def _import(spark: SparkSession, root: str, job: str, **kw) -> dict[str, store.Parts]:
    lines = kw.pop("lines", None) or {
        schemas.EMPLOYEES_FEED: _feed(spark, root, schemas.EMPLOYEES_FEED),
        schemas.ATTENDANCES_FEED: _feed(spark, root, schemas.ATTENDANCES_FEED),
    }
    out_dir = kw.pop("out_dir", None) or new_work_dir(spark, job)
    return loads.run_import(
        spark,
        loads.store_table_paths(root),
        lines.get(schemas.EMPLOYEES_FEED),
        lines.get(schemas.ATTENDANCES_FEED),
        out_dir,
        kw.pop("batch_ts", BATCH_TS),
        **kw,
    )


def upsert_employees(spark: SparkSession, root: str) -> DataFrame:
    """The employee master after merging the employee feed."""
    paths = _import(
        spark, root, "upsert_employees",
        lines={schemas.EMPLOYEES_FEED: _feed(spark, root, schemas.EMPLOYEES_FEED)},
        only=["employees"],
    )
    return loads.read_published(spark, paths, "employees")


def _day_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    paths = _import(
        spark, root, f"upsert_{name}",
        lines={schemas.ATTENDANCES_FEED: _feed(spark, root, schemas.ATTENDANCES_FEED)},
        only=[name],
        details=True,
    )
    return loads.read_published(spark, paths, name)


def upsert_attendances(spark: SparkSession, root: str) -> DataFrame:
    """The attendance table after merging the attendance feed."""
    return _day_table(spark, root, "attendances")


def upsert_work_schedules(spark: SparkSession, root: str) -> DataFrame:
    """The work schedule table after merging the feed's schedule part."""
    return _day_table(spark, root, "work_schedules")


def upsert_timecards(spark: SparkSession, root: str) -> DataFrame:
    """The timecard table after merging the feed's clock-in/out part."""
    return _day_table(spark, root, "timecards")


def multi_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Change log of one parsed attendance batch sent to the three daily
    tables (the feed is parsed once and kept for all three merges)."""
    paths = _import(
        spark, root, "multi_table_upsert",
        lines={schemas.ATTENDANCES_FEED: _feed(spark, root, schemas.ATTENDANCES_FEED)},
        only=["attendances", "work_schedules", "timecards"],
        details=True,
    )
    return loads.change_log(spark, paths)


def import_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Change log of a full import with details off: employees and
    attendances merged, schedules and timecards left as they are."""
    return loads.change_log(spark, _import(spark, root, "import_feeds"))


def import_feeds_with_details(spark: SparkSession, root: str) -> DataFrame:
    """The timecard table after a full import with details on."""
    paths = _import(spark, root, "import_feeds_with_details", details=True)
    return loads.read_published(spark, paths, "timecards")


def latest_files(lines: DataFrame, site_name: str) -> DataFrame:
    """The file with the latest delivery stamp of ``site_name``."""
    files = lines.select("file_name").where(feeds.site(F.col("file_name")) == site_name).distinct()
    return files.orderBy(feeds.delivery_stamp(F.col("file_name")).desc(), F.col("file_name").desc()).limit(1)


def import_one_delivery(spark: SparkSession, root: str, site_name: str = SINGLE_DELIVERY_SITE) -> DataFrame:
    """Import the latest employee file and the latest attendance file of
    one site as a single unit. If either is refused, nothing changes and
    the change log is empty."""
    lines = {}
    for feed in (schemas.EMPLOYEES_FEED, schemas.ATTENDANCES_FEED):
        all_lines = _feed(spark, root, feed)
        lines[feed] = all_lines.join(latest_files(all_lines, site_name), "file_name", "left_semi")
    try:
        loads.check_deliveries(lines)
    except loads.FeedRefused:
        return spark.createDataFrame([], schemas.CHANGE_LOG)
    return loads.change_log(spark, _import(spark, root, "import_one_delivery", lines=lines))


def import_restart(spark: SparkSession, root: str) -> DataFrame:
    """An import stopped after its first table write and started again on
    the same folder; returns the attendance table it publishes."""
    out_dir = new_work_dir(spark, "import_restart")
    try:
        _import(spark, root, "import_restart", out_dir=out_dir, stop_after="employees")
    except loads.ImportStopped:
        pass
    paths = _import(spark, root, "import_restart", out_dir=out_dir)
    return loads.read_published(spark, paths, "attendances")


def upsert_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and untouched per table by a full import
    with details. The feed is parsed and each batch worked out and written once;
    the merges are only counted."""
    fl = FeedLines.from_root(spark, root)
    ts = loads.utc_ts(BATCH_TS)
    batches = {"employees": loads.employee_batch(fl), **loads.attendance_batches(written(fl.attendances, "parsed_attendances"))}
    out = None
    for name in schemas.STORE_TABLES:
        batch = shuffled_if_large(written(batches[name], f"batch_{name}"))
        merged = loads.merge_table(name, store.read_store_table(spark, root, name), batch, ts)
        c = merge.change_counts(merged, name)
        out = c if out is None else out.unionByName(c)
    return out


@dataclass(frozen=True)
class ExchangeCall:
    """The two files of an exchange, the exported period and the run's times."""

    employee_file: str
    attendance_file: str
    date_from: str
    date_to: str
    batch_ts: str
    run_ts: str


def exchange_files(
    spark: SparkSession, tables: dict[str, store.Parts], lines: dict[str, DataFrame], call: ExchangeCall, out_dir: str
) -> tuple[dict[str, store.Parts], dict[str, str], DataFrame]:
    """Import just the two files of ``call`` into the store version ``tables``,
    export its period and count the tables.

    Returns the new store version, the paths of the export files and the counts.
    Raises ``FeedRefused``, naming the file, before anything is written if one is
    missing or has a wrong header."""
    names = {schemas.EMPLOYEES_FEED: call.employee_file, schemas.ATTENDANCES_FEED: call.attendance_file}
    chosen = {feed: lines[feed].where(F.col("file_name") == name) for feed, name in names.items()}
    loads.check_deliveries(chosen, names)
    published = loads.run_import(
        spark, tables, chosen[schemas.EMPLOYEES_FEED], chosen[schemas.ATTENDANCES_FEED], f"{out_dir}/import", call.batch_ts
    )
    new = {n: loads.read_published(spark, published, n) for n in schemas.STORE_TABLES}
    exported = exports.run_export(new, call.date_from, call.date_to, f"{out_dir}/export", call.run_ts)
    return {n: published[n] for n in schemas.STORE_TABLES}, exported, _row_counts(new)


NAMED_CALLS = (
    ExchangeCall(
        "site_000/hr_employees_202407020718.csv", "site_000/hr_attendances_202407290623.csv",
        "2024-06-01", "2024-07-31", "2024-10-08 12:00:00", "2024-10-08 12:30:00",
    ),
    ExchangeCall(
        "site_000/hr_employees_202408020731.csv", "site_000/hr_attendances_202407300823.csv",
        "2024-06-01", "2024-07-31", "2024-10-08 13:00:00", "2024-10-08 13:30:00",
    ),
)


def exchange_named_files(spark: SparkSession, root: str, calls: Sequence[ExchangeCall] = NAMED_CALLS) -> DataFrame:
    """Exchanges run in turn on one store, each on the version that the last
    successful one left; returns every exported line with its call's number. A
    refused call changes nothing, leaves no file and has no lines."""
    tables = loads.store_table_paths(root)
    lines = {feed: _feed(spark, root, feed) for feed in (schemas.EMPLOYEES_FEED, schemas.ATTENDANCES_FEED)}
    found = spark.createDataFrame([], "call int, feed string, line string")
    for number, call in enumerate(calls, start=1):
        try:
            with run_folder(spark, "exchange_named_files") as work:
                tables, exported, counts = exchange_files(spark, tables, lines, call, work)
                counts.write.parquet(f"{work}/table_counts")
        except loads.FeedRefused:
            continue
        found = found.unionByName(exports.read_export_lines(spark, exported).withColumn("call", F.lit(number)))
    return found


FIRST_RUN_UNTIL = "2024-07-01 00:00:00"


def import_delta_report(spark: SparkSession, root: str, until: str = FIRST_RUN_UNTIL) -> DataFrame:
    """What two imports in turn changed in employees and attendances, read from
    the store versions before and after each: first the files delivered up to
    ``until``, then the later ones."""
    versions = [loads.store_table_paths(root)]
    out = None
    early = feeds.delivered_at(F.col("file_name")) <= loads.utc_ts(until)
    for run, (chosen, batch_ts) in enumerate(((early, until), (~early, BATCH_TS)), start=1):
        lines = [_feed(spark, root, feed).where(chosen) for feed in (schemas.EMPLOYEES_FEED, schemas.ATTENDANCES_FEED)]
        versions.append(loads.run_import(spark, versions[-1], *lines, new_work_dir(spark, "import_delta_report"), batch_ts))
        for name in ("employees", "attendances"):
            diff = loads.version_diff(spark, *versions[-2:], name).select(F.lit(run).alias("run"), "*")
            out = diff if out is None else out.unionByName(diff)
    return out


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in schemas.STORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def exchange(
    spark: SparkSession,
    root: str,
    lines: dict[str, DataFrame],
    out_dir: str,
    date_from: str = EXPORT_FROM,
    date_to: str = EXPORT_TO,
    batch_ts: str = BATCH_TS,
    run_ts: str = RUN_TS,
) -> DataFrame:
    """Import both feeds, export the period from the imported tables, and
    count the four tables. A failed import writes no export."""
    paths = _import(spark, root, "exchange", lines=lines, out_dir=f"{out_dir}/import", batch_ts=batch_ts)
    tables = {n: loads.read_published(spark, paths, n) for n in schemas.STORE_TABLES}
    exports.run_export(tables, date_from, date_to, f"{out_dir}/export", run_ts)
    return _row_counts(tables)


def exchange_run(spark: SparkSession, root: str) -> DataFrame:
    """The exchange of May 2024 over the store's own feeds; a run that fails
    leaves nothing behind."""
    lines = {feed: _feed(spark, root, feed) for feed in (schemas.EMPLOYEES_FEED, schemas.ATTENDANCES_FEED)}
    with run_folder(spark, "exchange_run") as work:
        return exchange(spark, root, lines, work)


def export_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Write the May 2024 export files and return their data lines."""
    paths = exports.run_export(
        store.read_store(spark, root), EXPORT_FROM, EXPORT_TO, new_work_dir(spark, "export_feeds"), RUN_TS
    )
    return exports.read_export_lines(spark, paths)


def feed_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the employee extract as a feed file and read every written
    line back with its part and line number."""
    lines = extract.render_employees(store.read_store_table(spark, root, "employees"))
    path = f"{new_work_dir(spark, 'feed_sink')}/{sink.feed_file_name(schemas.EXPORT_EMPLOYEE_PREFIX, RUN_TS)}"
    sink.write_feed(lines, path, schemas.EMPLOYEE_HEADER)
    return sink.read_written_feed(spark, path)


def export_month_folders(spark: SparkSession, root: str) -> DataFrame:
    """Write one attendance extract per calendar month; return the lines."""
    path = exports.run_month_export(store.read_store(spark, root), new_work_dir(spark, "export_month_folders"))
    return exports.read_month_export(spark, path)


def export_changed_since(spark: SparkSession, root: str, since: str = CHANGED_SINCE) -> DataFrame:
    """Employees inserted or updated at or after ``since``, written as an
    employee extract for an incremental refresh."""
    emp = store.read_store_table(spark, root, "employees").where(F.col("last_update_date") >= loads.utc_ts(since))
    lines = extract.render_employees(emp)
    path = f"{new_work_dir(spark, 'export_changed_since')}/{sink.feed_file_name(schemas.EXPORT_EMPLOYEE_PREFIX, RUN_TS)}"
    sink.write_feed(lines, path, schemas.EMPLOYEE_HEADER)
    return lines


def replay_deliveries_stepwise(spark: SparkSession, root: str) -> DataFrame:
    """Apply accepted files one at a time in delivery order, each as its
    own import (batch time = its delivery stamp) into the tables the
    previous step published; one row of table sizes per step."""
    from shiftbridge.plans.replay import replay_deliveries

    return replay_deliveries(spark, root, new_work_dir(spark, "replay_deliveries_stepwise"))
