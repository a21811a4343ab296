"""The export job: employee and attendance extracts as feed files.

Extract lines are rendered by built-in expressions (``operators.extract``)
and written by ``sources.sink.write_feed`` as unquoted UTF-8 text with the
header first in every part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.operators import extract
from shiftbridge.sources import sink

RUN_TS = "2024-10-08 12:30:00"


def export_paths(out_dir: str, run_ts: str | dt.datetime) -> dict[str, str]:
    """Where ``run_export`` writes each feed."""
    return {
        schemas.EMPLOYEES_FEED: f"{out_dir}/{sink.feed_file_name(schemas.EXPORT_EMPLOYEE_PREFIX, run_ts)}",
        schemas.ATTENDANCES_FEED: f"{out_dir}/{sink.feed_file_name(schemas.EXPORT_ATTENDANCE_PREFIX, run_ts)}",
    }


def run_export(
    tables: dict[str, DataFrame],
    date_from,
    date_to,
    out_dir: str,
    run_ts: str | dt.datetime = RUN_TS,
    parts: int | None = None,
    strip_check_digit: bool = False,
) -> dict[str, str]:
    """Write all employees, and the period's attendance joined to its
    schedule and timecard, as two feed files under ``out_dir``.

    ``strip_check_digit`` writes the true sender number as ID_A instead of
    the stored digits without ``H``. Returns the feed-to-path map.
    """
    paths = export_paths(out_dir, run_ts)
    emp = extract.render_employees(tables["employees"], strip_check_digit)
    sink.write_feed(emp, paths[schemas.EMPLOYEES_FEED], schemas.EMPLOYEE_HEADER, parts)
    details = extract.attendance_details(
        tables["attendances"], tables["work_schedules"], tables["timecards"], date_from, date_to
    )
    att = extract.render_attendances(details, strip_check_digit)
    sink.write_feed(att, paths[schemas.ATTENDANCES_FEED], schemas.ATTENDANCE_HEADER, parts)
    return paths


def read_export_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Data lines (headers excluded) of written export feeds."""
    out = None
    for feed, path in sorted(paths.items()):
        lines = sink.read_written_feed(spark, path).where(F.col("line_no") > 0)
        lines = lines.select(F.lit(feed).alias("feed"), "line")
        out = lines if out is None else out.unionByName(lines)
    return out


def run_month_export(
    tables: dict[str, DataFrame], out_dir: str, run_ts: str | dt.datetime = RUN_TS, parts: int | None = None
) -> str:
    """Write the attendance extract of every calendar month that holds a
    dated attendance row, one ``month=YYYY-MM`` folder per month, each
    part starting with the header. One job covers all months."""
    att = tables["attendances"].where(F.col("attendance_date").isNotNull())
    details = (
        att.select(*schemas.DAY_KEY, "attendance_type_code", *schemas.ATTENDANCE_MINUTES)
        .join(
            tables["work_schedules"].select(
                *schemas.DAY_KEY, "scheduled_start_time", "scheduled_end_time", "breaking_minutes"
            ),
            schemas.DAY_KEY,
            "left",
        )
        .join(tables["timecards"].select(*schemas.DAY_KEY, "start_time", "end_time"), schemas.DAY_KEY, "left")
        .select(*extract.DETAIL_JOIN_COLUMNS)
    )
    lines = extract.render_attendances(details).withColumn("month", F.date_format("attendance_date", "yyyy-MM"))
    path = f"{out_dir}/{sink.feed_file_name(schemas.EXPORT_ATTENDANCE_PREFIX, run_ts)}"
    sink.write_feed(lines, path, schemas.ATTENDANCE_HEADER, parts, partition_by=["month"])
    return path


def read_month_export(spark: SparkSession, path: str) -> DataFrame:
    """``(month, line)`` data lines of a month export."""
    lines = sink.read_written_feed(spark, path, name_depth=3).where(F.col("line_no") > 0)
    month = F.regexp_extract(F.col("part"), r"month=([0-9]{4}-[0-9]{2})", 1)
    return lines.select(month.alias("month"), "line")
