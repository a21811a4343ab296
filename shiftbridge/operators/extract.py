"""Export extracts: the period filter, the detail join and line rendering.

The attendance extract starts from the attendance rows of an inclusive
date range and left-joins their schedule and timecard on (employee, day).
The range predicate is stated on all three tables, so it reaches every
Parquet scan; the detail tables are then joined by sort-merge (or
broadcast when adaptive execution finds a side small).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.functions import ids, values

DETAIL_JOIN_COLUMNS = [
    "employee_id",
    "attendance_date",
    "attendance_type_code",
    "scheduled_start_time",
    "scheduled_end_time",
    "start_time",
    "end_time",
    "working_minutes",
    "breaking_minutes",
    "absence_minutes",
    "over_time_minutes",
    "midnight_working_minutes",
    "over_60_over_time_minutes",
]


def _as_date(d) -> Column:
    if d is None:
        return F.lit(None).cast("date")
    if isinstance(d, (dt.date, dt.datetime)):
        d = d.isoformat()[:10]
    return F.lit(d).cast("date")


def in_period(rows: DataFrame, date_from, date_to, column: str = "attendance_date") -> DataFrame:
    """Rows whose date lies in ``[date_from, date_to]``. A NULL date, a
    NULL bound or reversed bounds give no rows."""
    return rows.where(F.col(column).between(_as_date(date_from), _as_date(date_to)))


def attendance_details(
    attendances: DataFrame, work_schedules: DataFrame, timecards: DataFrame, date_from, date_to
) -> DataFrame:
    """The attendance rows of the period with their schedule and timecard.

    Several matching detail rows give one row per combination; details
    without an attendance row do not appear.
    """
    key = schemas.DAY_KEY
    att = in_period(attendances, date_from, date_to).select(
        *key, "attendance_type_code", *schemas.ATTENDANCE_MINUTES
    )
    ws = in_period(work_schedules, date_from, date_to).select(
        *key, "scheduled_start_time", "scheduled_end_time", "breaking_minutes"
    )
    tc = in_period(timecards, date_from, date_to).select(*key, "start_time", "end_time")
    return att.join(ws, key, "left").join(tc, key, "left").select(*DETAIL_JOIN_COLUMNS)


def with_legacy_ids(rows: DataFrame, id_col: str = "employee_id") -> DataFrame:
    """Add ``id_a`` and ``id_b`` as the export writes them."""
    return rows.withColumn("id_a", ids.legacy_id_a(F.col(id_col))).withColumn("id_b", F.col(id_col))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def employee_line(strip_check_digit: bool = False) -> Column:
    """The five-field export line of an employee row."""
    id_a = ids.sender_number(F.col("employee_id")) if strip_check_digit else ids.legacy_id_a(F.col("employee_id"))
    return F.concat_ws(
        ",",
        _text(id_a),
        _text(F.col("employee_id")),
        _text(values.export_name(F.col("family_name"))),
        _text(values.export_name(F.col("given_name"))),
        _text(F.col("is_valid")),
    )


def render_employees(employees: DataFrame, strip_check_digit: bool = False) -> DataFrame:
    """``(employee_id, line)`` for every stored employee row."""
    return employees.select("employee_id", employee_line(strip_check_digit).alias("line"))


def attendance_line(strip_check_digit: bool = False) -> Column:
    """The fourteen-field export line of a joined attendance row. A NULL
    break is written 0, every other NULL as empty; nothing is escaped."""
    e = F.col("employee_id")
    id_a = ids.sender_number(e) if strip_check_digit else ids.legacy_id_a(e)
    parts = [
        _text(id_a),
        _text(e),
        _text(values.format_feed_date(F.col("attendance_date"))),
        _text(F.col("attendance_type_code")),
        *[_text(F.col(c)) for c in schemas.CLOCK_FIELDS],
        _text(F.col("working_minutes")),
        F.coalesce(F.col("breaking_minutes").cast("string"), F.lit("0")),
        *[_text(F.col(c)) for c in schemas.ATTENDANCE_MINUTES[1:]],
    ]
    return F.concat_ws(",", *parts)


def render_attendances(details: DataFrame, strip_check_digit: bool = False) -> DataFrame:
    """``(employee_id, attendance_date, line)`` for each joined row."""
    return details.select("employee_id", "attendance_date", attendance_line(strip_check_digit).alias("line"))
