"""Readers for the store tables and the delivered feed-line tables.

A store root is a folder holding one Parquet table per name:
``<root>/employees.parquet``, ``<root>/attendances.parquet`` and so on,
plus the feed-line tables ``employee_feed`` and ``attendance_feed``
(one row per physical line: file_name, line_no, line). Every read uses
an explicit schema, so column pruning and filter pushdown reach the scan
and no job ever infers types.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas

FEED_TABLES = {schemas.EMPLOYEES_FEED: "employee_feed", schemas.ATTENDANCES_FEED: "attendance_feed"}


# A version of a table: the folder of each month (YYYY-MM) that an import has
# written, and of all other rows.
Parts = dict[str, str]
OTHER_ROWS = ""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One store table (``employees``, ``attendances``, ...) from ``path``."""
    return spark.read.schema(schemas.STORE_SCHEMAS[name]).parquet(path)


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def in_months(months: Iterable[str]) -> Column:
    """Whether ``attendance_date`` lies in one of the months, as comparisons that
    reach the Parquet scan."""

    def days(month: str) -> Column:
        year, number = map(int, month.split("-"))
        last = calendar.monthrange(year, number)[1]
        return F.col("attendance_date").between(F.lit(dt.date(year, number, 1)), F.lit(dt.date(year, number, last)))

    return reduce(Column.__or__, [days(m) for m in sorted(months)], F.lit(False))


def read_parts(spark: SparkSession, name: str, parts: Parts, months: Iterable[str] | None = None) -> DataFrame:
    """A version of store table ``name``, or only its rows of some ``months``.

    Rows that a month's own folder replaces are passed over in the others."""
    wanted = None if months is None else set(months)
    own = {m for m in parts if m != OTHER_ROWS}
    rows = read_table(spark, parts[OTHER_ROWS], name)
    if wanted is not None:
        rows = rows.where(in_months(wanted - own))
    elif own:
        rows = rows.where(F.col("attendance_date").isNull() | ~in_months(own))
    folders = [parts[m] for m in sorted(own if wanted is None else own & wanted)]
    return rows.unionByName(spark.read.schema(schemas.STORE_SCHEMAS[name]).parquet(*folders)) if folders else rows


def read_store_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Store table ``name`` under the store root ``root``."""
    return read_table(spark, table_path(root, name), name)


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All four store tables under ``root``."""
    return {name: read_store_table(spark, root, name) for name in schemas.STORE_TABLES}


def read_feed_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The delivered lines of one feed (``employees`` or ``attendances``)."""
    return spark.read.schema(schemas.FEED_LINES).parquet(table_path(root, FEED_TABLES[feed]))
