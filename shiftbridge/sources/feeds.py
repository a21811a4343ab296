"""Delivered feed files: line scanning, header checks and field splitting.

A feed arrives as UTF-8 text files, comma separated and never quoted, in
site folders named ``site_NNN/hr_<feed>_YYYYMMDDHHMI.csv``. The stamp in
the name is the delivery time and fixes the delivery order (stamp, then
file name, then line number).

Lines are kept as a ``(feed, file_name, line_no, line)`` table; line 0
is the header. Headers are checked first, giving a small table with one row
per delivered file. Once that is written and its size known, the data lines of
accepted files are read by a join that broadcasts it, so no data line is
shuffled to check a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge import schemas

HEADERS = {schemas.EMPLOYEES_FEED: schemas.EMPLOYEE_HEADER, schemas.ATTENDANCES_FEED: schemas.ATTENDANCE_HEADER}
FIELD_COUNTS = {
    schemas.EMPLOYEES_FEED: len(schemas.EMPLOYEE_FIELDS),
    schemas.ATTENDANCES_FEED: len(schemas.ATTENDANCE_FIELDS),
}

# A file's number and a line's number in it share one 64-bit number.
LINE_BITS = 32

_STAMP = r"([0-9]{12})\.csv\z"


# --------------------------------------------------------------------------
# File-name facts
# --------------------------------------------------------------------------


def delivery_stamp(file_name: Column) -> Column:
    """The 12-digit ``YYYYMMDDHHMI`` stamp before ``.csv``, or NULL."""
    return F.nullif(F.regexp_extract(file_name, _STAMP, 1), F.lit(""))


def delivered_at(file_name: Column) -> Column:
    """The delivery stamp as a UTC timestamp."""
    s = delivery_stamp(file_name)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    return F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0), F.lit("UTC")
    )


def delivery_day(file_name: Column) -> Column:
    """Calendar day of the delivery stamp."""
    return F.try_to_date(F.substring(delivery_stamp(file_name), 1, 8), "yyyyMMdd")


def site(file_name: Column) -> Column:
    """The folder part of the file name, before the first slash."""
    return F.substring_index(file_name, "/", 1)


def delivery_order(file_name: Column, line_no: Column) -> Column:
    """Sortable struct giving the delivery order of a line."""
    return F.struct(
        delivery_stamp(file_name).alias("stamp"),
        file_name.alias("file_name"),
        line_no.alias("line_no"),
    )


# --------------------------------------------------------------------------
# Reading lines
# --------------------------------------------------------------------------


def read_feed_text(spark: SparkSession, path: str, name_depth: int = 2, glob: str = "*.csv") -> DataFrame:
    """Read a folder of feed files as ``(file_name, line_no, line)``.

    Files are read as UTF-8 text split on LF only, so a CR stays at the end
    of its line (``clean_line`` removes it) and a lone CR never splits a
    line. ``file_name`` keeps the last ``name_depth`` path segments
    (``site_000/hr_...csv``); only files matching ``glob`` are read. Line numbers follow file order: the reader
    numbers rows within each input split, and a small per-split table adds
    the line counts of the earlier splits of the same file, so no file is
    ever funnelled through a single task.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(splits, ["_path", "_block"]).select(
        F.substring_index(F.col("_path"), "/", -name_depth).alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first")).cast("long").alias("line_no"),
        "line",
    )


def clean_line(line: Column, line_no: Column) -> Column:
    """Remove trailing CR/LF characters, and one leading BOM on the header."""
    stripped = F.regexp_replace(line, r"[\r\n]+\z", "")
    return F.when(line_no == 0, F.regexp_replace(stripped, "^\ufeff", "")).otherwise(stripped)


def scan_feeds(employee_lines: DataFrame | None, attendance_lines: DataFrame | None) -> DataFrame:
    """Both feeds as one ``(feed, file_name, line_no, line)`` table of
    cleaned lines, one row per delivered line."""
    parts = []
    for feed, lines in ((schemas.EMPLOYEES_FEED, employee_lines), (schemas.ATTENDANCES_FEED, attendance_lines)):
        if lines is None:
            continue
        parts.append(
            lines.select(
                F.lit(feed).alias("feed"),
                "file_name",
                "line_no",
                clean_line(F.col("line"), F.col("line_no")).alias("line"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expected_header(feed: Column) -> Column:
    expr = None
    for name, header in HEADERS.items():
        expr = (F.when(feed == name, F.lit(header)) if expr is None else expr.when(feed == name, F.lit(header)))
    return expr


# --------------------------------------------------------------------------
# Header check and accepted files
# --------------------------------------------------------------------------


def check_headers(lines: DataFrame) -> DataFrame:
    """One row per ``(feed, file_name)``: whether line 0 is the expected
    header, and the number of data lines. A file without line 0 is refused.

    Each line is compared where it is read, so the aggregate only sums
    small integers: it runs as a hash aggregate, combined map-side, at a
    cost of one small row per file and task.
    """
    is_head = F.col("line_no") == 0
    good = is_head & (F.col("line") == expected_header(F.col("feed")))
    per_file = lines.groupBy("feed", "file_name").agg(
        F.max(F.when(good, F.lit(1)).otherwise(F.lit(0))).alias("_ok"),
        F.count_if(F.col("line_no") > 0).alias("data_lines"),
    )
    return per_file.select("feed", "file_name", (F.col("_ok") == 1).alias("header_ok"), "data_lines")


def number_files(files: DataFrame) -> DataFrame:
    """Add ``file_no``, a file's place in the delivery order of its feed, to a
    table of one row per ``(feed, file_name)``."""
    order = Window.partitionBy("feed").orderBy(delivery_stamp(F.col("file_name")), "file_name")
    return files.withColumn("file_no", F.row_number().over(order))


def accepted_data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines (``line_no > 0``) of files whose header is accepted, with
    ``delivery_no``, one number that puts all lines of a feed in delivery order.

    ``files`` is the checked and numbered file table. It should be read from
    storage: the planner then knows that it is small and broadcasts it. Beyond
    the session's broadcast limit, the lines are shuffled by file instead.
    """
    ok_files = files.where("header_ok").select("feed", "file_name", "file_no")
    delivery_no = F.shiftleft(F.col("file_no").cast("long"), LINE_BITS) + F.col("line_no")
    return lines.where(F.col("line_no") > 0).join(ok_files, ["feed", "file_name"]).withColumn("delivery_no", delivery_no).drop("file_no")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``pieces`` (the line split at every comma, kept as text) and
    ``n_fields`` (commas plus one). Quotes are ordinary data."""
    pieces = F.split(F.col("line"), ",", -1)
    return lines.withColumn("pieces", pieces).withColumn("n_fields", F.size("pieces"))


def fields_array() -> Column:
    """All pieces with empty ones as NULL (for reports that return them)."""
    return F.transform(F.col("pieces"), lambda x: F.nullif(x, F.lit("")))


def field(n: int) -> Column:
    """Field ``n`` (1-based); NULL when missing or empty."""
    return F.nullif(F.get(F.col("pieces"), n - 1), F.lit(""))
