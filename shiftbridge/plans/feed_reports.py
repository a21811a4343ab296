"""Reports over the delivered feeds: scanning, validation, profiling,
delivery order and the per-key history of what the sender said.

Each function takes a session and a store root holding the feed-line
tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.functions import values
from shiftbridge.operators import ingest, merge
from shiftbridge.plans.common import FeedLines
from shiftbridge.operators.extract import in_period
from shiftbridge.session import written
from shiftbridge.sources import feeds, store
from shiftbridge.sources.feeds import field

HOT_KEYS = 20
AS_OF = "2024-07-01 00:00:00"
GAP_FROM, GAP_TO = "2024-01-01", "2024-06-30"
VALUE_COLUMNS = ["attendance_type_code", *schemas.CLOCK_FIELDS, *schemas.DURATION_FIELDS]
COMPARED_COLUMNS = ["attendance_type_code", *schemas.ATTENDANCE_MINUTES]
SUPERSEDED_COLUMNS = ["attendance_type_code", *schemas.DURATION_FIELDS]


def _fl(spark: SparkSession, root: str) -> FeedLines:
    return FeedLines.from_root(spark, root)


# ---------------------------------------------------------------- files


def feed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line of both feeds with line endings (and a header
    BOM) removed."""
    return _fl(spark, root).scanned


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: is its header the expected one, and how many
    data lines follow it."""
    return _fl(spark, root).headers.select("feed", "file_name", "header_ok", "data_lines")


def feed_split(spark: SparkSession, root: str) -> DataFrame:
    """Positional fields of every data line of accepted files."""
    split = _fl(spark, root).split
    return split.select("feed", "file_name", "line_no", feeds.fields_array().alias("fields"), "n_fields")


def feed_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data lines read per file; a refused file is never read (0)."""
    h = _fl(spark, root).headers
    return h.select(
        "feed", "file_name", F.when(F.col("header_ok"), F.col("data_lines")).otherwise(F.lit(0)).alias("lines_read")
    )


def feed_delivery_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file with site, delivery time, header verdict, BOM,
    CRLF and blank-line facts, from one pass over the raw lines."""
    fl = _fl(spark, root)
    raw = None
    for feed, lines in ((schemas.EMPLOYEES_FEED, fl.employee_lines), (schemas.ATTENDANCES_FEED, fl.attendance_lines)):
        r = lines.select(F.lit(feed).alias("feed"), "file_name", "line_no", "line")
        raw = r if raw is None else raw.unionByName(r)
    clean = feeds.clean_line(F.col("line"), F.col("line_no"))
    is_data = F.col("line_no") > 0
    head = F.col("line_no") == 0
    good = head & (clean == feeds.expected_header(F.col("feed")))
    per_file = raw.groupBy("feed", "file_name").agg(
        F.max(F.when(good, F.lit(1)).otherwise(F.lit(0))).alias("_ok"),
        F.max(F.when(head & F.col("line").startswith("\ufeff"), F.lit(1)).otherwise(F.lit(0))).alias("_bom"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (F.trim(clean) == "")).alias("blank_lines"),
    )
    return per_file.select(
        "feed",
        "file_name",
        feeds.site(F.col("file_name")).alias("site"),
        feeds.delivered_at(F.col("file_name")).alias("delivered_at"),
        (F.col("_ok") == 1).alias("header_ok"),
        (F.col("_bom") == 1).alias("has_bom"),
        "crlf_lines",
        "data_lines",
        "blank_lines",
    )


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines delivered more than once within a feed, in one file or
    across resent files, with the first delivery of each."""
    lines = _fl(spark, root).scanned.where((F.col("line_no") > 0) & (F.trim("line") != ""))
    first = F.min(feeds.delivery_order(F.col("file_name"), F.col("line_no"))).alias("first")
    grouped = lines.groupBy("feed", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("file_name").alias("files"), first
    )
    return grouped.where(F.col("copies") >= 2).select(
        "feed",
        "line",
        "copies",
        "files",
        F.col("first.file_name").alias("first_file"),
        F.col("first.line_no").alias("first_line_no"),
    )


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Presence, emptiness, distinct values and length of every
    positional field of each feed (accepted files only)."""
    split = _fl(spark, root).split
    expected = feeds.FIELD_COUNTS
    limit = F.when(F.col("feed") == schemas.EMPLOYEES_FEED, expected[schemas.EMPLOYEES_FEED]).otherwise(
        expected[schemas.ATTENDANCES_FEED]
    )
    pieces = split.select("feed", limit.alias("_limit"), F.posexplode("pieces").alias("pos", "piece"))
    pieces = pieces.where(F.col("pos") < F.col("_limit")).withColumn("piece", F.nullif("piece", F.lit("")))
    return pieces.groupBy("feed", (F.col("pos") + 1).cast("int").alias("field_no")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("piece").isNull()).alias("empty"),
        F.countDistinct("piece").alias("distinct_values"),
        F.max(F.length("piece")).cast("int").alias("max_chars"),
    )


# ---------------------------------------------------------------- validation


def reject_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of an accepted file that cannot be loaded, with
    the first reason that applies, as the rejects table that this run writes."""
    return written(_fl(spark, root).rejects, "rejects")


def parse_employees(spark: SparkSession, root: str) -> DataFrame:
    """Typed employee rows of the accepted employee-feed lines."""
    return _fl(spark, root).employees.drop("delivery_no")


def parse_attendances(spark: SparkSession, root: str) -> DataFrame:
    """Typed attendance, schedule and timecard values of accepted lines."""
    return _fl(spark, root).attendances.drop("delivery_no")


def drop_keyless(spark: SparkSession, root: str) -> DataFrame:
    """Attendance lines without an employee ID, which never load."""
    return ingest.keyless_lines(_fl(spark, root).split)


def default_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The six durations of attendance lines: empty is 0, junk NULL."""
    split = _fl(spark, root).feed_split(schemas.ATTENDANCES_FEED)
    return ingest.duration_values(split.where(F.col("n_fields") >= 14))


def feed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed date text, parsed and formatted back."""
    split = _fl(spark, root).feed_split(schemas.ATTENDANCES_FEED).where(F.col("n_fields") >= 3)
    counts = split.where(field(3).isNotNull()).groupBy(field(3).alias("date_text")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    d = values.feed_date(F.col("date_text"))
    return counts.select("date_text", d.alias("attendance_date"), values.format_feed_date(d).alias("formatted"), "lines")


def minutes_to_clock(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct minute text of the four clock fields as HH:MM."""
    split = _fl(spark, root).feed_split(schemas.ATTENDANCES_FEED)
    texts = split.select(F.explode(F.array(*[field(n) for n in (5, 6, 7, 8)])).alias("minutes_text"))
    distinct = texts.where(F.col("minutes_text").isNotNull()).distinct()
    return distinct.select("minutes_text", values.minutes_to_clock(F.col("minutes_text")).alias("clock_text"))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines per file and reason, with their share of the file."""
    fl = _fl(spark, root)
    counts = fl.rejects.groupBy("feed", "file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
    read = fl.headers.where("header_ok").select("feed", "file_name", "data_lines")
    return counts.join(read, ["feed", "file_name"]).select(
        "feed", "file_name", "reason", "lines", (F.col("lines") / F.col("data_lines")).alias("share")
    )


def import_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: lines read, accepted and rejected, keyless
    lines, and whether the file was refused."""
    fl = _fl(spark, root)
    rej = fl.rejects.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("_rejected"), F.count_if(F.col("reason") == "missing_id").alias("_keyless")
    )
    h = fl.headers.join(rej, ["feed", "file_name"], "left")
    ok = F.col("header_ok")
    read = F.when(ok, F.col("data_lines")).otherwise(F.lit(0))
    rejected = F.when(ok, F.coalesce(F.col("_rejected"), F.lit(0))).otherwise(F.lit(0))
    keyless = F.when(ok & (F.col("feed") == schemas.ATTENDANCES_FEED), F.coalesce(F.col("_keyless"), F.lit(0)))
    return h.select(
        "feed",
        "file_name",
        "header_ok",
        read.cast("long").alias("lines_read"),
        (read - rejected).cast("long").alias("accepted"),
        rejected.cast("long").alias("rejected"),
        F.coalesce(keyless, F.lit(0)).cast("long").alias("keyless"),
    )


def refused_file_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Per refused file, how many of its lines later accepted files delivered
    again, how many are missing, and the file that holds most of them.

    Accepted lines only meet the refused ones if their texts are equal, and each
    file's repeats of a text are counted before."""
    fl = _fl(spark, root)
    texts = fl.scanned.where((F.col("line_no") > 0) & (F.trim("line") != "")).join(fl.files, ["feed", "file_name"])
    refused = texts.where("NOT header_ok").groupBy("feed", "file_name", "file_no", "line").agg(F.count(F.lit(1)).alias("n"))
    refused = written(refused, "refused_lines")
    again = texts.where("header_ok").join(refused.select("feed", "line").distinct(), ["feed", "line"], "left_semi")
    again = again.select("feed", "line", F.col("file_no").alias("later_no"), F.col("file_name").alias("later")).distinct()
    found = written(refused.join(again, ["feed", "line"]).where("later_no > file_no"), "recovered_lines")
    per_file = found.groupBy("feed", "file_name", "later", "later_no").agg(F.sum("n").alias("held"))
    best = per_file.groupBy("feed", "file_name").agg(F.max_by("later", F.struct("held", -F.col("later_no"))).alias("resent_in"))
    recovered = found.groupBy("feed", "file_name", "line").agg(F.max("n").alias("n")).groupBy("feed", "file_name").agg(F.sum("n").alias("recovered"))
    lines = refused.groupBy("feed", "file_name").agg(F.sum("n").alias("lines"))
    key, n = ["feed", "file_name"], F.coalesce("recovered", F.lit(0))
    files = fl.files.where("NOT header_ok").select(*key).join(lines, key, "left").join(recovered, key, "left").join(best, key, "left")
    lines = F.coalesce("lines", F.lit(0))
    return files.select(*key, lines.alias("lines"), n.alias("recovered"), (lines - n).alias("missing"), "resent_in")


# ---------------------------------------------------------------- delivery order


def last_write_wins(spark: SparkSession, root: str) -> DataFrame:
    """Per employee and day, the last accepted attendance line in
    delivery order, and how many accepted lines the key had."""
    fl = _fl(spark, root).only(schemas.ATTENDANCES_FEED)
    last = merge.last_lines(fl.attendances, schemas.DAY_KEY)
    place = last.select(
        *schemas.DAY_KEY,
        F.shiftright("delivery_no", feeds.LINE_BITS).cast("int").alias("file_no"),
        F.col("delivery_no").bitwiseAND((1 << feeds.LINE_BITS) - 1).alias("line_no"),
        "lines",
    )
    return place.join(fl.files.select("file_no", "file_name"), "file_no").select(*schemas.DAY_KEY, "file_name", "line_no", "lines")


def superseded_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted attendance lines overwritten by a later line of the same
    key, and whether the winner carried the same type code and six
    durations (clock fields are not compared)."""
    parsed = _fl(spark, root).attendances
    winners = merge.latest_per_key(parsed, schemas.DAY_KEY, SUPERSEDED_COLUMNS).select(
        *schemas.DAY_KEY,
        F.col("file_name").alias("winner_file"),
        F.col("line_no").alias("winner_line_no"),
        *[F.col(c).alias(f"_w_{c}") for c in SUPERSEDED_COLUMNS],
    )
    j = parsed.join(winners, schemas.DAY_KEY)
    lost = j.where(~((F.col("file_name") == F.col("winner_file")) & (F.col("line_no") == F.col("winner_line_no"))))
    same = F.lit(True)
    for c in SUPERSEDED_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return lost.select(
        "file_name", "line_no", *schemas.DAY_KEY, "winner_file", "winner_line_no", same.alias("same_values")
    )


def attendance_feed_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """What the attendance feed said per employee and day, counting only
    files delivered at or before ``as_of`` (UTC)."""
    parsed = _fl(spark, root).attendances
    cutoff = F.lit(as_of.replace(" ", "T") + "Z").cast("timestamp")
    known = parsed.where(feeds.delivered_at(F.col("file_name")) <= cutoff)
    cols = ["attendance_type_code", "working_minutes", "over_time_minutes"]
    w = merge.latest_per_key(known, schemas.DAY_KEY, cols)
    return w.select(*schemas.DAY_KEY, *cols, "file_name")


def detail_presence_filter(spark: SparkSession, root: str) -> DataFrame:
    """Accepted attendance lines that carry a schedule, and those that
    carry a timecard (a start or end clock present)."""
    p = ingest.with_detail_presence(_fl(spark, root).attendances)
    carried = F.array_compact(F.array(F.when(F.col("has_schedule"), "work_schedules"), F.when(F.col("has_timecard"), "timecards")))
    return p.select(F.explode(carried).alias("detail"), "file_name", "line_no")


def delivery_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many weeks after its date each accepted line was delivered,
    per file (negative when dated after delivery)."""
    parsed = _fl(spark, root).attendances
    lag = F.datediff(feeds.delivery_day(F.col("file_name")), F.col("attendance_date"))
    return parsed.groupBy("file_name", F.floor(lag / 7).cast("int").alias("lag_weeks")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Employee-days sent more than once, and how many versions.

    Lines equal in file and values are counted first, so only one row for each
    of them is told apart by file and by version."""
    parsed = _fl(spark, root).attendances
    counted = parsed.groupBy(*schemas.DAY_KEY, "file_name", *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    version = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    g = counted.groupBy(*schemas.DAY_KEY).agg(
        F.sum("n").alias("lines"), F.size(F.collect_set("file_name")).cast("long").alias("files"),
        F.size(F.collect_set(version)).cast("long").alias("versions"),
    )
    return g.where(F.col("lines") >= 2)


def hot_key_profile(spark: SparkSession, root: str, k: int = HOT_KEYS) -> DataFrame:
    """The ``k`` employee IDs with most accepted attendance lines, such as
    shared pool accounts, with their share, days and peak lines per day.

    Per-day counts are combined map-side before any shuffle, so a hot ID
    never lands in one task as raw lines."""
    parsed = _fl(spark, root).attendances
    per_day = parsed.groupBy(*schemas.DAY_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_emp = written(
        per_day.groupBy("employee_id").agg(
            F.sum("n").cast("long").alias("lines"),
            F.count(F.lit(1)).alias("days"),
            F.max("n").cast("long").alias("max_per_day"),
        ),
        "lines_per_employee",
    )
    total = per_emp.agg(F.sum("lines")).scalar()
    top = per_emp.orderBy(F.col("lines").desc(), F.col("employee_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("employee_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "employee_id",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
        "days",
        "max_per_day",
    )


def approx_distinct_employees_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct employees per month of the feed (HyperLogLog++,
    1 % relative standard deviation) and the exact line count."""
    parsed = _fl(spark, root).attendances
    return parsed.groupBy(F.date_format("attendance_date", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("employee_id", 0.01).cast("double").alias("employees"),
        F.count(F.lit(1)).alias("lines"),
    )


def store_feed_gaps(spark: SparkSession, root: str, date_from=GAP_FROM, date_to=GAP_TO) -> DataFrame:
    """Employee-days of the period present in the store or in the
    accepted feed, but not both. One shuffle: both sides are tagged,
    unioned and grouped by key."""
    stored = in_period(store.read_store_table(spark, root, "attendances"), date_from, date_to).select(
        *schemas.DAY_KEY, F.lit(1).alias("s"), F.lit(0).alias("f")
    )
    fed = in_period(_fl(spark, root).attendances, date_from, date_to).select(
        *schemas.DAY_KEY, F.lit(0).alias("s"), F.lit(1).alias("f")
    )
    g = stored.unionByName(fed).groupBy(*schemas.DAY_KEY).agg(F.max("s").alias("s"), F.max("f").alias("f"))
    side = F.when(F.col("f") == 0, F.lit("store_only")).when(F.col("s") == 0, F.lit("feed_only"))
    return g.select(side.alias("side"), *schemas.DAY_KEY).where(F.col("side").isNotNull())


def employees_missing_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stored employees that no accepted employee-feed line mentions."""
    emp = store.read_store_table(spark, root, "employees")
    seen = _fl(spark, root).employees.select("employee_id")
    return emp.join(seen, "employee_id", "left_anti").select("employee_id", "is_valid", "last_update_date")


def employee_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each employee's names and flag in the employee feed: a
    new version starts where a line differs from the previous line of the
    same ID (NULL equal to NULL)."""
    parsed = _fl(spark, root).employees
    order = feeds.delivery_order(F.col("file_name"), F.col("line_no"))
    w = Window.partitionBy("employee_id").orderBy(order)
    vals = ["family_name", "given_name", "is_valid"]
    prev = F.lag(F.struct(*vals)).over(w)
    starts = parsed.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*[F.col(c) for c in vals]))
    )
    numbered = starts.withColumn("version", F.row_number().over(w).cast("int"))
    return numbered.select(
        "employee_id",
        "version",
        "file_name",
        "line_no",
        *vals,
        feeds.delivered_at(F.col("file_name")).alias("valid_from"),
    )


def changed_field_diff(spark: SparkSession, root: str) -> DataFrame:
    """For stored attendance rows matched by the feed's winners, each
    value the feed actually changed (old and new as text)."""
    att = store.read_store_table(spark, root, "attendances")
    winners = merge.latest_per_key(_fl(spark, root).attendances, schemas.DAY_KEY, COMPARED_COLUMNS).select(
        *schemas.DAY_KEY, *[F.col(c).alias(f"_w_{c}") for c in COMPARED_COLUMNS]
    )
    j = att.join(winners, schemas.DAY_KEY)
    diffs = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("old_value"),
                F.col(f"_w_{c}").cast("string").alias("new_value"),
                (~F.col(c).eqNullSafe(F.col(f"_w_{c}"))).alias("changed"),
            )
            for c in COMPARED_COLUMNS
        ]
    )
    out = j.select(*schemas.DAY_KEY, F.explode(diffs).alias("d")).where("d.changed")
    return out.select(*schemas.DAY_KEY, "d.column_name", "d.old_value", "d.new_value")


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the feed reports return, over the feed-line
# tables; tests run them on an independent engine and compare the rows.

_CLEAN_LINES_SQL = """
WITH raw AS (
  SELECT 'employees' AS feed, file_name, line_no, line FROM employee_feed
  UNION ALL SELECT 'attendances', file_name, line_no, line FROM attendance_feed
), clean AS (
  SELECT feed, file_name, line_no,
         CASE WHEN line_no = 0 THEN regexp_replace(regexp_replace(line, '[\\r\\n]+$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '[\\r\\n]+$', '') END AS line
  FROM raw
)
"""

FEED_SCAN_SQL = _CLEAN_LINES_SQL + "SELECT feed, file_name, line_no, line FROM clean"

FEED_HEADER_CHECK_SQL = (
    _CLEAN_LINES_SQL
    + """
SELECT feed, file_name,
       coalesce(bool_or(line_no = 0 AND line = CASE feed WHEN 'employees' THEN '"""
    + schemas.EMPLOYEE_HEADER
    + """' ELSE '"""
    + schemas.ATTENDANCE_HEADER
    + """' END), false) AS header_ok,
       count(*) FILTER (WHERE line_no > 0) AS data_lines
FROM clean GROUP BY feed, file_name
"""
)

FEED_LINE_COUNTS_SQL = (
    "WITH h AS ("
    + FEED_HEADER_CHECK_SQL
    + ") SELECT feed, file_name, CASE WHEN header_ok THEN data_lines ELSE 0 END AS lines_read FROM h"
)

REPEATED_FEED_LINES_SQL = (
    _CLEAN_LINES_SQL
    + """
, d AS (
  SELECT feed, line, file_name, line_no, regexp_extract(file_name, '([0-9]{12})\\.csv$', 1) AS stamp
  FROM clean WHERE line_no > 0 AND trim(line, ' ') <> ''
)
SELECT feed, line, count(*) AS copies, count(DISTINCT file_name) AS files,
       arg_min(file_name, (stamp, file_name, line_no)) AS first_file,
       arg_min(line_no, (stamp, file_name, line_no)) AS first_line_no
FROM d GROUP BY feed, line HAVING count(*) >= 2
"""
)
