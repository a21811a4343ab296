"""Reports over the store tables: extract content, integrity and payroll
preparation figures.

Aggregations run before joins wherever the result allows, so a join sees
one row per employee rather than one per attendance row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.functions import values
from shiftbridge.operators import extract
from shiftbridge.session import dealt_by_key
from shiftbridge.sources import store

# Default export period: May 2024, the month the exchange run exports.
EXPORT_FROM, EXPORT_TO = "2024-05-01", "2024-05-31"
TOP_K = 10


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_store_table(spark, root, name)


def employee_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored employee with the four exchange columns."""
    return _t(spark, root, "employees").select("employee_id", "family_name", "given_name", "is_valid")


def date_range_filter(spark: SparkSession, root: str, date_from=EXPORT_FROM, date_to=EXPORT_TO) -> DataFrame:
    """Attendance rows of the inclusive period, all columns."""
    return extract.in_period(_t(spark, root, "attendances"), date_from, date_to)


def attendance_detail_join(spark: SparkSession, root: str, date_from=EXPORT_FROM, date_to=EXPORT_TO) -> DataFrame:
    """The period's attendance rows joined to schedules and timecards."""
    t = store.read_store(spark, root)
    return extract.attendance_details(t["attendances"], t["work_schedules"], t["timecards"], date_from, date_to)


def render_employees(spark: SparkSession, root: str) -> DataFrame:
    """The five-field export line of every stored employee."""
    return extract.render_employees(_t(spark, root, "employees"))


def render_attendances(spark: SparkSession, root: str, date_from=EXPORT_FROM, date_to=EXPORT_TO) -> DataFrame:
    """The fourteen-field export line of every joined row of the period."""
    return extract.render_attendances(attendance_detail_join(spark, root, date_from, date_to))


def name_delimiter_escape(spark: SparkSession, root: str) -> DataFrame:
    """Stored names as exported: each comma becomes a TAB."""
    return _t(spark, root, "employees").select(
        "employee_id",
        values.export_name(F.col("family_name")).alias("family_name_out"),
        values.export_name(F.col("given_name")).alias("given_name_out"),
    )


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four store tables."""
    out = None
    for name in schemas.STORE_TABLES:
        c = _t(spark, root, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out


def orphan_attendances(spark: SparkSession, root: str) -> DataFrame:
    """Attendance employee IDs that the employee master lacks."""
    per_emp = _t(spark, root, "attendances").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
    )
    known = _t(spark, root, "employees").select("employee_id")
    return per_emp.join(known, "employee_id", "left_anti")


def orphan_details(spark: SparkSession, root: str) -> DataFrame:
    """Schedules and timecards without an attendance row of the same day."""
    keys = {name: _t(spark, root, name).select(*schemas.DAY_KEY) for name in ("attendances", "work_schedules", "timecards")}
    rows = max(k.count() for k in keys.values())
    att = dealt_by_key(keys.pop("attendances").where(F.col("attendance_date").isNotNull()), schemas.DAY_KEY, rows).distinct()
    out = None
    for name, details in keys.items():
        d = dealt_by_key(details, schemas.DAY_KEY, rows).join(att, schemas.DAY_KEY, "left_anti")
        d = d.select(F.lit(name).alias("detail"), *schemas.DAY_KEY)
        out = d if out is None else out.unionByName(d)
    return out


def invalid_employee_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance booked for employees flagged invalid (is_valid = 0)."""
    per_emp = _t(spark, root, "attendances").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("attendance_date").alias("last_date"),
        F.sum("working_minutes").cast("long").alias("working_minutes"),
    )
    invalid = _t(spark, root, "employees").where(F.col("is_valid") == 0).select("employee_id").distinct()
    return per_emp.join(invalid, "employee_id", "left_semi")


def malformed_clock_texts(spark: SparkSession, root: str) -> DataFrame:
    """Stored clock texts that are not two digits, a colon and 00-59."""
    out = None
    for name, cols in (("work_schedules", schemas.CLOCK_FIELDS[:2]), ("timecards", schemas.CLOCK_FIELDS[2:])):
        t = _t(spark, root, name)
        stacked = t.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]))
            .alias("c")
        ).select(F.lit(name).alias("table_name"), "c.column_name", "c.value")
        out = stacked if out is None else out.unionByName(stacked)
    bad = out.where(F.col("value").isNotNull() & ~values.is_well_formed_clock(F.col("value")))
    return bad.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def attendance_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's stored minutes per calendar month, summed as stored."""
    att = _t(spark, root, "attendances").where(F.col("attendance_date").isNotNull())
    sums = [
        F.sum(c).cast("long").alias(a)
        for c, a in zip(
            schemas.ATTENDANCE_MINUTES, ["working", "absence", "over_time", "midnight", "over_60"], strict=True
        )
    ]
    return att.groupBy("employee_id", F.date_format("attendance_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), *sums
    )


def overtime_top_k(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """Per month, the ``k`` employees with the most stored overtime.

    The rank filter lets Spark keep only the top ``k`` per month inside
    each map task before the shuffle (a window group limit)."""
    totals = attendance_month_totals(spark, root).where(F.col("over_time").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("over_time").desc(), F.col("employee_id").asc())
    ranked = totals.select("month", "employee_id", "over_time", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "employee_id", "over_time")


def type_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, employees, date span and working minutes per type code."""
    return _t(spark, root, "attendances").groupBy("attendance_type_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("employee_id").alias("employees"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
        F.sum("working_minutes").cast("long").alias("working_minutes"),
    )


def approx_working_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of working minutes per type code,
    from a mergeable quantile sketch (rank error about 0.01 %)."""
    att = _t(spark, root, "attendances").where(
        F.col("attendance_type_code").isNotNull() & F.col("working_minutes").isNotNull()
    )
    q = F.percentile_approx("working_minutes", [0.5, 0.9, 0.99], 10000)
    agg = att.groupBy("attendance_type_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "attendance_type_code",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the store reports return, over tables named
# like the store tables. Tests run them on an independent engine and
# compare the rows with the Spark results.

EMPLOYEE_SCAN_SQL = "SELECT employee_id, family_name, given_name, is_valid FROM employees"

LEGACY_EMPLOYEE_IDS_SQL = """
SELECT employee_id, NULLIF(regexp_replace(employee_id, '^H?0*', ''), '') AS id_a, employee_id AS id_b
FROM employees
"""

DATE_RANGE_FILTER_SQL = """
SELECT * FROM attendances
WHERE attendance_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
"""

ATTENDANCE_DETAIL_JOIN_SQL = """
SELECT a.employee_id, a.attendance_date, a.attendance_type_code,
       w.scheduled_start_time, w.scheduled_end_time, t.start_time, t.end_time,
       a.working_minutes, w.breaking_minutes, a.absence_minutes, a.over_time_minutes,
       a.midnight_working_minutes, a.over_60_over_time_minutes
FROM attendances a
LEFT JOIN work_schedules w ON w.employee_id = a.employee_id AND w.attendance_date = a.attendance_date
LEFT JOIN timecards t ON t.employee_id = a.employee_id AND t.attendance_date = a.attendance_date
WHERE a.attendance_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
"""

RENDER_EMPLOYEES_SQL = """
SELECT employee_id,
       coalesce(NULLIF(regexp_replace(employee_id, '^H?0*', ''), ''), '') || ',' ||
       coalesce(employee_id, '') || ',' ||
       coalesce(replace(family_name, ',', chr(9)), '') || ',' ||
       coalesce(replace(given_name, ',', chr(9)), '') || ',' ||
       coalesce(CAST(is_valid AS VARCHAR), '') AS line
FROM employees
"""

NAME_DELIMITER_ESCAPE_SQL = """
SELECT employee_id, replace(family_name, ',', chr(9)) AS family_name_out,
       replace(given_name, ',', chr(9)) AS given_name_out
FROM employees
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'employees' AS table_name, count(*) AS row_count FROM employees
UNION ALL SELECT 'attendances', count(*) FROM attendances
UNION ALL SELECT 'work_schedules', count(*) FROM work_schedules
UNION ALL SELECT 'timecards', count(*) FROM timecards
"""

ORPHAN_ATTENDANCES_SQL = """
SELECT employee_id, count(*) AS rows, min(attendance_date) AS first_date, max(attendance_date) AS last_date
FROM attendances
WHERE employee_id NOT IN (SELECT employee_id FROM employees)
GROUP BY employee_id
"""

ORPHAN_DETAILS_SQL = """
SELECT 'work_schedules' AS detail, w.employee_id, w.attendance_date FROM work_schedules w
WHERE NOT EXISTS (SELECT 1 FROM attendances a
                  WHERE a.employee_id = w.employee_id AND a.attendance_date = w.attendance_date)
UNION ALL
SELECT 'timecards', t.employee_id, t.attendance_date FROM timecards t
WHERE NOT EXISTS (SELECT 1 FROM attendances a
                  WHERE a.employee_id = t.employee_id AND a.attendance_date = t.attendance_date)
"""

INVALID_EMPLOYEE_ATTENDANCE_SQL = """
SELECT a.employee_id, count(*) AS rows, max(a.attendance_date) AS last_date,
       CAST(sum(a.working_minutes) AS BIGINT) AS working_minutes
FROM attendances a
WHERE a.employee_id IN (SELECT employee_id FROM employees WHERE is_valid = 0)
GROUP BY a.employee_id
"""

MALFORMED_CLOCK_TEXTS_SQL = """
WITH v AS (
  SELECT 'work_schedules' AS table_name, 'scheduled_start_time' AS column_name, scheduled_start_time AS value
  FROM work_schedules
  UNION ALL SELECT 'work_schedules', 'scheduled_end_time', scheduled_end_time FROM work_schedules
  UNION ALL SELECT 'timecards', 'start_time', start_time FROM timecards
  UNION ALL SELECT 'timecards', 'end_time', end_time FROM timecards
)
SELECT table_name, column_name, value, count(*) AS rows FROM v
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[0-9]{2}:[0-5][0-9]')
GROUP BY ALL
"""

ATTENDANCE_MONTH_TOTALS_SQL = """
SELECT employee_id, strftime(attendance_date, '%Y-%m') AS month, count(*) AS days,
       CAST(sum(working_minutes) AS BIGINT) AS working, CAST(sum(absence_minutes) AS BIGINT) AS absence,
       CAST(sum(over_time_minutes) AS BIGINT) AS over_time,
       CAST(sum(midnight_working_minutes) AS BIGINT) AS midnight,
       CAST(sum(over_60_over_time_minutes) AS BIGINT) AS over_60
FROM attendances WHERE attendance_date IS NOT NULL
GROUP BY ALL
"""

OVERTIME_TOP_K_SQL = """
WITH t AS (
  SELECT employee_id, strftime(attendance_date, '%Y-%m') AS month,
         CAST(sum(over_time_minutes) AS BIGINT) AS over_time
  FROM attendances WHERE attendance_date IS NOT NULL GROUP BY ALL
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY over_time DESC, employee_id) AS INTEGER) AS rank,
         employee_id, over_time
  FROM t WHERE over_time IS NOT NULL
)
SELECT * FROM r WHERE rank <= 10
"""

TYPE_CODE_PROFILE_SQL = """
SELECT attendance_type_code, count(*) AS rows, count(DISTINCT employee_id) AS employees,
       min(attendance_date) AS first_date, max(attendance_date) AS last_date,
       CAST(sum(working_minutes) AS BIGINT) AS working_minutes
FROM attendances GROUP BY attendance_type_code
"""
