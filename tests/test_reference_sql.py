"""Spark results against plain SQL statements run on DuckDB.

Each named report has an SQL statement beside its code that states what
it returns. Both engines read the same Parquet tables; the rows must be
equal as multisets.
"""

from __future__ import annotations

import duckdb
import pytest

from shiftbridge.plans import feed_reports, id_reports, store_reports
from tests.helpers import duckdb_bag, spark_bag

TABLES = ["employees", "attendances", "work_schedules", "timecards", "employee_feed", "attendance_feed"]

CASES = {
    "employee_scan": (store_reports.employee_scan, store_reports.EMPLOYEE_SCAN_SQL),
    "legacy_employee_ids": (id_reports.legacy_employee_ids, store_reports.LEGACY_EMPLOYEE_IDS_SQL),
    "date_range_filter": (store_reports.date_range_filter, store_reports.DATE_RANGE_FILTER_SQL),
    "attendance_detail_join": (store_reports.attendance_detail_join, store_reports.ATTENDANCE_DETAIL_JOIN_SQL),
    "render_employees": (store_reports.render_employees, store_reports.RENDER_EMPLOYEES_SQL),
    "name_delimiter_escape": (store_reports.name_delimiter_escape, store_reports.NAME_DELIMITER_ESCAPE_SQL),
    "table_row_counts": (store_reports.table_row_counts, store_reports.TABLE_ROW_COUNTS_SQL),
    "orphan_attendances": (store_reports.orphan_attendances, store_reports.ORPHAN_ATTENDANCES_SQL),
    "orphan_details": (store_reports.orphan_details, store_reports.ORPHAN_DETAILS_SQL),
    "invalid_employee_attendance": (
        store_reports.invalid_employee_attendance,
        store_reports.INVALID_EMPLOYEE_ATTENDANCE_SQL,
    ),
    "malformed_clock_texts": (store_reports.malformed_clock_texts, store_reports.MALFORMED_CLOCK_TEXTS_SQL),
    "attendance_month_totals": (store_reports.attendance_month_totals, store_reports.ATTENDANCE_MONTH_TOTALS_SQL),
    "overtime_top_k": (store_reports.overtime_top_k, store_reports.OVERTIME_TOP_K_SQL),
    "type_code_profile": (store_reports.type_code_profile, store_reports.TYPE_CODE_PROFILE_SQL),
    "check_digit_audit": (id_reports.check_digit_audit, id_reports.CHECK_DIGIT_AUDIT_SQL),
    "export_strip_check_digit": (id_reports.export_strip_check_digit, id_reports.EXPORT_STRIP_CHECK_DIGIT_SQL),
    "same_name_employees": (id_reports.same_name_employees, id_reports.SAME_NAME_EMPLOYEES_SQL),
    "feed_scan": (feed_reports.feed_scan, feed_reports.FEED_SCAN_SQL),
    "feed_header_check": (feed_reports.feed_header_check, feed_reports.FEED_HEADER_CHECK_SQL),
    "feed_line_counts": (feed_reports.feed_line_counts, feed_reports.FEED_LINE_COUNTS_SQL),
    "repeated_feed_lines": (feed_reports.repeated_feed_lines, feed_reports.REPEATED_FEED_LINES_SQL),
}


def _duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    fn, sql = CASES[name]
    got = spark_bag(fn(spark, root))
    want = duckdb_bag(_duck(root), sql)
    assert got == want, (name, (got - want).most_common(3), (want - got).most_common(3))
