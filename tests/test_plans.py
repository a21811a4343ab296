"""Plan properties: built-in expressions only, filters at the scans,
partial aggregation before shuffles."""

from __future__ import annotations

import re

import pytest

from shiftbridge import schemas, session
from shiftbridge.plans import feed_reports, id_reports, jobs, quality, store_reports
from shiftbridge.sources import store
from shiftbridge.streaming import feeds as stream
from tests.helpers import spark_bag


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        feed_reports.reject_rows,
        feed_reports.parse_attendances,
        feed_reports.last_write_wins,
        id_reports.normalize_employee_ids,
        store_reports.render_attendances,
    ],
)
def test_no_python_in_plan(spark, small, fn):
    plan = _plan(fn(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_reaches_every_scan(spark, small):
    plan = _plan(store_reports.attendance_detail_join(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    assert all("PushedFilters: [IsNotNull(attendance_date), GreaterThanOrEqual(attendance_date" in s for s in scans)


def test_last_write_wins_combines_map_side_without_sorting(spark, small):
    plan = _plan(feed_reports.last_write_wins(spark, small))
    assert "partial_max(delivery_no" in plan
    assert "Window" not in plan and "Sort" not in plan


@pytest.mark.parametrize("fn", [feed_reports.parse_attendances, feed_reports.reject_rows, feed_reports.feed_split])
def test_header_check_shuffles_no_data_line(spark, small, fn):
    """Even where the feed itself is far above the broadcast limit."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = _plan(fn(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(store_reports.attendance_month_totals(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "creation_date" not in scan and "attendance_type_code" not in scan


@pytest.mark.parametrize(
    ("fn", "own", "other"),
    [
        (feed_reports.parse_employees, "employee_feed", "attendance_feed"),
        (feed_reports.parse_attendances, "attendance_feed", "employee_feed"),
        (feed_reports.last_write_wins, "attendance_feed", "employee_feed"),
    ],
)
def test_each_feed_is_parsed_on_its_own(spark, small, fn, own, other):
    scans = [line for line in _plan(fn(spark, small)).splitlines() if "FileScan parquet" in line]
    assert any(own in s for s in scans) and not any(other in s for s in scans)


def test_change_summary_broadcasts_no_large_batch(spark, small, monkeypatch):
    monkeypatch.setattr(session, "MOST_BROADCAST_ROWS", 10, raising=False)
    assert "Broadcast" not in _plan(jobs.upsert_change_summary(spark, small))


def test_parsing_is_compiled(spark, small, capsys):
    """The JVM never compiles methods of more than 8000 bytes."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        feed_reports.parse_attendances(spark, small).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_micro_batches_are_parsed_side_by_side(spark, small):
    lines = store.read_feed_lines(spark, small, schemas.ATTENDANCES_FEED)
    assert "hashpartitioning(file_name" in _plan(stream._classified(schemas.ATTENDANCES_FEED, lines))


def test_orphan_details_joins_more_parts_for_more_rows(spark, small, monkeypatch):
    expected = spark_bag(store_reports.orphan_details(spark, small))
    monkeypatch.setattr(session, "MOST_BROADCAST_ROWS", 10)
    monkeypatch.setattr(session, "ROWS_PER_PART", 50)
    found = store_reports.orphan_details(spark, small)
    rows = max(store.read_store_table(spark, small, n).count() for n in ("attendances", "work_schedules", "timecards"))
    plan = _plan(found)
    assert plan.count(f", {-(-rows // 50)}), REPARTITION_BY_NUM") >= 2 and "Broadcast" not in plan
    assert spark_bag(found) == expected


def test_anomaly_scores_sort_no_feed_lines(spark, small):
    plan = _plan(quality.attendance_anomaly_scores(spark, small))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
