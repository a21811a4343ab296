"""Payroll, site and recovery reports, and changes between store versions,
against plain Python over the parsed lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.plans import feed_reports, site_reports, store_reports
from shiftbridge.sources import store
from tests.helpers import spark_bag

MINUTES = schemas.ATTENDANCE_MINUTES


def _stamp(name):
    return name[-16:-4]


def _in_order(lines):
    return sorted(lines, key=lambda r: (_stamp(r["file_name"]), r["file_name"], r["line_no"]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_sites_lose_and_own_the_days_that_lines_say(spark, root):
    per_site, last = defaultdict(dict), {}
    lines = site_reports.site_lines(spark, root).attendances.collect()
    for r in _in_order(lines):
        key, site = (r["employee_id"], r["attendance_date"]), r["file_name"].split("/")[0]
        per_site[key][site] = [r[c] for c in site_reports.BOOKED]
        last[key] = site
    minutes = site_reports.BOOKED.index("working_minutes")
    expected = Counter()
    for key, sites in per_site.items():
        kept = sites[last[key]]
        if lost := sorted(s for s, booked in sites.items() if booked != kept):
            expected[(key[0], key[1].isoformat(), last[key], kept[minutes], tuple(lost), sum(sites[s][minutes] for s in lost))] += 1
    assert spark_bag(site_reports.cross_site_overwrites(spark, root)) == expected

    stored = store.read_store_table(spark, root, "attendances").where("attendance_date IS NOT NULL").collect()
    groups = defaultdict(list)
    for r in stored:
        groups[last.get((r["employee_id"], r["attendance_date"])), r["attendance_date"].strftime("%Y-%m")].append(r)
    add = lambda found: sum(found) if (found := [f for f in found if f is not None]) else None
    expected = Counter(
        (*key, len({r["employee_id"] for r in rows}), len(rows), *[add([r[c] for r in rows]) for c in MINUTES]) for key, rows in groups.items()
    )
    rollup = site_reports.attendance_monthly_rollup_by_site(spark, root)
    assert spark_bag(rollup) == expected
    total = store_reports.attendance_month_totals(spark, root).agg(F.sum("days")).first()[0]
    assert rollup.agg(F.sum("days")).first()[0] == total


def test_refused_lines_are_found_in_later_accepted_files(spark, tmp_path):
    # Made-up files: two refused ones, an earlier and three later accepted ones.
    good, name = schemas.EMPLOYEE_HEADER, "site_1/hr_employees_2024010{}0000.csv"
    files = {
        1: (good, ["a"]), 2: ("wrong", ["a", "b", "b", "c", "d", " ", ""]), 3: ("wrong", ["a", "d"]),
        4: (good, ["c", "a"]), 5: (good, ["b", "b"]), 6: (good, ["a", "c"]),
    }
    rows = [(name.format(n), i, line) for n, (head, body) in files.items() for i, line in enumerate([head, *body])]
    spark.createDataFrame(rows, schemas.FEED_LINES).write.parquet(f"{tmp_path}/employee_feed.parquet")
    spark.createDataFrame([("site_1/hr_attendances_202401010000.csv", 0, "wrong")], schemas.FEED_LINES).write.parquet(f"{tmp_path}/attendance_feed.parquet")
    assert spark_bag(feed_reports.refused_file_recovery(spark, str(tmp_path))) == Counter([
        ("employees", name.format(2), 5, 4, 1, name.format(4)),
        ("employees", name.format(3), 2, 1, 1, name.format(4)),
        ("attendances", "site_1/hr_attendances_202401010000.csv", 0, 0, 0, None),
    ])
