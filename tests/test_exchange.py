"""End-to-end exchange on small hand-built feeds: classifying, upserts,
restart, refusal and the export files.

The names and IDs below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from shiftbridge import schemas
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import store
from shiftbridge.sources.feeds import HEADERS

EMP_FILE = "site_001/hr_employees_202405020700.csv"
ATT_FILE = "site_001/hr_attendances_202405060700.csv"

EMPLOYEE_LINES = [
    "1,,山田,太郎,1",
    "2,,Smith\tJr,Ann,0",
    "H0000019,,山田,,1,extra",
    '3,,"Lee",Kim,',
    "1,,Bad,Flag,yes",
    "4,,Short",
    "5,123456789,A,B,1",
]
ATTENDANCE_LINES = [
    "1,,2024/05/01,W,540,1080,535,1500,905,60,0,425,180,0",
    "1,,2024/05/01,X,,,,,480,,,,,",
    "2,,2024/5/31,W,,,09:00,,480,60,,,,",
    "2,,2024/06/01,W,540,,,,480,,,,,",
    "3,,2024/02/30,W,,,,,0,0,0,0,0,0",
    "3,,2024/05/02,W,,,,,0,x,0,0,0,0",
    ",,2024/05/02,W,,,,,0,0,0,0,0,0",
]


def _lines(spark, file_name, header, body, crlf=False, bom=False):
    end = "\r" if crlf else ""
    rows = [(file_name, 0, ("\ufeff" if bom else "") + header + end)]
    rows += [(file_name, i + 1, text + end) for i, text in enumerate(body)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


@pytest.fixture()
def empty_store(spark):
    root = tempfile.mkdtemp(prefix="store-")
    for name, schema in schemas.STORE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(store.table_path(root, name))
    return root


@pytest.fixture()
def feeds(spark):
    return {
        schemas.EMPLOYEES_FEED: _lines(spark, EMP_FILE, schemas.EMPLOYEE_HEADER, EMPLOYEE_LINES, crlf=True, bom=True),
        schemas.ATTENDANCES_FEED: _lines(spark, ATT_FILE, schemas.ATTENDANCE_HEADER, ATTENDANCE_LINES),
    }


def test_reject_reasons(spark, feeds):
    fl = FeedLines(feeds[schemas.EMPLOYEES_FEED], feeds[schemas.ATTENDANCES_FEED])
    got = {(r["feed"], r["line_no"]): r["reason"] for r in fl.rejects.collect()}
    assert got == {
        ("employees", 5): "bad_number",
        ("employees", 6): "short_row",
        ("employees", 7): "id_too_long",
        ("attendances", 5): "bad_date",
        ("attendances", 6): "bad_number",
        ("attendances", 7): "missing_id",
    }
    assert fl.employees.count() == 4 and fl.attendances.count() == 4


def test_parsed_employee_values(spark, feeds):
    fl = FeedLines(feeds[schemas.EMPLOYEES_FEED], None)
    rows = {r["line_no"]: r for r in fl.employees.collect()}
    assert rows[2]["employee_id"] == "H0000028" and rows[2]["family_name"] == "Smith,Jr"
    assert rows[3]["employee_id"] == "H0000019" and rows[3]["given_name"] is None
    assert rows[4]["family_name"] == '"Lee"' and rows[4]["is_valid"] is None


def test_strict_ids_refuse_long_numbers(spark):
    # Made-up lines: a seven-digit ID and a six-digit one.
    lines = _lines(spark, EMP_FILE, schemas.EMPLOYEE_HEADER, ["1234567,,A,B,1", "123456,,C,D,1"])
    loose = FeedLines(lines, None)
    strict = FeedLines(lines, None, strict_ids=True)
    assert loose.rejects.count() == 0
    assert [(r["line_no"], r["reason"]) for r in strict.rejects.collect()] == [(1, "id_too_long")]
    assert [r["employee_id"] for r in strict.employees.collect()] == ["H1234569"]


def _files_of(parts):
    """Every file of a table version, by name."""
    return {m: sorted(os.listdir(p.removeprefix("file:"))) for m, p in parts.items()}
