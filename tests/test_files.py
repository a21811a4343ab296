"""Reading delivered text files and writing feed files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import feeds, sink


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_text_reader_numbers_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    header = schemas.EMPLOYEE_HEADER
    body = [f"{i},,Family{i},Given{i},1" for i in range(1, 3001)]
    # CRLF endings and a BOM, as some senders deliver; the rows are made up.
    crlf = ("\ufeff" + header + "\r\n" + "\r\n".join(body) + "\r\n").encode("utf-8")
    lf = (header + "\n" + "1,,A,B\rC,1\n\n" + "2,,X,Y,0\n").encode("utf-8")
    _write(folder, "site_000/hr_employees_202401041620.csv", crlf)
    _write(folder, "site_000/hr_employees_202402020713.csv", lf)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = feeds.read_feed_text(spark, folder)
        rows = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    big = "site_000/hr_employees_202401041620.csv"
    assert sum(1 for k in rows if k[0] == big) == 3001
    assert all(rows[(big, i)] == body[i - 1] + "\r" for i in range(1, 3001))
    small = "site_000/hr_employees_202402020713.csv"
    assert [rows[(small, i)] for i in range(4)] == [header, "1,,A,B\rC,1", "", "2,,X,Y,0"]
    fl = FeedLines(lines, None)
    ok = {r["file_name"]: r["header_ok"] for r in fl.headers.collect()}
    assert ok == {big: True, small: True}


def test_feed_sink_writes_header_first_in_every_part(spark):
    lines = spark.createDataFrame([(f"{i},H{i:07d},a,b,1",) for i in range(500)], "line string")
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), sink.feed_file_name("systemB_employees_", "2024-10-08 12:30:00"))
    assert path.endswith("systemB_employees_202410081230.csv")
    sink.write_feed(lines, path, schemas.EMPLOYEE_HEADER, parts=4)
    back = sink.read_written_feed(spark, path)
    parts = back.groupBy("part").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("head"),
        F.count_if(F.col("line") == schemas.EMPLOYEE_HEADER).alias("heads"),
    ).collect()
    assert len(parts) == 4
    assert all(p["head"] == schemas.EMPLOYEE_HEADER and p["heads"] == 1 for p in parts)
    data = sorted(r["line"] for r in back.where("line_no > 0").collect())
    assert data == sorted(r["line"] for r in lines.collect())


def test_feed_sink_empty_input_writes_header_only(spark):
    lines = spark.createDataFrame([], "line string")
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "systemB_attendances_202410081230.csv")
    sink.write_feed(lines, path, schemas.ATTENDANCE_HEADER, parts=1)
    back = sink.read_written_feed(spark, path).collect()
    assert [(r["line_no"], r["line"]) for r in back] == [(0, schemas.ATTENDANCE_HEADER)]
