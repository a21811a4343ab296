"""Feed cells with odd characters or very long numbers. All values are made
up for these tests."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.functions import ids, values
from shiftbridge.operators import ingest
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import feeds

BREAKS = ["\r", "\n", "\u0085", " ", " "]


def _one(spark, fn, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.select("i", fn(F.col("t")).alias("v")).orderBy("i").select("v").collect()]


def test_a_line_break_is_no_part_of_a_value(spark):
    assert _one(spark, values.feed_number, ["480" + b for b in BREAKS]) == [None] * 5
    assert _one(spark, values.minutes_to_clock, ["480" + b for b in BREAKS]) == [None] * 5
    assert _one(spark, values.feed_date, ["2024/05/01" + b for b in BREAKS]) == [None] * 5
    assert _one(spark, values.is_well_formed_clock, ["09:00" + b for b in BREAKS]) == [False] * 5
    assert _one(spark, ids.is_standard_form, ["H0000019" + b for b in BREAKS]) == [False] * 5


def test_only_line_ends_are_stripped(spark):
    lines = spark.createDataFrame([("a\r ",), ("a\r\n",)], "t string")
    cleaned = [r[0] for r in lines.select(feeds.clean_line(F.col("t"), F.lit(1))).collect()]
    assert cleaned == ["a\r ", "a"]


def test_year_zero_does_not_exist(spark):
    assert _one(spark, values.feed_date, ["0000/01/01", "00000101"]) == [None, None]


def test_numbers_are_rounded_once(spark):
    texts = ["0.49999999999999999999999", "0.5", "-0.5", "2.5", "1e3", "1.2345e2", "12345678901e-8", "0.00000000000000000000000001e26",
             "2147483647", "2147483648", "-2147483648", "-2147483649", "2147483647.5", "00000000000000000000000000000000000000000000005", "+7.", "9" * 60]

    def expected(text):
        with localcontext() as exact:
            exact.prec = 200
            n = int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP))
        return n if -(2**31) <= n < 2**31 else None

    assert _one(spark, values.feed_number, texts) == [expected(t) for t in texts]


def test_clock_texts_of_any_length(spark):
    numbers = [0, 59, 60, 1439, 6000, -30, -61, 10**14 + 7, 10**15 - 1, 10**15, 10**36 + 123, 7 * 10**39 + 59, -(10**40) - 1,
               -(6 * 10**20 - 60) - 1, -(6 * 10**20 - 60), -(6 * 10**20), 6 * 10**20 - 1, 123456789012345678901234567890]

    def clock(m):
        minutes = abs(m) % 60 * (-1 if m < 0 else 1)
        return ":".join(str(x).rjust(2, "0")[:2] for x in (m // 60, minutes))

    texts = [str(n) for n in numbers] + ["000000000000000000000540", "+540", "-0"]
    assert _one(spark, values.minutes_to_clock, texts) == [clock(int(t)) for t in texts]


@pytest.mark.parametrize(
    ("cells", "reason"),
    [
        ({8: "480\r"}, "bad_number"), ({8: "480\u0085"}, "bad_number"), ({0: "123\r"}, "bad_id"), ({4: "1" * 40}, None), ({}, None),
    ],
)
def test_an_odd_cell_rejects_its_line_alone(spark, cells, reason):
    good = ["123", "", "2024/05/01", "01", "540", "1080", "540", "1080", "480", "60", "0", "0", "0", "0"]
    odd = [cells.get(i, c) for i, c in enumerate(good)]
    name = "site_001/hr_attendances_202405010000.csv"
    lines = [(name, 0, feeds.HEADERS[schemas.ATTENDANCES_FEED]), (name, 1, ",".join(good)), (name, 2, ",".join(odd) + ",end")]
    chain = FeedLines(None, spark.createDataFrame(lines, schemas.FEED_LINES))
    found = {r["line_no"]: r["reason"] for r in ingest.classified_table(chain.classified).select("line_no", "reason").collect()}
    assert found == {1: None, 2: reason}
