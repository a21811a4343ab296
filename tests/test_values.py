"""Hand-worked cases for the column expressions: IDs, numbers, clock
texts, dates and names."""

from __future__ import annotations

import math
import random
import re
from decimal import ROUND_HALF_UP, Decimal, getcontext

import pytest
from pyspark.sql import functions as F

from shiftbridge.functions import ids, values


def _map(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return {r["t"]: r["v"] for r in df.select("t", expr(F.col("t")).alias("v")).collect()}


def test_normalized_ids(spark):
    got = _map(
        spark,
        ["0", "1", "19", "42", "50", "123456", "1234567", "HELLO", " 7 ", "000007", "H0000073"],
        ids.normalized_id,
    )
    assert got == {
        "0": "H0000000",
        "1": "H0000019",
        "19": "H0000199",
        "42": "H0000420",
        "50": "H0000509",
        "123456": "H1234569",
        "1234567": "H1234569",
        "HELLO": "HELLO",
        " 7 ": "H0000073",
        "000007": "H0000073",
        "H0000073": "H0000073",
    }


def test_id_errors(spark):
    got = _map(spark, ["h1", "12a", "-1", "１２", "H12345678", "", "   ", "1" * 21, "1" * 20], ids.id_error)
    assert got == {
        "h1": "bad_id",
        "12a": "bad_id",
        "-1": "bad_id",
        "１２": "bad_id",
        "H12345678": "id_too_long",
        "": "missing_id",
        "   ": "missing_id",
        "1" * 21: "id_too_long",
        "1" * 20: None,
    }


def test_strict_ids_refuse_long_numbers(spark):
    got = _map(spark, ["1234567", "0012345", "123456", "012345"], lambda c: ids.id_error(c, strict=True))
    assert got == {"1234567": "id_too_long", "0012345": "id_too_long", "123456": None, "012345": None}


def test_check_digit_equals_padded_luhn(spark):
    # The check digit equals standard Luhn over the payload with a 0
    # spliced in before the check digit; verify over a range of payloads.
    df = spark.range(0, 200000, 7).select(F.lpad(F.col("id").cast("string"), 6, "0").alias("p"))
    out = df.select(F.concat("p", F.lit("0"), ids.check_digit(F.col("p")).cast("string")).alias("x"))
    assert out.where(~F.expr("luhn_check(x)")).count() == 0


def test_legacy_id_a(spark):
    got = _map(spark, ["H0000019", "H1234569", "HELLO", "HTEMP01", "H0000000", "H"], ids.legacy_id_a)
    assert got == {
        "H0000019": "19",
        "H1234569": "1234569",
        "HELLO": "ELLO",
        "HTEMP01": "TEMP01",
        "H0000000": None,
        "H": None,
    }


def test_sender_number(spark):
    got = _map(spark, ["H0000019", "H1234569", "H0000000", "HELLO"], ids.sender_number)
    assert got == {"H0000019": "1", "H1234569": "123456", "H0000000": None, "HELLO": "ELLO"}


def test_feed_numbers(spark):
    got = _map(
        spark,
        ["480", "480.0", "4.8E2", " 12 ", "x", "1.5", "-2.5", "99999999999", "N/A", "--", "１", "2147483647"],
        values.feed_number,
    )
    assert got == {
        "480": 480,
        "480.0": 480,
        "4.8E2": 480,
        " 12 ": 12,
        "x": None,
        "1.5": 2,
        "-2.5": -3,
        "99999999999": None,
        "N/A": None,
        "--": None,
        "１": None,
        "2147483647": 2147483647,
    }


def test_minutes_or_zero(spark):
    df = spark.createDataFrame([(None,), ("7",), ("x",)], "t string")
    got = [r[0] for r in df.select(values.minutes_or_zero(F.col("t"))).collect()]
    assert got == [0, 7, None]


@pytest.mark.parametrize(
    "text,clock",
    [
        ("0", "00:00"),
        ("540", "09:00"),
        ("1439", "23:59"),
        ("1500", "25:00"),
        ("5999", "99:59"),
        ("6000", "10:00"),
        ("-30", "-1:-3"),
        ("09:00", None),
        ("8.5", None),
        ("1e3", None),
        ("abc", None),
        ("12345678901234567890", "20:30"),
    ],
)
def test_minutes_to_clock(spark, text, clock):
    assert _map(spark, [text], values.minutes_to_clock)[text] == clock


def test_feed_dates(spark):
    got = _map(
        spark,
        ["2024/05/01", "2024/5/1", "2024-05-01", "2024.5.1", "20240501", "2024/02/30", "2024/13/01", "24/05/01", ""],
        values.feed_date,
    )
    got = {k: (v.isoformat() if v else None) for k, v in got.items()}
    assert got == {
        "2024/05/01": "2024-05-01",
        "2024/5/1": "2024-05-01",
        "2024-05-01": "2024-05-01",
        "2024.5.1": "2024-05-01",
        "20240501": "2024-05-01",
        "2024/02/30": None,
        "2024/13/01": None,
        "24/05/01": None,
        "": None,
    }


def test_name_escapes(spark):
    assert _map(spark, ["Smith\tJr"], values.import_name)["Smith\tJr"] == "Smith,Jr"
    assert _map(spark, ["Smith,Jr"], values.export_name)["Smith,Jr"] == "Smith\tJr"


def test_well_formed_clock(spark):
    got = _map(spark, ["09:00", "25:00", "99:59", "9:00", "-1:-3", "10:60"], values.is_well_formed_clock)
    assert got == {"09:00": True, "25:00": True, "99:59": True, "9:00": False, "-1:-3": False, "10:60": False}


def test_numbers_and_clocks_of_any_length(spark):
    """Random numbers of up to 40 digits, with signs, fractions and exponents,
    against exact arithmetic; also those just beside a rounding border."""
    rng = random.Random(11)
    digits = lambda n: "".join(rng.choice("000999123456789") for _ in range(n))
    texts = ["4.4999999999999999999999e0", "0.5", "-0.5", "2147483647.4999", "2147483647.5", "-2147483648.4", "1e99999999999", "0e99999999999", "1e-99999999999", "-1199999999999999", "000", "-0"]
    for _ in range(3000):
        n = rng.choice("+- ").strip() + digits(rng.randrange(1, rng.choice([4, 12, 40])))
        texts.append(n)
        texts.append(n + rng.choice(["", ".", "." + digits(rng.randrange(1, 25))]) + rng.choice(["", f"e{rng.randrange(-40, 12)}", f"E+{rng.randrange(9)}"]))
    for lead in range(1, 10):
        for zeros in range(12, 30):
            texts += [str(-(lead * 60 * 10**zeros) + d) for d in (-1, 0, 1, 59, 60, 61)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", values.feed_number(F.col("t")).alias("n"), values.minutes_to_clock(F.col("t")).alias("c")).collect()
    getcontext().prec = 100
    for r in rows:
        mantissa, _, exponent = r["t"].lower().partition("e")
        if abs(int(exponent or 0)) > 100:
            whole = 0 if exponent.startswith("-") or not Decimal(mantissa) else None
        else:
            whole = int(Decimal(r["t"]).quantize(Decimal(1), ROUND_HALF_UP)) if abs(Decimal(r["t"])) < 10**60 else None
        assert r["n"] == (whole if whole is not None and -(2**31) <= whole < 2**31 else None), r
        clock = None
        if re.fullmatch(r"[+-]?[0-9]+", r["t"]):
            m = int(r["t"])
            clock = ":".join(str(part).rjust(2, "0")[:2] for part in (m // 60, int(math.copysign(abs(m) % 60, m)) if m else 0))
        assert r["c"] == clock, r
