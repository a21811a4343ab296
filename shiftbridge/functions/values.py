"""Typed values of the feed fields: numbers, clock texts, dates and names.

Each function maps a string column to a typed column and returns NULL for
text it cannot read, so a bad cell never fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: the latter also matches before a final line break.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Zero with any exponent, or any number with a negative one of nine digits or more.
_NOTHING = r"^[+-]?(0+(\.0*)?[eE].*|.*[eE]-0*[1-9][0-9]{8,})\z"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_SHORT_INT = r"^[+-]?[0-9]{1,9}\z"
_SEPARATED_DATE = r"^(?!0000)([0-9]{4})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})\z"
_COMPACT_DATE = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_WELL_FORMED_CLOCK = r"^[0-9]{2}:[0-5][0-9]\z"
# Last digits that, with 59 added, carry one to the digits before them.
_CARRIES = r"^9*(4[1-9]|[5-9][0-9])\z"


def feed_number(text: Column) -> Column:
    """A decimal number as an int: optional sign, digits, optional fraction
    and exponent, after trimming spaces; rounded half away from zero.
    NULL for anything else or for values outside the 32-bit range.

    Plain integers of up to nine digits take a direct cast, which gives the
    same and is cheaper. All others are rounded once, from all their digits, by
    the cast to a decimal without fraction; exponents too long for it are told
    apart before."""
    t = F.trim(text)
    exact = F.when(t.rlike(_NOTHING), F.lit(0)).otherwise(t.try_cast("decimal(38,0)").try_cast("int"))
    return F.when(t.rlike(_SHORT_INT), t.try_cast("int")).when(t.rlike(_NUMBER), exact)


def minutes_or_zero(text: Column) -> Column:
    """A duration field: empty means 0, junk stays NULL (an error)."""
    return F.when(text.isNull(), F.lit(0)).otherwise(feed_number(text))


def _clock(hours: Column, minutes: Column) -> Column:
    return F.concat(F.lpad(hours.cast("string"), 2, "0"), F.lit(":"), F.lpad(minutes.cast("string"), 2, "0"))


def minutes_to_clock(text: Column) -> Column:
    """Minute count to ``HH:MM`` text.

    Hours are ``floor(m / 60)`` and never wrap; minutes keep the sign of
    ``m``. Each part is left-padded with 0 to two characters or cut to its
    first two (6000 gives ``10:00``, -30 gives ``-1:-3``). Anything but an
    optionally signed run of ASCII digits gives NULL. A count may have any
    number of digits: beyond 17, the first two characters of the hours follow
    from the leading digits, the minutes from the last two and the sum of
    the others (every higher power of ten leaves 40 when divided by 60).

    Counts of more than nine digits are rare and take a long expression. It
    stands in a function over an array, where Spark evaluates it apart: within
    the code generated for a row, four clock fields make a method that is too
    large for the JVM to compile, and every line is then parsed many times slower.
    """
    t = F.trim(text)
    few = t.try_cast("int")
    return (
        F.when(t.rlike(_SHORT_INT), _clock(F.floor(few / F.lit(60.0)), few % 60))
        .when(t.rlike(_SIGNED_DIGITS), F.get(F.transform(F.array(t), _clock_of_digits), 0))
    )


def _clock_of_digits(t: Column) -> Column:
    """The clock text of an optionally signed run of digits of any length."""
    digits = F.regexp_replace(t, r"^[+-]?0*", "")
    minus = t.startswith("-")
    m = F.coalesce(F.substring(digits, 1, 17).try_cast("long"), F.lit(0)) * F.when(minus, -1).otherwise(1)
    short = _clock(F.call_function("div", m - F.pmod(m, F.lit(60)), F.lit(60)), m % 60)
    ones, twos = (F.length(digits) - 2 - F.length(F.translate(F.substring(digits, F.lit(1), F.length(digits) - 2), c, "")) for c in ("147", "258"))
    rest = (40 * ((ones + 2 * twos) % 3) + F.substring(digits, -2, 2).try_cast("int")) % 60
    # Hours below zero are rounded away from it: 59 more minutes before division.
    carried = F.when(minus & F.substring(digits, F.lit(16), F.length(digits)).rlike(_CARRIES), 1).otherwise(0)
    lead = F.call_function("div", F.substring(digits, 1, 15).try_cast("long") + carried, F.lit(60))
    long_count = _clock(F.when(minus, -lead).otherwise(lead), F.when(minus, -rest).otherwise(rest))
    return F.when(F.length(digits) <= 17, short).otherwise(long_count)


def is_well_formed_clock(text: Column) -> Column:
    """Two ASCII digits, a colon and minutes 00 to 59."""
    return F.coalesce(text.rlike(_WELL_FORMED_CLOCK), F.lit(False))


def feed_date(text: Column) -> Column:
    """A feed date: ``YYYY/M/D`` with ``/``, ``-`` or ``.`` between the
    parts, or ``YYYYMMDD``; it must name a real Gregorian date."""
    t = F.trim(text)
    return F.when(
        t.rlike(_SEPARATED_DATE), F.try_to_date(F.regexp_replace(t, r"[/.]", "-"), "yyyy-M-d")
    ).when(t.rlike(_COMPACT_DATE), F.try_to_date(t, "yyyyMMdd"))


def format_feed_date(date: Column) -> Column:
    """A date as ``YYYY/MM/DD``."""
    return F.date_format(date, "yyyy/MM/dd")


def import_name(text: Column) -> Column:
    """A name as imported: a TAB travels in place of a comma."""
    return F.translate(text, "\t", ",")


def export_name(text: Column) -> Column:
    """A name as exported: each comma becomes a TAB."""
    return F.translate(text, ",", "\t")


def trim_wide(text: Column) -> Column:
    """Remove leading and trailing white space, full-width U+3000 included."""
    return F.regexp_replace(text, r"^[\s　]+|[\s　]+\z", "")
