"""Classifying and typing feed lines.

Every data line of an accepted file is either accepted or rejected with
the first reason that applies, in this order:

``short_row``    fewer pieces than the feed's field count
``id_too_long``  ID_A over 20 bytes after trimming, an H-ID over 8 bytes,
                 or ID_B over 8 bytes
``bad_date``     the attendance date is not a date
``bad_number``   the employee flag or an attendance duration is not a number
``missing_id``   ID_A empty or only spaces
``bad_id``       ID_A neither an H-ID nor all ASCII digits

Clock fields never reject a line; text that is not a minute count becomes
NULL. Classifying and typing are one projection over the split lines, so a
line is parsed once for every later use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.functions import ids, values
from shiftbridge.sources.feeds import FIELD_COUNTS, field

# What identifies a line and puts it in delivery order.
LINE_KEY = ["file_name", "line_no", "delivery_no"]
ACCEPTED, REJECTED = "accepted", "rejected"
_NUMERIC = {schemas.EMPLOYEES_FEED: [5], schemas.ATTENDANCES_FEED: list(range(9, 15))}


def typed_fields(split: DataFrame) -> DataFrame:
    """Add each field's typed value once, as its own column: the trimmed
    ID (``_t``), the date (``_date``), numbers (``_n<k>``) and clock texts
    (``_c<k>``). Later steps only reference these columns, so every value
    is parsed once per line and the projections stay small enough for
    whole-stage code generation."""
    is_att = F.col("feed") == schemas.ATTENDANCES_FEED
    cols = [
        ids.trimmed_id(field(1)).alias("_t"),
        F.when(is_att, values.feed_date(field(3))).alias("_date"),
    ]
    for k in range(5, 15):
        cols.append(values.feed_number(field(k)).alias(f"_n{k}"))
    for k in range(5, 9):
        cols.append(F.when(is_att, values.minutes_to_clock(field(k))).alias(f"_c{k}"))
    return split.select("*", *cols)


def _id_too_long(strict: bool = False) -> Column:
    t = F.col("_t")
    nbytes = F.octet_length(t)
    cond = (
        (nbytes > ids.MAX_RAW_ID_BYTES)
        | (t.startswith("H") & (nbytes > ids.MAX_STORED_ID_BYTES))
        | (F.octet_length(field(2)) > ids.MAX_STORED_ID_BYTES)
    )
    if strict:
        cond = cond | (t.rlike(r"^[0-9]{7,}\z"))
    return cond


def _bad_number(positions: list[int]) -> Column:
    cond = F.lit(False)
    for n in positions:
        cond = cond | (field(n).isNotNull() & F.col(f"_n{n}").isNull())
    return cond


def _missing_id() -> Column:
    return field(1).isNull() | (F.trim(field(1)) == "")


def _bad_id() -> Column:
    t = F.col("_t")
    return ~(t.startswith("H") | t.rlike(r"^[0-9]+\z"))


def reject_reason(feed: str, strict_ids: bool = False) -> Column:
    """The first failing reason for a typed line of ``feed``, or NULL.
    ``strict_ids`` also refuses numeric IDs of more than six digits as
    id_too_long instead of cutting them to their first six."""
    chain = F.when(F.col("n_fields") < FIELD_COUNTS[feed], F.lit("short_row")).when(
        _id_too_long(strict_ids), F.lit("id_too_long")
    )
    if feed == schemas.ATTENDANCES_FEED:
        chain = chain.when(F.col("_date").isNull(), F.lit("bad_date"))
    chain = chain.when(_bad_number(_NUMERIC[feed]), F.lit("bad_number"))
    chain = chain.when(_missing_id(), F.lit("missing_id")).when(_bad_id(), F.lit("bad_id"))
    return chain.otherwise(F.lit(None).cast("string"))


def classify_lines(split: DataFrame, strict_ids: bool = False) -> DataFrame:
    """Add typed values and ``reason`` to split data lines of both feeds
    (``reason`` NULL = accepted).

    The result passes through a one-row ``inline`` generator. Filters on
    ``reason`` (accepted or rejected lines) then stay above it instead of
    being pushed down to the scan with every typed value inlined, which
    would parse each line twice."""
    by_feed = F.when(
        F.col("feed") == schemas.EMPLOYEES_FEED, reject_reason(schemas.EMPLOYEES_FEED, strict_ids)
    ).otherwise(reject_reason(schemas.ATTENDANCES_FEED, strict_ids))
    classified = typed_fields(split).withColumn("reason", by_feed)
    return classified.select(F.inline(F.array(F.struct(*[F.col(c) for c in classified.columns]))))


def rejects(classified: DataFrame) -> DataFrame:
    """The rejects table: ``(feed, file_name, line_no, reason, line)``."""
    return classified.where(F.col("reason").isNotNull()).select("feed", "file_name", "line_no", "reason", "line")


def _stored_id() -> Column:
    """Stored ID of an accepted line (its ID_A is known to be valid)."""
    t = F.col("_t")
    p = ids.padded_payload(t)
    return F.when(t.startswith("H"), t).otherwise(F.concat(F.lit("H"), p, ids.check_digit(p).cast("string")))


def parse_employees(classified: DataFrame) -> DataFrame:
    """Typed employee rows of the accepted employee lines.

    Names turn TAB back into comma and are otherwise kept exactly; an
    empty flag stays NULL.
    """
    return classified.where((F.col("feed") == schemas.EMPLOYEES_FEED) & F.col("reason").isNull()).select(
        *LINE_KEY,
        _stored_id().alias("employee_id"),
        values.import_name(field(3)).alias("family_name"),
        values.import_name(field(4)).alias("given_name"),
        F.col("_n5").alias("is_valid"),
    )


def attendance_values() -> list[Column]:
    """Typed attendance, schedule and timecard values of an accepted line."""
    cols = [
        _stored_id().alias("employee_id"),
        F.col("_date").alias("attendance_date"),
        field(4).alias("attendance_type_code"),
    ]
    cols += [F.col(f"_c{5 + i}").alias(c) for i, c in enumerate(schemas.CLOCK_FIELDS)]
    cols += [
        F.when(field(9 + i).isNull(), F.lit(0)).otherwise(F.col(f"_n{9 + i}")).alias(c)
        for i, c in enumerate(schemas.DURATION_FIELDS)
    ]
    return cols


def parse_attendances(classified: DataFrame) -> DataFrame:
    """Typed rows of the accepted attendance lines (one per line)."""
    return classified.where((F.col("feed") == schemas.ATTENDANCES_FEED) & F.col("reason").isNull()).select(
        *LINE_KEY, *attendance_values()
    )


def classified_table(classified: DataFrame) -> DataFrame:
    """Every classified line in one table, to be written by ``outcome``.

    Rejected lines keep their reason and raw text, accepted ones only their
    typed values (of both feeds, NULL where a value does not belong to the
    line's feed). Written once, the table serves the rejects and both batches
    without parsing again, and raw text stands in the rejects' folder alone."""
    emp = F.col("feed") == schemas.EMPLOYEES_FEED
    att = F.col("feed") == schemas.ATTENDANCES_FEED
    ok = F.col("reason").isNull()
    typed_attendance = [
        ("attendance_date", F.col("_date")),
        ("attendance_type_code", field(4)),
        *[(c, F.col(f"_c{5 + i}")) for i, c in enumerate(schemas.CLOCK_FIELDS)],
        *[
            (c, F.when(field(9 + i).isNull(), F.lit(0)).otherwise(F.col(f"_n{9 + i}")))
            for i, c in enumerate(schemas.DURATION_FIELDS)
        ],
    ]
    return classified.select(
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        "feed",
        *LINE_KEY,
        "reason",
        F.when(~ok, F.col("line")).alias("line"),
        F.when(ok, _stored_id()).alias("employee_id"),
        F.when(ok & emp, values.import_name(field(3))).alias("family_name"),
        F.when(ok & emp, values.import_name(field(4))).alias("given_name"),
        F.when(ok & emp, F.col("_n5")).alias("is_valid"),
        *[F.when(ok & att, expr).alias(name) for name, expr in typed_attendance],
    )


def rejects_of(table: DataFrame) -> DataFrame:
    """The rejects of a classified table."""
    return table.where(F.col("outcome") == REJECTED).select("feed", "file_name", "line_no", "reason", "line")


def employees_of(table: DataFrame) -> DataFrame:
    """Parsed employee rows of a classified table."""
    return table.where((F.col("feed") == schemas.EMPLOYEES_FEED) & (F.col("outcome") == ACCEPTED)).select(
        *LINE_KEY, "employee_id", "family_name", "given_name", "is_valid"
    )


def attendances_of(table: DataFrame) -> DataFrame:
    """Parsed attendance rows of a classified table."""
    return table.where((F.col("feed") == schemas.ATTENDANCES_FEED) & (F.col("outcome") == ACCEPTED)).select(
        *LINE_KEY, "employee_id", *schemas.ATTENDANCE_FIELDS[2:4], *schemas.CLOCK_FIELDS, *schemas.DURATION_FIELDS
    )


def duration_values(split: DataFrame) -> DataFrame:
    """The six durations of attendance lines; empty is 0, junk is NULL."""
    return split.select(
        "file_name",
        "line_no",
        *[values.minutes_or_zero(field(9 + i)).alias(c) for i, c in enumerate(schemas.DURATION_FIELDS)],
    )


def keyless_lines(split: DataFrame) -> DataFrame:
    """Attendance lines with all 14 pieces whose ID_A is empty or spaces."""
    return split.where(
        (F.col("feed") == schemas.ATTENDANCES_FEED)
        & (F.col("n_fields") >= FIELD_COUNTS[schemas.ATTENDANCES_FEED])
        & _missing_id()
    ).select("file_name", "line_no", "line")


def with_detail_presence(parsed: DataFrame) -> DataFrame:
    """Flag the lines that carry a work schedule and those that carry a
    timecard: a start or an end clock present after conversion."""
    return parsed.withColumn(
        "has_schedule", F.col("scheduled_start_time").isNotNull() | F.col("scheduled_end_time").isNotNull()
    ).withColumn("has_timecard", F.col("start_time").isNotNull() | F.col("end_time").isNotNull())
