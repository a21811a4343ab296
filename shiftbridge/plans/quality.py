"""Review aids without a fixed answer: likely duplicate people and
unusual attendance lines.

Both are grouped computations: duplicates are found as groups sharing a
normalised name key (never by pairing every employee with every other),
and attendance lines are scored against per-employee statistics that are
aggregated first and then joined by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import store

# Full-width ASCII variants (U+FF01 to U+FF5E) and their ASCII forms, built
# from the fixed offset between the two blocks; U+3000 is the wide space.
_WIDE = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_NARROW = "".join(chr(c) for c in range(0x21, 0x7F)) + " "

# Thresholds of implausible attendance values, in minutes.
MAX_WORKING = 16 * 60
MAX_OVERTIME = 8 * 60
DAY = 24 * 60
Z_LIMIT = 3.0


def name_key(family: Column, given: Column) -> Column:
    """Names folded for matching: full-width ASCII to ASCII, all white
    space removed, case folded. Kana and kanji are kept as they are."""

    def fold(c: Column) -> Column:
        return F.lower(F.regexp_replace(F.translate(c, _WIDE, _NARROW), r"\s+", ""))

    return F.concat_ws("|", fold(F.coalesce(family, F.lit(""))), fold(F.coalesce(given, F.lit(""))))


def likely_same_person(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored employees whose names agree once width, spacing
    and case are folded, under two or more IDs. ``exact_names`` tells
    whether the stored names were already identical; ``standard_ids``
    counts IDs in the check-digit form, so a group mixing a standard ID
    with unvalidated ones points at a double registration."""
    emp = store.read_store_table(spark, root, "employees").where(
        F.col("family_name").isNotNull() | F.col("given_name").isNotNull()
    )
    keyed = emp.select(
        name_key(F.col("family_name"), F.col("given_name")).alias("match_key"),
        "employee_id",
        F.concat_ws("|", F.coalesce("family_name", F.lit("")), F.coalesce("given_name", F.lit(""))).alias("_exact"),
        F.col("employee_id").rlike(r"^H[0-9]{7}\z").alias("_std"),
    )
    groups = keyed.groupBy("match_key").agg(
        F.array_sort(F.collect_set("employee_id")).alias("employee_ids"),
        F.countDistinct("employee_id").alias("n"),
        (F.countDistinct("_exact") == 1).alias("exact_names"),
        F.count_if("_std").alias("standard_ids"),
    )
    return groups.where(F.col("n") >= 2)


def _flag(cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def attendance_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score each accepted attendance line: one point per implausible
    value (working over 16 h, overtime over 8 h, a negative duration,
    midnight work above working time, working plus absence over a day,
    a clock text out of range) plus the line's working-time z-score
    against the employee's stored history when above 3. Lines scoring 0
    are left out; ``reasons`` lists what fired."""
    parsed = FeedLines.from_root(spark, root).attendances
    history = store.read_store_table(spark, root, "attendances").groupBy("employee_id").agg(
        F.avg("working_minutes").alias("_mean"),
        F.stddev_samp("working_minutes").alias("_sd"),
        F.count("working_minutes").alias("_n"),
    )
    # The few rows per employee are looked up in a hash table. Sorting the lines
    # instead would put all lines of a shared account into one task's memory.
    j = parsed.join(history.hint("shuffle_hash"), "employee_id", "left")
    z = F.when((F.col("_n") >= 5) & (F.col("_sd") > 0), F.abs(F.col("working_minutes") - F.col("_mean")) / F.col("_sd"))
    negative = F.lit(False)
    for c in schemas.DURATION_FIELDS:
        negative = negative | (F.col(c) < 0)
    clock_bad = F.lit(False)
    for c in schemas.CLOCK_FIELDS:
        clock_bad = clock_bad | F.col(c).startswith("-") | (F.substring(F.col(c), 1, 2).try_cast("int") >= 48)
    flags = F.array_compact(
        F.array(
            _flag(F.col("working_minutes") > MAX_WORKING, "long_working"),
            _flag(F.col("over_time_minutes") > MAX_OVERTIME, "long_overtime"),
            _flag(negative, "negative_minutes"),
            _flag(F.col("midnight_working_minutes") > F.col("working_minutes"), "midnight_above_working"),
            _flag(F.col("working_minutes") + F.col("absence_minutes") > DAY, "over_a_day"),
            _flag(clock_bad, "clock_out_of_range"),
            _flag(z > Z_LIMIT, "unusual_for_employee"),
        )
    )
    scored = j.select(
        "file_name",
        "line_no",
        "employee_id",
        "attendance_date",
        flags.alias("reasons"),
        F.round(F.coalesce(z, F.lit(0.0)), 3).alias("working_z"),
    )
    score = (F.size("reasons") + F.when(F.col("working_z") > Z_LIMIT, F.col("working_z") - Z_LIMIT).otherwise(0.0))
    return scored.withColumn("score", score.cast("double")).where(F.col("score") > 0)
