"""Reports on employee IDs: conversion, legacy forms and their hazards.

Each function takes a session and a store root (see ``sources.store``)
and returns a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge.functions import ids, values
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import store
from shiftbridge.sources.feeds import field


def _id_conversions(spark: SparkSession, root: str, strict: bool) -> DataFrame:
    fl = FeedLines.from_root(spark, root)
    raw = fl.split.select(field(1).alias("id_a")).where(F.col("id_a").isNotNull()).distinct()
    return raw.select(
        "id_a",
        ids.normalized_id(F.col("id_a"), strict).alias("employee_id"),
        ids.id_error(F.col("id_a"), strict).alias("error"),
    )


def normalize_employee_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sender ID of both feeds with its stored form or the
    reason it cannot have one (missing_id, id_too_long, bad_id)."""
    return _id_conversions(spark, root, strict=False)


def normalize_employee_ids_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``normalize_employee_ids``, but numeric IDs of 7 to 20 digits
    are refused as id_too_long instead of being cut to six digits."""
    return _id_conversions(spark, root, strict=True)


def legacy_employee_ids(spark: SparkSession, root: str) -> DataFrame:
    """ID_A and ID_B of every stored employee as the export writes them."""
    emp = store.read_store_table(spark, root, "employees")
    return emp.select(
        "employee_id", ids.legacy_id_a(F.col("employee_id")).alias("id_a"), F.col("employee_id").alias("id_b")
    )


def employee_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored IDs reached from two or more different sender numbers,
    because numeric IDs longer than six digits are cut to six."""
    fl = FeedLines.from_root(spark, root)
    t = ids.trimmed_id(field(1))
    lines = fl.classified.where(F.col("reason").isNull() & t.rlike(r"^[0-9]+\z")).select(
        t.alias("raw_id"),
        F.regexp_replace(t, r"^0+(?=.)", "").alias("number"),
        ids.normalized_id(field(1)).alias("employee_id"),
    )
    grouped = lines.groupBy("employee_id").agg(
        F.countDistinct("number").alias("numbers"),
        F.array_sort(F.collect_set("raw_id")).alias("raw_ids"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.where(F.col("numbers") >= 2).select("employee_id", "numbers", "raw_ids", "lines")


def check_digit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored IDs not in ``H`` + seven digits form, or with a wrong check
    digit (with the corrected ID)."""
    emp = store.read_store_table(spark, root, "employees")
    e = F.col("employee_id")
    problem = (
        F.when(~ids.is_standard_form(e), F.lit("not_standard_form"))
        .when(ids.corrected_id(e) != e, F.lit("wrong_check_digit"))
    )
    expected = F.when(ids.is_standard_form(e), ids.corrected_id(e))
    return (
        emp.select("employee_id", problem.alias("problem"), expected.alias("expected_id"))
        .where(F.col("problem").isNotNull())
    )


def unvalidated_id_report(spark: SparkSession, root: str) -> DataFrame:
    """H-prefixed feed IDs, which enter the store unvalidated: how many
    accepted lines carry each, whether it is sound, and whether the
    employee master holds it."""
    fl = FeedLines.from_root(spark, root)
    t = ids.trimmed_id(field(1))
    h_ids = (
        fl.classified.where(F.col("reason").isNull() & t.startswith("H"))
        .groupBy(t.alias("id_value"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    known = store.read_store_table(spark, root, "employees").select(
        F.col("employee_id").alias("id_value"), F.lit(True).alias("_known")
    ).distinct()
    return h_ids.join(known, "id_value", "left").select(
        "id_value",
        "lines",
        ids.has_valid_check_digit(F.col("id_value")).alias("standard"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_employees"),
    )


def export_roundtrip_drift(spark: SparkSession, root: str) -> DataFrame:
    """Which stored IDs come back different when their exported ID_A is
    imported again (the export keeps the check digit)."""
    emp = store.read_store_table(spark, root, "employees")
    exported = ids.legacy_id_a(F.col("employee_id"))
    out = emp.select("employee_id", exported.alias("exported_id_a"))
    out = out.withColumn("reimported_id", ids.normalized_id(F.col("exported_id_a")))
    drifts = ~F.coalesce(F.col("reimported_id") == F.col("employee_id"), F.lit(False))
    return out.withColumn("drifts", drifts)


def export_strip_check_digit(spark: SparkSession, root: str) -> DataFrame:
    """ID_A as the true sender number (check digit dropped) for standard
    IDs; other IDs as the legacy export writes them."""
    emp = store.read_store_table(spark, root, "employees")
    return emp.select("employee_id", ids.sender_number(F.col("employee_id")).alias("id_a"))


def same_name_employees(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored employees with identical names (after trimming
    white space, full-width included) under different IDs."""
    emp = store.read_store_table(spark, root, "employees").where(
        F.col("family_name").isNotNull() & F.col("given_name").isNotNull()
    )
    named = emp.select(
        values.trim_wide(F.col("family_name")).alias("family_name"),
        values.trim_wide(F.col("given_name")).alias("given_name"),
        "employee_id",
    )
    groups = named.groupBy("family_name", "given_name").agg(
        F.array_sort(F.collect_list("employee_id")).alias("employee_ids"), F.count(F.lit(1)).alias("n")
    )
    return groups.where(F.col("n") >= 2)


# ---------------------------------------------------------------- reference SQL
# Plain SQL statements of what the ID reports return; tests run them on an
# independent engine and compare the rows with the Spark results.

CHECK_DIGIT_AUDIT_SQL = """
WITH e AS (
  SELECT employee_id, regexp_full_match(coalesce(employee_id, ''), 'H[0-9]{7}') AS std FROM employees
), c AS (
  SELECT employee_id, std,
         CASE WHEN std THEN
           'H' || substr(employee_id, 2, 6) || CAST((10 - (
              (CASE WHEN 2 * CAST(substr(employee_id, 2, 1) AS INT) > 9 THEN 2 * CAST(substr(employee_id, 2, 1) AS INT) - 9
                    ELSE 2 * CAST(substr(employee_id, 2, 1) AS INT) END)
            + CAST(substr(employee_id, 3, 1) AS INT)
            + (CASE WHEN 2 * CAST(substr(employee_id, 4, 1) AS INT) > 9 THEN 2 * CAST(substr(employee_id, 4, 1) AS INT) - 9
                    ELSE 2 * CAST(substr(employee_id, 4, 1) AS INT) END)
            + CAST(substr(employee_id, 5, 1) AS INT)
            + (CASE WHEN 2 * CAST(substr(employee_id, 6, 1) AS INT) > 9 THEN 2 * CAST(substr(employee_id, 6, 1) AS INT) - 9
                    ELSE 2 * CAST(substr(employee_id, 6, 1) AS INT) END)
            + CAST(substr(employee_id, 7, 1) AS INT)) % 10) % 10 AS VARCHAR)
         END AS expected_id
  FROM e
)
SELECT employee_id,
       CASE WHEN NOT std THEN 'not_standard_form' ELSE 'wrong_check_digit' END AS problem,
       expected_id
FROM c WHERE NOT std OR expected_id <> employee_id
"""

EXPORT_STRIP_CHECK_DIGIT_SQL = """
SELECT employee_id,
       CASE WHEN regexp_full_match(coalesce(employee_id, ''), 'H[0-9]{7}')
            THEN NULLIF(regexp_replace(substr(employee_id, 2, 6), '^0*', ''), '')
            ELSE NULLIF(regexp_replace(employee_id, '^H?0*', ''), '') END AS id_a
FROM employees
"""

SAME_NAME_EMPLOYEES_SQL = """
WITH n AS (
  SELECT regexp_replace(family_name, '^[\\s　]+|[\\s　]+$', '', 'g') AS family_name,
         regexp_replace(given_name, '^[\\s　]+|[\\s　]+$', '', 'g') AS given_name, employee_id
  FROM employees WHERE family_name IS NOT NULL AND given_name IS NOT NULL
)
SELECT family_name, given_name, list_sort(list(employee_id)) AS employee_ids, count(*) AS n
FROM n GROUP BY family_name, given_name HAVING count(*) >= 2
"""
