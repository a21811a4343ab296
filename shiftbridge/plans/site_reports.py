"""Reports over the feed of several sites that share their employees.

Each function takes a session and a store root and returns a DataFrame. A
line's site is the folder that its file was delivered in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.operators import merge
from shiftbridge.plans.common import FeedLines
from shiftbridge.sources import feeds, store

SITE_FEED = "site_attendance_feed"
# What makes two sites' lines for one person and day differ.
BOOKED = ["attendance_type_code", *schemas.CLOCK_FIELDS, *schemas.DURATION_FIELDS]


def site_lines(spark: SparkSession, root: str) -> FeedLines:
    """The feed chain of the sites' attendance files."""
    return FeedLines(None, spark.read.schema(schemas.FEED_LINES).parquet(store.table_path(root, SITE_FEED)))


def cross_site_overwrites(spark: SparkSession, root: str) -> DataFrame:
    """Days that several sites booked for one person, where the import keeps the
    last line and loses another site's different one: the site and minutes kept,
    and the sites and minutes lost.

    Lines are first reduced to the last of each site, so a shared account's day
    comes to as many rows as it has sites."""
    parsed = site_lines(spark, root).attendances.withColumn("site", feeds.site(F.col("file_name")))
    per_site = merge.latest_per_key(parsed, [*schemas.DAY_KEY, "site"], [*BOOKED, "delivery_no"])
    booked = F.struct(*BOOKED)
    days = per_site.groupBy(*schemas.DAY_KEY).agg(
        F.max_by(F.struct("site", booked.alias("booked")), "delivery_no").alias("kept"),
        F.collect_list(F.struct("site", booked.alias("booked"))).alias("lines"),
    )
    lost = F.array_sort(F.filter("lines", lambda line: ~line["booked"].eqNullSafe(F.col("kept.booked"))))
    return days.withColumn("lost", lost).where(F.size("lost") > 0).select(
        *schemas.DAY_KEY,
        F.col("kept.site").alias("kept_site"),
        F.col("kept.booked.working_minutes").alias("kept_minutes"),
        F.col("lost.site").alias("lost_sites"),
        F.aggregate("lost", F.lit(0).cast("long"), lambda total, line: total + line["booked"]["working_minutes"]).alias("lost_minutes"),
    )


def attendance_monthly_rollup_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Stored attendance per site and month: employees, days and minutes. A day
    belongs to the site that delivered it last, or to none.

    Minutes are added up per employee first, so distinct employees are counted
    without a shuffle of their own."""
    fl = site_lines(spark, root)
    last = merge.last_lines(fl.attendances, schemas.DAY_KEY).withColumn("file_no", F.shiftright("delivery_no", feeds.LINE_BITS).cast("int"))
    sites = last.join(fl.files.select("file_no", feeds.site(F.col("file_name")).alias("site")), "file_no").select(*schemas.DAY_KEY, "site")
    stored = store.read_store_table(spark, root, "attendances").where(F.col("attendance_date").isNotNull())
    key = ["site", store.month_of(F.col("attendance_date")).alias("month")]
    minutes = dict(zip(("working", "absence", "over_time", "midnight", "over_60"), schemas.ATTENDANCE_MINUTES))
    per_employee = stored.join(sites, schemas.DAY_KEY, "left").groupBy(*key, "employee_id").agg(
        F.count(F.lit(1)).alias("days"), *[F.sum(column).alias(name) for name, column in minutes.items()]
    )
    return per_employee.groupBy("site", "month").agg(
        F.count(F.lit(1)).alias("employees"), *[F.sum(name).alias(name) for name in ("days", *minutes)]
    )
