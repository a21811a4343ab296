"""Writing export feeds as unquoted UTF-8 text with a header in every part.

Spark's CSV writer would trim, quote and escape, so the lines are rendered
by the caller and written as plain text. The output is a folder named
``<prefix>YYYYMMDDHHMI.csv``. Lines are spread over ``parts`` buckets by a
hash of the line; one header row per bucket joins the same shuffle, each
bucket is written as its own file (``part=<n>/``), and a sort within the
task puts the header first. A bucket without lines still gets a
header-only file, so an empty extract writes its header.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge.sources import feeds


def feed_file_name(prefix: str, run_ts: dt.datetime | str) -> str:
    """``prefix`` followed by the run time as ``YYYYMMDDHHMI`` and ``.csv``."""
    if isinstance(run_ts, str):
        run_ts = dt.datetime.fromisoformat(run_ts)
    return f"{prefix}{run_ts:%Y%m%d%H%M}.csv"


def write_feed(
    lines: DataFrame,
    path: str,
    header: str,
    parts: int | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write the ``line`` column of ``lines`` under ``path``.

    ``partition_by`` names columns (such as a month) that split the output
    into sub-folders, each with its own header-first parts. ``parts=1``
    writes a single file per folder. The shuffle uses at least
    ``spark.sql.shuffle.partitions`` tasks whatever ``parts`` is; a task
    holding several (folder, part) groups writes each to its own file,
    and the sort puts each group's header first.
    """
    spark = lines.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = parts or tasks
    keys = list(partition_by or [])
    data = lines.select(*keys, "line").withColumn("part", F.pmod(F.xxhash64("line"), F.lit(parts)).cast("int"))
    data = data.withColumn("_head", F.lit(False))
    buckets = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    if keys:
        heads = lines.select(*keys).distinct().select(*keys, buckets)
    else:
        heads = spark.range(1).select(buckets)
    heads = heads.select(*keys, F.lit(header).alias("line"), "part", F.lit(True).alias("_head"))
    out = (
        data.unionByName(heads)
        .repartition(max(parts, tasks), *keys, "part")
        .sortWithinPartitions(*keys, "part", F.col("_head").desc())
        .drop("_head")
    )
    (
        out.write.mode("errorifexists")
        .option("maxRecordsPerFile", 0)
        .option("lineSep", "\n")
        .partitionBy(*keys, "part")
        .text(path)
    )
    return path


def read_written_feed(spark: SparkSession, path: str, name_depth: int = 2) -> DataFrame:
    """Read a written feed folder back as ``(part, line_no, line)``, with
    ``part`` the last ``name_depth`` segments of each file's path and
    ``line_no`` counted from 0 within each file."""
    lines = feeds.read_feed_text(spark, path, name_depth=name_depth, glob="*.txt")
    return lines.withColumnRenamed("file_name", "part")
