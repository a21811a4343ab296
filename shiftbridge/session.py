"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC instants, adaptive execution (partition
# coalescing and skew-join splitting) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shiftbridge") -> SparkSession:
    """A local session with the recommended settings, for tests and trials."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a local master with no folder configured, a fresh temporary folder
    is taken and registered; on a cluster the setting is required, since a
    machine-local folder would not be visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="shiftbridge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/") if hasattr(sc, "getCheckpointDir") else folder


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/shiftbridge/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder and read back. The planner then knows
    its true size, and several readers share one computation."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows that a join may send whole to every executor: some 10 MB in memory.
MOST_BROADCAST_ROWS = 100_000


def shuffled_if_large(df: DataFrame) -> DataFrame:
    """A written table for joins by key; with many rows, its joins are shuffled.

    Spark compares the size of files with its broadcast limit. Keys and dates
    compress so well that a small file can hold millions of rows, which a
    broadcast would gather in the driver."""
    return df.hint("merge") if df.count() > MOST_BROADCAST_ROWS else df


# Rows of a table that one task of a join holds: some 50 MB of keys when sorted.
ROWS_PER_PART = 500_000


def dealt_by_key(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` shuffled by ``keys`` for a join in which the largest table has
    ``rows`` rows. Both sides take the same ``rows`` and so meet without another shuffle.

    Left alone, Spark puts parts together by their compressed size, so that a
    task's memory grows with the tables, as keys and dates compress well. Small
    tables are left to Spark."""
    if rows <= MOST_BROADCAST_ROWS:
        return df
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, -(-rows // ROWS_PER_PART)), *keys).hint("merge")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def run_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for one run of ``job``; removed again if the run fails."""
    path = new_work_dir(spark, job)
    try:
        yield path
    except BaseException:
        remove_own_folder(spark, path)
        raise
