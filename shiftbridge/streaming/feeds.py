"""Feed files as a stream: merges, counts and reject monitoring.

Delivered files land in a folder as Parquet files of feed lines
``(file_name, line_no, line)``; each landed file holds whole deliveries,
so a micro-batch always sees complete files and can check their headers.
A file-source stream with a fixed schema reads the folder, and
``foreachBatch`` runs the same batch operators as the import on each
micro-batch, appending its results to change logs tagged with the batch
id. The stream's checkpoint records which files were read, so a restart
resumes where it stopped. A micro-batch replayed after a failure appends
the same rows again under the same batch id; readers keep one copy per
batch id, which makes every result exactly-once.

The current tables are the stored table merged with the change log:
per key, the last line in delivery order wins wherever and whenever it
arrived, so files arriving out of order still give the batch result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftbridge import schemas
from shiftbridge.operators import ingest, merge
from shiftbridge.plans.common import FeedLines
from shiftbridge.session import shuffled_if_large
from shiftbridge.sources import feeds


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of feed lines from a landing folder of Parquet files
    (sub-folders included)."""
    return (
        spark.readStream.schema(schemas.FEED_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _classified(feed: str, lines: DataFrame) -> DataFrame:
    """The classified lines of a micro-batch. A batch is a few files, often each
    the input of one task, so its lines are spread over the cluster for parsing."""
    lines = lines.repartition("file_name", "line_no")
    fl = FeedLines(
        lines if feed == schemas.EMPLOYEES_FEED else None,
        lines if feed == schemas.ATTENDANCES_FEED else None,
    )
    return fl.classified


def _append(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def merge_batch_writer(feed: str, state_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a merge stream: appends the
    batch's rejects and its per-key winners (with delivery order and
    processing time) to the change logs under ``state_dir``."""
    table = "employees" if feed == schemas.EMPLOYEES_FEED else "attendances"
    keys, payload = schemas.STORE_KEYS[table], schemas.STORE_PAYLOAD[table]
    parse = ingest.parse_employees if table == "employees" else ingest.parse_attendances

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = _classified(feed, batch).persist()
        try:
            _append(ingest.rejects(classified), f"{state_dir}/rejects", batch_id)
            winners = merge.latest_per_key(parse(classified), keys, payload).withColumn(
                "stamp", feeds.delivery_stamp(F.col("file_name"))
            )
            _append(winners.withColumn("processed_at", F.current_timestamp()), f"{state_dir}/changes", batch_id)
        finally:
            classified.unpersist()

    return write


def count_batch_writer(state_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the daily line-count stream:
    appends, per date and employee, the batch's accepted line count."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_attendances(_classified(schemas.ATTENDANCES_FEED, batch))
        partial = parsed.groupBy("attendance_date", "employee_id").agg(F.count(F.lit(1)).alias("lines"))
        _append(partial, f"{state_dir}/daily", batch_id)

    return write


def reject_batch_writer(feed: str, state_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the reject monitor: appends the
    batch's reject counts per file and reason."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = ingest.rejects(_classified(feed, batch)).groupBy("feed", "file_name", "reason").agg(
            F.count(F.lit(1)).alias("lines")
        )
        _append(counts, f"{state_dir}/reject_counts", batch_id)

    return write


def start(
    stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a ``foreachBatch`` stream; ``available_now`` processes what
    has landed and stops, otherwise it keeps polling every minute."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def current_table(spark: SparkSession, table: str, stored: DataFrame, state_dir: str) -> DataFrame:
    """The stored table merged with every winner the stream has logged.

    Per key the last line in delivery order wins; a key's audit times are
    the first and last processing times that touched it. A replayed batch
    adds nothing, since its rows carry the same batch id.
    """
    keys, payload = schemas.STORE_KEYS[table], schemas.STORE_PAYLOAD[table]
    log = shuffled_if_large(_log(spark, f"{state_dir}/changes"))
    one_copy = log.groupBy("batch_id", *keys).agg(
        F.min_by(F.struct(*payload, "stamp", "file_name", "line_no"), F.col("processed_at")).alias("w"),
        F.min("processed_at").alias("processed_at"),
    ).select("batch_id", *keys, "w.*", "processed_at")
    order = F.struct("stamp", "file_name", "line_no")
    winners = one_copy.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), order).alias("w"),
        F.min("processed_at").alias("_created"),
        F.max("processed_at").alias("_updated"),
    ).select(*keys, "w.*", "_created", "_updated")
    merged = merge.upsert(stored, winners, keys, payload, created="_created", updated="_updated")
    return merge.new_table(merged)


def rejected_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The lines that a merge stream rejected, each once, however often its
    batch was replayed."""
    log = _log(spark, f"{state_dir}/rejects").dropDuplicates(["batch_id", "feed", "file_name", "line_no", "line"])
    return log.select(*schemas.REJECTS.names)


def daily_line_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted lines and distinct employees per attendance date."""
    log = _log(spark, f"{state_dir}/daily").dropDuplicates(["batch_id", "attendance_date", "employee_id"])
    return log.groupBy("attendance_date").agg(
        F.sum("lines").cast("long").alias("lines"), F.countDistinct("employee_id").alias("employees")
    )


def reject_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines per file and reason, as the monitor logged them."""
    log = _log(spark, f"{state_dir}/reject_counts").dropDuplicates(["batch_id", "feed", "file_name", "reason"])
    return log.groupBy("feed", "file_name", "reason").agg(F.sum("lines").cast("long").alias("lines"))
