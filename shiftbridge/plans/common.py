"""Shared plan fragments: the classified feed lines of a store root.

``FeedLines`` builds, lazily and once per job, the chain every feed
report starts from: scan both feeds, check headers, keep the data lines
of accepted files, split them and classify them. Only the header check runs (and
is written) as soon as data lines are asked for, so that the planner knows its
size; all else waits for the report's action, and Catalyst prunes whatever the
report does not use.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbridge import schemas
from shiftbridge.operators import ingest
from shiftbridge.session import written
from shiftbridge.sources import feeds, store


@dataclass
class FeedLines:
    """The feed chain of a job; either feed may be ``None`` (absent)."""

    employee_lines: DataFrame | None
    attendance_lines: DataFrame | None
    strict_ids: bool = False
    checked_files: DataFrame | None = None  # the written file table, if there is one

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "FeedLines":
        return cls(
            store.read_feed_lines(spark, root, schemas.EMPLOYEES_FEED),
            store.read_feed_lines(spark, root, schemas.ATTENDANCES_FEED),
        )

    def only(self, feed: str) -> "FeedLines":
        """The chain of one feed alone, so that a job that wants one feed
        never reads or parses the other. An absent feed leaves the chain as
        it is, without any line of that feed."""
        lines = self.employee_lines if feed == schemas.EMPLOYEES_FEED else self.attendance_lines
        if lines is None:
            return self
        own = feed == schemas.EMPLOYEES_FEED
        return FeedLines(lines if own else None, None if own else lines, self.strict_ids, self.checked_files)

    @cached_property
    def scanned(self) -> DataFrame:
        """Cleaned lines of both feeds, headers included."""
        return feeds.scan_feeds(self.employee_lines, self.attendance_lines)

    @cached_property
    def headers(self) -> DataFrame:
        """One row per delivered file with its header verdict."""
        return feeds.check_headers(self.scanned)

    @cached_property
    def files(self) -> DataFrame:
        """The header verdicts with each file's place in delivery order, as a
        written table. Only header lines are looked at."""
        if self.checked_files is not None:
            return self.checked_files
        heads = feeds.check_headers(self.scanned.where("line_no = 0")).drop("data_lines")
        return written(feeds.number_files(heads), "checked_files")

    @cached_property
    def split(self) -> DataFrame:
        """Split data lines of accepted files."""
        return feeds.split_fields(feeds.accepted_data_lines(self.scanned, self.files))

    @cached_property
    def classified(self) -> DataFrame:
        """Split data lines of accepted files with their reject reason."""
        return ingest.classify_lines(self.split, self.strict_ids)

    @cached_property
    def rejects(self) -> DataFrame:
        return ingest.rejects(self.classified)

    @cached_property
    def employees(self) -> DataFrame:
        """Typed rows of accepted employee lines."""
        return ingest.parse_employees(self.only(schemas.EMPLOYEES_FEED).classified)

    @cached_property
    def attendances(self) -> DataFrame:
        """Typed rows of accepted attendance lines."""
        return ingest.parse_attendances(self.only(schemas.ATTENDANCES_FEED).classified)

    def feed_split(self, feed: str) -> DataFrame:
        """Split data lines of one feed."""
        return self.only(feed).split.where(F.col("feed") == feed)
