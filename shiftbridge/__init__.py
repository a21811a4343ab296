"""shiftbridge: employee and attendance data exchange on Spark.

The library moves HR data between an attendance system that sends
comma-separated feeds and a payroll store of four keyed tables
(employees, attendances, work_schedules, timecards). Everything is a
DataFrame job built from Spark's own operators:

* ``functions``  column expressions for IDs, numbers, clock texts, dates
* ``sources``    feed and store readers, the feed file writer
* ``operators``  validation, last-write-wins, upserts, extracts, audits
* ``plans``      whole jobs (import, export, replay) and named reports
* ``streaming``  the same merges driven by Structured Streaming
"""

__version__ = "0.1.0"
