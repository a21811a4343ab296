"""Table schemas, feed layouts and the fixed texts of the exchange format."""

from __future__ import annotations

from pyspark.sql import types as T

# Header lines of the two feeds, exactly as the sending system writes them.
# The parentheses in the attendance header are full-width characters.
EMPLOYEE_HEADER = "社員ID_A,社員ID_B,姓,名,有効フラグ"
ATTENDANCE_HEADER = (
    "社員ID_A,社員ID_B,日付,勤務種別コード,出勤予定時刻,退勤予定時刻,出勤時刻,退勤時刻,"
    "稼働時間（分）,休憩時間（分）,遅刻・早退・欠勤時間（分）,時間外時間（分）,"
    "深夜稼働時間（分）,60時間超時間外時間（分）"
)

# Feed names used in every multi-feed result.
EMPLOYEES_FEED = "employees"
ATTENDANCES_FEED = "attendances"

# Positional fields of each feed, 1-based in the order they travel.
EMPLOYEE_FIELDS = ["id_a", "id_b", "family_name", "given_name", "is_valid"]
ATTENDANCE_FIELDS = [
    "id_a",
    "id_b",
    "attendance_date",
    "attendance_type_code",
    "scheduled_start_time",
    "scheduled_end_time",
    "start_time",
    "end_time",
    "working_minutes",
    "breaking_minutes",
    "absence_minutes",
    "over_time_minutes",
    "midnight_working_minutes",
    "over_60_over_time_minutes",
]

# Name prefixes of the export files written for the sending system.
EXPORT_EMPLOYEE_PREFIX = "systemB_employees_"
EXPORT_ATTENDANCE_PREFIX = "systemB_attendances_"

CLOCK_FIELDS = ["scheduled_start_time", "scheduled_end_time", "start_time", "end_time"]
DURATION_FIELDS = [
    "working_minutes",
    "breaking_minutes",
    "absence_minutes",
    "over_time_minutes",
    "midnight_working_minutes",
    "over_60_over_time_minutes",
]
ATTENDANCE_MINUTES = [
    "working_minutes",
    "absence_minutes",
    "over_time_minutes",
    "midnight_working_minutes",
    "over_60_over_time_minutes",
]

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = ["short_row", "id_too_long", "bad_date", "bad_number", "missing_id", "bad_id"]

DAY_KEY = ["employee_id", "attendance_date"]
AUDIT_COLUMNS = ["creation_date", "last_update_date"]


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, I, D, TS, L = T.StringType(), T.IntegerType(), T.DateType(), T.TimestampType(), T.LongType()

FEED_LINES = _fields(("file_name", S), ("line_no", L), ("line", S))

EMPLOYEES = _fields(
    ("employee_id", S),
    ("family_name", S),
    ("given_name", S),
    ("is_valid", I),
    ("creation_date", TS),
    ("last_update_date", TS),
)
ATTENDANCES = _fields(
    ("employee_id", S),
    ("attendance_date", D),
    ("attendance_type_code", S),
    ("working_minutes", I),
    ("absence_minutes", I),
    ("over_time_minutes", I),
    ("midnight_working_minutes", I),
    ("over_60_over_time_minutes", I),
    ("creation_date", TS),
    ("last_update_date", TS),
)
WORK_SCHEDULES = _fields(
    ("employee_id", S),
    ("attendance_date", D),
    ("scheduled_start_time", S),
    ("scheduled_end_time", S),
    ("breaking_minutes", I),
    ("creation_date", TS),
    ("last_update_date", TS),
)
TIMECARDS = _fields(
    ("employee_id", S),
    ("attendance_date", D),
    ("start_time", S),
    ("end_time", S),
    ("creation_date", TS),
    ("last_update_date", TS),
)

STORE_SCHEMAS = {
    "employees": EMPLOYEES,
    "attendances": ATTENDANCES,
    "work_schedules": WORK_SCHEDULES,
    "timecards": TIMECARDS,
}
STORE_TABLES = list(STORE_SCHEMAS)

# Key and payload columns of each store table, as the upserts use them.
STORE_KEYS = {
    "employees": ["employee_id"],
    "attendances": DAY_KEY,
    "work_schedules": DAY_KEY,
    "timecards": DAY_KEY,
}
STORE_PAYLOAD = {
    name: [f.name for f in schema.fields if f.name not in STORE_KEYS[name] + AUDIT_COLUMNS]
    for name, schema in STORE_SCHEMAS.items()
}

REJECTS = _fields(("feed", S), ("file_name", S), ("line_no", L), ("reason", S), ("line", S))
CHANGE_LOG = _fields(("table_name", S), ("employee_id", S), ("attendance_date", D), ("action", S))
