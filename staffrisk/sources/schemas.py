"""Declared schemas of the eight HR source tables.

Every reader takes its columns and types from here; nothing is inferred.
"""

from pyspark.sql import types as T

_S, _L, _I, _D, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITES = _schema(("site_code", _S), ("site_name", _S), ("region", _S), ("country", _S), ("opened_on", _TS))

DEPARTMENTS = _schema(
    ("dept_code", _S), ("dept_name", _S), ("function", _S), ("parent_code", _S), ("cost_center", _S)
)

STAFF = _schema(
    ("emp_id", _L), ("gender", _S), ("birth_year", _I), ("education", _S), ("marital", _S),
    ("hire_date", _TS), ("site_code", _S), ("dept", _S), ("job_grade", _I), ("manager_id", _L),
    ("commute_km", _D), ("updated_at", _TS),
)

ASSIGNMENTS = _schema(
    ("assign_id", _L), ("emp_id", _L), ("valid_from", _TS), ("site_code", _S), ("dept", _S),
    ("job_grade", _I), ("reason", _S), ("entered_at", _TS),
)

REVIEWS = _schema(
    ("review_id", _L), ("emp_id", _L), ("review_year", _I), ("rating", _S), ("reviewer_id", _L),
    ("status", _S), ("submitted_at", _TS), ("comment", _S),
)

SCHEDULES = _schema(
    ("emp_id", _L), ("month", _TS), ("scheduled_days", _I), ("source", _S), ("loaded_at", _TS)
)

LEAVE_ENTRIES = _schema(
    ("entry_id", _L), ("emp_id", _L), ("leave_date", _TS), ("leave_type", _S), ("days", _D),
    ("status", _S), ("recorded_at", _TS), ("note", _S),
)

EXITS = _schema(
    ("exit_id", _L), ("emp_id", _L), ("notice_date", _TS), ("exit_date", _TS), ("exit_type", _S),
    ("reason", _S), ("recorded_at", _TS),
)

HR_SCHEMAS = {
    "sites": SITES,
    "departments": DEPARTMENTS,
    "staff": STAFF,
    "assignments": ASSIGNMENTS,
    "reviews": REVIEWS,
    "schedules": SCHEDULES,
    "leave_entries": LEAVE_ENTRIES,
    "exits": EXITS,
}

# The employee number that books unmapped agency time; it is kept as stored.
PLACEHOLDER_EMP_ID = 19999999
