"""Incremental maintenance of stored tables: staff upserts and panel refreshes.

Both merge new rows into a stored Parquet table with one join or aggregation and write
the result as a new table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.operators import cleaning, features
from staffrisk.operators import panel as pnl
from staffrisk.sources.sinks import merge, read_merged, write_merged

# The column of each source that says when a row was written, used to find
# the employees whose panel rows a late or corrected row can change.
RECORD_TIME = {
    "staff": "updated_at",
    "assignments": "entered_at",
    "reviews": "submitted_at",
    "schedules": "loaded_at",
    "leave_entries": "recorded_at",
    "exits": "recorded_at",
}

PANEL_TABLE_COLUMNS = pnl.PANEL_COLUMNS + [
    "leave_rate", "perf_delta_1", "perf_delta_2", "leave_rate_delta_1", "leave_rate_delta_2"]


def merge_staff_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Upsert raw staff export rows into the current-staff table.

    Rows are normalised as in the clean staff table; per employee the version
    with the latest ``updated_at`` wins whether stored or new, so an older batch
    changes nothing and re-applying a batch changes nothing.
    """
    rows = cleaning.normalise_staff(batch.select(*cleaning.STAFF_COLUMNS)).select(*cleaning.STAFF_COLUMNS)
    return merge(table_path, rows, ["emp_id"], version="updated_at").select(*cleaning.STAFF_COLUMNS)


def panel_with_history(raw: dict[str, DataFrame]) -> DataFrame:
    staff = cleaning.clean_staff(raw["staff"])
    exits = cleaning.clean_exits(raw["exits"])
    p = pnl.build_panel(staff, exits, cleaning.assignment_intervals(raw["assignments"]),
                        cleaning.clean_reviews(raw["reviews"]), cleaning.clean_schedules(raw["schedules"]),
                        cleaning.clean_leave_entries(raw["leave_entries"], valid_only=True))
    return features.history_features(p).select(*PANEL_TABLE_COLUMNS)


def store_panel(spark: SparkSession, table_path: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Build the panel with its history features and store it keyed by (emp_id, yr)."""
    return write_merged(table_path, panel_with_history(raw))


def affected_employees(raw: dict[str, DataFrame], since: datetime) -> DataFrame:
    """Employees with any row written at or after ``since``."""
    parts = [raw[t].where(F.col(c) >= F.lit(since).cast("timestamp_ntz")).select("emp_id")
             for t, c in RECORD_TIME.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_panel(spark: SparkSession, table_path: str, raw: dict[str, DataFrame], since: datetime) -> DataFrame:
    """Bring the stored panel up to date with rows written since ``since``.

    Only affected employees are rebuilt: every source is narrowed to them by a
    semi-join before cleaning, their rows replace the stored ones, and rows that
    no longer exist (years after a late exit) are removed.
    """
    stored = read_merged(spark, table_path)
    if stored is None:
        return store_panel(spark, table_path, raw)
    who = affected_employees(raw, since)
    narrowed = {t: df.join(who, "emp_id", "left_semi") for t, df in raw.items() if t in RECORD_TIME}
    return write_merged(table_path, stored.join(who, "emp_id", "left_anti").unionByName(panel_with_history(narrowed)))
