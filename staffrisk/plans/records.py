"""Jobs that return the clean tables, the panel and its history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.operators import features as feat
from staffrisk.operators import monthly
from staffrisk.operators import panel as pnl
from staffrisk.plans.tables import HRData
from staffrisk.sources.reader import read_report


def load_hr_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was read from each of the eight tables, with declared schemas enforced."""
    return read_report(HRData(spark, data_dir).raw_tables())


def clean_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).staff


def assignment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).intervals


def clean_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).exits


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).reviews


def clean_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).schedules


def clean_leave_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).leave


def build_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).labels


def assignment_as_of_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    d = HRData(spark, data_dir)
    return pnl.assignment_as_of_year_end(d.labels, d.intervals)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return HRData(spark, data_dir).panel


def leave_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.with_leave_rate(HRData(spark, data_dir).panel).select(
        "emp_id", "yr", "leave_days", "work_days", "leave_rate")


def performance_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.performance_change(HRData(spark, data_dir).panel)


def leave_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = feat.with_leave_rate(HRData(spark, data_dir).panel)
    return feat.leave_rate_change(rates)


def split_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return pnl.split_panel(HRData(spark, data_dir).panel)


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.panel_gaps(HRData(spark, data_dir).panel)


def monthly_panel_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-months with only what was on record then, to train and test without hindsight."""
    d = HRData(spark, data_dir)
    return monthly.monthly_panel(d.hires, d.separations, d.raw("assignments"), d.raw("reviews"), d.raw("schedules"),
                                 d.raw("leave_entries"))


def history_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel joined with leave_rate and both kinds of change (one window pass)."""
    h = HRData(spark, data_dir).history
    return h.select(*pnl.PANEL_COLUMNS, "leave_rate", "perf_delta_1", "perf_delta_2",
                    "leave_rate_delta_1", "leave_rate_delta_2")


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession", "HRData")]
