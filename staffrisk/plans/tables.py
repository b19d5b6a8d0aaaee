"""Lazily built frames shared by the jobs: raw tables, clean tables, panel, features.

Nothing runs until a job asks for a result; every property is a plan that Spark
optimises end to end (pruned columns and pushed filters reach the Parquet scans).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from staffrisk.functions.calendar import FIRST_YEAR, LAST_YEAR
from staffrisk.functions.hashing import fold_of
from staffrisk.operators import cleaning, features, panel
from staffrisk.sources.reader import load_hr_table
from staffrisk.sources.schemas import HR_SCHEMAS


class HRData:
    """The HR tables below ``data_dir`` and everything derived from them.

    The panel holds the years ``first_year`` to ``last_year``; the last is the one
    to score, and events after it don't count as labels.
    """

    def __init__(self, spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR):
        if first_year > last_year:
            raise ValueError(f"no years between {first_year} and {last_year}")
        self.years = {"first_year": first_year, "last_year": last_year}
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """The stored table, schema-checked once (a listing and a footer read on object stores)."""
        if name not in self._raw:
            self._raw[name] = load_hr_table(self.spark, self.data_dir, name)
        return self._raw[name]

    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in HR_SCHEMAS}

    @cached_property
    def staff(self) -> DataFrame:
        return cleaning.clean_staff(self.raw("staff"))

    @cached_property
    def exits(self) -> DataFrame:
        return cleaning.clean_exits(self.raw("exits"))

    @cached_property
    def intervals(self) -> DataFrame:
        return cleaning.assignment_intervals(self.raw("assignments"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("reviews"))

    @cached_property
    def schedules(self) -> DataFrame:
        return cleaning.clean_schedules(self.raw("schedules"))

    @cached_property
    def leave(self) -> DataFrame:
        return cleaning.clean_leave_entries(self.raw("leave_entries"))

    @cached_property
    def valid_leave(self) -> DataFrame:
        """Approved leave only, filtered before copies are removed."""
        return cleaning.clean_leave_entries(self.raw("leave_entries"), valid_only=True)

    @cached_property
    def hires(self) -> DataFrame:
        """(emp_id, hire_date) of the current staff records, reading only those columns."""
        return cleaning.clean_staff(self.raw("staff"), ["hire_date"])

    def staff_with(self, *columns: str) -> DataFrame:
        """Current staff records holding only ``columns`` (plus the key)."""
        return cleaning.clean_staff(self.raw("staff"), list(columns))

    @cached_property
    def separations(self) -> DataFrame:
        """(emp_id, exit_date, voluntary) of the chosen separations."""
        return cleaning.exit_dates(self.raw("exits"))

    @cached_property
    def labels(self) -> DataFrame:
        return panel.build_labels(self.hires, self.separations, **self.years)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.build_panel(self.hires, self.separations, self.intervals, self.reviews,
                                 cleaning.latest_schedule_days(self.raw("schedules")), self.valid_leave,
                                 **self.years)

    @cached_property
    def history(self) -> DataFrame:
        """Panel with leave_rate, the changes, split and fold (one row per panel row)."""
        h = features.history_features(self.panel)
        return h.withColumn("split", panel.split_of("yr", self.years["last_year"])).withColumn("fold", fold_of("emp_id"))
