"""The employee-year panel: who was in service, what they held, how they did.

All inputs are first reduced to one row per (emp_id, yr) by partial
aggregation, so the panel joins never see raw-row skew (the agency placeholder
account books about a tenth of all leave rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.functions import sqltext as _q
from staffrisk.functions.calendar import FIRST_YEAR, LAST_YEAR, year_end
from staffrisk.functions.hashing import fold_of
from staffrisk.operators.asof import asof_lookup
from staffrisk.operators.cleaning import (
    ASSIGNMENT_INTERVALS_SQL, CLEAN_EXITS_SQL, CLEAN_LEAVE_ENTRIES_SQL, CLEAN_REVIEWS_SQL,
    CLEAN_SCHEDULES_SQL, CLEAN_STAFF_SQL,
)

PANEL_COLUMNS = [
    "emp_id", "yr", "site_code", "dept", "job_grade", "perf", "work_days", "leave_days",
    "tenure_years", "resigned",
]


def service_years(staff_clean: DataFrame, exits_clean: DataFrame,
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Years in service at 00:00 on 31 December, with the next-year resignation label.

    Carries ``hire_date`` for tenure. The years come from a per-employee
    ``sequence`` (at most ``last_year - first_year + 1`` rows each), no join.
    """
    s = staff_clean.select("emp_id", "hire_date")
    x = exits_clean.select("emp_id", "exit_date", "voluntary")
    j = s.join(x, "emp_id", "left")
    hy, ey = F.year("hire_date"), F.year("exit_date")
    first = F.when(F.col("hire_date") <= year_end(hy), hy).otherwise(hy + 1)
    last = F.when(F.col("exit_date").isNull(), F.lit(last_year)).when(
        F.col("exit_date") > year_end(ey), ey).otherwise(ey - 1)
    lo = F.greatest(first, F.lit(first_year))
    hi = F.least(last, F.lit(last_year))
    rows = j.where(lo <= hi).select("*", F.explode(F.sequence(lo, hi)).alias("yr"))
    resigned = (F.when(F.col("yr") == last_year, F.lit(None).cast("int"))
                .when(F.coalesce(F.col("voluntary"), F.lit(False)) & (ey == F.col("yr") + 1), F.lit(1))
                .otherwise(F.lit(0)))
    return rows.select("emp_id", F.col("yr").cast("int").alias("yr"), resigned.alias("resigned"), "hire_date")


def build_labels(staff_clean: DataFrame, exits_clean: DataFrame, **years) -> DataFrame:
    return service_years(staff_clean, exits_clean, **years).select("emp_id", "yr", "resigned")


def assignment_as_of_year_end(labels: DataFrame, intervals: DataFrame) -> DataFrame:
    """Site, department and grade held at 00:00 on 31 December of each label year."""
    at = labels.select("emp_id", "yr", year_end(F.col("yr")).alias("_at"))
    got = asof_lookup(at, intervals, "emp_id", "_at", "valid_from", ["site_code", "dept", "job_grade"])
    return got.select("emp_id", "yr", "site_code", "dept", "job_grade")


def yearly_work_days(schedules_clean: DataFrame) -> DataFrame:
    """Sum of non-null scheduled days per employee and calendar year."""
    return (schedules_clean.where(F.col("scheduled_days").isNotNull())
            .groupBy("emp_id", F.year("month").alias("yr"))
            .agg(F.sum("scheduled_days").cast("long").alias("work_days")))


def daily_leave(leave_clean: DataFrame) -> DataFrame:
    """Valid leave per (emp_id, leave_date), capped at one day per date."""
    return (leave_clean.where("valid").groupBy("emp_id", "leave_date")
            .agg(F.least(F.sum("days"), F.lit(1.0)).alias("day_days")))


def yearly_leave_days(leave_clean: DataFrame) -> DataFrame:
    return (daily_leave(leave_clean).groupBy("emp_id", F.year("leave_date").alias("yr"))
            .agg(F.sum("day_days").alias("leave_days")))


def build_panel(staff_clean: DataFrame, exits_clean: DataFrame, intervals: DataFrame,
                reviews_clean: DataFrame, schedules_clean: DataFrame, leave_clean: DataFrame,
                **years) -> DataFrame:
    """One row per label row with attributes, performance, days, tenure and label."""
    base = service_years(staff_clean, exits_clean, **years).withColumn("_at", year_end(F.col("yr")))
    # The as-of lookup carries the label columns through, so the label rows are
    # computed once and need no join back.
    held = asof_lookup(base, intervals, "emp_id", "_at", "valid_from", ["site_code", "dept", "job_grade"])
    perf = reviews_clean.select("emp_id", F.col("review_year").alias("yr"), F.col("rating").alias("perf"))
    keys = ["emp_id", "yr"]
    p = (held
         .join(perf, keys, "left")
         .join(yearly_work_days(schedules_clean), keys, "left")
         .join(yearly_leave_days(leave_clean), keys, "left"))
    tenure = F.datediff(F.to_date(year_end(F.col("yr"))), F.to_date("hire_date")) / F.lit(365.25)
    return p.select(
        "emp_id", "yr", "site_code", "dept", "job_grade", "perf", "work_days",
        F.coalesce(F.col("leave_days"), F.lit(0.0)).alias("leave_days"),
        tenure.alias("tenure_years"), "resigned",
    )


def split_of(yr, last_year: int = LAST_YEAR):
    """Split of a year: the last one has no label yet and is scored, the two before it
    test and validate the model, all earlier ones train it."""
    yr = F.col(yr) if isinstance(yr, str) else yr
    return (F.when(yr <= last_year - 3, "train").when(yr == last_year - 2, "valid")
            .when(yr == last_year - 1, "test").when(yr == last_year, "score"))


def split_panel(panel: DataFrame, folds: int = 5, last_year: int = LAST_YEAR) -> DataFrame:
    """Time split by year and a stable fold per employee."""
    return panel.select("emp_id", "yr", split_of("yr", last_year).alias("split"), fold_of("emp_id", folds).alias("fold"))


# Reference SQL (DuckDB dialect) for the label rows, the year-end assignment and
# the panel, composed from the clean-table SQL.

CLEAN_CTES_SQL = f"""
cs AS ({CLEAN_STAFF_SQL}), ce AS ({CLEAN_EXITS_SQL}), ai AS ({ASSIGNMENT_INTERVALS_SQL}),
cr AS ({CLEAN_REVIEWS_SQL}), csch AS ({CLEAN_SCHEDULES_SQL}), cle AS ({CLEAN_LEAVE_ENTRIES_SQL}),
lab_base AS (
  SELECT cs.emp_id, cs.hire_date, CAST(y.yr AS INTEGER) AS yr,
         CAST(CASE WHEN y.yr = 2024 THEN NULL
                   WHEN ce.voluntary AND year(ce.exit_date) = y.yr + 1 THEN 1 ELSE 0 END AS INTEGER) AS resigned
  FROM cs LEFT JOIN ce USING (emp_id), range(2018, 2025) AS y(yr)
  WHERE cs.hire_date <= {_q.year_end('y.yr')}
    AND (ce.exit_date IS NULL OR {_q.year_end('y.yr')} < ce.exit_date)),
held AS (
  SELECT l.emp_id, l.yr, a.site_code, a.dept, a.job_grade
  FROM (SELECT emp_id, yr, {_q.year_end('yr')} AS at FROM lab_base) l
  ASOF LEFT JOIN ai a ON l.emp_id = a.emp_id AND l.at >= a.valid_from),
work AS (
  SELECT emp_id, CAST(year(month) AS INTEGER) AS yr, CAST(sum(scheduled_days) AS BIGINT) AS work_days
  FROM csch WHERE scheduled_days IS NOT NULL GROUP BY 1, 2),
leave_day AS (
  SELECT emp_id, leave_date, least(sum(days), 1.0) AS day_days FROM cle WHERE valid GROUP BY 1, 2),
leave_year AS (
  SELECT emp_id, CAST(year(leave_date) AS INTEGER) AS yr, sum(day_days) AS leave_days FROM leave_day GROUP BY 1, 2),
panel AS (
  SELECT l.emp_id, l.yr, h.site_code, h.dept, h.job_grade, r.rating AS perf, w.work_days,
         coalesce(lv.leave_days, 0.0) AS leave_days,
         date_diff('day', CAST(l.hire_date AS DATE), make_date(l.yr, 12, 31)) / 365.25 AS tenure_years,
         l.resigned
  FROM lab_base l
  LEFT JOIN held h USING (emp_id, yr)
  LEFT JOIN cr r ON r.emp_id = l.emp_id AND r.review_year = l.yr
  LEFT JOIN work w USING (emp_id, yr)
  LEFT JOIN leave_year lv USING (emp_id, yr))
"""

BUILD_LABELS_SQL = f"WITH {CLEAN_CTES_SQL} SELECT emp_id, yr, resigned FROM lab_base"

ASSIGNMENT_AS_OF_YEAR_END_SQL = f"WITH {CLEAN_CTES_SQL} SELECT * FROM held"

BUILD_PANEL_SQL = f"WITH {CLEAN_CTES_SQL} SELECT * FROM panel"

SPLIT_PANEL_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT emp_id, yr,
       CASE WHEN yr <= 2021 THEN 'train' WHEN yr = 2022 THEN 'valid'
            WHEN yr = 2023 THEN 'test' WHEN yr = 2024 THEN 'score' END AS split,
       {_q.fold('emp_id')} AS fold
FROM panel
"""
