"""Year-over-year history features.

A change against ``k`` years earlier reads the value of calendar year ``yr - k``
through a range frame ``rangeBetween(-k, -k)`` on the year, not ``lag``: after a
gap in years ``lag`` would return an older row. All deltas share one window
(same partitioning and order), so Spark evaluates them in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.operators.panel import CLEAN_CTES_SQL as _CTES

LAGS = (1, 2)


def leave_rate_expr(leave="leave_days", work="work_days") -> Column:
    """Leave days over scheduled days; null when scheduled days are null or 0."""
    return F.when(F.col(work) > 0, F.col(leave) / F.col(work).cast("double"))


def with_leave_rate(panel: DataFrame) -> DataFrame:
    return panel.withColumn("leave_rate", leave_rate_expr())


def _history(key: str, period: str):
    return Window.partitionBy(key).orderBy(period)


def value_k_years_before(col: str, k: int, key: str = "emp_id", period: str = "yr") -> Column:
    return F.max(col).over(_history(key, period).rangeBetween(-k, -k))


def with_changes(df: DataFrame, col: str, lags=LAGS, key: str = "emp_id", period: str = "yr",
                 cast: str | None = None) -> DataFrame:
    """Add ``<col>_delta_<k>`` = value in ``period`` minus value in ``period - k``."""
    for k in lags:
        d = F.col(col) - value_k_years_before(col, k, key, period)
        df = df.withColumn(f"{col}_delta_{k}", d.cast(cast) if cast else d)
    return df


def performance_change(panel: DataFrame, lags=LAGS) -> DataFrame:
    return with_changes(panel.select("emp_id", "yr", "perf"), "perf", lags, cast="int")


def leave_rate_change(rates: DataFrame, lags=LAGS) -> DataFrame:
    return with_changes(rates.select("emp_id", "yr", "leave_rate"), "leave_rate", lags)


def history_features(panel: DataFrame, lags=LAGS) -> DataFrame:
    """Panel plus leave_rate and the perf and leave-rate changes, in one window pass."""
    df = with_leave_rate(panel)
    df = with_changes(df, "perf", lags, cast="int")
    return with_changes(df, "leave_rate", lags)


def panel_gaps(panel: DataFrame) -> DataFrame:
    """Rows after a missing calendar year, or where one of two consecutive perfs is null."""
    w = _history("emp_id", "yr")
    df = panel.select(
        "emp_id", "yr", "perf",
        F.max("yr").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_yr"),
        F.count(F.lit(1)).over(w.rangeBetween(-1, -1)).alias("_has_prev"),
        F.count("perf").over(w.rangeBetween(-1, -1)).alias("_prev_rated"),
    )
    kind = (F.when(F.col("_has_prev") == 0, "missing_year")
            .when(F.col("perf").isNull() != (F.col("_prev_rated") == 0), "missing_perf"))
    return (df.where(F.col("prev_yr").isNotNull()).select("emp_id", "yr", kind.alias("gap_kind"), "prev_yr")
            .where(F.col("gap_kind").isNotNull()))


# Reference SQL (DuckDB dialect): the history features as self-joins on the
# earlier calendar year, an independent statement of the range-frame windows.

HISTORY_CTES_SQL = _CTES + """,
rates AS (SELECT *, CASE WHEN work_days > 0 THEN leave_days / work_days END AS leave_rate FROM panel),
hist AS (
  SELECT p.*,
         CAST(p.perf - p1.perf AS INTEGER) AS perf_delta_1, CAST(p.perf - p2.perf AS INTEGER) AS perf_delta_2,
         p.leave_rate - p1.leave_rate AS leave_rate_delta_1, p.leave_rate - p2.leave_rate AS leave_rate_delta_2
  FROM rates p
  LEFT JOIN rates p1 ON p1.emp_id = p.emp_id AND p1.yr = p.yr - 1
  LEFT JOIN rates p2 ON p2.emp_id = p.emp_id AND p2.yr = p.yr - 2)
"""

LEAVE_RATE_SQL = f"WITH {HISTORY_CTES_SQL} SELECT emp_id, yr, leave_days, work_days, leave_rate FROM hist"

PERFORMANCE_CHANGE_SQL = f"WITH {HISTORY_CTES_SQL} SELECT emp_id, yr, perf, perf_delta_1, perf_delta_2 FROM hist"

LEAVE_RATE_CHANGE_SQL = (f"WITH {HISTORY_CTES_SQL} SELECT emp_id, yr, leave_rate, leave_rate_delta_1, "
                         "leave_rate_delta_2 FROM hist")

PANEL_GAPS_SQL = f"""WITH {HISTORY_CTES_SQL},
g AS (
  SELECT p.emp_id, p.yr, p.perf,
         (SELECT max(q.yr) FROM panel q WHERE q.emp_id = p.emp_id AND q.yr < p.yr) AS prev_yr,
         p1.emp_id IS NOT NULL AS has_prev, p1.perf AS prev_perf
  FROM panel p LEFT JOIN panel p1 ON p1.emp_id = p.emp_id AND p1.yr = p.yr - 1)
SELECT emp_id, yr,
       CASE WHEN NOT has_prev THEN 'missing_year' ELSE 'missing_perf' END AS gap_kind, prev_yr
FROM g
WHERE prev_yr IS NOT NULL
  AND (NOT has_prev OR ((perf IS NULL) <> (prev_perf IS NULL)))
"""
