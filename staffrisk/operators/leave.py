"""Leave reports: monthly totals, rates, spells of absence and rolling windows.

Entries are first reduced to one row per (employee, date): however many rows an
account books (the agency placeholder books a tenth of them), an employee has
at most one row per calendar day, so the per-employee windows below stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import month_start
from staffrisk.operators.features import HISTORY_CTES_SQL
from staffrisk.operators.panel import CLEAN_CTES_SQL, daily_leave


def leave_by_type_month(leave_clean: DataFrame) -> DataFrame:
    v = leave_clean.where("valid")
    return v.groupBy(month_start("leave_date").alias("month"), "leave_type").agg(
        F.sum("days").alias("days"), F.count(F.lit(1)).alias("entries"),
        F.count_distinct("emp_id").alias("employees"))


def leave_rate_by_dept_year(panel: DataFrame) -> DataFrame:
    p = panel.where(F.col("work_days") > 0)
    g = p.groupBy("yr", "dept").agg(F.count(F.lit(1)).alias("employees"), F.sum("leave_days").alias("leave_days"),
                                    F.sum("work_days").cast("long").alias("work_days"))
    return g.withColumn("rate", F.col("leave_days") / F.col("work_days"))


def _day_number(ts) -> F.Column:
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))


def spells(dates: DataFrame, key: str = "emp_id", date: str = "leave_date", tie=()) -> DataFrame:
    """Label runs of leave dates: the next date is the same day, the next day,
    or the Monday after a Friday. ``tie`` orders rows that share a date."""
    w = Window.partitionBy(key).orderBy(date, *tie)
    prev = F.lag(date).over(w)
    gap = _day_number(F.col(date)) - _day_number(prev)
    # dayofweek: 1 = Sunday ... 6 = Friday.
    joined = (gap <= 1) | ((F.dayofweek(prev) == 6) & (gap == 3))
    marked = dates.withColumn("_new", F.when(prev.isNull() | ~joined, 1).otherwise(0)).withColumn(
        "day_start", F.when(prev.isNull() | (gap != 0), 1).otherwise(0))
    return marked.withColumn("spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def absence_spells(leave_clean: DataFrame) -> DataFrame:
    """Runs of consecutive working days of leave, with length and most frequent type.

    One pass: entries are counted per (employee, date, type), the runs are
    labelled over those rows (rows of one date share a run), and both the
    run lengths and the type counts aggregate from the labelled rows.
    """
    v = leave_clean.where("valid").select("emp_id", F.to_date("leave_date").alias("d"), "leave_type")
    per_type = v.groupBy("emp_id", "d", "leave_type").agg(F.count(F.lit(1)).alias("_k"))
    labelled = spells(per_type, "emp_id", "d", tie=[F.col("leave_type").asc_nulls_first()])
    by_type = labelled.groupBy("emp_id", "spell", "leave_type").agg(
        F.sum("_k").alias("_k"), F.min("d").alias("_s"), F.max("d").alias("_e"), F.sum("day_start").alias("_days"))
    # Most entries first, then the alphabetically first type; null types only when nothing else.
    main = F.min(F.when(F.col("leave_type").isNotNull(), F.struct((-F.col("_k")).alias("k"), "leave_type")))
    runs = by_type.groupBy("emp_id", "spell").agg(
        F.min("_s").alias("start"), F.max("_e").alias("end"),
        F.sum("_days").alias("n_days"), main.alias("_m"))
    return runs.select("emp_id", F.col("start").cast("timestamp_ntz").alias("start_date"),
                       F.col("end").cast("timestamp_ntz").alias("end_date"), F.col("n_days").cast("int").alias("n_days"),
                       F.col("_m.leave_type").alias("main_type"))


def bradford_factor(leave_clean: DataFrame) -> DataFrame:
    """Spells squared times days of sick leave per employee and year of spell start."""
    sick = (leave_clean.where(F.col("valid") & (F.col("leave_type") == "sick"))
            .select("emp_id", F.to_date("leave_date").alias("d")).distinct())
    runs = spells(sick, "emp_id", "d").drop("day_start").groupBy("emp_id", "spell").agg(
        F.min("d").alias("start"), F.count(F.lit(1)).alias("n"))
    g = runs.groupBy("emp_id", F.year("start").cast("int").alias("yr")).agg(
        F.count(F.lit(1)).cast("int").alias("spells"), F.sum("n").cast("int").alias("sick_days"))
    return g.withColumn("factor", (F.col("spells").cast("long") * F.col("spells") * F.col("sick_days")))


def rolling_leave(leave_clean: DataFrame, days: int = 90) -> DataFrame:
    """For each leave date, capped leave days and dates in the trailing ``days`` calendar days."""
    daily = daily_leave(leave_clean).withColumn("_n", _day_number(F.col("leave_date")))
    w = Window.partitionBy("emp_id").orderBy("_n").rangeBetween(-(days - 1), 0)
    return daily.select("emp_id", "leave_date", "day_days", F.sum("day_days").over(w).alias(f"days_{days}"),
                        F.count(F.lit(1)).over(w).cast("int").alias(f"dates_{days}"))


# Reference SQL (DuckDB dialect).
LEAVE_BY_TYPE_MONTH_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT date_trunc('month', leave_date) AS month, leave_type, sum(days) AS days, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT emp_id) AS BIGINT) AS employees
FROM cle WHERE valid GROUP BY ALL
"""

LEAVE_RATE_BY_DEPT_YEAR_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT yr, dept, CAST(count(*) AS BIGINT) AS employees, sum(leave_days) AS leave_days,
       CAST(sum(work_days) AS BIGINT) AS work_days, sum(leave_days) / sum(work_days) AS rate
FROM panel WHERE work_days > 0 GROUP BY ALL
"""

HIGH_LEAVE_EMPLOYEES_SQL = f"""WITH {HISTORY_CTES_SQL}
SELECT yr, site_code, emp_id, leave_rate, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY yr, site_code ORDER BY leave_rate DESC, emp_id) AS rk
  FROM hist WHERE leave_rate IS NOT NULL)
WHERE rk <= 10
"""


def _spells_sql(source: str) -> str:
    return f"""
m AS (SELECT emp_id, d,
             CASE WHEN lag(d) OVER w IS NULL THEN 1
                  WHEN date_diff('day', lag(d) OVER w, d) = 1 THEN 0
                  WHEN dayofweek(lag(d) OVER w) = 5 AND date_diff('day', lag(d) OVER w, d) = 3 THEN 0
                  ELSE 1 END AS new
      FROM {source} WINDOW w AS (PARTITION BY emp_id ORDER BY d)),
s AS (SELECT emp_id, d, sum(new) OVER (PARTITION BY emp_id ORDER BY d ROWS UNBOUNDED PRECEDING) AS spell FROM m),
runs AS (SELECT emp_id, spell, min(d) AS start_d, max(d) AS end_d, count(*) AS n FROM s GROUP BY 1, 2)"""


ABSENCE_SPELLS_SQL = f"""WITH {CLEAN_CTES_SQL},
v AS (SELECT emp_id, CAST(leave_date AS DATE) AS d, leave_type FROM cle WHERE valid),
dates AS (SELECT DISTINCT emp_id, d FROM v), {_spells_sql('dates')},
typed AS (SELECT s.emp_id, s.spell, v.leave_type, count(*) AS k FROM v JOIN s USING (emp_id, d)
          WHERE v.leave_type IS NOT NULL GROUP BY 1, 2, 3),
main AS (SELECT emp_id, spell, leave_type FROM (
           SELECT *, row_number() OVER (PARTITION BY emp_id, spell ORDER BY k DESC, leave_type) AS rn FROM typed)
         WHERE rn = 1)
SELECT r.emp_id, CAST(r.start_d AS TIMESTAMP) AS start_date, CAST(r.end_d AS TIMESTAMP) AS end_date,
       CAST(r.n AS INTEGER) AS n_days, main.leave_type AS main_type
FROM runs r LEFT JOIN main USING (emp_id, spell)
"""

BRADFORD_FACTOR_SQL = f"""WITH {CLEAN_CTES_SQL},
dates AS (SELECT DISTINCT emp_id, CAST(leave_date AS DATE) AS d FROM cle WHERE valid AND leave_type = 'sick'),
{_spells_sql('dates')}
SELECT emp_id, CAST(year(start_d) AS INTEGER) AS yr, CAST(count(*) AS INTEGER) AS spells,
       CAST(sum(n) AS INTEGER) AS sick_days, CAST(count(*) * count(*) * sum(n) AS BIGINT) AS factor
FROM runs GROUP BY 1, 2
"""

ROLLING_LEAVE_90D_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT emp_id, leave_date, day_days,
       sum(day_days) OVER w AS days_90, CAST(count(*) OVER w AS INTEGER) AS dates_90
FROM leave_day
WINDOW w AS (PARTITION BY emp_id ORDER BY leave_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""
