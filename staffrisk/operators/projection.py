"""Projection of the present workforce over sites and grades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import LAST_YEAR
from staffrisk.operators.panel import CLEAN_CTES_SQL
from staffrisk.session import materialize


def headcount_projection(held: DataFrame, last_year: int = LAST_YEAR, years: int = 3) -> DataFrame:
    """Where the employees of ``last_year`` are expected to be in each of the next years, without hiring.

    ``held`` has each employee's site and grade at the end of each year. The shares of a
    site and grade that stay, move or leave are those of all earlier years. Whoever is in a
    site and grade without earlier rows stays there.
    """
    state = F.struct("site_code", "job_grade")
    following = Window.partitionBy("emp_id").orderBy("yr").rangeBetween(1, 1)
    rows = held.select("emp_id", "yr", state.alias("state")).withColumn("next", F.max("state").over(following))
    flows = rows.groupBy((F.col("yr") == last_year).alias("now"), "state", "next").agg(F.count("*").alias("n"))
    flows = materialize(flows)  # a row for each pair of states that someone moved between
    size = F.sum("n").over(Window.partitionBy("state"))
    shares = flows.where("not now").select(F.col("state").alias("from"), "next", (F.col("n") / size).alias("share"))
    now = flows.where("now").select("state", F.col("n").alias("headcount"))
    expected, out = now.select("state", F.col("headcount").cast("double").alias("expected")), []
    for year in range(last_year + 1, last_year + years + 1):
        moved = expected.join(shares, F.col("state") == F.col("from"), "left").select(
            F.when(F.col("share").isNull(), F.col("state")).otherwise(F.col("next")).alias("state"),
            (F.col("expected") * F.coalesce("share", F.lit(1.0))).alias("expected"))
        expected = materialize(moved.where("state is not null").groupBy("state").agg(F.sum("expected").alias("expected")))
        out.append(expected.join(now, "state", "full").select(
            F.lit(year).alias("year"), "state.site_code", "state.job_grade", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
            F.coalesce("expected", F.lit(0.0)).alias("expected")))
    every = out[0]
    for part in out[1:]:
        every = every.union(part)
    return every.withColumn("open_places", F.col("headcount") - F.col("expected"))


# Reference SQL (DuckDB dialect).
_STEP = """{new} AS (
  SELECT s, g, sum(e) AS e FROM (
    SELECT sh.ns AS s, sh.ng AS g, x.e * sh.share AS e FROM {old} x
    JOIN sh ON sh.s IS NOT DISTINCT FROM x.s AND sh.g IS NOT DISTINCT FROM x.g WHERE sh.stays
    UNION ALL
    SELECT x.s, x.g, x.e FROM {old} x
    WHERE NOT EXISTS (SELECT 1 FROM sh WHERE sh.s IS NOT DISTINCT FROM x.s AND sh.g IS NOT DISTINCT FROM x.g))
  GROUP BY s, g)"""

HEADCOUNT_PROJECTION_SQL = f"""WITH {CLEAN_CTES_SQL},
mv AS (SELECT a.site_code AS s, a.job_grade AS g, b.site_code AS ns, b.job_grade AS ng, b.emp_id IS NOT NULL AS stays
       FROM held a LEFT JOIN held b ON b.emp_id = a.emp_id AND b.yr = a.yr + 1 WHERE a.yr < 2024),
fl AS (SELECT s, g, ns, ng, stays, count(*) AS n FROM mv GROUP BY s, g, ns, ng, stays),
sh AS (SELECT s, g, ns, ng, stays, n / sum(n) OVER (PARTITION BY s, g) AS share FROM fl),
x0 AS (SELECT site_code AS s, job_grade AS g, CAST(count(*) AS DOUBLE) AS e FROM held WHERE yr = 2024 GROUP BY 1, 2),
{_STEP.format(new='x1', old='x0')}, {_STEP.format(new='x2', old='x1')}, {_STEP.format(new='x3', old='x2')},
every AS (SELECT 2025 AS year, s, g, 0 AS h, e FROM x1 UNION ALL SELECT 2026, s, g, 0, e FROM x2 UNION ALL SELECT 2027, s, g, 0, e FROM x3
          UNION ALL SELECT y, s, g, e, 0 FROM x0, (SELECT unnest([2025, 2026, 2027]) AS y))
SELECT CAST(year AS INTEGER) AS year, s AS site_code, g AS job_grade, CAST(sum(h) AS BIGINT) AS headcount, sum(e) AS expected,
       sum(h) - sum(e) AS open_places
FROM every GROUP BY year, s, g
"""
