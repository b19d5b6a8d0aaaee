"""Performance-review reports: rating mix, missing ratings, reviewer leniency, moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import instant
from staffrisk.operators.panel import CLEAN_CTES_SQL


def rating_distribution(reviews_clean: DataFrame) -> DataFrame:
    g = reviews_clean.groupBy("review_year", "rating").agg(F.count(F.lit(1)).alias("n"))
    # Six ratings (1..5 and null) per year.
    return g.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("review_year")))


def missing_reviews(labels: DataFrame, reviews_clean: DataFrame, staff_clean: DataFrame) -> DataFrame:
    r = reviews_clean.select("emp_id", F.col("review_year").alias("yr"), "rating", F.lit(True).alias("_has"))
    j = labels.select("emp_id", "yr").join(r, ["emp_id", "yr"], "left").where(F.col("rating").isNull())
    j = j.join(staff_clean.select("emp_id", "hire_date"), "emp_id", "left")
    return j.select("emp_id", "yr", F.when(F.col("_has").isNull(), "no_review").otherwise("unrated").alias("reason"),
                    (F.col("hire_date") > instant(F.col("yr"), 10, 1)).alias("hired_late"))


def review_calibration(reviews_clean: DataFrame, held: DataFrame) -> DataFrame:
    """Per reviewer and year: reviews, mean rating and mean gap to the department's mean."""
    r = reviews_clean.where(F.col("rating").isNotNull() & F.col("reviewer_id").isNotNull()).select(
        "emp_id", "review_year", "reviewer_id", "rating")
    d = held.select("emp_id", F.col("yr").alias("review_year"), "dept")
    rd = r.join(d, ["emp_id", "review_year"], "left")
    means = rd.groupBy("review_year", "dept").agg(F.avg("rating").alias("_dm")).withColumnRenamed("dept", "_d")
    j = rd.join(means, (rd.review_year == means.review_year) & rd.dept.eqNullSafe(means._d)).drop(means.review_year)
    return j.groupBy("reviewer_id", "review_year").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"),
        F.avg(F.col("rating") - F.col("_dm")).alias("leniency"))


def moves(intervals: DataFrame) -> DataFrame:
    """(emp_id, yr) of years in which the employee changed site or department."""
    w = Window.partitionBy("emp_id").orderBy("valid_from")
    prev_site, prev_dept = F.lag("site_code").over(w), F.lag("dept").over(w)
    first = F.row_number().over(w) == 1
    m = intervals.select("emp_id", F.year("valid_from").alias("yr"), first.alias("_first"),
                         (~prev_site.eqNullSafe(F.col("site_code")) | ~prev_dept.eqNullSafe(F.col("dept"))).alias("_chg"))
    return m.where(~F.col("_first") & F.col("_chg")).select("emp_id", F.col("yr").cast("int").alias("yr")).distinct()


def transfers_and_attrition(panel: DataFrame, intervals: DataFrame) -> DataFrame:
    p = panel.where(F.col("resigned").isNotNull()).select("emp_id", "yr", "resigned")
    mv = moves(intervals).withColumn("_moved", F.lit(True))
    j = p.join(mv, ["emp_id", "yr"], "left").withColumn("moved", F.coalesce("_moved", F.lit(False)))
    g = j.groupBy("yr", "moved").agg(F.count(F.lit(1)).alias("n"), F.sum("resigned").cast("long").alias("leavers"))
    return g.withColumn("rate", F.col("leavers") / F.col("n"))


# Reference SQL (DuckDB dialect).
RATING_DISTRIBUTION_SQL = f"""WITH {CLEAN_CTES_SQL},
g AS (SELECT review_year, rating, count(*) AS n FROM cr GROUP BY ALL)
SELECT review_year, rating, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY review_year) AS share FROM g
"""

MISSING_REVIEWS_SQL = f"""WITH {CLEAN_CTES_SQL}
SELECT l.emp_id, l.yr, CASE WHEN r.emp_id IS NULL THEN 'no_review' ELSE 'unrated' END AS reason,
       l.hire_date > make_timestamp(l.yr, 10, 1, 0, 0, 0) AS hired_late
FROM lab_base l LEFT JOIN cr r ON r.emp_id = l.emp_id AND r.review_year = l.yr
WHERE r.rating IS NULL
"""

REVIEW_CALIBRATION_SQL = f"""WITH {CLEAN_CTES_SQL},
rd AS (SELECT r.emp_id, r.review_year, r.reviewer_id, r.rating, h.dept
       FROM cr r LEFT JOIN held h ON h.emp_id = r.emp_id AND h.yr = r.review_year
       WHERE r.rating IS NOT NULL AND r.reviewer_id IS NOT NULL),
dm AS (SELECT review_year, dept, avg(rating) AS m FROM rd GROUP BY ALL)
SELECT rd.reviewer_id, rd.review_year, CAST(count(*) AS BIGINT) AS n, avg(rd.rating) AS mean_rating,
       avg(rd.rating - dm.m) AS leniency
FROM rd JOIN dm ON dm.review_year = rd.review_year AND dm.dept IS NOT DISTINCT FROM rd.dept
GROUP BY 1, 2
"""

TRANSFERS_AND_ATTRITION_SQL = f"""WITH {CLEAN_CTES_SQL},
iv AS (SELECT emp_id, valid_from, site_code, dept,
              lag(site_code) OVER w AS ps, lag(dept) OVER w AS pd, row_number() OVER w AS rn
       FROM ai WINDOW w AS (PARTITION BY emp_id ORDER BY valid_from)),
mv AS (SELECT DISTINCT emp_id, CAST(year(valid_from) AS INTEGER) AS yr FROM iv
       WHERE rn > 1 AND (ps IS DISTINCT FROM site_code OR pd IS DISTINCT FROM dept)),
p AS (SELECT panel.emp_id, panel.yr, panel.resigned, mv.emp_id IS NOT NULL AS moved
      FROM panel LEFT JOIN mv USING (emp_id, yr) WHERE panel.resigned IS NOT NULL)
SELECT yr, moved, CAST(count(*) AS BIGINT) AS n, CAST(sum(resigned) AS BIGINT) AS leavers,
       sum(resigned) / count(*) AS rate
FROM p GROUP BY ALL
"""
