"""Headcount, hiring, separation and retention reports.

Headcount over a calendar grid is computed from service segments: each
(employee, site) segment adds +1 at the first grid instant it covers and -1 at
the first it no longer covers, and a running sum per site over the grid turns
those deltas into headcounts. The work grows with the number of segments, not
with employees times months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import FIRST_YEAR, LAST_YEAR, instant, whole_days
from staffrisk.functions.ordering import with_group_position
from staffrisk.operators.asof import asof_lookup
from staffrisk.operators.panel import CLEAN_CTES_SQL

MONTH_GRID = ("month", 12 * (LAST_YEAR - FIRST_YEAR + 1))
YEAR_GRID = ("year", LAST_YEAR - FIRST_YEAR + 1)


def service_segments(staff_clean: DataFrame, exits_clean: DataFrame, intervals: DataFrame) -> DataFrame:
    """Half-open spans [seg_start, seg_end) in which an employee is in service at one site.

    Before the first assignment the site is null; ``seg_end`` null means open.
    One left join of service spans with intervals yields every segment: each
    interval row gives its own span, and the first one also the span before it.
    """
    svc = staff_clean.select("emp_id", "hire_date").join(
        exits_clean.select("emp_id", "exit_date"), "emp_id", "left")
    first = Window.partitionBy("emp_id").orderBy("valid_from")
    iv = intervals.select("emp_id", "valid_from", "valid_to", "site_code",
                          (F.row_number().over(first) == 1).alias("_first"))
    j = svc.join(iv, "emp_id", "left")

    def end_of(a, b):
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.least(a, b))

    seg = "struct<site_code:string,seg_start:timestamp_ntz,seg_end:timestamp_ntz>"
    held = F.when(F.col("valid_from").isNotNull(), F.struct(
        F.col("site_code"), F.greatest("hire_date", "valid_from").alias("seg_start"),
        end_of(F.col("valid_to"), F.col("exit_date")).alias("seg_end")))
    before = F.when(F.col("valid_from").isNull() | F.col("_first"), F.struct(
        F.lit(None).cast("string").alias("site_code"), F.col("hire_date").alias("seg_start"),
        end_of(F.col("valid_from"), F.col("exit_date")).alias("seg_end")))
    cells = F.filter(F.array(held.cast(seg), before.cast(seg)), lambda x: x.isNotNull())
    segs = j.select("emp_id", F.explode(cells).alias("_s")).select("emp_id", "_s.*")
    return segs.where(F.col("seg_end").isNull() | (F.col("seg_start") < F.col("seg_end")))


def _grid_index(ts: Column, unit: str) -> Column:
    """Index of the first grid instant at or after ``ts`` (grid starts 1 January FIRST_YEAR)."""
    if unit == "month":
        base = (F.year(ts) - FIRST_YEAR) * 12 + F.month(ts) - 1
        on_grid = ts == instant(F.year(ts), F.month(ts), 1)
    else:
        base = F.year(ts) - FIRST_YEAR
        on_grid = ts == instant(F.year(ts), 1, 1)
    return base + F.when(on_grid, 0).otherwise(1)


def _grid_instant(idx: Column, unit: str) -> Column:
    start = F.make_date(F.lit(FIRST_YEAR), F.lit(1), F.lit(1))
    if unit == "month":
        return F.add_months(start, idx).cast("timestamp_ntz")
    return F.add_months(start, idx * 12).cast("timestamp_ntz")


def coverage_counts(segments: DataFrame, group: str, grid=MONTH_GRID) -> DataFrame:
    """Number of segments covering each grid instant, per group; zero counts left out."""
    unit, n = grid
    s = F.greatest(_grid_index(F.col("seg_start"), unit), F.lit(0))
    e = F.when(F.col("seg_end").isNull(), F.lit(n)).otherwise(F.least(_grid_index(F.col("seg_end"), unit), F.lit(n)))
    spans = segments.select(group, s.alias("_s"), e.alias("_e")).where(F.col("_s") < F.col("_e"))
    deltas = spans.select(group, F.col("_s").alias("idx"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("_e") < n).select(group, F.col("_e").alias("idx"), F.lit(-1).alias("d")))
    per = deltas.groupBy(group, "idx").agg(F.sum("d").alias("d"))
    # Per group at most n + 1 rows (one per grid instant): bounded by the grid.
    w = Window.partitionBy(group).orderBy("idx")
    level = per.select(group, "idx", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("count"),
                       F.coalesce(F.lead("idx").over(w), F.lit(n)).alias("_next"))
    filled = level.select(group, "count", F.explode(F.sequence("idx", F.col("_next") - 1)).alias("idx"))
    return filled.where(F.col("count") > 0).select(_grid_instant(F.col("idx"), unit).alias(unit), group,
                                                  F.col("count").cast("long").alias("headcount"), "idx")


def monthly_headcount(staff_clean, exits_clean, intervals) -> DataFrame:
    segs = service_segments(staff_clean, exits_clean, intervals)
    return coverage_counts(segs, "site_code", MONTH_GRID).select("month", "site_code", "headcount")


def site_at(events: DataFrame, intervals: DataFrame, time_col: str) -> DataFrame:
    """``events`` with the site of the employee's interval containing ``time_col``."""
    return asof_lookup(events, intervals, "emp_id", time_col, "valid_from", ["site_code"])


def annual_attrition_rate(staff_clean, exits_clean, intervals) -> DataFrame:
    """Per year and site: headcount on 1 January, hires, exits, resignations and their rate."""
    segs = service_segments(staff_clean, exits_clean, intervals)
    head = coverage_counts(segs, "site_code", YEAR_GRID).select(
        (F.col("idx") + FIRST_YEAR).cast("int").alias("yr"), "site_code", F.col("headcount").alias("headcount_start"))
    hires_ev = staff_clean.where(F.year("hire_date").between(FIRST_YEAR, LAST_YEAR)).select("emp_id", "hire_date")
    hires = (site_at(hires_ev, intervals, "hire_date")
             .groupBy(F.year("hire_date").cast("int").alias("yr"), "site_code").agg(F.count(F.lit(1)).alias("hires")))
    staff_ids = staff_clean.select("emp_id")
    exit_ev = (exits_clean.join(staff_ids, "emp_id", "left_semi")
               .where(F.year("exit_date").between(FIRST_YEAR, LAST_YEAR))
               .select("emp_id", "exit_date", "voluntary",
                       (F.col("exit_date") - F.expr("INTERVAL 1 MICROSECOND")).alias("_before")))
    exits = (site_at(exit_ev, intervals, "_before")
             .groupBy(F.year("exit_date").cast("int").alias("yr"), "site_code")
             .agg(F.count(F.lit(1)).alias("exits"), F.count_if("voluntary").alias("voluntary")))
    keys = ["yr", "site_code"]
    j = head.join(hires, [head.yr == hires.yr, head.site_code.eqNullSafe(hires.site_code)], "full").select(
        F.coalesce(head.yr, hires.yr).alias("yr"), F.coalesce(head.site_code, hires.site_code).alias("site_code"),
        "headcount_start", "hires")
    j = j.join(exits, [j.yr == exits.yr, j.site_code.eqNullSafe(exits.site_code)], "full").select(
        F.coalesce(j.yr, exits.yr).alias("yr"), F.coalesce(j.site_code, exits.site_code).alias("site_code"),
        "headcount_start", "hires", "exits", "voluntary")
    z = F.lit(0).cast("long")
    out = j.select(*keys, *[F.coalesce(F.col(c).cast("long"), z).alias(c)
                            for c in ("headcount_start", "hires", "exits", "voluntary")])
    return out.withColumn("rate", F.when(F.col("headcount_start") > 0,
                                         F.col("voluntary") / F.col("headcount_start")))


def cohort_retention(staff_clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Share of each hiring-year cohort in service at the end of each later year."""
    cohort = staff_clean.select("emp_id", F.year("hire_date").cast("int").alias("cohort_year")).where(
        F.col("cohort_year").between(FIRST_YEAR, LAST_YEAR))
    sizes = cohort.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    kept = (labels.join(cohort, "emp_id").where(F.col("yr") >= F.col("cohort_year"))
            .groupBy("cohort_year", (F.col("yr") - F.col("cohort_year")).alias("years_after"))
            .agg(F.count(F.lit(1)).alias("retained")))
    grid = sizes.select("cohort_year", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(LAST_YEAR) - F.col("cohort_year"))).alias("years_after"))
    out = grid.join(kept, ["cohort_year", "years_after"], "left")
    return out.select("cohort_year", F.col("years_after").cast("int").alias("years_after"), "cohort_size",
                      F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
                      (F.coalesce("retained", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def retention_curve(staff_clean: DataFrame, exits_clean: DataFrame, since: int = FIRST_YEAR,
                    horizon=None) -> DataFrame:
    """Product-limit (Kaplan-Meier) probability of not having resigned, by days since hire."""
    horizon = horizon if horizon is not None else instant(LAST_YEAR + 1, 1, 1)
    e = staff_clean.where(F.col("hire_date") >= instant(since, 1, 1)).select("emp_id", "hire_date").join(
        exits_clean.select("emp_id", "exit_date", "voluntary"), "emp_id", "left")
    t = F.when(F.col("exit_date").isNull(), whole_days("hire_date", horizon)).otherwise(
        whole_days("hire_date", "exit_date"))
    ev = e.select(t.cast("int").alias("t_days"), F.coalesce("voluntary", F.lit(False)).alias("_event"))
    per = ev.groupBy("t_days").agg(F.count_if("_event").alias("events"), F.count_if(~F.col("_event")).alias("censored"))
    # One row per distinct day count: bounded by the length of the span, not by staff.
    w = Window.orderBy(F.desc("t_days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per.withColumn("at_risk", F.sum(F.col("events") + F.col("censored")).over(w).cast("long"))
    up = Window.orderBy("t_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select("t_days", "at_risk", F.col("events").cast("long").alias("events"),
                          F.col("censored").cast("long").alias("censored"),
                          F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(up).alias("survival"))


def exact_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Positions come from a distributed sort, so a group holding most rows is not
    gathered into one task as an exact ``percentile`` would.
    """
    pos = with_group_position(df.select(group, value), [group], [F.asc(value)], "_r")
    n = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")).withColumnRenamed(group, "_gk")
    mid = pos.join(n, pos[group].eqNullSafe(n["_gk"])).where(
        (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.ceil((F.col("_n") + 1) / 2)))
    return mid.groupBy(group).agg(F.avg(value).alias("median"))


def tenure_at_exit(staff_clean: DataFrame, exits_clean: DataFrame) -> DataFrame:
    j = exits_clean.select("emp_id", "exit_type", "exit_date").join(
        staff_clean.select("emp_id", "hire_date"), "emp_id")
    t = j.select("exit_type", (whole_days("hire_date", "exit_date") / F.lit(365.25)).alias("tenure"))
    stats = t.groupBy("exit_type").agg(F.count(F.lit(1)).alias("n"), F.avg("tenure").alias("mean_tenure"),
                                       F.min("tenure").alias("min_tenure"), F.max("tenure").alias("max_tenure"))
    med = exact_median(t, "exit_type", "tenure").withColumnRenamed("exit_type", "_t")
    out = stats.join(med, stats["exit_type"].eqNullSafe(med["_t"]), "left")
    return out.select("exit_type", "n", "mean_tenure", F.col("median").alias("median_tenure"), "min_tenure", "max_tenure")


def exit_reason_summary(exits_clean: DataFrame) -> DataFrame:
    e = exits_clean.select(F.year("exit_date").cast("int").alias("exit_year"), "exit_type", "reason",
                           whole_days("notice_date", "exit_date").alias("_notice"))
    g = e.groupBy("exit_year", "exit_type", "reason").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_notice").alias("mean_notice_days"))
    # Groups of one year: types times reasons, a handful of rows.
    per_year = Window.partitionBy("exit_year")
    return g.select("exit_year", "exit_type", "reason", "n", (F.col("n") / F.sum("n").over(per_year)).alias("share"),
                    "mean_notice_days")


# Reference SQL (DuckDB dialect): the same reports by brute force over a
# calendar grid with DuckDB's ASOF join, an independent statement of the result.
_SVC = "svc AS (SELECT cs.emp_id, cs.hire_date, ce.exit_date, ce.voluntary FROM cs LEFT JOIN ce USING (emp_id))"

MONTHLY_HEADCOUNT_SQL = f"""WITH {CLEAN_CTES_SQL}, {_SVC},
months AS (SELECT CAST(m AS TIMESTAMP) AS month
           FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) AS t(m)),
inst AS (SELECT s.emp_id, m.month FROM svc s, months m
         WHERE s.hire_date <= m.month AND (s.exit_date IS NULL OR m.month < s.exit_date)),
sited AS (SELECT i.month, a.site_code FROM inst i ASOF LEFT JOIN ai a ON i.emp_id = a.emp_id AND i.month >= a.valid_from)
SELECT month, site_code, CAST(count(*) AS BIGINT) AS headcount FROM sited GROUP BY ALL
"""

ANNUAL_ATTRITION_RATE_SQL = f"""WITH {CLEAN_CTES_SQL}, {_SVC},
years AS (SELECT CAST(y AS INTEGER) AS yr FROM range(2018, 2025) AS t(y)),
hs AS (SELECT s.emp_id, y.yr, make_timestamp(y.yr, 1, 1, 0, 0, 0) AS at FROM svc s, years y
       WHERE s.hire_date <= make_timestamp(y.yr, 1, 1, 0, 0, 0)
         AND (s.exit_date IS NULL OR make_timestamp(y.yr, 1, 1, 0, 0, 0) < s.exit_date)),
head AS (SELECT h.yr, a.site_code, count(*) AS headcount_start
         FROM hs h ASOF LEFT JOIN ai a ON h.emp_id = a.emp_id AND h.at >= a.valid_from GROUP BY ALL),
hires AS (SELECT CAST(year(h.hire_date) AS INTEGER) AS yr, a.site_code, count(*) AS hires
          FROM (SELECT emp_id, hire_date FROM cs WHERE year(hire_date) BETWEEN 2018 AND 2024) h
          ASOF LEFT JOIN ai a ON h.emp_id = a.emp_id AND h.hire_date >= a.valid_from GROUP BY ALL),
ex AS (SELECT CAST(year(e.exit_date) AS INTEGER) AS yr, a.site_code, count(*) AS exits,
              count(*) FILTER (WHERE e.voluntary) AS voluntary
       FROM (SELECT emp_id, exit_date, voluntary, exit_date - INTERVAL 1 MICROSECOND AS before FROM ce
             WHERE emp_id IN (SELECT emp_id FROM cs) AND year(exit_date) BETWEEN 2018 AND 2024) e
       ASOF LEFT JOIN ai a ON e.emp_id = a.emp_id AND e.before >= a.valid_from GROUP BY ALL),
k AS (SELECT yr, site_code FROM head UNION SELECT yr, site_code FROM hires UNION SELECT yr, site_code FROM ex)
SELECT k.yr, k.site_code, CAST(coalesce(h.headcount_start, 0) AS BIGINT) AS headcount_start,
       CAST(coalesce(hi.hires, 0) AS BIGINT) AS hires, CAST(coalesce(e.exits, 0) AS BIGINT) AS exits,
       CAST(coalesce(e.voluntary, 0) AS BIGINT) AS voluntary,
       CASE WHEN coalesce(h.headcount_start, 0) > 0 THEN coalesce(e.voluntary, 0) / h.headcount_start END AS rate
FROM k
LEFT JOIN head h ON h.yr = k.yr AND h.site_code IS NOT DISTINCT FROM k.site_code
LEFT JOIN hires hi ON hi.yr = k.yr AND hi.site_code IS NOT DISTINCT FROM k.site_code
LEFT JOIN ex e ON e.yr = k.yr AND e.site_code IS NOT DISTINCT FROM k.site_code
"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_CTES_SQL},
cohort AS (SELECT emp_id, CAST(year(hire_date) AS INTEGER) AS cohort_year FROM cs WHERE year(hire_date) BETWEEN 2018 AND 2024),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohort GROUP BY 1),
grid AS (SELECT s.cohort_year, CAST(k.k AS INTEGER) AS years_after, s.cohort_size
         FROM sizes s, range(0, 7) AS k(k) WHERE s.cohort_year + k.k <= 2024),
kept AS (SELECT c.cohort_year, CAST(l.yr - c.cohort_year AS INTEGER) AS years_after, count(*) AS retained
         FROM lab_base l JOIN cohort c USING (emp_id) WHERE l.yr >= c.cohort_year GROUP BY 1, 2)
SELECT g.cohort_year, g.years_after, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(kept.retained, 0) AS BIGINT) AS retained, coalesce(kept.retained, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN kept USING (cohort_year, years_after)
"""

RETENTION_CURVE_SQL = f"""WITH {CLEAN_CTES_SQL},
e AS (SELECT CAST(date_diff('day', CAST(cs.hire_date AS DATE),
                  CAST(coalesce(ce.exit_date, TIMESTAMP '2025-01-01') AS DATE)) AS INTEGER) AS t,
             coalesce(ce.voluntary, false) AS ev
      FROM cs LEFT JOIN ce USING (emp_id) WHERE cs.hire_date >= TIMESTAMP '2018-01-01'),
per AS (SELECT t AS t_days, count(*) FILTER (WHERE ev) AS events, count(*) FILTER (WHERE NOT ev) AS censored
        FROM e GROUP BY 1),
r AS (SELECT t_days, CAST(sum(events + censored) OVER (ORDER BY t_days DESC) AS BIGINT) AS at_risk,
             CAST(events AS BIGINT) AS events, CAST(censored AS BIGINT) AS censored FROM per)
SELECT t_days, at_risk, events, censored,
       product(1 - events / at_risk) OVER (ORDER BY t_days ROWS UNBOUNDED PRECEDING) AS survival
FROM r
"""

TENURE_AT_EXIT_SQL = f"""WITH {CLEAN_CTES_SQL},
t AS (SELECT ce.exit_type, date_diff('day', CAST(cs.hire_date AS DATE), CAST(ce.exit_date AS DATE)) / 365.25 AS tenure
      FROM ce JOIN cs USING (emp_id))
SELECT exit_type, CAST(count(*) AS BIGINT) AS n, avg(tenure) AS mean_tenure, median(tenure) AS median_tenure,
       min(tenure) AS min_tenure, max(tenure) AS max_tenure
FROM t GROUP BY 1
"""

EXIT_REASON_SUMMARY_SQL = f"""WITH {CLEAN_CTES_SQL},
g AS (SELECT CAST(year(exit_date) AS INTEGER) AS exit_year, exit_type, reason, count(*) AS n,
             avg(date_diff('day', CAST(notice_date AS DATE), CAST(exit_date AS DATE))) AS mean_notice_days
      FROM ce GROUP BY ALL)
SELECT exit_year, exit_type, reason, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY exit_year) AS share,
       mean_notice_days
FROM g
"""
