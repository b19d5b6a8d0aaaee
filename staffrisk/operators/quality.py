"""Data-quality reports over the raw exports.

Reference checks against another table aggregate first: a referring table is
reduced to one row per id (partial aggregation collapses hot ids) before it
meets the staff ids, so no raw-row join carries skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.functions import sqltext as _q
from staffrisk.functions.calendar import instant
from staffrisk.functions.text import normalise_code, normalise_label, parse_rating
from staffrisk.operators.cleaning import CLEAN_LEAVE_ENTRIES_SQL


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def _ref_codes(df: DataFrame, col: str) -> DataFrame:
    # Reference tables (13 sites, 57 departments) do not grow with the data.
    return F.broadcast(df.select(F.col(col).alias("_code")).distinct())


def _rules(table: str, totals: DataFrame) -> DataFrame:
    """The one-row aggregate ``totals`` as rows (table_name, rule, n_rows)."""
    cells = F.array(*[F.struct(F.lit(c).alias("rule"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n_rows"))
                      for c in totals.columns])
    return totals.select(F.lit(table).alias("table_name"), F.inline(cells))


def validate_hr_records(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each named rule, per source table; all ten rules always reported.

    Each table is read once: rows are counted per referenced employee, and only
    those counts meet the staff ids.
    """
    sites, depts = _ref_codes(raw["sites"], "site_code"), _ref_codes(raw["departments"], "dept_code")
    s = raw["staff"].select(normalise_code("site_code").alias("site"), normalise_code("dept").alias("dept"),
                            "birth_year", "manager_id")
    s = s.join(sites.withColumnRenamed("_code", "_site_ok"), s.site == F.col("_site_ok"), "left")
    s = s.join(depts.withColumnRenamed("_code", "_dept_ok"), s.dept == F.col("_dept_ok"), "left")
    ids = raw["staff"].select(F.col("emp_id").alias("_known")).distinct()
    by_manager = s.groupBy("manager_id").agg(
        F.count_if(F.col("site").isNull()).alias("missing_site"),
        F.count_if(F.col("site").isNotNull() & F.col("_site_ok").isNull()).alias("unknown_site"),
        F.count_if(F.col("dept").isNotNull() & F.col("_dept_ok").isNull()).alias("unknown_dept"),
        F.count_if((F.col("birth_year") < 1930) | (F.col("birth_year") > 2010)).alias("bad_birth_year"),
        F.count_if(F.col("manager_id").isNotNull()).alias("managed"))
    unknown = F.col("_known").isNull()
    staff = by_manager.join(ids, by_manager.manager_id == ids._known, "left").agg(
        *[F.sum(c).alias(c) for c in ("missing_site", "unknown_site", "unknown_dept", "bad_birth_year")],
        F.sum(F.when(unknown, F.col("managed"))).alias("dangling_manager"))
    by_employee = raw["leave_entries"].groupBy("emp_id").agg(
        F.count_if((F.col("days") <= 0) | (F.col("days") > 1)).alias("bad_days"), F.count(F.lit(1)).alias("entries"))
    leave = by_employee.join(ids, by_employee.emp_id == ids._known, "left").agg(
        F.sum("bad_days").alias("bad_days"), F.sum(F.when(unknown, F.col("entries"))).alias("unknown_employee"))
    return _union([
        _rules("staff", staff),
        _rules("reviews", raw["reviews"].agg(F.count_if(parse_rating("rating").isNull()).alias("bad_rating"))),
        _rules("schedules", raw["schedules"].agg(F.count_if(F.col("scheduled_days").isNull()).alias("null_days"))),
        _rules("leave_entries", leave),
        _rules("exits", raw["exits"].agg(F.count_if(normalise_label("exit_type").isNull()).alias("null_type"))),
    ])


STATUSES = ("approved", "cancelled", "pending", "rejected")


def quarantine_reason(leave_clean: DataFrame, staff: DataFrame) -> DataFrame:
    """Each clean leave entry with the first rule it breaks, or null when accepted.

    The adaptive planner broadcasts the staff ids if they turn out small, and else
    splits a hot employee's partition.
    """
    ids = staff.select(F.col("emp_id").alias("_known")).distinct()
    j = leave_clean.join(ids, leave_clean.emp_id == ids._known, "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_employee")
              .when((F.col("days") <= 0) | (F.col("days") > 1), "bad_days")
              .when(F.col("leave_type").isNull(), "null_type")
              .when(F.col("status").isNull() | ~F.col("status").isin(*STATUSES), "bad_status"))
    return j.withColumn("reason", reason).drop("_known")


def duplicate_counts(df: DataFrame, keys: dict) -> DataFrame:
    """One row: rows, repeated whole rows, and distinct rows that repeat a business key.

    Whole rows are compared by a digest of all their columns, so free text isn't
    shuffled, and the table is read once.
    """
    row = F.md5(F.to_json(F.array(*[F.col(c).cast("string") for c in df.columns])))
    rows = df.select(row.alias("_row"), *[k.alias(name) for name, k in keys.items()]).groupBy("_row", *keys).agg(
        F.count(F.lit(1)).alias("_copies"))
    by_key = rows.groupBy(*keys).agg(F.sum("_copies").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return by_key.agg(total("_n").alias("n_rows"), (total("_n") - total("_rows")).alias("exact_repeats"),
                      (total("_rows") - F.count(F.lit(1))).alias("key_repeats"))


# Business key of each growing table; leave types compare after normalisation.
BUSINESS_KEYS = {
    "staff": ["emp_id"],
    "assignments": ["emp_id", "valid_from"],
    "reviews": ["emp_id", "review_year"],
    "schedules": ["emp_id", "month"],
    "leave_entries": ["emp_id", "leave_date", "leave_type"],
    "exits": ["emp_id"],
}
NORMALISED_KEYS = {"leave_type": normalise_label}


def duplicate_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Exact repeats and repeated business keys of each growing table."""
    parts = []
    for name, names in BUSINESS_KEYS.items():
        keys = {k: NORMALISED_KEYS[k](k) if k in NORMALISED_KEYS else F.col(k) for k in names}
        parts.append(duplicate_counts(raw[name], keys).select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


REFERENCES = [
    ("assignments", "assignments", "emp_id"),
    ("reviews", "reviews", "emp_id"),
    ("reviews.reviewer_id", "reviews", "reviewer_id"),
    ("schedules", "schedules", "emp_id"),
    ("leave_entries", "leave_entries", "emp_id"),
    ("exits", "exits", "emp_id"),
]


def orphan_references(raw: dict[str, DataFrame]) -> DataFrame:
    ids = raw["staff"].select(F.col("emp_id").alias("_known")).distinct()
    parts = []
    for source, table, col in REFERENCES:
        per = (raw[table].where(F.col(col).isNotNull()).groupBy(F.col(col).alias("emp_id"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
        parts.append(per.join(ids, per.emp_id == ids._known, "left_anti").select(
            F.lit(source).alias("source"), "emp_id", "n_rows"))
    return _union(parts)


def late_records(raw: dict[str, DataFrame]) -> DataFrame:
    """Per source and event year: distinct records and those that arrived after the year closed."""
    r = raw["reviews"].select("review_id", "review_year", "submitted_at").distinct()
    reviews = r.select(F.lit("reviews").alias("source"), F.col("review_year").alias("event_year"),
                       (F.col("submitted_at") >= instant(F.col("review_year") + 1, 3, 1)).alias("late"))

    def by_year(table, id_col, event_col, arrive_col):
        d = raw[table].select(id_col, event_col, arrive_col).distinct()
        return d.select(F.lit(table).alias("source"), F.year(event_col).alias("event_year"),
                        (F.year(arrive_col) > F.year(event_col)).alias("late"))

    parts = [reviews, by_year("leave_entries", "entry_id", "leave_date", "recorded_at"),
             by_year("exits", "exit_id", "exit_date", "recorded_at"),
             by_year("assignments", "assign_id", "valid_from", "entered_at")]
    g = _union(parts).groupBy("source", F.col("event_year").cast("int").alias("event_year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"))
    return g.withColumn("share", F.col("late") / F.col("n"))


def code_normalisation_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw site and department code with its normalised form and whether it is known."""
    parts = []
    for t in ("staff", "assignments"):
        parts.append(raw[t].select(F.lit("site").alias("kind"), F.col("site_code").alias("raw_code")))
        parts.append(raw[t].select(F.lit("dept").alias("kind"), F.col("dept").alias("raw_code")))
    g = _union(parts).groupBy("kind", "raw_code").agg(F.count(F.lit(1)).alias("n_rows"))
    g = g.withColumn("normalised", normalise_code("raw_code"))
    known = _union([
        raw["sites"].select(F.lit("site").alias("_kind"), F.col("site_code").alias("_code")),
        raw["departments"].select(F.lit("dept").alias("_kind"), F.col("dept_code").alias("_code")),
    ]).distinct()
    j = g.join(F.broadcast(known), (g.kind == known._kind) & (g.normalised == known._code), "left")
    return j.select("kind", "raw_code", "normalised", F.col("_code").isNotNull().alias("known"), "n_rows")


# Reference SQL (DuckDB dialect, raw tables as views under their names).
_STAFF_IDS = "(SELECT DISTINCT emp_id FROM staff)"

VALIDATE_HR_RECORDS_SQL = f"""
WITH s AS (SELECT {_q.code('site_code')} AS site, {_q.code('dept')} AS dept, birth_year, manager_id FROM staff)
SELECT 'staff' AS table_name, 'missing_site' AS rule, CAST(count(*) FILTER (WHERE site IS NULL) AS BIGINT) AS n_rows FROM s
UNION ALL SELECT 'staff', 'unknown_site', CAST(count(*) FILTER (WHERE site IS NOT NULL AND site NOT IN (SELECT site_code FROM sites)) AS BIGINT) FROM s
UNION ALL SELECT 'staff', 'unknown_dept', CAST(count(*) FILTER (WHERE dept IS NOT NULL AND dept NOT IN (SELECT dept_code FROM departments)) AS BIGINT) FROM s
UNION ALL SELECT 'staff', 'bad_birth_year', CAST(count(*) FILTER (WHERE birth_year < 1930 OR birth_year > 2010) AS BIGINT) FROM s
UNION ALL SELECT 'staff', 'dangling_manager', CAST(count(*) FILTER (WHERE manager_id IS NOT NULL AND manager_id NOT IN {_STAFF_IDS}) AS BIGINT) FROM s
UNION ALL SELECT 'reviews', 'bad_rating', CAST(count(*) FILTER (WHERE coalesce(TRY_CAST({_q.strip('rating')} AS DOUBLE) NOT IN (1, 2, 3, 4, 5), true)) AS BIGINT) FROM reviews
UNION ALL SELECT 'schedules', 'null_days', CAST(count(*) FILTER (WHERE scheduled_days IS NULL) AS BIGINT) FROM schedules
UNION ALL SELECT 'leave_entries', 'bad_days', CAST(count(*) FILTER (WHERE days <= 0 OR days > 1) AS BIGINT) FROM leave_entries
UNION ALL SELECT 'leave_entries', 'unknown_employee', CAST(count(*) FILTER (WHERE emp_id NOT IN {_STAFF_IDS}) AS BIGINT) FROM leave_entries
UNION ALL SELECT 'exits', 'null_type', CAST(count(*) FILTER (WHERE {_q.label('exit_type')} IS NULL) AS BIGINT) FROM exits
"""

QUARANTINE_LEAVE_ENTRIES_SQL = f"""
WITH cle AS ({CLEAN_LEAVE_ENTRIES_SQL}),
j AS (SELECT cle.*, CASE
        WHEN emp_id NOT IN {_STAFF_IDS} THEN 'unknown_employee'
        WHEN days <= 0 OR days > 1 THEN 'bad_days'
        WHEN leave_type IS NULL THEN 'null_type'
        WHEN status IS NULL OR status NOT IN ('approved', 'cancelled', 'pending', 'rejected') THEN 'bad_status'
      END AS reason FROM cle)
SELECT entry_id, emp_id, leave_date, reason FROM j WHERE reason IS NOT NULL
"""

_LEAVE_KEY = _q.label('leave_type')

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS exact_repeats,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
            - (SELECT count(*) FROM (SELECT DISTINCT {k} FROM {t})) AS BIGINT) AS key_repeats"""
    for t, k in [("staff", "emp_id"), ("assignments", "emp_id, valid_from"), ("reviews", "emp_id, review_year"),
                 ("schedules", "emp_id, month"), ("leave_entries", f"emp_id, leave_date, {_LEAVE_KEY}"),
                 ("exits", "emp_id")])

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{src}' AS source, {col} AS emp_id, CAST(count(*) AS BIGINT) AS n_rows FROM {t}
WHERE {col} IS NOT NULL AND {col} NOT IN {_STAFF_IDS} GROUP BY {col}"""
    for src, t, col in REFERENCES)

LATE_RECORDS_REPORT_SQL = """
WITH u AS (
  SELECT 'reviews' AS source, review_year AS event_year,
         submitted_at >= make_timestamp(review_year + 1, 3, 1, 0, 0, 0) AS late
  FROM (SELECT DISTINCT review_id, review_year, submitted_at FROM reviews)
  UNION ALL
  SELECT 'leave_entries', year(leave_date), year(recorded_at) > year(leave_date)
  FROM (SELECT DISTINCT entry_id, leave_date, recorded_at FROM leave_entries)
  UNION ALL
  SELECT 'exits', year(exit_date), year(recorded_at) > year(exit_date)
  FROM (SELECT DISTINCT exit_id, exit_date, recorded_at FROM exits)
  UNION ALL
  SELECT 'assignments', year(valid_from), year(entered_at) > year(valid_from)
  FROM (SELECT DISTINCT assign_id, valid_from, entered_at FROM assignments))
SELECT source, CAST(event_year AS INTEGER) AS event_year, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
       count(*) FILTER (WHERE late) / count(*) AS share
FROM u GROUP BY 1, 2
"""

CODE_NORMALISATION_REPORT_SQL = f"""
WITH raw AS (
  SELECT 'site' AS kind, site_code AS raw_code FROM staff UNION ALL SELECT 'dept', dept FROM staff
  UNION ALL SELECT 'site', site_code FROM assignments UNION ALL SELECT 'dept', dept FROM assignments),
g AS (SELECT kind, raw_code, CAST(count(*) AS BIGINT) AS n_rows FROM raw GROUP BY ALL)
SELECT kind, raw_code, {_q.code('raw_code')} AS normalised,
       coalesce(CASE kind WHEN 'site' THEN {_q.code('raw_code')} IN (SELECT site_code FROM sites)
                          ELSE {_q.code('raw_code')} IN (SELECT dept_code FROM departments) END, false) AS known,
       n_rows
FROM g
"""

LOAD_HR_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, {n} AS n_columns, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct_first FROM {t}"
    for t, n, c in [("sites", 5, "site_code"), ("departments", 5, "dept_code"), ("staff", 12, "emp_id"),
                    ("assignments", 8, "assign_id"), ("reviews", 8, "review_id"), ("schedules", 5, "emp_id"),
                    ("leave_entries", 8, "entry_id"), ("exits", 7, "exit_id")])
