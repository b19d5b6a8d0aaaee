"""One clean record per business key from the raw HR exports.

"Latest version wins" is written as ``groupBy(key).agg(max(struct(order, ...)))``
rather than ``row_number`` over a window: the aggregate is computed partially
before the shuffle, so a key or a group of repeated rows holding a large share
of the table collapses map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import instant
from staffrisk.functions import sqltext as _q
from staffrisk.functions.text import (
    normalise_code, normalise_education, normalise_gender, normalise_label, parse_rating, strip_ws,
)

STAFF_COLUMNS = [
    "emp_id", "gender", "birth_year", "education", "marital", "hire_date", "site_code", "dept",
    "job_grade", "manager_id", "commute_km", "updated_at",
]


def _latest(df: DataFrame, keys, order, payload, pick=F.max) -> DataFrame:
    """Per key, the row that is greatest (or least) by ``order`` then ``payload``."""
    packed = F.struct(*[F.col(c) for c in list(order) + list(payload)])
    return df.groupBy(*keys).agg(pick(packed).alias("_r")).select(*keys, "_r.*")


def normalise_staff(staff: DataFrame) -> DataFrame:
    """Row-wise normalisation of staff export rows (no de-duplication)."""
    return staff.select(
        "emp_id",
        normalise_gender("gender").alias("gender"),
        F.when(F.col("birth_year").between(1930, 2010), F.col("birth_year")).alias("birth_year"),
        normalise_education("education").alias("education"),
        F.lower(strip_ws("marital")).alias("marital"),
        "hire_date",
        normalise_code("site_code").alias("site_code"),
        normalise_code("dept").alias("dept"),
        "job_grade",
        "manager_id",
        F.when(~F.isnan("commute_km"), F.col("commute_km")).alias("commute_km"),
        "updated_at",
    )


def clean_staff(staff: DataFrame, columns=None) -> DataFrame:
    """One current record per employee: the version with the latest ``updated_at``.

    ``columns`` limits the record to the columns a caller needs; only those are
    packed into the aggregate, so the scan reads nothing else.
    """
    wanted = [c for c in STAFF_COLUMNS if columns is None or c in columns or c in ("emp_id", "updated_at")]
    rest = [c for c in wanted if c not in ("emp_id", "updated_at")]
    latest = _latest(staff, ["emp_id"], ["updated_at"], rest)
    full = [c for c in STAFF_COLUMNS if c not in wanted]
    padded = latest.select("*", *[F.lit(None).cast(staff.schema[c].dataType).alias(c) for c in full])
    return normalise_staff(padded).select(*wanted)


def assignment_intervals(assignments: DataFrame) -> DataFrame:
    """Job history as gapless validity intervals [valid_from, valid_to).

    Entries keyed twice for one (emp_id, valid_from) collapse to the one entered
    last, then the highest ``assign_id``.
    """
    a = assignments.select(
        "emp_id", "valid_from", "entered_at", "assign_id",
        normalise_code("site_code").alias("site_code"), normalise_code("dept").alias("dept"),
        "job_grade",
    )
    one = _latest(a, ["emp_id", "valid_from"], ["entered_at", "assign_id"], ["site_code", "dept", "job_grade"])
    w = Window.partitionBy("emp_id").orderBy("valid_from")
    return one.select(
        "emp_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"),
        "site_code", "dept", "job_grade",
    ).withColumn("is_current", F.col("valid_to").isNull())


def clean_exits(exits: DataFrame) -> DataFrame:
    """One separation per employee: earliest exit_date, then a resignation, then lowest exit_id."""
    e = exits.select(
        "emp_id", "exit_id", "exit_date", "notice_date", "recorded_at",
        normalise_label("exit_type").alias("exit_type"), normalise_label("reason").alias("reason"),
    ).withColumn("_not_resign", F.when(F.col("exit_type") == "resign", 0).otherwise(1))
    first = _latest(
        e, ["emp_id"], ["exit_date", "_not_resign", "exit_id"],
        ["notice_date", "exit_type", "reason", "recorded_at"], pick=F.min,
    )
    return first.select(
        "emp_id", "exit_id", "exit_date", "notice_date", "exit_type", "reason",
        F.coalesce(F.col("exit_type") == "resign", F.lit(False)).alias("voluntary"),
        "recorded_at",
    )


def exit_dates(exits: DataFrame) -> DataFrame:
    """The chosen separation per employee reduced to (emp_id, exit_date, voluntary).

    Same choice as ``clean_exits`` while reading only the columns that decide it.
    """
    e = exits.select("emp_id", "exit_id", "exit_date", normalise_label("exit_type").alias("_t")).withColumn(
        "_not_resign", F.when(F.col("_t") == "resign", 0).otherwise(1))
    first = _latest(e, ["emp_id"], ["exit_date", "_not_resign", "exit_id"], [], pick=F.min)
    return first.select("emp_id", "exit_date", (F.col("_not_resign") == 0).alias("voluntary"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """The usable review per (emp_id, review_year): drafts dropped, latest submission wins."""
    r = reviews.select(
        "emp_id", "review_year", "review_id", "reviewer_id", "submitted_at",
        normalise_label("status").alias("status"), parse_rating("rating").alias("rating"),
    ).where(F.col("status").isNull() | (F.col("status") != "draft"))
    one = _latest(r, ["emp_id", "review_year"], ["submitted_at", "review_id"], ["rating", "reviewer_id", "status"])
    late_from = instant(F.col("review_year") + 1, 3, 1)
    return one.select(
        "emp_id", "review_year", "review_id", "rating", "reviewer_id", "status", "submitted_at",
        (F.col("submitted_at") >= late_from).alias("is_late"),
    )


def clean_schedules(schedules: DataFrame) -> DataFrame:
    """Scheduled days per (emp_id, month) from the latest load; ``n_loads`` distinct loads."""
    loads = schedules.groupBy("emp_id", "month", "loaded_at").agg(
        F.first("scheduled_days").alias("scheduled_days"), F.first("source").alias("source")
    )
    packed = F.struct("loaded_at", "scheduled_days", "source")
    return loads.groupBy("emp_id", "month").agg(
        F.max(packed).alias("_r"), F.count(F.lit(1)).alias("n_loads")
    ).select("emp_id", "month", "_r.scheduled_days", "_r.source", "_r.loaded_at", "n_loads")


def latest_schedule_days(schedules: DataFrame) -> DataFrame:
    """(emp_id, month, scheduled_days) of the latest load: the same rows as
    ``clean_schedules`` without the load count, in a single aggregate.

    Copies of a load are equal, so its time alone decides. Unlike a packed struct, plain
    numbers are aggregated by hash, without sorting the whole table before and after the shuffle.
    """
    loaded = F.coalesce("loaded_at", instant(F.lit(1), 1, 1))  # a load without time is the oldest
    return schedules.groupBy("emp_id", "month").agg(F.max_by("scheduled_days", loaded).alias("scheduled_days"))


def normalise_leave(entries: DataFrame) -> DataFrame:
    """Row-wise normalisation of leave entries and the ``valid`` flag (no de-duplication)."""
    status = normalise_label("status")
    approved = (F.col("status") == "approved") | (status == "approved")  # most need no normalising, which is slow
    return entries.select(
        "entry_id", "emp_id", "leave_date",
        normalise_label("leave_type").alias("leave_type"), "days",
        status.alias("status"), "recorded_at",
        (F.coalesce(approved, F.lit(False)) & (F.col("days") > 0) & (F.col("days") <= 1)).alias("valid"),
    )


LEAVE_COLUMNS = ["entry_id", "emp_id", "leave_date", "leave_type", "days", "status", "recorded_at", "valid"]


def clean_leave_entries(entries: DataFrame, valid_only: bool = False) -> DataFrame:
    """One row per entry_id (copies collapse), codes normalised, ``valid`` flagged.

    Copies of an entry are equal, so with ``valid_only`` the others are dropped
    before the shuffle that removes copies.
    """
    slim = entries.select("entry_id", "emp_id", "leave_date", "leave_type", "days", "status", "recorded_at")
    if valid_only:
        return normalise_leave(slim).where("valid").dropDuplicates(["entry_id"]).select(*LEAVE_COLUMNS)
    return normalise_leave(slim.dropDuplicates(["entry_id"])).select(*LEAVE_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# each clean table holds; tests compare the Spark operators with it.

CLEAN_STAFF_SQL = f"""
SELECT emp_id,
       CASE WHEN {_q.code('gender')} IN ('F', 'M') THEN {_q.code('gender')} END AS gender,
       CASE WHEN birth_year BETWEEN 1930 AND 2010 THEN birth_year END AS birth_year,
       CASE lower({_q.strip('education')})
            WHEN 'highschool' THEN 'HighSchool' WHEN 'associate' THEN 'Associate'
            WHEN 'bachelor' THEN 'Bachelor' WHEN 'master' THEN 'Master'
            WHEN 'phd' THEN 'PhD' WHEN 'other' THEN 'Other' END AS education,
       lower({_q.strip('marital')}) AS marital,
       hire_date, {_q.code('site_code')} AS site_code, {_q.code('dept')} AS dept,
       job_grade, manager_id,
       CASE WHEN isnan(commute_km) THEN NULL ELSE commute_km END AS commute_km, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC) AS rn FROM staff)
WHERE rn = 1
"""

ASSIGNMENT_INTERVALS_SQL = f"""
SELECT emp_id, valid_from,
       lead(valid_from) OVER (PARTITION BY emp_id ORDER BY valid_from) AS valid_to,
       site_code, dept, job_grade,
       lead(valid_from) OVER (PARTITION BY emp_id ORDER BY valid_from) IS NULL AS is_current
FROM (SELECT emp_id, valid_from, {_q.code('site_code')} AS site_code, {_q.code('dept')} AS dept, job_grade,
             row_number() OVER (PARTITION BY emp_id, valid_from ORDER BY entered_at DESC, assign_id DESC) AS rn
      FROM assignments)
WHERE rn = 1
"""

CLEAN_EXITS_SQL = f"""
SELECT emp_id, exit_id, exit_date, notice_date, exit_type, reason,
       coalesce(exit_type = 'resign', false) AS voluntary, recorded_at
FROM (SELECT emp_id, exit_id, exit_date, notice_date, recorded_at,
             {_q.label('exit_type')} AS exit_type, {_q.label('reason')} AS reason,
             row_number() OVER (PARTITION BY emp_id ORDER BY exit_date,
                 CASE WHEN {_q.label('exit_type')} = 'resign' THEN 0 ELSE 1 END, exit_id) AS rn
      FROM exits)
WHERE rn = 1
"""

_RATING = f"TRY_CAST({_q.strip('rating')} AS DOUBLE)"

CLEAN_REVIEWS_SQL = f"""
SELECT emp_id, review_year, review_id, rating, reviewer_id, status, submitted_at,
       submitted_at >= make_timestamp(review_year + 1, 3, 1, 0, 0, 0) AS is_late
FROM (SELECT emp_id, review_year, review_id, reviewer_id, submitted_at, {_q.label('status')} AS status,
             CASE WHEN {_RATING} IN (1, 2, 3, 4, 5) THEN CAST({_RATING} AS INTEGER) END AS rating,
             row_number() OVER (PARTITION BY emp_id, review_year
                                ORDER BY submitted_at DESC, review_id DESC) AS rn
      FROM reviews
      WHERE {_q.label('status')} IS DISTINCT FROM 'draft')
WHERE rn = 1
"""

CLEAN_SCHEDULES_SQL = """
SELECT s.emp_id, s.month, s.scheduled_days, s.source, s.loaded_at, n.n_loads
FROM (SELECT *, row_number() OVER (PARTITION BY emp_id, month ORDER BY loaded_at DESC) AS rn
      FROM schedules) s
JOIN (SELECT emp_id, month, CAST(count(DISTINCT loaded_at) AS BIGINT) AS n_loads
      FROM schedules GROUP BY emp_id, month) n USING (emp_id, month)
WHERE s.rn = 1
"""

CLEAN_LEAVE_ENTRIES_SQL = f"""
SELECT DISTINCT entry_id, emp_id, leave_date, {_q.label('leave_type')} AS leave_type, days,
       {_q.label('status')} AS status, recorded_at,
       coalesce({_q.label('status')} = 'approved', false) AND days > 0 AND days <= 1 AS valid
FROM leave_entries
"""


def clean_records(df: DataFrame, keys, codes=(), numerics=(), order_by=()) -> DataFrame:
    """Generic cleaning of an export: codes stripped and upper-cased (blank becomes
    null), numeric texts parsed (unparseable values and NaN become null), and one
    row per key - the last by ``order_by``, which must order the rows of a key totally.
    """
    out = df
    for c in codes:
        out = out.withColumn(c, normalise_code(c))
    for c in numerics:
        x = strip_ws(F.col(c).cast("string")).try_cast("double")
        out = out.withColumn(c, F.when(~F.isnan(x), x))
    rest = [c for c in out.columns if c not in keys and c not in order_by]
    return _latest(out, list(keys), list(order_by), rest).select(*df.columns)
