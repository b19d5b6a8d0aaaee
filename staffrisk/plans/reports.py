"""Workforce, leave, review, organisation and data-quality report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.operators import approx, cleaning, insights, leave, monthly, org, panel, projection, quality, reviews, workforce
from staffrisk.operators.features import HISTORY_CTES_SQL
from staffrisk.plans.tables import HRData
from staffrisk.session import materialize, scratch_path


def _d(spark, data_dir) -> HRData:
    return HRData(spark, data_dir)


# Workforce movement.

def annual_attrition_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return workforce.annual_attrition_rate(d.hires, d.separations, d.intervals)


def monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return workforce.monthly_headcount(d.hires, d.separations, d.intervals)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return workforce.cohort_retention(d.hires, d.labels)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return workforce.retention_curve(d.hires, d.separations)


def tenure_at_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return workforce.tenure_at_exit(d.hires, d.exits)


def exit_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.exit_reason_summary(_d(spark, data_dir).exits)


def headcount_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's employees who will remain in each site and grade over three years, and the places left open."""
    d = _d(spark, data_dir)
    return projection.headcount_projection(panel.assignment_as_of_year_end(d.labels, d.intervals))


# Leave.

def leave_by_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.leave_by_type_month(_d(spark, data_dir).valid_leave)


def leave_rate_by_dept_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.leave_rate_by_dept_year(_d(spark, data_dir).panel)


def high_leave_employees(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    h = _d(spark, data_dir).history.where(F.col("leave_rate").isNotNull())
    top = insights.rank_within(h, ["yr", "site_code"], k, score="leave_rate")
    return top.select("yr", "site_code", "emp_id", "leave_rate", "rank")


def absence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.absence_spells(_d(spark, data_dir).valid_leave)


def bradford_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.bradford_factor(_d(spark, data_dir).valid_leave)


def rolling_leave_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    return leave.rolling_leave(_d(spark, data_dir).valid_leave, 90)


def leave_before_resignation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether leave rises in the two years before people resign, next to colleagues who stayed."""
    d = _d(spark, data_dir)
    return monthly.leave_before_resignation(d.hires, d.separations, cleaning.latest_schedule_days(d.raw("schedules")), d.valid_leave)


# Reviews and moves.

def review_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    held = panel.assignment_as_of_year_end(d.labels, d.intervals)
    return reviews.review_calibration(d.reviews, held)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.rating_distribution(_d(spark, data_dir).reviews)


def missing_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return reviews.missing_reviews(d.labels, d.reviews, d.hires)


def transfers_and_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return reviews.transfers_and_attrition(d.panel, d.intervals)


# Organisation.

def manager_span(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return org.manager_span(d.staff_with("manager_id"), d.separations)


def org_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return org.org_depth(_d(spark, data_dir).staff_with("manager_id"))


def team_attrition_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return org.team_attrition_by_manager(d.staff_with("manager_id"), d.separations)


def peer_exit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _d(spark, data_dir)
    return org.peer_exit_exposure(d.labels, d.staff_with("manager_id"), d.separations)


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resignation rate of labelled panel rows by site and tenure band."""
    return insights.rate_by_band(_d(spark, data_dir).panel, "site_code", "tenure_years", TENURE_BANDS)


# Tenure bands in years: lower bounds of '<1', '1-2', '2-5', '5-10' and '10+'.
TENURE_BANDS = [(0.0, "<1"), (1.0, "1-2"), (2.0, "2-5"), (5.0, "5-10"), (10.0, "10+")]


# Data quality.

def validate_hr_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_hr_records(_d(spark, data_dir).raw_tables())


def quarantine_leave_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted and quarantined entries are written to two tables; the quarantined are returned."""
    d = _d(spark, data_dir)
    out = out_dir or scratch_path(spark, "leave-quarantine")
    judged = materialize(quality.quarantine_reason(d.leave, d.raw("staff")))
    judged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/accepted")
    judged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined").select("entry_id", "emp_id", "leave_date", "reason")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_report(_d(spark, data_dir).raw_tables())


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_references(_d(spark, data_dir).raw_tables())


def late_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_records(_d(spark, data_dir).raw_tables())


def code_normalisation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.code_normalisation_report(_d(spark, data_dir).raw_tables())


# Approximate aggregates and sampling.

def approx_leave_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _d(spark, data_dir).history
    return approx.approx_quantiles(h, ["yr", "dept"], "leave_rate")


def approx_distinct_leave_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_leave_takers(_d(spark, data_dir).valid_leave)


def approx_top_leave_takers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(_d(spark, data_dir).valid_leave, "emp_id")


def stratified_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _d(spark, data_dir).history.where(F.col("split") == "train")
    return approx.stratified_sample(h)


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per bin of perf, job_grade and a leave-rate band between training and scoring years."""
    band = F.when(F.col("work_days") > 0, F.least(F.lit(15), F.floor(50 * F.col("leave_days") / F.col("work_days"))))
    bins = {"perf": F.col("perf"), "job_grade": F.col("job_grade"), "leave_rate": band}
    text = {name: F.coalesce(b.cast("long").cast("string"), F.lit("null")) for name, b in bins.items()}
    return insights.psi_by_feature(_d(spark, data_dir).history, F.col("split") == "train", F.col("split") == "score", text)


# Reference SQL (DuckDB dialect).
FEATURE_DRIFT_PSI_SQL = f"""WITH {HISTORY_CTES_SQL},
b AS (SELECT CASE WHEN yr <= 2021 THEN 'ref' WHEN yr = 2024 THEN 'cur' END AS side,
             coalesce(CAST(perf AS VARCHAR), 'null') AS perf_b,
             coalesce(CAST(job_grade AS VARCHAR), 'null') AS grade_b,
             coalesce(CAST(CAST(CASE WHEN work_days > 0 THEN least(15, floor(50 * leave_days / work_days)) END
                               AS BIGINT) AS VARCHAR), 'null') AS lr_b
      FROM hist),
long AS (SELECT side, 'perf' AS feature, perf_b AS bin FROM b WHERE side IS NOT NULL
         UNION ALL SELECT side, 'job_grade', grade_b FROM b WHERE side IS NOT NULL
         UNION ALL SELECT side, 'leave_rate', lr_b FROM b WHERE side IS NOT NULL),
c AS (SELECT feature, bin, count(*) FILTER (WHERE side = 'ref') AS nr, count(*) FILTER (WHERE side = 'cur') AS nc
      FROM long GROUP BY 1, 2),
t AS (SELECT feature, bin, greatest(nr / sum(nr) OVER (PARTITION BY feature), 0.0001) AS p_ref,
             greatest(nc / sum(nc) OVER (PARTITION BY feature), 0.0001) AS p_cur FROM c)
SELECT feature, bin, p_ref, p_cur, (p_cur - p_ref) * ln(p_cur / p_ref) AS psi_term FROM t
"""

ATTRITION_BY_TENURE_BAND_SQL = f"""WITH {HISTORY_CTES_SQL},
b AS (SELECT site_code, resigned,
             CASE WHEN tenure_years < 1 THEN '<1' WHEN tenure_years < 2 THEN '1-2' WHEN tenure_years < 5 THEN '2-5'
                  WHEN tenure_years < 10 THEN '5-10' ELSE '10+' END AS tenure_band
      FROM panel WHERE resigned IS NOT NULL)
SELECT site_code, tenure_band, CAST(count(*) AS BIGINT) AS n, CAST(sum(resigned) AS BIGINT) AS leavers,
       sum(resigned) / count(*) AS rate
FROM b GROUP BY ALL
"""
