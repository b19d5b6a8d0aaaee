"""Scoring the current workforce and the HR reports built on the scores."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrisk.functions.calendar import LAST_YEAR
from staffrisk.functions.scoring import score_bin
from staffrisk.operators import certainty, contributions
from staffrisk.operators import insights as ins
from staffrisk.operators import model as mdl
from staffrisk.operators import org
from staffrisk.plans.tables import HRData
from staffrisk.plans.training import saved_run
from staffrisk.session import materialize, scratch_path, store
from staffrisk.sources.sinks import merge, write_group_csv

SCORE_COLUMNS = ["emp_id", "yr", "site_code", "dept", "score", "flagged", "risk_rank"]


def score_with_saved_model(spark: SparkSession, data_dir: str, model_path: str, out_path: str,
                           score_year: int = LAST_YEAR, history: DataFrame | None = None) -> DataFrame:
    """Score everyone in service at the end of the scoring year with a saved model.

    History features are built over all years first, so the scored rows carry
    their changes against the two years before; only then are the rows of the
    scoring year kept. ``history`` is that panel where it is already stored for these
    tables and this year. The predictions are written to ``out_path`` and read back.
    A year that the payroll schedules don't reach raises an error.
    """
    model = mdl.AttritionModel.load(spark, model_path)
    data = HRData(spark, data_dir, last_year=score_year)
    newest = data.raw("schedules").agg(F.year(F.max("month"))).first()[0]
    if newest is None or score_year > newest:
        raise ValueError(f"can't score {score_year}: the payroll schedules end in {newest}")
    rows = (data.history if history is None else history).where(F.col("split") == "score")
    scored = model.predict(rows).select("emp_id", "yr", "site_code", "dept", "score", "flagged")
    ranked = ins.risk_ranked(scored)
    ranked.select(*SCORE_COLUMNS).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


_SCORES: dict[tuple, str] = {}


def scored_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table of the saved model for ``data_dir`` (written once per process).

    The panel was stored with the model, for the same input files, so it isn't built again.
    Raises an error where no process has trained and saved a model for these inputs.
    """
    run = saved_run(spark, data_dir)
    key = (id(spark.sparkContext), run.path)
    if key not in _SCORES:
        out = scratch_path(spark, "predictions")
        score_with_saved_model(spark, data_dir, run.path, out, history=run.history)
        _SCORES[key] = out
    return spark.read.parquet(_SCORES[key])


def score_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_workforce(spark, data_dir).select(*SCORE_COLUMNS)


def flagship_top_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty employees most likely to resign next year."""
    s = scored_workforce(spark, data_dir)
    return s.where(F.col("risk_rank") <= k).select("emp_id", "site_code", "dept", "score", "risk_rank").orderBy(
        "risk_rank")


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who should talk to each scored employee, and every manager's list in order of risk."""
    scored = scored_workforce(spark, data_dir).select("emp_id", "score", "flagged")
    return org.retention_worklist(HRData(spark, data_dir).staff_with("manager_id"), scored)


def rank_at_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    s = scored_workforce(spark, data_dir)
    return s.where(F.col("risk_rank") <= k).select(
        "emp_id", "site_code", "dept", "score", F.col("risk_rank").cast("int").alias("rank")).orderBy("rank")


def rank_at_risk_by_site(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = scored_workforce(spark, data_dir)
    return ins.rank_within(s, "site_code", k).select("site_code", "emp_id", "dept", "score", "rank")


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.retention_summary(scored_workforce(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of scores between the validation year and the scoring year, ten bins."""
    run = saved_run(spark, data_dir)
    ref = run.scored.where(F.col("split") == "valid")
    cur = scored_workforce(spark, data_dir)
    b = F.least(F.lit(9), score_bin(F.col("score"), 10))
    t = ins.psi_table(ref, cur, b, bins=range(10))
    return t.select("bin", "p_ref", "p_cur", "psi_term",
                    F.sum("psi_term").over(Window.partitionBy(F.lit(1))).alias("psi"))


def recall_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    run = saved_run(spark, data_dir)
    test = run.scored.where(F.col("split") == "test")
    people = run.data.staff_with("gender", "birth_year")
    t = test.join(people, "emp_id", "left")
    return ins.recall_by_group(t, {"gender": F.col("gender"), "age_band": ins.age_band("yr", "birth_year")})


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = saved_run(spark, data_dir)
    return ins.calibration_by_decile(run.scored.where(F.col("split") == "test"))


def export_at_risk_lists(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One CSV folder per site of flagged employees in risk order, for retention follow-up."""
    flagged = scored_workforce(spark, data_dir).where("flagged")
    ranked = ins.group_rank(flagged, "site_code", "site_rank")
    lists = ranked.select("site_code", "emp_id", "dept", "score", "site_rank")
    write_group_csv(lists, out_path or scratch_path(spark, "at-risk-lists"), "site_code", "site_rank")
    return lists


def publish_risk_scores(spark: SparkSession, data_dir: str, table_path: str, score_year: int = LAST_YEAR) -> DataFrame:
    """Merge the scores of one year into the lasting risk history at ``table_path``.

    The history has one row per (emp_id, score_year); other years stay as they are.
    Returns its rows of ``score_year``.
    """
    if score_year == LAST_YEAR:
        scored = scored_workforce(spark, data_dir)
    else:
        scored = score_with_saved_model(spark, data_dir, saved_run(spark, data_dir).path,
                                        scratch_path(spark, "predictions"), score_year)
    run_rows = scored.select("emp_id", F.col("yr").alias("score_year"), "score", "flagged", "risk_rank")
    stored = merge(table_path, run_rows, ["score_year"])
    return stored.where(F.col("score_year") == score_year).select(
        "emp_id", F.col("score_year").cast("int").alias("score_year"), "score", "flagged", "risk_rank")


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores as probabilities that match the resignation rates observed in the validation year."""
    run = saved_run(spark, data_dir)
    columns = ["emp_id", "yr", "split", "score"]
    current = run.model.score(run.history.where("split = 'score'")).select(*columns)
    model = IsotonicRegressionModel.load(f"{run.path}/calibration")
    return model.transform(run.scored.select(*columns).unionByName(current)).select(*columns, "calibrated")


def resignation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resignations to expect next year in each site and department, and the same for the year before as a check."""
    rows = calibrated_scores(spark, data_dir).where("split in ('test', 'score')").join(
        saved_run(spark, data_dir).history.select("emp_id", "yr", "site_code", "dept", "resigned"), ["emp_id", "yr"])
    return certainty.expected_resignations(rows, {"site": "site_code", "dept": "dept"})


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature raises or lowers the risk of everyone who is scored."""
    run = saved_run(spark, data_dir)
    leaves = contributions.read_leaves(spark, run.path, run.model)
    return contributions.risk_contributions(run.model, leaves, run.history.where("split = 'score'"))


def retention_dossiers(spark: SparkSession, data_dir: str, out_path: str | None = None, reasons: int = 3) -> DataFrame:
    """One record per scored employee for the retention talk: risk, reasons, jobs and years.

    The records of flagged employees are also written to ``out_path``, highest risk first.
    """
    data = HRData(spark, data_dir)
    by_size = F.array_sort(F.collect_list(F.struct((-F.col("contribution")).alias("less"), "feature")))
    why = risk_contributions(spark, data_dir).where("contribution > 0").groupBy("emp_id").agg(
        F.slice(by_size, 1, reasons)["feature"].alias("reasons"))
    held = Window.partitionBy("emp_id").orderBy("valid_from")
    jobs = data.intervals.withColumn("promoted", F.col("job_grade") > F.lag("job_grade").over(held)).groupBy("emp_id").agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "site_code", "dept", "job_grade"))).alias("jobs"),
        F.max(F.when(F.col("promoted"), F.col("valid_from"))).alias("last_promotion"))
    years = saved_run(spark, data_dir).history.groupBy("emp_id").agg(
        F.array_sort(F.collect_list(F.struct("yr", "perf", "leave_rate"))).alias("years"))
    out = scored_workforce(spark, data_dir).select("emp_id", "score", "flagged")
    for part in (why, jobs, years):
        out = out.join(part, "emp_id", "left")
    empty = {name: F.coalesce(name, F.array().cast(out.schema[name].dataType)).alias(name) for name in ("reasons", "jobs", "years")}
    path = out_path or scratch_path(spark, "dossiers")
    records = store(out.select("emp_id", "score", "flagged", *empty.values(), "last_promotion"), f"{path}/all")
    records.where("flagged").orderBy(F.desc("score"), "emp_id").write.json(f"{path}/flagged")
    return records


# Features an explanation can name: the encodings and the filled values.
EXPLAINED = list(mdl.ENCODED.values()) + mdl.NUMERIC_FEATURES


def risk_explanations(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """For each scored employee, the features that raise the score most.

    A feature's contribution is the score minus the score with that feature set
    to its mean over the scored population, all else unchanged (a one-feature
    what-if). Each feature is one rescoring branch over the scored rows; the
    branches form one job, and ranking happens per employee over at most ten rows.
    """
    run = saved_run(spark, data_dir)
    model = mdl.AttritionModel.load(spark, run.path)
    rows = HRData(spark, data_dir).history.where(F.col("split") == "score")
    feats = materialize(model.features(rows).select("emp_id", "yr", *model.feature_order))
    base = mdl.apply_classifier(model.pipeline, feats, model.feature_order).select(
        "emp_id", "yr", F.col("score").alias("_base"))
    means = feats.agg(*[F.avg(c).alias(c) for c in EXPLAINED]).first()
    branches = []
    for c in EXPLAINED:
        alt = feats.withColumn("_value", F.col(c)).withColumn(c, F.lit(float(means[c] or 0.0)))
        scored = mdl.apply_classifier(model.pipeline, alt, model.feature_order)
        branches.append(scored.select("emp_id", "yr", F.lit(c).alias("feature"), "_value",
                                      F.col("score").alias("_alt")))
    every = branches[0]
    for b in branches[1:]:
        every = every.unionByName(b)
    j = every.join(base, ["emp_id", "yr"]).withColumn("contribution", F.col("_base") - F.col("_alt"))
    w = Window.partitionBy("emp_id").orderBy(F.desc("contribution"), F.asc("feature"))
    ranked = j.where(F.col("contribution") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "emp_id", "yr", "rank", "feature", F.col("_value").alias("value"), "contribution",
        F.col("_base").alias("score"))
