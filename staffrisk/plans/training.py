"""Training job and the jobs that read the fitted model.

A run fits encodings, fill values and trees on training years only, tunes the
F1.5 threshold on the validation year and measures the test year once. It is saved
below the checkpoint root under a key made from the input files, the years and the
parameters, so any process that asks for the same run loads it instead of training.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffrisk.functions import sqltext as _q
from staffrisk.functions.ordering import with_position
from staffrisk.operators import encoding as enc
from staffrisk.operators import metrics as M
from staffrisk.operators import model as mdl
from staffrisk.operators.certainty import fit_calibration, metric_intervals as intervals_of
from staffrisk.operators.features import HISTORY_CTES_SQL
from staffrisk.plans.tables import HRData
from staffrisk.session import checkpoint_root, materialize, scratch_path, store
from staffrisk.sources.schemas import HR_SCHEMAS


@dataclass
class TrainingRun:
    data: HRData
    history: DataFrame        # stored panel with features, split and fold
    model: mdl.AttritionModel
    path: str                 # folder holding the saved run
    scored: DataFrame         # valid and test rows with score and flagged
    sweep: DataFrame

    @property
    def threshold(self) -> float:
        return float(self.model.threshold)

    @classmethod
    def load(cls, data: HRData, path: str) -> "TrainingRun":
        read = data.spark.read
        return cls(data, read.parquet(f"{path}/history"), mdl.AttritionModel.load(data.spark, path), path,
                   read.parquet(f"{path}/scored"), read.parquet(f"{path}/sweep"))


_RUNS: dict[tuple, TrainingRun] = {}


def history_of(data: HRData, *columns: str) -> DataFrame:
    """The feature panel (or the named columns of it), stored once for jobs that read it many times."""
    return materialize(data.history.select(*columns) if columns else data.history)


def fit_run(data: HRData, weighted: bool = False, **params) -> TrainingRun:
    path = scratch_path(data.spark, "attrition-model")
    hist = store(data.history, f"{path}/history")
    train = hist.where(F.col("split") == "train")
    weight = None
    if weighted:
        w = mdl.class_weights(train)
        train = train.join(F.broadcast(w.select("resigned", F.col("weight").alias("_w"))), "resigned")
        weight = "_w"
    model = mdl.fit_attrition_model(train, weight=weight, **params)
    held_out = hist.where(F.col("split").isin("valid", "test"))
    scores = materialize(model.score(held_out))
    sweep = store(M.threshold_sweep(scores.where(F.col("split") == "valid")).coalesce(1), f"{path}/sweep")
    model.threshold = M.best_threshold(sweep)
    scored = store(scores.withColumn("flagged", mdl.flag_at(F.col("score"), model.threshold, model.bins)), f"{path}/scored")
    model.save(path)
    fit_calibration(scored.where(F.col("split") == "valid")).save(f"{path}/calibration")
    return TrainingRun(data, hist, model, path, scored, sweep)


def run_key(data: HRData, weighted: bool, params: dict) -> str:
    """Names a run by what it is fitted on: the input files with size and time, years and parameters."""
    folders = [f"{data.data_dir}/{name}.parquet" for name in HR_SCHEMAS]
    files = data.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    inputs = str(files.agg(F.sum(mark)).first()[0])
    fitted = [inputs, data.years, weighted, mdl.GBT_PARAMS | params, mdl.model_features()]
    return hashlib.sha256(json.dumps(fitted, sort_keys=True).encode()).hexdigest()[:24]


def saved_run(spark: SparkSession, data_dir: str, weighted: bool = False, **params) -> TrainingRun:
    """The run that some process has trained and saved for these inputs; never trains."""
    data = HRData(spark, data_dir)
    key = run_key(data, weighted, params)
    known = (id(spark.sparkContext), key)
    if known not in _RUNS:
        try:
            path = spark.read.text(run_record(spark, key)).agg(F.max("value")).first()[0]
        except AnalysisException:
            path = None
        if not path:
            raise LookupError(f"no model is saved for {data.data_dir}; run train_attrition_model first")
        _RUNS[known] = TrainingRun.load(data, path)
    return _RUNS[known]


def run_record(spark: SparkSession, key: str) -> str:
    """The text that names the folder of a finished run."""
    return f"{checkpoint_root(spark)}/staffrisk/models/{key}"


def training_run(spark: SparkSession, data_dir: str, weighted: bool = False, **params) -> TrainingRun:
    """The run for these inputs: loaded where any process has saved it, else trained and saved."""
    try:
        return saved_run(spark, data_dir, weighted, **params)
    except LookupError:
        data = HRData(spark, data_dir)
        run = fit_run(data, weighted, **params)
        record = run_record(spark, run_key(data, weighted, params))
        spark.createDataFrame([(run.path,)], "value string").coalesce(1).write.mode("append").text(record)
        return saved_run(spark, data_dir, weighted, **params)


def test_metrics(scored: DataFrame) -> DataFrame:
    test = scored.where(F.col("split") == "test")
    return M.precision_recall(test)


def train_attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: split sizes, the tuned threshold and test-year metrics."""
    run = training_run(spark, data_dir)
    sizes = run.history.agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "valid", "test")]).first()
    m = test_metrics(run.scored).first()
    row = (sizes["n_train"], sizes["n_valid"], sizes["n_test"], run.threshold,
           m["tp"], m["fp"], m["fn"], m["tn"], m["precision"], m["recall"], m["f_beta"])
    return spark.createDataFrame([row], "n_train bigint, n_valid bigint, n_test bigint, threshold double, "
                                        "tp bigint, fp bigint, fn bigint, tn bigint, precision double, "
                                        "recall double, f_beta double")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the validation and test rows from the model fitted on training rows."""
    return training_run(spark, data_dir).scored.select("emp_id", "yr", "split", "score")


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_run(spark, data_dir).sweep.select("bin", "threshold", "tp", "fp", "fn", "f_beta", "best")


def predict_resignation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row scored and flagged with the tuned threshold."""
    run = training_run(spark, data_dir)
    return run.model.predict(run.history).select("emp_id", "yr", "score", "flagged")


def evaluate_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year confusion counts and rates, overall and per site (rollup)."""
    test = training_run(spark, data_dir).scored.where(F.col("split") == "test").where(F.col("resigned").isNotNull())
    y, f = F.col("resigned") == 1, F.col("flagged")
    counts = test.rollup("site_code").agg(
        F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"),
        F.count_if(y & ~f).alias("fn"), F.count_if(~y & ~f).alias("tn"),
        F.grouping_id().alias("_g"))
    return M.with_rates(counts).select(
        F.when(F.col("_g") == 1, "all").otherwise("site").alias("scope"),
        F.when(F.col("_g") == 0, F.col("site_code")).alias("site_code"),
        "tp", "fp", "fn", "tn", "precision", "recall", "f_beta")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain the test results are: 95 % intervals, overall and per site."""
    return intervals_of(evaluate_test_metrics(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = training_run(spark, data_dir)
    pairs = run.model.importances()
    total = sum(v for _, v in pairs) or 1.0
    ranked = sorted(((n, v / total) for n, v in pairs), key=lambda t: (-t[1], t[0]))
    rows = [(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Validation AUC lost when one feature's values are shuffled among validation rows.

    A seeded hash order gives each row another row, whose values it takes for one feature
    at a time. All these variants of a row are scored together.
    """
    model = (run := training_run(spark, data_dir)).model
    names = model.feature_order
    valid = model.features(run.history.where("split = 'valid' and resigned is not null")).select("emp_id", "yr", "resigned", *names)
    rows = with_position(valid, [F.asc("emp_id"), F.asc("yr")], "_row")
    # The order hashes the row number with the seed: the same for any partitioning.
    drawn = with_position(rows.select("_row", *names), [F.xxhash64("_row", F.lit(seed)), F.asc("_row")], "_to")
    paired = rows.join(drawn.select(F.col("_to").alias("_row"), F.struct(*names).alias("_other")), "_row")
    variants = [F.struct(F.lit(shuffled).alias("feature"), *[(F.col("_other")[c] if c == shuffled else F.col(c)).alias(c) for c in names])
                for shuffled in [None, *names]]
    scored = mdl.apply_classifier(model.pipeline, paired.select("resigned", F.inline(F.array(*variants))), names)
    auc = {r["feature"]: r["auc"] for r in M.roc_auc(scored, by=["feature"]).collect()}
    base = auc.get(None)
    rows = [(f, base, auc.get(f), None if base is None else base - auc[f]) for f in names]
    return spark.createDataFrame(rows, "feature string, auc_base double, auc_permuted double, drop double")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = HRData(spark, data_dir).history
    return mdl.class_weights(hist.where(F.col("split") == "train"))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed resignation rate of each site code and department on training rows."""
    hist = history_of(HRData(spark, data_dir), "split", "resigned", *mdl.ENCODED)
    return enc.target_encode(hist.where(F.col("split") == "train"), list(mdl.ENCODED))


def target_encode_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold encodings on training rows, the full-fit table on all others."""
    hist = history_of(HRData(spark, data_dir), "emp_id", "yr", "split", "fold", "resigned", *mdl.ENCODED)
    train = hist.where(F.col("split") == "train")
    table = enc.target_encode(train, list(mdl.ENCODED))
    prior = enc.table_prior(table)
    oof = mdl.encode_train_oof(train)
    rest = enc.apply_encoding(hist.where(F.col("split") != "train"), table, list(mdl.ENCODED), prior)
    for src, dst in mdl.ENCODED.items():
        rest = rest.withColumnRenamed(f"{src}_te", dst)
    cols = ["emp_id", "yr", "site_te", "dept_te"]
    return oof.select(*cols).unionByName(rest.select(*cols))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features filled with training means, with missing-value flags."""
    hist = history_of(HRData(spark, data_dir), "emp_id", "yr", "split", *mdl.NUMERIC_FEATURES)
    fills = mdl.fill_values(hist.where(F.col("split") == "train"))
    out = mdl.prepare_features(hist, fills)
    return out.select("emp_id", "yr", *mdl.NUMERIC_FEATURES, *[f"{c}_missing" for c in mdl.NUMERIC_FEATURES])


def _cv_fold(train: DataFrame, f: int, **params):
    """Fit on the other folds (encodings from those folds only) and score fold f."""
    fit_rows = train.where(F.col("fold") != f).withColumn(
        "_cvfold", F.col("fold") - F.when(F.col("fold") > f, 1).otherwise(0))
    held = train.where(F.col("fold") == f)
    m = mdl.fit_attrition_model(fit_rows, fold="_cvfold", **params)
    return m.score(held)


def _fold_result(train: DataFrame, f: int, params: dict) -> tuple:
    scored = materialize(_cv_fold(train, f, **params))
    sweep = M.threshold_sweep(scored)
    best = sweep.where("best").select("f_beta").first()
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("resigned").alias("p")).first()
    return (f, int(counts["n"]), int(counts["p"] or 0), M.auc_value(scored), float(best[0]) if best else 0.0)


def cross_validate(spark: SparkSession, data_dir: str, parallelism: int = 5, **params) -> DataFrame:
    """Five folds by employee, each fitted on the other four (encodings included).

    The fits are independent Spark jobs submitted from a thread pool, as
    MLlib's ``CrossValidator(parallelism=...)`` does, so small fits share the cluster.
    """
    data = HRData(spark, data_dir)
    train = history_of(data).where(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(lambda f: _fold_result(train, f, params), range(5)))
    return spark.createDataFrame(out, "fold int, n_rows bigint, leavers bigint, auc double, f_beta double")


def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_validate(spark, data_dir)


# What the trees are given: every feature, or without one or all of the recommended preparations.
_CODES = {dst: src for src, dst in mdl.ENCODED.items()}


def feature_sets() -> dict[str, list[str]]:
    every = mdl.model_features()
    codes = lambda names: [_CODES.get(n, n) for n in names]
    without = lambda names, prefix: [n for n in names if not n.startswith(prefix)]
    return {"all": every, "plain_codes": codes(every), "no_perf_change": without(every, "perf_delta"),
            "no_leave_change": without(every, "leave_rate_delta"),
            "plain": codes(without(without(every, "perf_delta"), "leave_rate_delta"))}


def feature_set_ablation(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """What target encoding and the changes of rating and leave rate add to the model's accuracy.

    Each set of features is trained, tuned and tested on the same rows; the set with all
    of them is the saved model.
    """
    run = training_run(spark, data_dir)
    train, held_out = run.history.where("split = 'train'"), run.history.where("split in ('valid', 'test')")

    def tested(features: list[str]) -> tuple:
        if features == run.model.feature_order:
            scored, threshold = run.scored, run.threshold
        else:
            scored = materialize(mdl.fit_attrition_model(train, features=features).score(held_out))
            threshold = M.best_threshold(M.threshold_sweep(scored.where("split = 'valid'")))
        test = scored.where("split = 'test'").withColumn("flagged", mdl.flag_at(F.col("score"), threshold))
        return M.precision_recall(test).first()["f_beta"], M.auc_value(test)

    sets = feature_sets()
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = dict(zip(sets, pool.map(tested, sets.values())))
    loss = lambda whole, value: None if whole is None or value is None else whole - value
    rows = [(name, len(sets[name]), *result, *map(loss, results["all"], result)) for name, result in results.items()]
    return spark.createDataFrame(rows, "feature_set string, n_features int, f_beta double, auc double, f_beta_loss double, auc_loss double")


def compare_model_families(spark: SparkSession, data_dir: str, parallelism: int = 3) -> DataFrame:
    """Whether boosted trees are the right choice: other classifiers on the same rows and features.

    The best is chosen by F1.5 on the validation year; the test year only reports.
    """
    run = training_run(spark, data_dir)
    return compare_learners(run.history, run.scored, parallelism)


def compare_learners(history: DataFrame, trees_scored: DataFrame, parallelism: int = 3) -> DataFrame:
    """``trees_scored``: validation and test rows of ``history`` with the score of the boosted trees."""
    train, held_out = history.where("split = 'train'"), history.where("split in ('valid', 'test')")

    def tested(learner: list | None) -> tuple:
        scored = trees_scored if learner is None else materialize(mdl.fit_attrition_model(train, learner=learner).score(held_out))
        best = M.threshold_sweep(scored.where("split = 'valid'")).where("best").first()
        if best is None:
            raise ValueError("no labelled rows to tune a threshold on")
        test = scored.where("split = 'test'").withColumn("flagged", mdl.flag_at(F.col("score"), best["threshold"]))
        counts = M.precision_recall(test).first()
        return best["f_beta"], best["threshold"], counts["tp"], counts["fp"], counts["fn"], counts["f_beta"], M.auc_value(test)

    learners = {"boosted_trees": None} | mdl.other_learners(len(mdl.model_features()))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = dict(zip(learners, pool.map(tested, learners.values())))
    best = min(results, key=lambda name: (-results[name][0], name))
    return history.sparkSession.createDataFrame(
        [(name, *result, name == best) for name, result in results.items()],
        "model string, valid_f_beta double, threshold double, tp long, fp long, fn long, f_beta double, auc double, best boolean")


# Grid searched before the final fit: tree count, depth and learning rate.
SEARCH_GRID = [
    {"maxIter": it, "maxDepth": dp, "stepSize": lr}
    for it in (30, 60) for dp in (3, 5) for lr in (0.05, 0.1)
]


def tune_hyperparameters(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Mean cross-validated F1.5 and AUC for each grid point; the best is flagged.

    All grid points and folds are fitted on the same training rows, with
    encodings refitted inside each fold; the fits run concurrently.
    """
    train = history_of(HRData(spark, data_dir)).where(F.col("split") == "train")
    tasks = [(i, f) for i in range(len(SEARCH_GRID)) for f in range(5)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        res = list(pool.map(lambda t: (t[0],) + _fold_result(train, t[1], SEARCH_GRID[t[0]]), tasks))
    rows = []
    for i, p in enumerate(SEARCH_GRID):
        mine = [r for r in res if r[0] == i]
        rows.append((p["maxIter"], p["maxDepth"], float(p["stepSize"]),
                     sum(r[5] for r in mine) / len(mine), sum(r[4] or 0.0 for r in mine) / len(mine)))
    best = max(rows, key=lambda r: (r[3], r[4]))
    return spark.createDataFrame(
        [r + (r == best,) for r in rows],
        "max_iter int, max_depth int, step_size double, cv_f_beta double, cv_auc double, best boolean")


def save_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the in-memory model next to those of the saved state loaded in a new session."""
    run = training_run(spark, data_dir)
    rows = run.history.where(F.col("split").isin("valid", "test"))
    before = run.model.predict(rows).select("emp_id", "yr", F.col("score").alias("score_before"),
                                            F.col("flagged").alias("flag_before"))
    # A new session loads the saved folder and rebuilds its own features.
    fresh = spark.newSession()
    loaded = mdl.AttritionModel.load(fresh, run.path)
    fresh_rows = HRData(fresh, data_dir).history.where(F.col("split").isin("valid", "test"))
    out = scratch_path(spark, "reloaded-scores")
    loaded.predict(fresh_rows).select("emp_id", "yr", F.col("score").alias("score_after"),
                                      F.col("flagged").alias("flag_after")).write.parquet(out)
    after = spark.read.parquet(out)
    return before.join(after, ["emp_id", "yr"]).select(
        "emp_id", "yr", "score_before", "score_after", "flag_before", "flag_after")



# Reference SQL (DuckDB dialect) for the deterministic pre-model steps.
_SPLIT_CTES = HISTORY_CTES_SQL + f""",
sp AS (SELECT *, {_q.fold('emp_id')} AS fold,
              CASE WHEN yr <= 2021 THEN 'train' WHEN yr = 2022 THEN 'valid'
                   WHEN yr = 2023 THEN 'test' WHEN yr = 2024 THEN 'score' END AS split FROM hist),
tr AS (SELECT * FROM sp WHERE split = 'train'),
pr AS (SELECT avg(resigned) AS prior FROM tr),
te AS (
  SELECT 'site_code' AS "column", site_code AS category, count(*) AS n, sum(resigned) AS positives FROM tr GROUP BY 2
  UNION ALL
  SELECT 'dept', dept, count(*), sum(resigned) FROM tr GROUP BY 2)"""

TARGET_ENCODE_SQL = f"""WITH {_SPLIT_CTES}
SELECT "column", category, CAST(n AS BIGINT) AS n, CAST(positives AS BIGINT) AS positives,
       (positives + 20 * prior) / (n + 20) AS encoded, prior
FROM te, pr
"""

TARGET_ENCODE_OOF_SQL = f"""WITH {_SPLIT_CTES},
ff AS (SELECT fold, count(*) AS n, sum(resigned) AS p FROM tr GROUP BY 1),
ft AS (SELECT count(*) AS n, sum(resigned) AS p FROM tr),
cf AS (SELECT 'site_code' AS col, site_code AS c, fold, count(*) AS n, sum(resigned) AS p FROM tr GROUP BY 2, 3
       UNION ALL SELECT 'dept', dept, fold, count(*), sum(resigned) FROM tr GROUP BY 2, 3),
ct AS (SELECT col, c, sum(n) AS n, sum(p) AS p FROM cf GROUP BY 1, 2),
oof AS (
  SELECT r.emp_id, r.yr,
    ((coalesce(st.p, 0) - coalesce(sf.p, 0)) + 20 * ((ft.p - ff.p) / (ft.n - ff.n)))
      / ((coalesce(st.n, 0) - coalesce(sf.n, 0)) + 20) AS site_te,
    ((coalesce(dt.p, 0) - coalesce(df.p, 0)) + 20 * ((ft.p - ff.p) / (ft.n - ff.n)))
      / ((coalesce(dt.n, 0) - coalesce(df.n, 0)) + 20) AS dept_te
  FROM tr r CROSS JOIN ft JOIN ff ON ff.fold = r.fold
  LEFT JOIN ct st ON st.col = 'site_code' AND st.c IS NOT DISTINCT FROM r.site_code
  LEFT JOIN cf sf ON sf.col = 'site_code' AND sf.c IS NOT DISTINCT FROM r.site_code AND sf.fold = r.fold
  LEFT JOIN ct dt ON dt.col = 'dept' AND dt.c IS NOT DISTINCT FROM r.dept
  LEFT JOIN cf df ON df.col = 'dept' AND df.c IS NOT DISTINCT FROM r.dept AND df.fold = r.fold),
rest AS (
  SELECT r.emp_id, r.yr,
    coalesce((s.positives + 20 * pr.prior) / (s.n + 20), pr.prior) AS site_te,
    coalesce((d.positives + 20 * pr.prior) / (d.n + 20), pr.prior) AS dept_te
  FROM sp r CROSS JOIN pr
  LEFT JOIN te s ON s."column" = 'site_code' AND s.category IS NOT DISTINCT FROM r.site_code
  LEFT JOIN te d ON d."column" = 'dept' AND d.category IS NOT DISTINCT FROM r.dept
  WHERE r.split <> 'train')
SELECT * FROM oof UNION ALL SELECT * FROM rest
"""

_FEATS = ["perf", "leave_rate", "perf_delta_1", "perf_delta_2", "leave_rate_delta_1", "leave_rate_delta_2",
          "job_grade", "tenure_years"]

PREPARE_FEATURES_SQL = f"""WITH {_SPLIT_CTES},
mu AS (SELECT {', '.join(f'coalesce(avg(CAST({c} AS DOUBLE)), 0.0) AS m_{c}' for c in _FEATS)} FROM tr)
SELECT emp_id, yr, {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in _FEATS)},
       {', '.join(f'{c} IS NULL AS {c}_missing' for c in _FEATS)}
FROM sp CROSS JOIN mu
"""

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_CTES},
c AS (SELECT resigned, count(*) AS n FROM tr GROUP BY 1)
SELECT CAST(resigned AS INTEGER) AS resigned, CAST(n AS BIGINT) AS n, (SELECT count(*) FROM tr) / (2.0 * n) AS weight
FROM c
"""
