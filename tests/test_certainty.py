"""Contributions, calibrated scores, forecasts and intervals, against brute force."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffrisk.operators import certainty, contributions, model
from staffrisk.plans import scoring, training

from .conftest import scale_dir


@pytest.fixture(scope="module")
def run(spark):
    return training.training_run(spark, scale_dir("sf0.01"))


def known_only(nodes, x, known, at=0):
    """A tree's output when only the features ``known`` are known, by walking it."""
    node = nodes[at]
    if node.leftChild < 0:
        return node.prediction
    if node.split.featureIndex in known:
        left = x[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
        return known_only(nodes, x, known, node.leftChild if left else node.rightChild)
    return sum(nodes[c].rawCount / node.rawCount * known_only(nodes, x, known, c) for c in (node.leftChild, node.rightChild))


def test_contributions_equal_all_orders_of_a_small_model(spark, tmp_path):
    random = np.random.default_rng(5)
    x = random.integers(0, 6, (400, 4)).astype(float)
    y = ((x[:, 0] > 2) ^ (x[:, 1] * x[:, 2] > 8)).astype(int)
    names = ["a", "b", "c", "d"]
    train = spark.createDataFrame([(*map(float, r), int(label)) for r, label in zip(x, y)], "a double, b double, c double, d double, resigned int")
    pipeline = model.fit_classifier(train, names, maxIter=3, maxDepth=4)
    pipeline.save(f"{tmp_path}/pipeline")
    fitted = model.AttritionModel(pipeline, None, 0.0, {}, names)
    leaves = contributions.read_leaves(spark, str(tmp_path), fitted)
    trees = {}
    for row in spark.read.parquet(f"{tmp_path}/pipeline/stages/*_GBTClassifier_*/data").collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    weights = pipeline.stages[-1].treeWeights
    got = contributions.shapley_values(leaves, x[:20])
    for row, values in zip(x[:20], got):
        value = lambda known: sum(weights[t] * known_only(nodes, row, known) for t, nodes in trees.items())
        for i in range(4):
            others = [j for j in range(4) if j != i]
            want = sum(math.factorial(k) * math.factorial(3 - k) / 24 * (value({*s, i}) - value(set(s)))
                       for k in range(4) for s in combinations(others, k))
            assert values[i] == pytest.approx(want, abs=1e-9)


def test_contributions_add_up_to_the_output(spark, run):
    rows = scoring.risk_contributions(spark, scale_dir("sf0.01")).toPandas()
    people = rows.groupby("emp_id").agg(total=("contribution", "sum"), base=("base", "first"), raw=("raw", "first"), n=("feature", "nunique"))
    assert (people["n"] == 18).all() and np.allclose(people["base"] + people["total"], people["raw"], atol=1e-6)
    score = scoring.score_workforce(spark, scale_dir("sf0.01")).toPandas().set_index("emp_id")["score"]
    assert np.allclose(1 / (1 + np.exp(-2 * people["raw"])), score.loc[people.index])


def test_calibration_is_the_nearest_rising_function(spark):
    rows = [(0.1, 0), (0.2, 1), (0.2, 0), (0.3, 0), (0.4, 1), (0.5, 0), (0.6, 1), (0.7, None)]
    fitted = certainty.fit_calibration(spark.createDataFrame(rows, "score double, resigned int"))
    at = spark.createDataFrame([(s,) for s in (0.0, 0.1, 0.2, 0.3, 0.35, 0.4, 0.5, 0.6, 0.9)], "score double")
    got = [r.calibrated for r in fitted.transform(at).orderBy("score").collect()]
    assert got == pytest.approx([0, 0, 1 / 3, 1 / 3, 5 / 12, 0.5, 0.5, 1, 1])


def test_calibrated_scores_keep_order_and_mean(spark, run):
    rows = scoring.calibrated_scores(spark, scale_dir("sf0.01")).toPandas().sort_values(["score", "calibrated"])
    assert set(rows["split"]) == {"valid", "test", "score"} and rows["calibrated"].between(0, 1).all()
    assert (rows["calibrated"].diff().dropna() >= -1e-12).all()
    observed = run.scored.where("split = 'valid'").agg(F.avg("resigned")).first()[0]
    assert rows.loc[rows["split"] == "valid", "calibrated"].mean() == pytest.approx(observed)


def test_expected_counts_against_the_exact_distribution(spark):
    random = np.random.default_rng(2)
    people = [(2023, 0, float(p), f"g{g}", "d") for g, n in enumerate((1, 2, 5, 20, 200, 900)) for p in random.beta(1, 9, n)]
    rows = spark.createDataFrame(people, "yr int, resigned int, calibrated double, site string, dept string")
    got = certainty.expected_resignations(rows, {"site": "site", "dept": "dept"}).collect()
    assert len(got) == 8
    for r in got:
        chance = np.array([1.0])
        for _, _, p, site, _ in people:
            if r.scope != "site" or site == r.code:
                chance = np.convolve(chance, [1 - p, p])
        exact = [int(np.searchsorted(np.cumsum(chance), q)) for q in (0.05, 0.95)]
        assert abs(r.low - exact[0]) <= 1 and abs(r.high - exact[1]) <= 1 and r.low <= r.high <= r.headcount


def test_intervals_agree_with_plain_resampling(spark):
    cells = {("site", "A"): (60, 90, 40, 300), ("site", None): (5, 3, 2, 20), ("all", None): (65, 93, 42, 320)}
    rates = lambda tp, fp, fn: (tp / max(1, tp + fp), tp / max(1, tp + fn), 13 * tp / max(1, 13 * tp + 9 * fn + 4 * fp))
    counts = spark.createDataFrame([(*k, *v, *map(float, rates(*v[:3]))) for k, v in cells.items()],
                                   "scope string, site_code string, tp long, fp long, fn long, tn long, precision double, recall double, f_beta double")
    got = {(r.scope, r.site_code, r.metric): r for r in certainty.metric_intervals(counts).collect()}
    assert len(got) == 9 and got == {(r.scope, r.site_code, r.metric): r for r in certainty.metric_intervals(counts).collect()}
    rows = np.repeat([0, 1, 2, 3, 4], [60, 90, 40, 300, 30])  # outcomes in site A, and all other rows
    random = np.random.default_rng(0)
    drawn = np.array([rates(*np.bincount(random.choice(rows, len(rows)), minlength=5)[:3]) for _ in range(4000)])
    for i, name in enumerate(("precision", "recall", "f_beta")):
        r, (low, high) = got["site", "A", name], np.quantile(drawn[:, i], [0.025, 0.975])
        assert max(abs(r.low - low), abs(r.high - high)) < 0.1 * (high - low) and r.low < r.value < r.high


def test_dossiers_hold_reasons_and_history(spark, run, tmp_path):
    got = scoring.retention_dossiers(spark, scale_dir("sf0.01"), str(tmp_path / "dossiers")).collect()
    assert len(got) == run.history.where("split = 'score'").count()
    for r in got:
        assert len(r.reasons) <= 3 and r.years[-1].yr == 2024 and [y.yr for y in r.years] == list(range(r.years[0].yr, 2025))
        starts = [j.valid_from for j in r.jobs]
        assert starts == sorted(set(starts))
        rises = [b.valid_from for a, b in zip(r.jobs, r.jobs[1:]) if a.job_grade and b.job_grade and b.job_grade > a.job_grade]
        assert r.last_promotion == (rises[-1] if rises else None)
    assert spark.read.json(str(tmp_path / "dossiers" / "flagged")).count() == sum(r.flagged for r in got)
