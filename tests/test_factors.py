"""Odds of resigning, other classifiers and shuffled features."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffrisk.operators import metrics
from staffrisk.operators.odds import resignation_odds
from staffrisk.plans import training

from .conftest import scale_dir


def test_odds_equal_a_plain_newton_search(spark):
    random = np.random.default_rng(3)
    rows = [(float(a), 4.0, site, int(random.random() < 0.1 + 0.5 * (a > 1) * (site != "B")))
            for a, site in zip(random.normal(size=300), random.choice(["A", "B", None], 300, p=[0.5, 0.3, 0.2]))]
    rows = [(a, same, site if site in ("A", "B") else None, y) for a, same, site, y in rows]
    frame = spark.createDataFrame(rows + [(9.0, 9.0, "Z", None)], "a double, same double, site string, resigned int")
    got = {(r.factor, r.level): r for r in resignation_odds(frame, ["a", "same"], ["site"]).collect()}
    a, y = np.array([r[0] for r in rows]), np.array([r[3] for r in rows])
    terms = {("a", None): (a - a.mean()) / a.std(), ("same", None): 0 * a,
             **{("site", s): np.array([float(r[2] == s) for r in rows]) for s in ("A", "B", None)}, ("intercept", None): a * 0 + 1}
    x, penalty, b = np.column_stack(list(terms.values())), np.diag([1.0] * 5 + [0.0]), np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        inverse = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]) + penalty)
        b = b - inverse @ (x.T @ (p - y) + penalty @ b)
    assert list(got) == list(terms)
    for key, value, variance in zip(terms, b, np.diag(inverse)):
        assert got[key].coefficient == pytest.approx(value, abs=1e-8) and got[key].std_error == pytest.approx(variance**0.5, abs=1e-6)
        assert got[key].odds_ratio == pytest.approx(np.exp(value))
    assert (1 / (1 + np.exp(-x @ b))).sum() == pytest.approx(y.sum())


def test_no_odds_from_one_class_or_no_rows(spark):
    rows = spark.createDataFrame([(1.0, "A", 0), (2.0, None, 0), (3.0, "B", None)], "a double, site string, resigned int")
    assert resignation_odds(rows, ["a"], ["site"]).count() == 0
    assert resignation_odds(rows.limit(0), ["a"], ["site"]).count() == 0


def test_families_are_chosen_without_test_labels(spark):
    run = training.training_run(spark, scale_dir("sf0.01"))
    got = {r.model: r for r in training.compare_learners(run.history, run.scored).collect()}
    assert set(got) == {"boosted_trees", "random_forest", "logistic_regression", "neural_network"}
    leavers = run.scored.where("split = 'test' and resigned = 1").count()
    assert all(r.tp + r.fn == leavers and r.auc > 0.55 for r in got.values())
    assert [r.model for r in got.values() if r.best] == [max(got, key=lambda name: got[name].valid_f_beta)]
    assert got["boosted_trees"].threshold == run.threshold
    blind = [f.withColumn("resigned", F.when(F.col("split") == "test", 0).otherwise(F.col("resigned"))) for f in (run.history, run.scored)]
    for r in training.compare_learners(*blind).collect():
        before = got[r.model]
        assert (r.valid_f_beta, r.threshold, r.best) == (before.valid_f_beta, before.threshold, before.best)
        assert r.tp + r.fn == 0 and r.tp + r.fp == before.tp + before.fp and r.auc is None


def test_shuffled_features_start_from_the_validation_auc(spark):
    run = training.training_run(spark, scale_dir("sf0.01"))
    rows = training.permutation_importance(spark, scale_dir("sf0.01")).toPandas()
    assert list(rows["feature"]) == run.model.feature_order
    assert np.allclose(rows["auc_base"], metrics.auc_value(run.scored.where("split = 'valid'")))
    assert rows["auc_permuted"].between(0, 1).all() and rows["drop"].max() > 0.02
