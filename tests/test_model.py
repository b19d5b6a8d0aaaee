"""The fitted model: quality bounds, fitted state, reload and rejection of one class."""

import pytest
from pyspark.sql import functions as F

from staffrisk.operators import metrics, model, panel
from staffrisk.plans import scoring, training
from staffrisk.sources.sinks import read_merged

from .conftest import scale_dir


@pytest.fixture(scope="module")
def run(spark):
    return training.training_run(spark, scale_dir("sf0.01"))


def test_test_year_auc_and_threshold_from_validation(spark, run):
    test = run.scored.where(F.col("split") == "test")
    assert metrics.auc_value(test) >= 0.6
    sweep = run.sweep.collect()
    assert run.threshold == [r["threshold"] for r in sweep if r["best"]][0]
    valid_leavers = run.scored.where("split = 'valid' AND resigned = 1").count()
    assert all(r["tp"] + r["fn"] == valid_leavers for r in sweep)


def test_feature_order_and_importances(spark, run):
    assert run.model.feature_order == model.model_features()
    imp = training.feature_importance(spark, scale_dir("sf0.01")).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in imp) == list(range(1, len(imp) + 1))


def test_saved_state_scores_the_same(spark, run):
    rows = training.save_and_reload_model(spark, scale_dir("sf0.01")).collect()
    assert rows and all(abs(r["score_before"] - r["score_after"]) <= 1e-12 * max(1.0, abs(r["score_before"]))
                        and r["flag_before"] == r["flag_after"] for r in rows)


def test_scoring_ranks_and_flags(spark, run):
    s = scoring.score_workforce(spark, scale_dir("sf0.01")).toPandas().sort_values("risk_rank")
    assert s["risk_rank"].tolist() == list(range(1, len(s) + 1))
    assert s["score"].is_monotonic_decreasing and s["yr"].eq(2024).all() and s["emp_id"].is_unique
    flagged = s["flagged"].tolist()
    assert flagged == sorted(flagged, reverse=True)
    top = scoring.flagship_top_risk(spark, scale_dir("sf0.01")).toPandas()
    assert len(top) == min(20, len(s)) and top["risk_rank"].tolist() == sorted(top["risk_rank"])


def test_single_class_training_is_rejected(spark):
    df = spark.createDataFrame([(0.1 * i, 0) for i in range(10)], "perf double, resigned int")
    with pytest.raises(ValueError):
        model.fit_classifier(df, ["perf"])


def test_risk_explanations_match_a_single_row_what_if(spark, run):
    from staffrisk.plans.tables import HRData
    d = scale_dir("sf0.01")
    ex = scoring.risk_explanations(spark, d).toPandas()
    assert (ex.groupby("emp_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()
    assert (ex["contribution"] > 0).all() and ex.groupby("emp_id").size().max() <= 3
    one = ex.sort_values(["contribution"], ascending=False).iloc[0]
    rows = HRData(spark, d).history.where(F.col("split") == "score")
    feats = run.model.features(rows)
    mean = feats.agg(F.avg(one["feature"])).first()[0]
    me = feats.where(F.col("emp_id") == int(one["emp_id"]))
    base = model.apply_classifier(run.model.pipeline, me, run.model.feature_order).first()["score"]
    alt = model.apply_classifier(run.model.pipeline, me.withColumn(one["feature"], F.lit(float(mean))),
                                 run.model.feature_order).first()["score"]
    assert abs((base - alt) - one["contribution"]) < 1e-9


def test_publishing_twice_keeps_one_row_per_key(spark, run, tmp_path):
    d = scale_dir("sf0.01")
    path = str(tmp_path / "history")
    first = sorted(map(tuple, scoring.publish_risk_scores(spark, d, path).collect()))
    second = sorted(map(tuple, scoring.publish_risk_scores(spark, d, path).collect()))
    assert first == second and len({(r[0], r[1]) for r in second}) == len(second)
    assert len(second) == scoring.score_workforce(spark, d).count()


def test_at_risk_lists_are_written_per_site_in_rank_order(spark, run, tmp_path):
    d = scale_dir("sf0.01")
    out = str(tmp_path / "lists")
    lists = scoring.export_at_risk_lists(spark, d, out).toPandas()
    assert (lists.groupby("site_code", dropna=False)["site_rank"]
            .apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()
    for site in lists["site_code"].dropna().unique():
        files = sorted((tmp_path / "lists" / f"site_code={site}").glob("*.csv"))
        written = [int(line.split(",")[-1]) for f in files for line in f.read_text().splitlines()[1:]]
        assert written == list(range(1, (lists["site_code"] == site).sum() + 1))


def test_another_process_loads_the_saved_run(spark, run, monkeypatch):
    def no_fit(*args, **kwargs):
        raise AssertionError("trained again")

    monkeypatch.setattr(training, "_RUNS", {})
    monkeypatch.setattr(training, "fit_run", no_fit)
    again = training.training_run(spark, scale_dir("sf0.01"))
    assert again.path == run.path and again.threshold == run.threshold
    assert again.scored.count() == run.scored.count()


def test_scoring_reads_the_panel_stored_with_the_model(spark, run, monkeypatch, tmp_path):
    rebuilt = scoring.score_with_saved_model(spark, scale_dir("sf0.01"), run.path, str(tmp_path / "p")).collect()

    def no_panel(*args, **kwargs):
        raise AssertionError("built the panel again")

    monkeypatch.setattr(scoring, "_SCORES", {})
    monkeypatch.setattr(panel, "build_panel", no_panel)
    assert rebuilt and sorted(scoring.scored_workforce(spark, scale_dir("sf0.01")).collect()) == sorted(rebuilt)


def test_years_outside_the_data_are_rejected(spark, run, tmp_path):
    with pytest.raises(ValueError, match="2031"):
        scoring.score_with_saved_model(spark, scale_dir("sf0.01"), run.path, str(tmp_path / "p"), 2031)


def test_publishing_another_year_leaves_earlier_ones(spark, run, tmp_path):
    d, path = scale_dir("sf0.01"), str(tmp_path / "history")
    early = sorted(map(tuple, scoring.publish_risk_scores(spark, d, path, 2023).collect()))
    scoring.publish_risk_scores(spark, d, path)
    kept = read_merged(spark, path).where("score_year = 2023").select("emp_id", "score_year", "score", "flagged", "risk_rank")
    assert early and sorted(map(tuple, kept.collect())) == early
