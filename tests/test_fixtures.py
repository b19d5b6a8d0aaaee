"""Hand-sized cases with expected values worked out by hand (exact fractions)."""

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from staffrisk.operators import cleaning, encoding, features, metrics
from staffrisk.sources import schemas


def close(a, b):
    return a is None and b is None or (a is not None and b is not None and abs(a - float(b)) < 1e-9)


def test_target_encoding_full_and_out_of_fold(spark):
    rows = [(1, "A", 0, 1), (2, "A", 0, 0), (3, "A", 1, 1), (4, "B", 1, 0), (5, "B", 0, 0), (6, None, 1, 0)]
    df = spark.createDataFrame(rows, "emp_id long, dept string, fold int, resigned int")
    table = encoding.target_encode(df, ["dept"], smoothing=2)
    got = {r["category"]: r["encoded"] for r in table.collect()}
    assert close(got["A"], Fr(8, 15)) and close(got["B"], Fr(1, 6)) and close(got[None], Fr(2, 9))
    unseen = spark.createDataFrame([(9, "Z")], "emp_id long, dept string")
    assert close(encoding.apply_encoding(unseen, table, ["dept"]).first()["dept_te"], Fr(1, 3))
    oof = {r["emp_id"]: r["dept_te"] for r in encoding.target_encode_oof(df, ["dept"], smoothing=2).collect()}
    want = {1: Fr(5, 9), 2: Fr(5, 9), 3: Fr(5, 12), 4: Fr(2, 9), 5: Fr(2, 9), 6: Fr(1, 3)}
    assert all(close(oof[k], v) for k, v in want.items())


def test_changes_follow_calendar_years_not_rows(spark):
    rows = [(1, 2020, 4, 10.0, 200), (1, 2021, 3, 30.0, 200), (1, 2023, 5, 0.0, 200), (2, 2020, None, 0.0, 0),
            (2, 2021, 2, 20.0, 100)]
    df = spark.createDataFrame(rows, "emp_id long, yr int, perf int, leave_days double, work_days long")
    h = {(r["emp_id"], r["yr"]): r for r in features.history_features(df).collect()}
    assert close(h[(1, 2020)]["leave_rate"], Fr(1, 20))
    assert h[(1, 2021)]["perf_delta_1"] == -1 and close(h[(1, 2021)]["leave_rate_delta_1"], Fr(1, 10))
    # 2022 is missing: no one-year change for 2023, but a two-year one.
    assert h[(1, 2023)]["perf_delta_1"] is None and h[(1, 2023)]["perf_delta_2"] == 2
    assert h[(2, 2020)]["leave_rate"] is None and h[(2, 2021)]["leave_rate_delta_1"] is None


F4 = [(0.9, 1), (0.8, 0), (0.6, 1), (0.4, 1), (0.4, 0), (0.3, 0), (0.2, 1), (0.1, 0), (0.1, 0), (0.1, 0)]


def test_threshold_sweep_and_best_cutoff(spark):
    df = spark.createDataFrame(F4, "score double, resigned int")
    sweep = {r["bin"]: r for r in metrics.threshold_sweep(df).collect()}
    want = {900: (1, 0, 3, Fr(13, 40)), 800: (1, 1, 3, Fr(13, 44)), 600: (2, 1, 2, Fr(13, 24)),
            400: (3, 2, 1, Fr(39, 56)), 300: (3, 3, 1, Fr(13, 20)), 200: (4, 3, 0, Fr(13, 16)),
            100: (4, 6, 0, Fr(13, 19))}
    assert set(sweep) == set(want)
    for b, (tp, fp, fn, f) in want.items():
        r = sweep[b]
        assert (r["tp"], r["fp"], r["fn"]) == (tp, fp, fn) and close(r["f_beta"], f)
    assert [b for b, r in sweep.items() if r["best"]] == [200]
    assert metrics.best_threshold(metrics.threshold_sweep(df)) == 0.2


def test_precision_recall_at_cutoffs(spark):
    df = spark.createDataFrame(F4, "score double, resigned int")
    r = metrics.precision_recall(df.withColumn("flagged", F.col("score") >= 0.4)).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (3, 2, 1, 4)
    assert close(r["precision"], Fr(3, 5)) and close(r["recall"], Fr(3, 4)) and close(r["f_beta"], Fr(39, 56))
    none = metrics.precision_recall(df.withColumn("flagged", F.col("score") > 0.9)).first()
    assert (none["precision"], none["recall"], none["f_beta"]) == (0.0, 0.0, 0.0)


def test_messy_records_are_normalised(spark):
    # Made-up review rows with padded codes and unusable ratings.
    rows = [(1, 1, 2020, "3", "final", 1), (2, 1, 2020, "4.0", " Final ", 2), (3, 2, 2020, "n/a", "final", 1),
            (4, 3, 2020, "NaN", "final", 1), (5, 3, 2021, " 5 ", "DRAFT", 1), (6, 4, 2020, "6", "revised", 1)]
    df = spark.createDataFrame(rows, "review_id long, emp_id long, review_year int, rating string, status string, s int")
    df = df.select("review_id", "emp_id", "review_year", "rating", F.lit(None).cast("long").alias("reviewer_id"),
                   "status", F.make_timestamp_ntz(F.lit(2020), F.lit(12), "s", F.lit(0), F.lit(0), F.lit(0))
                   .alias("submitted_at"), F.lit(None).cast("string").alias("comment"))
    got = {(r["emp_id"], r["review_year"]): r["rating"] for r in cleaning.clean_reviews(df).collect()}
    assert got == {(1, 2020): 4, (2, 2020): None, (3, 2020): None, (4, 2020): None}


def test_code_normalisation_strips_unicode_spaces(spark):
    df = spark.createDataFrame([(" hc1 ",), (" HC2",), ("ZL1　",), ("",), (None,)], "c string")
    from staffrisk.functions.text import normalise_code
    assert [r[0] for r in df.select(normalise_code("c")).collect()] == ["HC1", "HC2", "ZL1", None, None]


def test_declared_schema_mismatch_fails(spark, tmp_path):
    from staffrisk.sources.reader import SchemaMismatch, load_table
    path = str(tmp_path / "sites.parquet")
    spark.createDataFrame([("HC1", "x")], "site_code string, site_name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "parquet", schemas.SITES)


def test_generic_cleaning_keeps_last_row_per_key(spark):
    # Made-up export rows: padded codes, a duplicate key, unusable numbers.
    rows = [(1, 2020, 1, "S1", "3"), (1, 2020, 2, " s1 ", "4"), (2, 2020, 1, "", "n/a"), (3, 2020, 1, "S2", "NaN")]
    df = spark.createDataFrame(rows, "emp_id long, yr int, seq int, site_code string, perf string")
    got = {(r["emp_id"]): (r["site_code"], r["perf"]) for r in
           cleaning.clean_records(df, ["emp_id", "yr"], ["site_code"], ["perf"], ["seq"]).collect()}
    assert got == {1: ("S1", 4.0), 2: (None, None), 3: ("S2", None)}


def test_f_beta_matches_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    df = spark.createDataFrame(F4, "score double, resigned int").select(
        F.col("resigned").cast("double").alias("label"), (F.col("score") >= 0.4).cast("double").alias("prediction"))
    ev = MulticlassClassificationEvaluator(metricName="fMeasureByLabel", metricLabel=1.0, beta=1.5)
    ours = metrics.precision_recall(df.select(F.col("label").cast("int").alias("resigned"),
                                              (F.col("prediction") == 1).alias("flagged"))).first()["f_beta"]
    assert abs(ev.evaluate(df) - ours) < 1e-12


def test_target_encoding_matches_mllib_encoder(spark):
    from pyspark.ml.feature import StringIndexer, TargetEncoder
    rows = [(1, "A", 1), (2, "A", 0), (3, "A", 1), (4, "B", 0), (5, "B", 0), (6, "C", 1), (7, "C", 0)]
    df = spark.createDataFrame(rows, "emp_id long, dept string, resigned int")
    idx = StringIndexer(inputCol="dept", outputCol="dept_i").fit(df).transform(df)
    idx = idx.withColumn("y", F.col("resigned").cast("double"))
    te = TargetEncoder(inputCols=["dept_i"], outputCols=["dept_mllib"], labelCol="y", targetType="binary",
                       smoothing=2.0).fit(idx).transform(idx)
    ours = encoding.apply_encoding(te, encoding.target_encode(df, ["dept"], smoothing=2), ["dept"])
    assert all(abs(r["dept_te"] - r["dept_mllib"]) < 1e-9 for r in ours.collect())
