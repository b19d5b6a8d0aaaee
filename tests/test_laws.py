"""Laws the jobs must keep: no leakage, order and repeat independence, bounds."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffrisk.functions.ordering import running_sum, with_group_position, with_position
from staffrisk.operators import approx, cleaning, encoding, features, metrics, workforce

from .conftest import scale_dir


def _train_rows(spark, n=60):
    rows = [(i, f"S{i % 4}" if i % 9 else None, i % 5, int(i % 7 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "emp_id long, site_code string, fold int, resigned int")


def test_out_of_fold_encoding_ignores_own_fold_labels(spark):
    df = _train_rows(spark)
    before = {r["emp_id"]: r["site_code_te"] for r in encoding.target_encode_oof(df, ["site_code"]).collect()}
    flipped = df.withColumn("resigned", F.when(F.col("fold") == 2, 1 - F.col("resigned")).otherwise(F.col("resigned")))
    after = {r["emp_id"]: r["site_code_te"] for r in encoding.target_encode_oof(flipped, ["site_code"]).collect()}
    fold2 = [r["emp_id"] for r in df.where("fold = 2").collect()]
    assert all(abs(before[e] - after[e]) < 1e-12 for e in fold2)
    assert any(abs(before[e] - after[e]) > 1e-12 for e in before if e not in fold2)


def test_later_years_never_change_earlier_deltas(spark):
    rows = [(1, y, 3 + (y % 2), float(y % 3), 200) for y in range(2018, 2024)]
    df = spark.createDataFrame(rows, "emp_id long, yr int, perf int, leave_days double, work_days long")
    base = {r["yr"]: tuple(r) for r in features.history_features(df).collect()}
    changed = df.withColumn("perf", F.when(F.col("yr") == 2023, 1).otherwise(F.col("perf")))
    after = {r["yr"]: tuple(r) for r in features.history_features(changed).collect()}
    assert all(base[y] == after[y] for y in range(2018, 2023))


def test_position_is_a_total_order_regardless_of_partitions(spark):
    pdf = pd.DataFrame({"k": [i % 17 for i in range(500)], "v": [(i * 37) % 101 for i in range(500)],
                        "id": range(500)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = with_position(df, [F.desc("v"), F.asc("id")]).toPandas().sort_values("position")
    want = pdf.sort_values(["v", "id"], ascending=[False, True])
    assert got["id"].tolist() == want["id"].tolist()
    assert got["position"].tolist() == list(range(1, 501))
    g = with_group_position(df, ["k"], [F.desc("v"), F.asc("id")], "r").toPandas()
    brute = pdf.sort_values(["k", "v", "id"], ascending=[True, False, True]).assign(
        r=lambda x: x.groupby("k").cumcount() + 1)
    assert g.set_index("id")["r"].sort_index().tolist() == brute.set_index("id")["r"].sort_index().tolist()


def test_running_sum_matches_pandas(spark):
    pdf = pd.DataFrame({"g": [i % 3 for i in range(300)], "s": [(i * 13) % 29 for i in range(300)],
                        "x": [i % 5 for i in range(300)], "id": range(300)})
    got = running_sum(spark.createDataFrame(pdf).repartition(5), ["g"], [F.asc("s"), F.asc("id")], ["x"]).toPandas()
    want = pdf.sort_values(["g", "s", "id"]).assign(x_cum=lambda d: d.groupby("g")["x"].cumsum())
    assert got.set_index("id")["x_cum"].sort_index().tolist() == want.set_index("id")["x_cum"].sort_index().tolist()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 1)), min_size=2, max_size=40))
def test_auc_matches_pair_count_and_stays_in_bounds(spark, pairs):
    df = spark.createDataFrame([(float(s), y) for s, y in pairs], "score double, resigned int")
    auc = metrics.auc_value(df)
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        assert auc is None
        return
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(auc - u / (len(pos) * len(neg))) < 1e-12 and 0.0 <= auc <= 1.0


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(0, 1)), min_size=1, max_size=30))
def test_sweep_counts_are_consistent(spark, pairs):
    df = spark.createDataFrame(pairs, "score double, resigned int")
    rows = metrics.threshold_sweep(df).collect()
    leavers = sum(y for _, y in pairs)
    assert all(r["tp"] + r["fn"] == leavers and 0.0 <= r["f_beta"] <= 1.0 for r in rows)
    assert sum(r["best"] for r in rows) == 1
    by_bin = sorted(rows, key=lambda r: r["bin"])
    assert all(a["tp"] >= b["tp"] and a["fp"] >= b["fp"] for a, b in zip(by_bin, by_bin[1:]))


def test_heavy_hitters_against_exact_counts(spark):
    # One hot key holding a third of the rows, a few warm keys and a long tail.
    ids = [7] * 3000 + [i % 40 + 100 for i in range(2000)] + list(range(1000, 5000))
    df = spark.createDataFrame([(i,) for i in ids], "emp_id long").repartition(6)
    got = {r["emp_id"]: r["est_entries"] for r in approx.heavy_hitters(df, "emp_id").collect()}
    n = len(ids)
    exact = pd.Series(ids).value_counts()
    assert all(k in got for k, c in exact.items() if c > 0.005 * n)
    assert all(exact[k] >= 0.0025 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    assert len(got) <= 400


def test_exact_median_matches_pandas(spark):
    pdf = pd.DataFrame({"g": ["a"] * 7 + ["b"] * 4 + [None] * 3, "v": [5, 1, 3, 9, 7, 2, 8, 4, 1, 3, 2, 6, 6, 1.5]})
    got = {r["g"]: r["median"] for r in workforce.exact_median(spark.createDataFrame(pdf), "g", "v").collect()}
    want = pdf.groupby("g", dropna=False)["v"].median()
    assert got["a"] == want["a"] and got["b"] == want["b"] and got[None] == 6.0


def test_stratified_sample_keeps_every_leaver(spark):
    rows = [(i, 2020, int(i % 10 == 0)) for i in range(4000)]
    df = spark.createDataFrame(rows, "emp_id long, yr int, resigned int")
    s = approx.stratified_sample(df).collect()
    kept_stayers = sum(1 for r in s if r["resigned"] == 0)
    m = 3600
    assert sum(r["resigned"] for r in s) == 400
    assert abs(kept_stayers - 0.25 * m) <= 4 * (0.1875 * m) ** 0.5
    again = approx.stratified_sample(df.repartition(3)).collect()
    assert sorted(map(tuple, s)) == sorted(map(tuple, again))


def test_labels_rows_are_consecutive_years(spark):
    from staffrisk.plans.tables import HRData
    d = HRData(spark, scale_dir("sf0.001"))
    pdf = d.labels.toPandas()
    for _, g in pdf.groupby("emp_id"):
        yrs = sorted(g["yr"])
        assert yrs == list(range(yrs[0], yrs[-1] + 1))
        assert g["resigned"].fillna(0).sum() <= 1
        if g["resigned"].fillna(0).sum() == 1:
            assert g.sort_values("yr")["resigned"].iloc[-1] == 1


def test_latest_schedule_days_are_found_without_sorting(spark):
    loads = [(1, "2020-01-01", 20, "2020-02-01"), (1, "2020-01-01", 18, "2020-03-01"), (1, "2020-01-01", 18, "2020-03-01"),
             (1, "2020-02-01", 19, "2020-03-01"), (1, "2020-02-01", None, "2020-04-01"), (None, "2020-01-01", 7, None)]
    df = spark.createDataFrame(loads, "emp_id long, month string, scheduled_days int, loaded_at string").selectExpr(
        "emp_id", "month", "scheduled_days", "cast(loaded_at as timestamp_ntz) as loaded_at")
    latest = cleaning.latest_schedule_days(df)
    assert set(map(tuple, latest.collect())) == {(1, "2020-01-01", 18), (1, "2020-02-01", None), (None, "2020-01-01", 7)}
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()
