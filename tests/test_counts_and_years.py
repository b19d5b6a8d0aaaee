"""Hand-worked counts, year spans, late arrivals and clean-up of intermediate tables."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from staffrisk import session
from staffrisk.functions.hashing import fold_of
from staffrisk.operators import insights, panel, quality
from staffrisk.streaming import leave_stream


def test_duplicate_counts_compare_nulls_and_whole_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (1, "a", None), (2, "b", "b"), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "k long, x string, y string")
    assert tuple(quality.duplicate_counts(df, {"k": F.col("k")}).first()) == (6, 2, 1)
    assert tuple(quality.duplicate_counts(df.limit(0), {"k": F.col("k")}).first()) == (0, 0, 0)


def test_lift_is_relative_to_all_labelled_rows(spark):
    rows = [("x", 1), ("x", 0), (None, 0), (None, 0), ("y", None)]
    df = spark.createDataFrame(rows, "site string, resigned int")
    got = {r["level"]: (r["n"], r["leavers"], r["rate"], r["lift"])
           for r in insights.factor_lift(df, {"site": F.col("site")}).collect()}
    assert got == {"x": (2, 1, 0.5, 2.0), None: (2, 0, 0.0, 0.0)}


def test_retention_summary_tells_null_sites_from_totals(spark):
    rows = [(None, "d", 0.5, True), (None, None, 0.25, False), ("x", "d", 0.75, True)]
    df = spark.createDataFrame(rows, "site_code string, dept string, score double, flagged boolean")
    got = {(r["level"], r["site_code"], r["dept"]): (r["headcount"], r["flagged"])
           for r in insights.retention_summary(df).collect()}
    assert got == {(0, None, None): (3, 2), (1, None, None): (2, 1), (1, "x", None): (1, 1),
                   (2, None, "d"): (1, 1), (2, None, None): (1, 0), (2, "x", "d"): (1, 1)}


def test_labels_and_splits_follow_the_last_year(spark):
    staff = spark.createDataFrame([(1, datetime(2022, 5, 1)), (2, datetime(2024, 1, 1))], "emp_id long, hire_date timestamp_ntz")
    exits = spark.createDataFrame([(1, datetime(2025, 3, 1), True)], "emp_id long, exit_date timestamp_ntz, voluntary boolean")
    labels = panel.build_labels(staff, exits, first_year=2023, last_year=2025)
    got = {(r["emp_id"], r["yr"]): (r["resigned"], r["split"])
           for r in labels.withColumn("split", panel.split_of("yr", 2025)).collect()}
    assert got == {(1, 2023): (0, "valid"), (1, 2024): (1, "test"), (2, 2024): (0, "test"), (2, 2025): (None, "score")}


def test_folds_are_stable(spark):
    # The first four bytes of the MD5 of "fold:1" are 3149161155.
    df = spark.createDataFrame([(1,)], "emp_id long")
    assert df.select(fold_of("emp_id")).first()[0] == 3149161155 % 5


def _entries(spark, rows):
    return spark.createDataFrame(rows, "entry_id long, leave_date timestamp_ntz, recorded_at timestamp_ntz").select(
        "entry_id", F.lit(7).cast("long").alias("emp_id"), "leave_date", F.lit("sick").alias("leave_type"),
        F.lit(1.0).alias("days"), F.lit("approved").alias("status"), "recorded_at", F.lit(None).cast("string").alias("note"))


def test_late_entries_and_late_copies_count_once(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    june = [(i, datetime(2021, 6, i), datetime(2021, 12, 1)) for i in range(1, 10)]
    # Recorded half a year before entries that have already arrived; one entry is repeated.
    late = [(50, datetime(2021, 5, 31), datetime(2021, 6, 1)), june[0]]
    for name, rows in (("a", june), ("b", late)):
        _entries(spark, rows).write.parquet(f"{source}/{name}")
        leave_stream.run(leave_stream.start_leave_alerts(leave_stream.leave_stream(spark, source), table, checkpoint))
        got = [(r["leave_date"], r["days_30"]) for r in leave_stream.current_alerts(spark, table).collect()]
        assert got == ([] if name == "a" else [(datetime(2021, 6, 9), 10.0)])


def test_dropping_intermediate_tables_keeps_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_INTERMEDIATE", [])
    kept = str(tmp_path / "kept")
    session.store(session.materialize(spark.range(3)), kept)
    path = session._INTERMEDIATE[0]
    assert session.drop_intermediate_tables(spark) == 1
    assert not os.path.exists(path) and spark.read.parquet(kept).count() == 3


def test_streams_open_no_more_stores_than_cores(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / n) for n in ("source", "table", "checkpoint"))
    _entries(spark, [(i, datetime(2021, 6, i), datetime(2021, 7, 1)) for i in range(1, 10)]).write.parquet(source)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        leave_stream.run(leave_stream.start_monthly_totals(leave_stream.leave_stream(spark, source), table, checkpoint))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Counted entries are a table: no store holds them in memory.
    assert not os.path.exists(f"{checkpoint}/state") and spark.read.parquet(f"{checkpoint}/entries").count() == 9
    assert [(r["days"], r["entries"]) for r in leave_stream.current_monthly_totals(spark, table).collect()] == [(9.0, 9)]


def test_replayed_batches_add_nothing(spark, tmp_path):
    source, checkpoint = (str(tmp_path / n) for n in ("source", "checkpoint"))
    _entries(spark, [(i, datetime(2021, 6, i), datetime(2021, 7, i)) for i in (1, 2, 3, 3)]).write.parquet(source)
    starts = {
        "ingest": lambda *to: leave_stream.start_ingest(*to),
        "monthly": lambda *to: leave_stream.start_monthly_totals(*to),
        "late": lambda stream, table, at: leave_stream.start_late_cutoff(stream, table, f"{table}-late", at, allowance_days=29),
    }
    for _ in range(2):
        for name, begin in starts.items():
            leave_stream.run(begin(leave_stream.leave_stream(spark, source), str(tmp_path / name), f"{checkpoint}/{name}"))
            for commit in ("0", ".0.crc"):  # as if the query had stopped before it noted the batch as done
                os.remove(f"{checkpoint}/{name}/commits/{commit}")
        assert sorted(r["entry_id"] for r in spark.read.parquet(str(tmp_path / "ingest")).collect()) == [1, 2, 3]
        assert [(r["days"], r["entries"]) for r in leave_stream.current_monthly_totals(spark, str(tmp_path / "monthly")).collect()] == [(3.0, 3)]
        late, = leave_stream.current_late_cutoff(spark, str(tmp_path / "late")).collect()
        assert (late["on_time_days"], late["late_days"], late["late_entries"]) == (0.0, 3.0, 3)
