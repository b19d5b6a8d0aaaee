"""Reporting chains on a small made-up organisation, and merged tables."""

from pyspark.sql import functions as F

from staffrisk.operators import org
from staffrisk.sources.sinks import merge, read_merged, write_merged
from staffrisk.streaming import exit_stream, leave_stream


def _staff(spark, links):
    return spark.createDataFrame(links, "emp_id long, manager_id long")


def test_chain_depth_tops_and_cycles(spark):
    # 1 is the head; 2 and 3 report to 1; 4 to 3; 5 names a manager with no record;
    # 6 and 7 manage each other; 8 reports into that loop; 9 manages itself.
    links = [(1, None), (2, 1), (3, 1), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6), (9, 9)]
    got = {r["emp_id"]: (r["depth"], r["top_id"], r["end"]) for r in org.org_depth(_staff(spark, links)).collect()}
    assert got[1] == (0, 1, "root") and got[2] == (1, 1, "root") and got[4] == (2, 1, "root")
    assert got[5] == (0, 5, "dangling")
    assert got[6] == (1, 7, "cycle") and got[7] == (1, 6, "cycle")
    assert got[8] == (2, 7, "cycle")
    assert got[9] == (0, 9, "cycle")


def test_team_attrition_counts_indirect_reports(spark):
    links = [(1, None), (2, 1), (3, 1), (4, 3), (5, 4)]
    staff = _staff(spark, links)
    exits = spark.createDataFrame([(4, 2021, True), (5, 2021, True), (2, 2022, False)],
                                  "emp_id long, y int, voluntary boolean").select(
        "emp_id", F.make_timestamp_ntz("y", F.lit(3), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).alias("exit_date"),
        "voluntary")
    got = {(r["manager_id"], r["exit_year"]): (r["org_size"], r["leavers"])
           for r in org.team_attrition_by_manager(staff, exits).collect()}
    assert got == {(1, 2021): (4, 2), (3, 2021): (2, 2), (4, 2021): (1, 1)}


def test_merging_keeps_the_newest_version_and_repeats_change_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    v1 = spark.createDataFrame([(1, 10, "a"), (2, 10, "b")], "k long, v long, x string")
    v0 = spark.createDataFrame([(1, 5, "old")], "k long, v long, x string")
    v2 = spark.createDataFrame([(2, 20, "c"), (3, 1, "d")], "k long, v long, x string")
    merge(path, v1, ["k"], version="v")
    merge(path, v0, ["k"], version="v")
    once = sorted(map(tuple, merge(path, v2, ["k"], version="v").collect()))
    twice = sorted(map(tuple, merge(path, v2, ["k"], version="v").collect()))
    assert once == twice == [(1, 10, "a"), (2, 20, "c"), (3, 1, "d")]


def test_merging_a_group_removes_vanished_rows(spark, tmp_path):
    path = str(tmp_path / "p")
    merge(path, spark.createDataFrame([(1, 2020), (1, 2021), (2, 2020)], "emp_id long, yr int"), ["emp_id"])
    out = merge(path, spark.createDataFrame([(1, 2020)], "emp_id long, yr int"), ["emp_id"])
    assert sorted(map(tuple, out.collect())) == [(1, 2020), (2, 2020)]


def test_long_chains_and_cycles_keep_every_employee(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 102)]
    cycle = [(1000 + i, 1000 + (i + 1) % 70) for i in range(70)]
    got = {r["emp_id"]: (r["depth"], r["top_id"], r["end"]) for r in org.org_depth(_staff(spark, chain + cycle)).collect()}
    assert len(got) == 171
    assert got[101] == (100, 1, "root")
    assert all(got[1000 + i] == (69, 1000 + (i + 69) % 70, "cycle") for i in range(70))


def test_a_merge_that_stopped_halfway_does_not_count(spark, tmp_path):
    path = str(tmp_path / "p")
    assert read_merged(spark, path) is None
    rows = spark.createDataFrame([(1, 2020)], "emp_id long, yr int")
    write_merged(path, rows)
    rows.withColumn("yr", F.lit(1)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/merge-2")
    assert [tuple(r) for r in read_merged(spark, path).collect()] == [(1, 2020)]
    assert write_merged(path, read_merged(spark, path).limit(0)).count() == 0 == read_merged(spark, path).count()


def test_a_separation_that_moves_to_another_month_leaves_the_old_one(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("source", "table", "checkpoint"))
    first = spark.sql("""SELECT 1L AS exit_id, 7L AS emp_id, timestamp_ntz'2021-05-10' AS exit_date,
                         timestamp_ntz'2021-05-01' AS notice_date, 'resign' AS exit_type, 'pay' AS reason,
                         timestamp_ntz'2021-05-12' AS recorded_at""")
    again = first.withColumn("exit_id", F.lit(2).cast("long")).withColumn("exit_date", F.expr("timestamp_ntz'2021-04-10'"))
    for name, rows in (("a", first), ("b", again)):
        rows.write.parquet(f"{source}/{name}")
        leave_stream.run(exit_stream.start_resignation_counts(
            exit_stream.exit_stream(spark, source), table, checkpoint))
    got = [(r["month"].month, r["resignations"]) for r in exit_stream.current_resignation_counts(spark, table).collect()]
    assert got == [(4, 1)]
