"""Approximate aggregates with stated error bounds.

* quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged across tasks)
* distinct counts: ``approx_count_distinct`` (HyperLogLog++)
* heavy hitters: ``approx_top_k`` (frequent-items sketches merged across tasks)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.functions.calendar import month_start


def approx_quantiles(df: DataFrame, group_cols, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Rank error at most ``n / accuracy`` per group; every value returned is a group value."""
    q = F.percentile_approx(value, list(qs), accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in qs]
    return g.select(*group_cols, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_distinct(df: DataFrame, group_cols, col: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.greatest(F.approx_count_distinct(col, rsd), F.lit(1)).cast("long").alias("employees"))


def approx_distinct_leave_takers(leave_clean: DataFrame) -> DataFrame:
    v = leave_clean.where("valid").select(month_start("leave_date").alias("month"), "leave_type", "emp_id")
    return approx_distinct(v, ["month", "leave_type"], "emp_id")


def heavy_hitters(df: DataFrame, key: str, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """Keys holding more than ``support`` of the rows, with estimated counts.

    One scan with Spark's frequent-items sketch, which tracks enough keys to keep a count's
    error below ``error`` times the rows. Keys whose estimate exceeds the support less that
    error are returned: every key above ``support`` and none below ``support - 2 * error``.
    """
    least = support - error
    tracked = 10 * int(round(1 / error))
    sketch = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {int(1 / least) + 1}, {tracked})").alias("top"))
    return sketch.select("n", F.inline("top").alias("item", "count")).where(F.col("count") > least * F.col("n")).select(
        F.col("item").alias(key), F.col("count").alias("est_entries"))


def stratified_sample(train: DataFrame, label: str = "resigned", rate: float = 0.25, seed: int = 42,
                      keys=("emp_id", "yr")) -> DataFrame:
    """Every positive row and each negative row with probability ``rate``, weighted 1 / rate.

    The draw hashes the row's key with the seed, so it does not depend on the
    partitioning or on the order of rows.
    """
    u = (F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    kept = train.where((F.col(label) == 1) | (u < rate))
    return kept.select(*keys, label, F.when(F.col(label) == 1, 1.0).otherwise(1.0 / rate).alias("weight"))
