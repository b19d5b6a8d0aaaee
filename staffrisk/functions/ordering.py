"""Distributed positions in a total order.

A window without ``partitionBy`` moves every row to one task. Instead the rows
are range-partitioned by a global sort, each row takes its index inside its
partition from ``monotonically_increasing_id`` (partition id in the upper bits),
the sorted rows are written to a table so the ids are stable, and per-partition counts
(one row per partition) turn into offsets that are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.session import materialize

_LOW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order_cols, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must break all ties; the position is then independent of the
    partitioning.
    """
    ordered = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id())
    ordered = materialize(ordered)
    ordered = ordered.withColumn("_pid", F.shiftright("_mid", 33))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_pid", "_off")
    )


def with_group_position(df: DataFrame, group_cols, order_cols, name: str = "rank") -> DataFrame:
    """Position of each row inside its group, for groups of any size.

    Sorting by (group, order) and subtracting the group's first global position
    keeps a hot group spread over many tasks, unlike ``row_number`` over a window
    partitioned by the group.
    """
    group_cols = list(group_cols)
    pos = with_position(df, [F.asc_nulls_first(g) for g in group_cols] + list(order_cols), "_gpos")
    # One row per group: the adaptive planner broadcasts it from its measured size.
    firsts = pos.groupBy(*group_cols).agg(F.min("_gpos").alias("_first")).select(
        *[F.col(g).alias(f"_k{i}") for i, g in enumerate(group_cols)], "_first")
    cond = [pos[g].eqNullSafe(firsts[f"_k{i}"]) for i, g in enumerate(group_cols)]
    out = pos.join(firsts, cond).withColumn(name, F.col("_gpos") - F.col("_first") + 1)
    out = out.drop("_first", *[f"_k{i}" for i in range(len(group_cols))])
    return out.drop("_gpos")


def running_sum(df: DataFrame, group_cols, order_cols, value_cols, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``value_cols`` in ``order_cols`` order within each group.

    Meant for few, possibly huge groups (a split, a site). The rows are sorted
    globally and checkpointed; each partition sums its own slice, and the totals
    of earlier partitions (one row per partition and group) are added back.
    """
    group_cols = list(group_cols)
    ordered = df.orderBy(*([F.asc_nulls_first(g) for g in group_cols] + list(order_cols)))
    ordered = materialize(ordered.withColumn("_pid", F.spark_partition_id()))
    sums = [F.sum(v).alias(f"_t_{v}") for v in value_cols]
    totals = ordered.groupBy("_pid", *group_cols).agg(*sums)
    gw = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"), *[F.col(g).alias(f"_k{i}") for i, g in enumerate(group_cols)],
        *[F.coalesce(F.sum(f"_t_{v}").over(gw), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    local = Window.partitionBy("_pid", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ordered.select("*", *[F.sum(v).over(local).alias(f"_l_{v}") for v in value_cols])
    cond = [with_local["_pid"] == offsets["_opid"]] + [
        with_local[g].eqNullSafe(offsets[f"_k{i}"]) for i, g in enumerate(group_cols)]
    # One row per (partition, group): broadcast at run time from its measured size.
    out = with_local.join(offsets, cond).drop(
        "_opid", *[f"_k{i}" for i in range(len(group_cols))])
    for v in value_cols:
        out = out.withColumn(v + suffix, F.col(f"_l_{v}") + F.col(f"_o_{v}"))
    return out.drop("_pid", *[f"_l_{v}" for v in value_cols], *[f"_o_{v}" for v in value_cols])


def unpivot_levels(df: DataFrame, factors: dict, keep=(), name: str = "factor", value: str = "level") -> DataFrame:
    """One row per (input row, factor) with the factor's value as text, from one scan.

    An ``explode`` over an array of structs, so the input plan runs once rather
    than once per factor as a union of projections would. ``keep`` names
    columns carried along.
    """
    cells = F.array(*[F.struct(F.lit(k).alias(name), v.cast("string").alias(value)) for k, v in factors.items()])
    return df.select(*keep, F.explode(cells).alias("_cell")).select(*keep, f"_cell.{name}", f"_cell.{value}")
