"""As-of lookup: for each left row, the latest right row at or before its instant.

Spark has no as-of join. Rather than joining every left row of a key with every
right row of that key and filtering (a blow-up per key), both sides are unioned
into one stream per key, ordered by time, and the last right-side payload is
carried forward with ``last(..., ignorenulls)`` over a running window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                values: list[str]) -> DataFrame:
    """``left`` with ``values`` from the latest ``right`` row of the same key whose
    ``right_time`` is at or before ``left_time``; null when none exists.

    A right row with nulls in ``values`` still wins: the payload is carried as one
    struct, so nulls are never filled from older rows.
    """
    left_cols = [c for c in left.columns if c != key]
    l = left.select(
        F.col(key), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*values)).schema[0].dataType).alias("_r"),
    )
    r = right.select(
        F.col(key), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        F.lit(None).cast(l.schema["_l"].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in values]).alias("_r"),
    )
    w = (Window.partitionBy(key).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = l.unionByName(r).withColumn("_cur", F.last("_r", ignorenulls=True).over(w))
    return both.where(F.col("_side") == 1).select(
        key, *[F.col("_l")[c].alias(c) for c in left_cols], *[F.col("_cur")[v].alias(v) for v in values]
    )
