"""Classification metrics: confusion counts, F-beta, the threshold sweep, ROC AUC.

Everything is an aggregate; only the per-bin sweep (at most ``bins + 1`` rows)
and per-partition offsets are ever ordered without a partition key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffrisk.functions.ordering import running_sum, with_position
from staffrisk.functions.scoring import BETA, BINS, f_beta, safe_ratio, score_bin


def confusion(df: DataFrame, label: str = "resigned", flagged: str = "flagged", by=()) -> DataFrame:
    """tp, fp, fn, tn per group; rows with a null label are skipped."""
    y, f = F.col(label) == 1, F.col(flagged)
    aggs = [F.count_if(y & f).alias("tp"), F.count_if(~y & f).alias("fp"),
            F.count_if(y & ~f).alias("fn"), F.count_if(~y & ~f).alias("tn")]
    d = df.where(F.col(label).isNotNull())
    return d.groupBy(*by).agg(*aggs) if by else d.agg(*aggs)


def with_rates(counts: DataFrame, beta: float = BETA) -> DataFrame:
    return counts.select(
        "*",
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        f_beta("tp", "fp", "fn", beta).alias("f_beta"),
    )


def precision_recall(df: DataFrame, label: str = "resigned", flagged: str = "flagged", by=(),
                     beta: float = BETA) -> DataFrame:
    return with_rates(confusion(df, label, flagged, by), beta)


def threshold_sweep(df: DataFrame, score: str = "score", label: str = "resigned", bins: int = BINS,
                    beta: float = BETA) -> DataFrame:
    """One row per occupied score bin: counts when flagging bins at or above it.

    ``best`` marks the highest F-beta, ties to the higher bin.
    """
    d = df.where(F.col(label).isNotNull())
    per_bin = d.groupBy(score_bin(score, bins).alias("bin")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    # At most bins + 1 rows: ordering them in one task is bounded by the bin count.
    down = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(F.lit(1))
    swept = per_bin.select(
        "bin", (F.col("bin") / F.lit(float(bins))).alias("threshold"),
        F.sum("_pos").over(down).cast("long").alias("tp"),
        F.sum("_neg").over(down).cast("long").alias("fp"),
        (F.sum("_pos").over(every) - F.sum("_pos").over(down)).cast("long").alias("fn"),
    ).withColumn("f_beta", f_beta("tp", "fp", "fn", beta))
    rank = Window.orderBy(F.desc("f_beta"), F.desc("bin"))
    return swept.withColumn("best", F.row_number().over(rank) == 1)


def best_threshold(sweep: DataFrame) -> float:
    row = sweep.where("best").select("threshold").first()
    if row is None:
        raise ValueError("no labelled rows to tune a threshold on")
    return float(row[0])


def roc_auc(df: DataFrame, score: str = "score", label: str = "resigned", by=()) -> DataFrame:
    """Area under the ROC curve per group, ties counted one half.

    Rows are first reduced to one per (group, distinct score); the running
    count of positives comes from the distributed ``running_sum``, and group
    totals from an aggregate joined back, so no group is ever held by one task.
    """
    by = list(by)
    keys = by or ["_g"]
    d = df.where(F.col(label).isNotNull())
    if not by:
        d = d.withColumn("_g", F.lit(1))
    per = d.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    cum = running_sum(per, keys, [F.asc("_s")], ["_pos"])
    totals = per.groupBy(*keys).agg(F.sum("_pos").alias("_P"))
    j = cum.join(totals, [cum[k].eqNullSafe(totals[k]) for k in keys]).select(
        *[cum[k] for k in keys], cum["_pos"], cum["_neg"], cum["_pos_cum"], totals["_P"])
    # For the stayers at score s: leavers above s count 1, leavers at s count 1/2.
    contrib = j.withColumn("_u", F.col("_neg") * (F.col("_P") - F.col("_pos_cum") + F.col("_pos") * 0.5))
    out = contrib.groupBy(*keys).agg(F.sum("_pos").cast("long").alias("positives"),
                                     F.sum("_neg").cast("long").alias("negatives"), F.sum("_u").alias("_u"))
    return out.select(*by, "positives", "negatives", F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def auc_value(df: DataFrame, score: str = "score", label: str = "resigned") -> float | None:
    v = roc_auc(df, score, label).first()["auc"]
    return None if v is None else float(v)


def deciles(df: DataFrame, order_cols, n_groups: int = 10) -> DataFrame:
    """``decile`` = ceil(10 i / n) for row i (from 1) of n in the given total order."""
    n = df.count()
    pos = with_position(df, order_cols, "_i")
    return pos.withColumn("decile", F.ceil(F.col("_i") * F.lit(n_groups) / F.lit(max(n, 1))).cast("int")).drop("_i")


def gains_by_decile(df: DataFrame, score: str = "score", label: str = "resigned", key: str = "emp_id",
                    n_groups: int = 10) -> DataFrame:
    """Per score decile (highest first): rows, leavers, mean score, cumulative recall, lift."""
    d = deciles(df.where(F.col(label).isNotNull()), [F.desc(score), F.asc(key)], n_groups)
    g = d.groupBy("decile").agg(F.count(F.lit(1)).alias("n"), F.sum(label).cast("long").alias("leavers"),
                                F.avg(score).alias("mean_score"))
    # At most n_groups rows.
    up = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(F.lit(1))
    rate = F.col("leavers") / F.col("n")
    overall = F.sum("leavers").over(every) / F.sum("n").over(every)
    return g.select(
        "decile", "n", "leavers", "mean_score", rate.alias("rate"),
        safe_ratio(F.sum("leavers").over(up), F.sum("leavers").over(every)).alias("cum_recall"),
        F.when(overall > 0, rate / overall).alias("lift"))
