"""Smoothed target encoding of categorical codes, fitted without leakage.

``encoded = (positives + m * prior) / (n + m)``. Null is a category of its own;
an unseen category encodes to the prior. Out-of-fold values for training rows
come from one aggregate per (column, category, fold): the totals minus the
row's own fold, so all folds cost a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.functions.ordering import unpivot_levels

SMOOTHING = 20


def _long_categories(train: DataFrame, cols, label: str, keep=()) -> DataFrame:
    """Unpivot ``cols`` into (column, category) rows, categories as text, in one scan."""
    base = train.select(F.col(label).alias("_y"), *keep, *cols)
    return unpivot_levels(base, {c: F.col(c) for c in cols}, ["_y", *keep], "column", "category")


def target_encode(train: DataFrame, cols, label: str = "resigned", smoothing: float = SMOOTHING) -> DataFrame:
    """Encoding table (column, category, n, positives, encoded, prior) fitted on ``train``.

    Rows with a null label are left out of the fit.
    """
    t = train.where(F.col(label).isNotNull())
    prior = F.lit(label_mean(t, label))
    stats = (_long_categories(t, cols, label).groupBy("column", "category")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("_y").cast("long").alias("positives")))
    m = F.lit(float(smoothing))
    return stats.select(
        "column", "category", "n", "positives",
        ((F.col("positives") + m * prior) / (F.col("n") + m)).alias("encoded"), prior.alias("prior"),
    )


def label_mean(df: DataFrame, label: str = "resigned") -> float:
    """Mean label over the rows: one aggregate, one number on the driver."""
    v = df.agg(F.avg(F.col(label).cast("double"))).first()[0]
    if v is None:
        raise ValueError("no labelled rows to fit an encoding on")
    return float(v)


def table_prior(table: DataFrame) -> float:
    return float(table.select(F.first("prior")).first()[0])


def apply_encoding(df: DataFrame, table: DataFrame, cols, prior: float | None = None,
                   suffix: str = "_te") -> DataFrame:
    """Add ``<col><suffix>`` from a fitted table; unseen categories get the prior.

    The table has one row per training category; the adaptive planner
    broadcasts it from its measured size, and a table of very many categories
    stays a shuffle join in which a dominant category's partition is split.
    """
    prior = table_prior(table) if prior is None else prior
    out = df
    for c in cols:
        t = table.where(F.col("column") == c).select(
            F.col("category").alias("_cat"), F.col("encoded").alias(c + suffix))
        out = out.join(t, out[c].cast("string").eqNullSafe(t["_cat"]), "left").drop("_cat")
        out = out.withColumn(c + suffix, F.coalesce(F.col(c + suffix), F.lit(prior)))
    return out


def target_encode_oof(train: DataFrame, cols, label: str = "resigned", fold: str = "fold",
                      smoothing: float = SMOOTHING, suffix: str = "_te") -> DataFrame:
    """Each training row encoded from the training rows outside its own fold.

    ``n_out``, ``pos_out`` and ``prior_out`` all exclude the row's fold; a zero
    denominator falls back to that out-of-fold prior.
    """
    m = F.lit(float(smoothing))
    t = train.where(F.col(label).isNotNull())
    by_fold = (_long_categories(t, cols, label, [fold]).groupBy("column", "category", fold)
               .agg(F.count(F.lit(1)).alias("n_f"), F.sum("_y").cast("long").alias("p_f")))
    totals = by_fold.groupBy("column", "category").agg(F.sum("n_f").alias("n_t"), F.sum("p_f").alias("p_t"))
    # One row per fold reaches the driver.
    per_fold = {r[0]: (r[1], r[2]) for r in t.groupBy(fold).agg(
        F.count(F.lit(1)), F.sum(label).cast("long")).collect()}
    n_all = sum(v[0] for v in per_fold.values())
    p_all = sum(v[1] for v in per_fold.values())
    prior_out = F.lit(None).cast("double")
    for f, (n_f, p_f) in per_fold.items():
        if n_all - n_f > 0:
            prior_out = F.when(F.col(fold) == f, F.lit((p_all - p_f) / (n_all - n_f))).otherwise(prior_out)
    out = train.withColumn("prior_out", prior_out)
    # Out-of-fold counts per (column, category, fold): totals minus the fold's own.
    oof = by_fold.join(totals.withColumnRenamed("column", "_c2").withColumnRenamed("category", "_k2"),
                       (F.col("column") == F.col("_c2")) & F.col("category").eqNullSafe(F.col("_k2"))).select(
        "column", "category", fold, (F.col("n_t") - F.col("n_f")).alias("_n"), (F.col("p_t") - F.col("p_f")).alias("_p"))
    for c in cols:
        cand = oof.where(F.col("column") == c).select(
            F.col("category").alias("_cat"), F.col(fold).alias("_f"), "_n", "_p")
        out = out.join(cand, out[c].cast("string").eqNullSafe(cand["_cat"]) & (out[fold] == cand["_f"]), "left")
        den = F.coalesce(F.col("_n"), F.lit(0)) + m
        enc = F.when(den > 0, (F.coalesce(F.col("_p"), F.lit(0)) + m * F.col("prior_out")) / den).otherwise(
            F.col("prior_out"))
        out = out.withColumn(c + suffix, enc).drop("_cat", "_f", "_n", "_p")
    return out.drop("prior_out")
