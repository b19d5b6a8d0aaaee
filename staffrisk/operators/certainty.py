"""How far scores and metrics can be relied on: calibrated scores, expected counts and intervals."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffrisk.functions.ordering import unpivot_levels
from staffrisk.session import ship_package

RESAMPLES = 20_000


def fit_calibration(valid: DataFrame, label: str = "resigned") -> IsotonicRegressionModel:
    """The never-decreasing function of the score that is nearest to the observed labels.

    Rows with equal scores are added up first, so the fit handles one row per score.
    """
    by_score = valid.where(F.col(label).isNotNull()).groupBy("score").agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("n"))
    return IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n", predictionCol="calibrated").fit(by_score)


def expected_resignations(rows: DataFrame, groups: dict[str, str], probability: str = "calibrated") -> DataFrame:
    """Expected resignations with a likely range, for all rows of a year and for each group.

    ``groups`` maps a scope to the column whose values are its groups. If everyone resigned
    independently with their own probability, the number would stay at or below low with
    probability 5 %, and at or below high with 95 %. Both follow from the mean, variance
    and skewness of that number, which are plain sums.
    """
    p = F.col(probability)
    levels = unpivot_levels(rows, {"all": F.lit(None).cast("string")} | {k: F.col(v) for k, v in groups.items()},
                            ["yr", "resigned", probability], "scope", "code")
    sums = levels.groupBy("yr", "scope", "code").agg(
        F.count("*").alias("headcount"), F.sum(p).alias("expected"), F.sum(p * (1 - p)).alias("variance"),
        F.sum(p * (1 - p) * (1 - 2 * p)).alias("third"), F.sum("resigned").cast("long").alias("resigned"))
    return sums.select((F.col("yr") + 1).alias("forecast_year"), "scope", "code", "headcount", "expected",
                       count_quantile(-1.6449).alias("low"), count_quantile(1.6449).alias("high"), "resigned")


def count_quantile(z: float) -> Column:
    """The count at ``z`` standard deviations, corrected for skewness (Cornish and Fisher)."""
    spread = z * F.sqrt("variance") + F.coalesce(F.try_divide("third", "variance"), F.lit(0.0)) * (z * z - 1) / 6
    return F.least("headcount", F.greatest(F.lit(0), F.ceil(F.col("expected") + spread - 0.5))).cast("long")


def metric_intervals(counts: DataFrame, level: float = 0.95, seed: int = 7) -> DataFrame:
    """Intervals of precision, recall and F1.5 for the groups of ``counts`` (scope, site_code, tp, fp, fn, tn and the metrics).

    Drawing as many rows as there are, with replacement, changes a group's metrics only
    through its four counts, and those follow a multinomial distribution. So the resamples
    are drawn from the counts, whatever the number of rows behind them.
    """
    ship_package(counts.sparkSession)
    total = counts.where("scope = 'all'").select(F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).first()[0]
    tails = [(1 - level) / 2, (1 + level) / 2]

    def draw(frames):
        for frame in frames:
            for row in frame.itertuples():
                cells = np.array([row.tp, row.fp, row.fn, row.tn])
                random = np.random.default_rng([seed, zlib.crc32(f"{row.scope}:{row.site_code}".encode())])
                tp, fp, fn, *_ = random.multinomial(total, np.append(cells, total - cells.sum()) / total, RESAMPLES).T
                metrics = {"precision": (tp, tp + fp), "recall": (tp, tp + fn), "f_beta": (13 * tp, 13 * tp + 9 * fn + 4 * fp)}
                yield pd.DataFrame([
                    (row.scope, row.site_code, name, cells.sum(), row.tp + row.fn, getattr(row, name),
                     *np.quantile(np.where(whole > 0, part / np.maximum(whole, 1), 0.0), tails))
                    for name, (part, whole) in metrics.items()])

    return counts.where("tp + fp + fn + tn > 0").mapInPandas(
        draw, "scope string, site_code string, metric string, n long, leavers long, value double, low double, high double")
