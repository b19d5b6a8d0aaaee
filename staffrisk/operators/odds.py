"""How much each factor changes the odds of resigning when all others are held equal."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffrisk.session import materialize, ship_package

RESULT = "factor string, level string, coefficient double, std_error double, odds_ratio double"


def resignation_odds(rows: DataFrame, numeric: list[str], codes: list[str], label: str = "resigned") -> DataFrame:
    """A logistic regression of ``label`` with a standard error for each term.

    ``numeric`` columns hold no nulls and count in standard deviations from their mean.
    Each value of a ``codes`` column is a term of its own, null included; such columns
    have as many values as a reference table has rows. Half the sum of squared
    coefficients, without the intercept, is added to the loss, so that codes with few
    rows stay near even odds. No rows are returned if the labels hold one class.
    """
    rows = rows.where(F.col(label).isNotNull())
    seen = rows.agg(F.count("*").alias("n"), F.count_distinct(label).alias("classes"),
                    *[F.avg(c).alias(f"mean_{c}") for c in numeric], *[F.stddev_pop(c).alias(f"spread_{c}") for c in numeric]).first()
    if seen["classes"] < 2:
        return rows.sparkSession.createDataFrame([], RESULT)
    levels = {c: sorted((r[0] for r in rows.select(c).distinct().collect()), key=lambda v: (v is None, v)) for c in codes}
    # A column that never changes may still show a spread from rounding.
    constant = {c for c in numeric if seen[f"spread_{c}"] <= 1e-12 * max(1.0, abs(seen[f"mean_{c}"]))}
    standard = [F.lit(0.0) if c in constant else (F.col(c) - seen[f"mean_{c}"]) / seen[f"spread_{c}"] for c in numeric]
    is_level = [F.array(*[F.col(c).eqNullSafe(F.lit(v)).cast("double") for v in levels[c]]) for c in codes]
    terms = materialize(rows.select(F.concat(F.array(*standard), *is_level).alias("terms"), F.col(label).cast("double").alias("label")))
    fitted = LogisticRegression(featuresCol="x", labelCol="label", regParam=1 / seen["n"], standardization=False,
                                tol=1e-12, maxIter=500).fit(terms.select(array_to_vector("terms").alias("x"), "label"))
    start = np.append(fitted.coefficients.toArray(), fitted.intercept)
    slope, curvature = derivatives(terms, start)
    penalty = np.append(np.ones(len(start) - 1), 0.0)
    inverse = np.linalg.inv(curvature + np.diag(penalty))
    coefficients = start - inverse @ (slope + penalty * start)  # the last digits, which the fit leaves open
    names = [(c, None) for c in numeric] + [(c, v) for c in codes for v in levels[c]] + [("intercept", None)]
    return rows.sparkSession.createDataFrame(
        [(*name, float(b), math.sqrt(v), math.exp(b)) for name, b, v in zip(names, coefficients, np.diag(inverse))], RESULT)


def derivatives(terms: DataFrame, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the summed log loss; the last coefficient is the intercept.

    Each task adds up its own rows, and Spark adds up the tasks cell by cell.
    """
    ship_package(terms.sparkSession)
    size = len(coefficients)
    row, column = np.triu_indices(size)

    def partial(frames):
        slope, curvature = np.zeros(size), np.zeros((size, size))
        for frame in frames:
            if len(frame):
                x = np.column_stack([np.stack(frame["terms"]), np.ones(len(frame))])
                chance = 1 / (1 + np.exp(-(x @ coefficients)))
                slope += x.T @ (chance - frame["label"].to_numpy())
                curvature += x.T @ (x * (chance * (1 - chance))[:, None])
        yield pd.DataFrame({"i": np.append(row, np.arange(size)), "j": np.append(column, np.full(size, size)),
                            "value": np.append(curvature[row, column], slope)})

    cells = terms.mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    whole = np.zeros((size, size + 1))
    whole[cells["i"], cells["j"]] = cells["value"]
    upper = whole[:, :size]
    return whole[:, size], upper + np.triu(upper, 1).T
