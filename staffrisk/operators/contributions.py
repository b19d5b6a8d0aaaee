"""Exact Shapley values of boosted trees.

A leaf gives its value to an employee whose features all lie in the leaf's ranges. When a
feature is unknown, both branches of its splits count, weighted by the training rows in
each. A leaf's part is then a product with one factor for each feature on its path, whose
Shapley values follow from which of the ranges hold. Those few cases are worked out once
per leaf and looked up for every employee.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.operators.model import AttritionModel, _assembled
from staffrisk.session import ship_package


@dataclass
class Leaf:
    """``values`` has the Shapley values of the features for each case: bit i says whether range i holds."""

    features: np.ndarray
    low: np.ndarray  # a range holds for low < x <= high
    high: np.ndarray
    values: np.ndarray
    base: float  # the leaf's part when nothing is known


def leaf_of(path: list[tuple[int, float, bool, float]], value: float) -> Leaf:
    """``path`` has feature, threshold, whether the lower side was taken, and its share of rows."""
    ranges: dict[int, tuple[float, float, float]] = {}
    for feature, threshold, lower, share in path:
        low, high, known = ranges.get(feature, (-np.inf, np.inf, 1.0))
        low, high = (low, min(high, threshold)) if lower else (max(low, threshold), high)
        ranges[feature] = low, high, known * share
    n, shares = len(ranges), [r[2] for r in ranges.values()]
    values = np.zeros((1 << n, n))
    for case in range(1 << n):
        holds = [case >> i & 1 for i in range(n)]
        for i in range(n):
            others = [j for j in range(n) if j != i]
            values[case, i] = value * (holds[i] - shares[i]) * sum(
                factorial(k) * factorial(n - k - 1) / factorial(n)
                * prod(holds[j] if j in known else shares[j] for j in others)
                for k in range(n) for known in combinations(others, k))
    low, high = (np.array([r[side] for r in ranges.values()]) for side in (0, 1))
    return Leaf(np.array(list(ranges), int), low, high, values, value * prod(shares))


def leaves_of(nodes: dict, weight: float) -> Iterator[Leaf]:
    """The leaves of one tree; ``nodes`` maps ids to the rows that MLlib stores."""
    waiting = [(0, [])]
    while waiting:
        at, path = waiting.pop()
        node = nodes[at]
        if node.leftChild < 0:
            yield leaf_of(path, weight * node.prediction)
            continue
        threshold = node.split.leftCategoriesOrThreshold[0]
        for child, lower in ((node.leftChild, True), (node.rightChild, False)):
            waiting.append((child, path + [(node.split.featureIndex, threshold, lower, nodes[child].rawCount / node.rawCount)]))


def read_leaves(spark: SparkSession, path: str, model: AttritionModel) -> list[Leaf]:
    """All leaves of the trees saved at ``path``: their number follows from the tree count and depth."""
    trees: dict[int, dict] = {}
    for row in spark.read.parquet(f"{path}/pipeline/stages/*_GBTClassifier_*/data").collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData
    weights = model.pipeline.stages[-1].treeWeights
    return [leaf for tree, nodes in sorted(trees.items()) for leaf in leaves_of(nodes, weights[tree])]


def shapley_values(leaves: list[Leaf], x: np.ndarray) -> np.ndarray:
    """One row per row of ``x`` and one column per feature."""
    out = np.zeros(x.shape)
    for leaf in leaves:
        own = x[:, leaf.features]
        case = ((own > leaf.low) & (own <= leaf.high)) @ (1 << np.arange(len(leaf.features)))
        out[:, leaf.features] += leaf.values[case]
    return out


def risk_contributions(model: AttritionModel, leaves: list[Leaf], rows: DataFrame) -> DataFrame:
    """How far each feature raises or lowers each employee's raw model output.

    Returns emp_id, feature, value (as the model sees it), contribution, base (the mean
    output of the training rows) and raw; base and an employee's contributions add up to raw.
    """
    names = model.feature_order
    scored = model.pipeline.transform(_assembled(model.features(rows), names))
    inputs = scored.select("emp_id", vector_to_array("_raw")[1].alias("raw"), *[F.col(f"_x_{c}").alias(c) for c in names])
    base = float(sum(leaf.base for leaf in leaves))
    ship_package(rows.sparkSession)

    def explain(frames):
        for frame in frames:
            x = frame[names].to_numpy(float)
            yield pd.DataFrame({
                "emp_id": np.repeat(frame["emp_id"].to_numpy(), len(names)), "feature": np.tile(names, len(frame)),
                "value": x.ravel(), "contribution": shapley_values(leaves, x).ravel(), "base": base,
                "raw": np.repeat(frame["raw"].to_numpy(), len(names))})

    return inputs.mapInPandas(explain, "emp_id long, feature string, value double, contribution double, base double, raw double")
