"""Model features, the boosted-tree classifier and its saved state.

The classifier is MLlib's ``GBTClassifier`` (gradient-boosted trees trained from
per-partition split statistics), wrapped with everything scoring needs to match
training: encoding table and prior, fill values, feature order and threshold.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.functions.scoring import BINS, flag_at
from staffrisk.operators.encoding import apply_encoding, target_encode, target_encode_oof
from staffrisk.session import materialize

# Numeric features filled with training means, each with a missing-value flag.
NUMERIC_FEATURES = [
    "perf", "leave_rate", "perf_delta_1", "perf_delta_2", "leave_rate_delta_1", "leave_rate_delta_2",
    "job_grade", "tenure_years",
]
# Categorical codes replaced by their smoothed resignation rate, and the encoded names.
ENCODED = {"site_code": "site_te", "dept": "dept_te"}

GBT_PARAMS = {"maxIter": 50, "maxDepth": 4, "stepSize": 0.1, "seed": 42}


PARTITION_ROWS = 250_000  # training rows in one task, and never fewer tasks than the least number
LEAST_PARTITIONS = 8


def model_features(numeric=NUMERIC_FEATURES) -> list[str]:
    """Feature order of the model: encodings, filled values, then missing flags."""
    return list(ENCODED.values()) + list(numeric) + [f"{c}_missing" for c in numeric]


def fill_values(train: DataFrame, cols=NUMERIC_FEATURES) -> dict[str, float]:
    """Mean of each column over training rows where it is not null; 0 when always null."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in cols}


def prepare_features(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Cast to double, fill gaps with the training means, add ``<c>_missing`` flags."""
    out = df
    for c, v in fills.items():
        out = out.withColumn(f"{c}_missing", F.col(c).isNull()).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(float(v))))
    return out


def class_weights(train: DataFrame, label: str = "resigned") -> DataFrame:
    """weight = N / (2 n_class) for classes 0 and 1 of the training rows."""
    counts = {r[0]: r[1] for r in train.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    total = sum(counts.values())
    rows = [(k, counts.get(k, 0), (total / (2.0 * counts[k])) if counts.get(k) else None) for k in (0, 1)]
    return train.sparkSession.createDataFrame(rows, f"{label} int, n bigint, weight double")


def encode_and_fill(df: DataFrame, table: DataFrame, prior: float, fills: dict[str, float]) -> DataFrame:
    enc = apply_encoding(df, table, list(ENCODED), prior=prior, suffix="_te")
    for src, dst in ENCODED.items():
        enc = enc.withColumnRenamed(f"{src}_te", dst)
    return prepare_features(enc, fills)


def encode_train_oof(train: DataFrame, fold: str = "fold", label: str = "resigned") -> DataFrame:
    enc = target_encode_oof(train, list(ENCODED), label, fold, suffix="_te")
    for src, dst in ENCODED.items():
        enc = enc.withColumnRenamed(f"{src}_te", dst)
    return enc


def _assembled(df: DataFrame, feature_order: list[str]) -> DataFrame:
    """The features as the pipeline reads them: numbers as doubles, plain codes as they are."""
    return df.select("*", *[(F.col(c) if c in ENCODED else F.col(c).cast("double")).alias(f"_x_{c}") for c in feature_order])


def other_learners(features: int) -> dict[str, list]:
    """Classifiers to hold against the boosted trees: the stages that follow the assembled features."""
    columns = {"labelCol": "_label", "predictionCol": "_prediction", "probabilityCol": "_probability", "rawPredictionCol": "_raw"}
    return {
        "logistic_regression": [LogisticRegression(featuresCol="_features", regParam=0.001, **columns)],
        "neural_network": [
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True),
            MultilayerPerceptronClassifier(featuresCol="_scaled", layers=[features, 4, 2], maxIter=50, seed=42, **columns)],
        "random_forest": [RandomForestClassifier(featuresCol="_features", numTrees=100, maxDepth=7, minInstancesPerNode=5,
                                                 seed=42, **columns)],
    }


def fit_classifier(train: DataFrame, feature_order: list[str], label: str = "resigned",
                   weight: str | None = None, learner: list | None = None, **params) -> PipelineModel:
    """Fit the assembler and boosted trees; rejects training data with a single class.

    A code in ``feature_order`` that isn't encoded is split on as a category; codes that
    are null or not in ``train`` share one. ``learner`` holds stages to fit in place of the trees.
    """
    counts = {r[0]: r[1] for r in train.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if len(counts) < 2:
        raise ValueError(f"training rows hold only class {sorted(counts)}; both 0 and 1 are needed")
    p = dict(GBT_PARAMS)
    p.update(params)
    codes = [c for c in feature_order if c in ENCODED]
    stages = [StringIndexer(inputCol=f"_x_{c}", outputCol=f"_n_{c}", handleInvalid="keep") for c in codes]
    data = _assembled(train, feature_order).withColumn("_label", F.col(label).cast("double"))
    # Trees are grown level by level from per-partition statistics. How rows are split
    # between tasks can change the trees, so it follows from the data alone.
    data = materialize(data.repartition(max(LEAST_PARTITIONS, -(-sum(counts.values()) // PARTITION_ROWS))))
    if codes:  # a split needs a bin for each category
        most = max(data.agg(*[F.count_distinct(f"_x_{c}") for c in codes]).first())
        p["maxBins"] = max(p.get("maxBins", 32), most + 1)
    gbt = (GBTClassifier(labelCol="_label", featuresCol="_features", predictionCol="_prediction", **p)
           .setProbabilityCol("_probability").setRawPredictionCol("_raw"))
    if weight:
        gbt.setWeightCol(weight)
    stages.append(VectorAssembler(inputCols=[f"_n_{c}" if c in codes else f"_x_{c}" for c in feature_order], outputCol="_features"))
    return Pipeline(stages=stages + (learner or [gbt])).fit(data)


def apply_classifier(pipeline: PipelineModel, df: DataFrame, feature_order: list[str]) -> DataFrame:
    """``df`` with ``score`` = estimated probability of class 1."""
    scored = pipeline.transform(_assembled(df, feature_order))
    keep = [c for c in df.columns]
    return scored.select(*keep, vector_to_array("_probability")[1].alias("score"))


@dataclass
class AttritionModel:
    """A fitted classifier with all the state that scoring must reuse."""

    pipeline: PipelineModel
    encodings: DataFrame
    prior: float
    fills: dict[str, float]
    feature_order: list[str] = field(default_factory=model_features)
    threshold: float | None = None
    bins: int = BINS

    def features(self, rows: DataFrame) -> DataFrame:
        return encode_and_fill(rows, self.encodings, self.prior, self.fills)

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows of the history panel with their ``score``."""
        return apply_classifier(self.pipeline, self.features(rows), self.feature_order)

    def predict(self, rows: DataFrame) -> DataFrame:
        if self.threshold is None:
            raise ValueError("the model has no decision threshold yet")
        s = self.score(rows)
        return s.withColumn("flagged", flag_at(F.col("score"), self.threshold, self.bins))

    def importances(self) -> list[tuple[str, float]]:
        gbt = self.pipeline.stages[-1]
        vec = gbt.featureImportances.toArray()
        return list(zip(self.feature_order, [float(v) for v in vec]))

    def save(self, path: str) -> None:
        """Write the whole fitted state below ``path`` through Spark (any Hadoop file system)."""
        spark = self.encodings.sparkSession
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        self.encodings.write.mode("overwrite").parquet(f"{path}/encodings")
        state = {"prior": self.prior, "fills": self.fills, "feature_order": self.feature_order,
                 "threshold": self.threshold, "bins": self.bins}
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode(
            "overwrite").text(f"{path}/state")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttritionModel":
        state = json.loads(spark.read.text(f"{path}/state").first()[0])
        return cls(
            pipeline=PipelineModel.load(f"{path}/pipeline"),
            encodings=spark.read.parquet(f"{path}/encodings"),
            prior=state["prior"], fills=state["fills"], feature_order=state["feature_order"],
            threshold=state["threshold"], bins=state["bins"],
        )


def fit_attrition_model(train: DataFrame, label: str = "resigned", fold: str = "fold", weight: str | None = None,
                        numeric=NUMERIC_FEATURES, features: list[str] | None = None, learner: list | None = None,
                        **params) -> AttritionModel:
    """Encodings, fill values and trees, all fitted on ``train`` only.

    Training rows get out-of-fold encodings; the full-fit table is kept for
    every other row. ``numeric`` names the columns that are filled; ``features`` limits
    the trees to some features, which may include site and department as plain codes.
    ``learner`` replaces the trees by another classifier, see ``other_learners``.
    """
    table = target_encode(train, list(ENCODED), label)
    prior = float(table.select(F.first("prior")).first()[0])
    fills = fill_values(train, numeric)
    prepared = prepare_features(encode_train_oof(train, fold, label), fills)
    order = features or model_features(numeric)
    pipeline = fit_classifier(prepared, order, label, weight, learner, **params)
    return AttritionModel(pipeline=pipeline, encodings=table, prior=prior, fills=fills, feature_order=order)
