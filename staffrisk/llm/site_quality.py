"""Document quality from a text classifier and from what is known of the site."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.llm.quality_rules import class_counts, n_repeated
from staffrisk.llm.rows import map_rows
from staffrisk.llm.shingles import word_hashes
from staffrisk.session import materialize

SAMPLE_ROWS = 20_000  # most labelled documents that the text classifier is fitted on


def text_features(text: str | None) -> list[float]:
    """Shares of byte classes, length, word length and repetition of a whole text."""
    data = (text or "").encode()
    words, sizes = word_hashes(data)
    n = max(1, len(words))
    lines = data.split(b"\n")
    return [1.0, *(class_counts(data) / max(1, len(data))).tolist(), np.log1p(len(words)), sizes.sum() / n / 10,
            len(np.unique(words)) / n, n_repeated(words) / n, len(set(lines)) / len(lines), float(len(words) < 20)]


def fit_text_classifier(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Logistic-regression weights for P(quality = 1), from at most SAMPLE_ROWS labelled documents.

    The sampled ids are broadcast (at most 20,000 of them) and only features reach the driver.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).limit(SAMPLE_ROWS)

    def rows(source):
        for quality, text in source:
            yield int(quality), text_features(text)

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")
    found = map_rows(texts, rows, "quality int, features array<double>").collect()
    if not found:
        return np.zeros(len(text_features("")))
    x = np.array([row.features for row in found])
    y = np.array([row.quality for row in found], float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        step = np.linalg.solve(curve, x.T @ (y - p) - 1e-2 * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def site_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
                 threshold: float = 0.5) -> DataFrame:
    """P(good quality) per document from its text, its host and the part of the host it lies in.

    A classifier gives each document evidence of its own. The mean evidence of a host
    is shrunk toward that of all documents, and that of a path toward its host's,
    with Beta priors whose strength comes from how much sites differ (empirical
    Bayes): a site with few documents says little. The posterior odds of the path,
    without the document itself, relative to the overall odds, then multiply the
    document's own.

    Returns doc_id, evidence, site_rate, quality (all 0 to 1) and kept (quality >=
    ``threshold``), one row per row of ``docs``. Null hosts and paths form sites of
    their own; a null text is judged as an empty one.
    """
    weights = fit_text_classifier(docs, labels)

    def rows(source):
        for doc_id, site, part, text in source:
            logit = float(np.clip(np.dot(text_features(text), weights), -8, 8))
            yield doc_id, site, part, 1 / (1 + np.exp(-logit))

    scored = materialize(map_rows(docs.select("doc_id", F.col(host).cast("string"), F.col(path).cast("string"), "text"),
                                  rows, "doc_id long, host string, path string, evidence double"), "evidence")
    paths = scored.groupBy("host", "path").agg(F.sum("evidence").alias("path_sum"), F.count("*").alias("path_n"))
    hosts = materialize(paths.groupBy("host").agg(F.sum("path_sum").alias("host_sum"), F.sum("path_n").alias("host_n")), "hosts")
    overall = hosts.agg((F.sum("host_sum") / F.sum("host_n")).alias("mean")).first()["mean"]
    mean = min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3)
    hosts = hosts.withColumn("host_rate", shrunk("host_sum", "host_n", F.lit(mean), prior_strength(
        hosts, "host_sum", "host_n", F.lit(mean))))
    sites = materialize(paths.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host")).select(
        "p.host", "p.path", "path_sum", "path_n", "host_rate"), "sites")
    strength = prior_strength(sites, "path_sum", "path_n", F.col("host_rate"))
    odds = lambda p: F.col(p) / (1 - F.col(p))
    return (scored.alias("d").join(sites.alias("s"), F.expr("d.host <=> s.host and d.path <=> s.path"))
            .select("doc_id", "evidence", shrunk(F.col("path_sum") - F.col("evidence"), F.col("path_n") - 1,
                                                 F.col("host_rate"), strength).alias("site_rate"))
            .withColumn("quality", odds("evidence") * odds("site_rate") / (mean / (1 - mean)))
            .withColumn("quality", F.col("quality") / (1 + F.col("quality")))
            .withColumn("kept", F.col("quality") >= threshold))


def shrunk(total: str | Column, n: str | Column, prior: Column, strength: float) -> Column:
    """Posterior mean of a rate under a Beta prior worth ``strength`` documents."""
    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    return (as_column(total) + prior * strength) / (as_column(n) + strength)


def prior_strength(groups: DataFrame, total: str, n: str, prior: Column) -> float:
    """How many documents the prior is worth, by the method of moments.

    The more the groups' rates vary beyond what chance gives, the weaker the prior.
    """
    rate, size = F.col(total) / F.col(n), F.col(n)
    row = groups.where(size > 1).agg(
        F.sum(size).alias("n"), F.count("*").alias("groups"), F.sum(size * (rate - prior) ** 2).alias("spread"),
        F.sum(size * prior * (1 - prior)).alias("chance")).first()
    if not row.groups or not row.chance:
        return 10.0
    within = row.chance / row.n
    between = max((row.spread - row.groups * within) / row.n, 1e-6)
    return float(min(max(within / between - 1, 2.0), 10_000.0))


def judge_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, with sources as hosts and their language sections as paths."""
    return site_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/labels.parquet"))
