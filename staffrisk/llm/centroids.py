"""Clusters of vectors around centroids, in integer arithmetic and DataFrame functions only."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.session import materialize

MOST = 1 << 27  # components are held within this bound, so that a distance fits 64 bits


def cluster_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64, clusters: int = 16,
                    rounds: int = 3) -> DataFrame:
    """Assign each vector to the nearest of ``clusters`` centroids after ``rounds`` updates.

    Takes vec_id and embedding. Each component x becomes the integer floor(scale * x),
    so that distances, sums and ties are exact and the same on every machine. The
    centroids start as the vectors whose vec_id has the smallest SHA-256. In each round
    every vector goes to its nearest centroid (ties to the smaller number), and every
    centroid that has vectors moves to their mean, rounded down.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances
    summed over the cluster and over all), and centroid_sha256 (of the final centroid's
    components in decimal, joined by commas), one row per row that takes part. Vectors
    that are null, of another length or hold a null or non-finite component take no
    part. Fewer vectors than ``clusters`` make fewer clusters. Rows without vec_id are
    assigned too, but start a centroid last. Components beyond MOST / scale count as
    that; a sum beyond 64 bits is null.

    A round is one scan that adds up one sum per cluster and component in each task.
    Only the centroids reach the driver, and go back as literals of the next plan.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"),
                        lambda x: F.floor(F.greatest(F.lit(-1.0 * MOST), F.least(F.lit(1.0 * MOST), x * scale))))
    kept = materialize(vectors.where(
        (F.size("embedding") == dimensions)
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    ).select("vec_id", whole.alias("whole")))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    centroids = [row.whole for row in kept.orderBy(drawn.asc_nulls_last(), "whole").limit(clusters).collect()]
    if not centroids:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        sums = [F.sum(F.col("whole")[i]).alias(f"s{i}") for i in range(dimensions)]
        assigned = kept.select(nearest(centroids)["cluster"].alias("cluster"), "whole")
        for cluster, n, *total in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
            centroids[cluster] = [s // n for s in total]
    assigned = materialize(kept.select("vec_id", nearest(centroids).alias("near"))
                                   .select("vec_id", "near.cluster", "near.distance"))
    inertia = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    every = None if None in inertia.values() else sum(inertia.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    of_cluster = lambda values, kind: F.array(*[F.lit(v).cast(kind) for v in values])[F.col("cluster")]
    return assigned.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(k, 0) for k in range(len(centroids))], "long").alias("cluster_inertia"),
        F.lit(every if every is None or every < 1 << 63 else None).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"))


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid nearest to the integer array ``whole``."""
    def squared(centroid):
        steps = F.zip_with("whole", F.lit(centroid).cast("array<long>"), lambda x, c: (x - c) * (x - c))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return F.array_min(F.array(*[F.struct(squared(c).alias("distance"), F.lit(k).alias("cluster"))
                                 for k, c in enumerate(centroids)]))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all embeddings."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
