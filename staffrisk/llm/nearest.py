"""Nearest neighbours by stable projections to few dimensions, indexed by kd-trees."""

from __future__ import annotations

from math import exp, gamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows
from staffrisk.llm.shingles import mix
from staffrisk.session import materialize

PROJECTED = 8  # dimensions of the projection
CONFIDENCE = 0.98  # chance that the stopping test keeps a true neighbour
CELL_VECTORS = 8192  # vectors of the index that one task searches
SAMPLE_ROWS = 100_000  # most vectors that the cells are laid out on
LEAF_VECTORS = 64


def chi_square_bound(dimensions: int, probability: float) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** k / gamma(k + 1) for k in range(dimensions // 2))
        low, high = (x, high) if below < probability else (low, x)
    return high


def projection(dimensions: int) -> np.ndarray:
    """Normal random numbers, the same on every machine.

    The squared length of a projected vector over that of the vector is then
    chi-square distributed.
    """
    u = mix(np.arange(1, 2 * dimensions * PROJECTED + 1, dtype=np.uint64)).astype(float) / 2**64
    radius, angle = np.sqrt(-2 * np.log(np.maximum(u[::2], 1e-300))), 2 * np.pi * u[1::2]
    return (radius * np.cos(angle)).reshape(dimensions, PROJECTED)


class KdTree:
    """Leaves of a kd-tree: places of the points, and the box around each leaf."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(points))]
        while waiting:
            at = waiting.pop()
            if len(at) <= leaf:
                self.leaves.append(at)
                continue
            own = points[at]
            axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            order = np.argsort(own[:, axis], kind="stable")
            waiting += [at[order[: len(at) // 2]], at[order[len(at) // 2 :]]]
        self.low = np.array([points[at].min(axis=0) for at in self.leaves])
        self.high = np.array([points[at].max(axis=0) for at in self.leaves])

    def distances(self, point: np.ndarray) -> np.ndarray:
        """Squared distance from ``point`` to each leaf's box."""
        return (np.maximum(0, np.maximum(self.low - point, point - self.high)) ** 2).sum(axis=1)


def search(ids: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, k: int,
           reach: np.ndarray | None = None) -> list[list[tuple[float, int]]]:
    """For each query the ``k`` nearest ids among ``vectors``, as (distance, id) in order.

    ``ids`` lists the rows that hold each vector. Leaves are read in order of their
    projected distance and their vectors verified in full, until the stopping test
    holds: a vector nearer than the k-th best would be projected so far away only
    with a chance of 1 - CONFIDENCE. ``reach`` bounds the distance from the start.
    """
    normal = projection(vectors.shape[1])
    points, places = vectors @ normal, queries @ normal
    tree = KdTree(points, LEAF_VECTORS)
    bound = chi_square_bound(PROJECTED, CONFIDENCE)
    out = []
    for q, (query, place) in enumerate(zip(queries, places)):
        to_leaf = tree.distances(place)
        limit = np.inf if reach is None else float(reach[q])
        best: list[tuple[float, int]] = []
        order = np.argsort(to_leaf, kind="stable")
        step = 1  # leaves read at once, more and more
        at = 0
        while at < len(order) and to_leaf[order[at]] <= bound * limit * limit * (1 + 1e-9):
            near = np.concatenate([tree.leaves[leaf] for leaf in order[at : at + step]])
            at, step = at + step, min(2 * step, 32)
            near = near[((points[near] - place) ** 2).sum(axis=1) <= bound * limit * limit * (1 + 1e-9)]
            distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            keep = distance <= limit
            best = sorted(best + [(d, i) for d, v in zip(distance[keep].tolist(), near[keep].tolist())
                                  for i in ids[v].tolist()])[:k]
            if len(best) == k:
                limit = min(limit, best[-1][0])
        out.append(best)
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` approximately nearest other rows of ``vectors`` for every row of ``queries``.

    Both have vec_id and embedding. Returns query_id, rank (from 1), vec_id and score,
    the exact Euclidean distance; equal distances go by vec_id. Vectors that are null,
    all zero, or hold a null or non-finite component take no part, nor do those of
    another length than most.

    Equal vectors are indexed once, with the k + 1 smallest of their ids, which are
    all that a result can hold. A kd-tree over a sample of the projected vectors lays
    out cells; each cell is indexed and searched as a task of its own, in shards if it
    is large. Queries first search the cell they lie in, which bounds how far their
    neighbours can be, and then only the cells that the stopping test can't exclude.
    """
    valid = lambda df: df.where(
        "vec_id is not null and embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
        " and exists(embedding, x -> x <> 0)").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = valid(vectors), valid(queries)
    common = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], result)
    vectors, queries = (df.where(F.size("embedding") == common.n) for df in (vectors, queries))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = materialize(vectors.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
                           .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    total = distinct.count()
    share = min(1.0, SAMPLE_ROWS / total)
    normal = projection(common.n)

    def project(source):
        return (((np.array(embedding) @ normal).tolist(),) for (embedding,) in source)

    drawn = distinct.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding")
    sample = np.array([row.point for row in map_rows(drawn, project, "point array<double>").collect()]).reshape(-1, PROJECTED)
    cells = Cells(sample, max(1, round(len(sample) * CELL_VECTORS / total)))

    def to_cells(source):
        for embedding, ids in source:
            yield embedding, ids, cells.holding(np.array(embedding) @ normal)

    indexed = materialize(map_rows(distinct.select("embedding", "ids"), to_cells,
                                   "embedding array<double>, ids array<long>, cell int"), "index")
    shards = {row.cell: -(-row.n // (2 * CELL_VECTORS)) for row in indexed.groupBy("cell").agg(F.count("*").alias("n")).collect()}
    n_shards = F.create_map(*[F.lit(x) for pair in sorted(shards.items()) for x in pair])[F.col("cell")]
    indexed = indexed.withColumn("shard", F.pmod(F.xxhash64("embedding"), n_shards).cast("int"))
    asked = materialize(queries.select("embedding").distinct(), "queries")

    def home(source):
        for (embedding,) in source:
            cell = cells.holding(np.array(embedding) @ normal)
            yield from ((embedding, None, cell, shard) for shard in range(shards.get(cell, 0)))

    def others(source):
        bound = chi_square_bound(PROJECTED, CONFIDENCE)
        for embedding, reach in source:
            place = np.array(embedding) @ normal
            own = cells.holding(place)
            limit = np.inf if reach is None else bound * reach * reach * (1 + 1e-9)
            for cell in cells.within(place, limit):
                if cell != own:
                    yield from ((embedding, reach, cell, shard) for shard in range(shards.get(cell, 0)))

    visits = "embedding array<double>, reach double, cell int, shard int"
    first = materialize(search_cells(indexed, map_rows(asked, home, visits), k + 1), "found")
    reach = first.groupBy("embedding").agg(F.sort_array(F.collect_list("score")).alias("scores")).select(
        "embedding", F.try_element_at("scores", F.lit(k + 1)).alias("reach"))
    second = search_cells(indexed, map_rows(
        asked.join(reach, "embedding", "left").select("embedding", "reach"), others, visits), k + 1)
    nearest = Window.partitionBy("embedding").orderBy("score", "vec_id")
    found = (first.union(second).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
             .groupBy("embedding").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("found")))
    rest = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("vec_id").alias("query_id"), "embedding").join(found, "embedding")
            .select("query_id", F.posexplode(rest).alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score"))


class Cells:
    """The cells of the index: leaves of a kd-tree that together cover the whole space."""

    def __init__(self, points: np.ndarray, size: int):
        self.nodes: list[tuple[int, float, int] | None] = []  # axis, cut and first of two children; None for a cell
        groups = [points]
        while len(self.nodes) < len(groups):
            own = groups[len(self.nodes)]
            if len(own) > size:
                axis = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
                cut = float(np.median(own[:, axis]))
                left = own[:, axis] < cut
                if left.any():
                    self.nodes.append((axis, cut, len(groups)))
                    groups += [own[left], own[~left]]
                    continue
            self.nodes.append(None)

    def holding(self, point: np.ndarray) -> int:
        """The cell that ``point`` lies in."""
        at = 0
        while node := self.nodes[at]:
            axis, cut, child = node
            at = child + int(point[axis] >= cut)
        return at

    def within(self, point: np.ndarray, limit: float) -> list[int]:
        """The cells whose squared distance from ``point`` is at most ``limit``."""
        found, waiting = [], [(0, 0.0, {})]  # node, squared distance, and its parts by axis
        while waiting:
            at, distance, parts = waiting.pop()
            if not (node := self.nodes[at]):
                found.append(at)
                continue
            axis, cut, child = node
            above = int(point[axis] >= cut)
            waiting.append((child + above, distance, parts))
            across = float(point[axis] - cut) ** 2
            beyond = distance - parts.get(axis, 0.0) + across
            if beyond <= limit:
                waiting.append((child + 1 - above, beyond, {**parts, axis: across}))
        return found


def search_cells(indexed: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """(embedding of the query, vec_id, score): the ``k`` nearest of each visited shard."""

    def found(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(asked):
            reach = asked["reach"].fillna(np.inf).to_numpy(float)
            results = search(index["ids"].tolist(), np.stack(index["embedding"]), np.stack(asked["embedding"]), k, reach)
            rows = [(query, i, d) for query, near in zip(asked["embedding"], results) for d, i in near]
        return pd.DataFrame(rows, columns=["embedding", "vec_id", "score"])

    return indexed.groupBy("cell", "shard").cogroup(visits.groupBy("cell", "shard")).applyInPandas(
        found, "embedding array<double>, vec_id long, score double")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
