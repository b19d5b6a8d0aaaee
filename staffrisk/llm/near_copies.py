"""Near-duplicate documents by an inverted index over MinHash coordinates."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.llm.components import connected_components
from staffrisk.llm.marks import with_mark
from staffrisk.llm.rows import map_rows
from staffrisk.llm.shingles import MinHash, shingle_set
from staffrisk.session import materialize

COORDINATES = 64
BLOCK_DOCUMENTS = 512  # about as many documents of one group meet in a task


def near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, slack: float = 0.3) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have Jaccard >= ``similarity``.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (smallest
    doc_id reachable over links) and kept (doc_id = component_id).

    1. Each text becomes a set of shingle hashes and a signature of 64 coordinates.
       Documents with equal sets collapse to one representative by an aggregation.
    2. Representatives are posted under each coordinate value that others share.
       Documents with fewer than ``similarity - slack`` of their coordinates shared drop
       out; of the others only the rarest values are kept, as many as two documents
       with so many matches can't avoid sharing one of.
    3. Each document is compared with the first document of its postings, in tasks of
       bounded size. That joins most groups of copies with work in proportion to their size.
    4. Only postings that still hold documents of different components are compared in
       full, and there only documents not yet connected (see ``open_pairs``).

    Every link is confirmed on the full sets. A linked pair is missed if fewer of its
    coordinates match than asked for: once in 50 million pairs at the very threshold with
    the default ``slack``. With ``slack`` equal to ``similarity``, one match is enough and
    a miss has a probability of 0.2 ** 64, at the price of comparing more documents.

    A text that is null or has no words has an empty set and is linked with nothing.
    Rows without doc_id are kept and linked with nothing. Rows that repeat a doc_id
    share its component. Other columns of ``docs`` are ignored.
    """
    least = max(1, int(np.ceil((similarity - slack) * COORDINATES)))
    described = materialize(describe(docs, words), "signatures")
    groups = materialize(described.where("digest is not null and doc_id is not null").groupBy("digest")
                         .agg(F.min("doc_id").alias("first_id"), F.min("signature").alias("signature")), "sets")
    posts = materialize(postings(groups, least), "postings")
    ids = posts.select("doc_id").distinct()
    texts = with_mark(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null"), "doc_id", ids)
    texts = materialize(texts.where("marked").drop("marked").join(ids, "doc_id", "left_semi"), "candidates")
    links = materialize(confirmed_links(first_pairs(posts), texts, words, similarity, least), "links")
    links = links.union(confirmed_links(open_pairs(posts, connected_components(links)), texts, words, similarity, least))
    labelled = (groups.select("digest", "first_id")
                .join(connected_components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
                .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def describe(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, set size, digest of the whole set and signature of every document."""

    def rows(source):
        minhash = MinHash(COORDINATES)
        for doc_id, text in source:
            members = shingle_set(text, words)
            if len(members):
                yield doc_id, len(members), hashlib.blake2b(members.tobytes(), digest_size=16).digest(), minhash(members)
            else:
                yield doc_id, 0, None, None

    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), rows,
                    "doc_id long, n_shingles long, digest binary, signature array<long>")


def postings(groups: DataFrame, least: int) -> DataFrame:
    """(doc_id, key): the rarest shared coordinate values of each document that can have ``least`` matches."""
    posts = groups.select(F.col("first_id").alias("doc_id"), F.explode("signature").alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return (posts.join(shared, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("posts"))
            .where(F.size("posts") >= least)
            .select("doc_id", F.explode(F.expr(f"slice(posts, 1, size(posts) - {least - 1})")).alias("post"))
            .select("doc_id", "post.key"))


def block_of(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def first_pairs(posts: DataFrame) -> DataFrame:
    """(doc_id, known, area, i, j): each document meets the first one of its postings.

    Rows with equal area, i and j meet in a task. The first document of a large area
    goes to all of its tasks, every other document to one.
    """
    heads = posts.groupBy("key").agg(F.min("doc_id").alias("area"))
    near = materialize(posts.join(heads, "key").groupBy("doc_id").agg(F.min("area").alias("area")).where("area <> doc_id"), "stars")
    sizes = near.groupBy("area").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    others = near.join(sizes, "area").select("doc_id", "area", block_of("blocks").alias("i"))
    first = sizes.select(F.col("area").alias("doc_id"), "area", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)")).alias("i"))
    return others.union(first).select("doc_id", F.col("doc_id").alias("known"), "area", "i", F.col("i").alias("j"))


def open_pairs(posts: DataFrame, components: DataFrame) -> DataFrame:
    """As ``first_pairs``, for the documents that share a posting with one of another component.

    ``known`` is the component that a document is in. Components that meet in postings
    form an area. The documents of its largest component are spread over blocks that only
    meet the blocks of the other documents, never each other.
    """
    labelled = posts.join(components.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left").select(
        "doc_id", "key", F.coalesce("component", "doc_id").alias("known"))
    mixed = labelled.groupBy("key").agg(F.min("known").alias("first"), F.max("known").alias("last")).where("first <> last")
    still = materialize(labelled.join(mixed.select("key", "first"), "key"), "open")
    areas = connected_components(still.select(F.col("known").alias("a"), F.col("first").alias("b")))
    members = materialize(still.select("doc_id", "known").distinct().join(
        areas.select(F.col("node").alias("known"), F.col("component").alias("area")), "known"), "areas")
    sizes = members.groupBy("area", "known").agg(F.count("*").alias("n")).groupBy("area").agg(
        F.max(F.struct("n", "known")).alias("main"), F.sum("n").alias("n")).select(
        "area", F.col("main.known").alias("main"), F.ceil(F.col("main.n") / BLOCK_DOCUMENTS).cast("int").alias("large"),
        F.ceil((F.col("n") - F.col("main.n")) / BLOCK_DOCUMENTS).cast("int").alias("small"))
    in_main = F.col("known") == F.col("main")
    block = F.when(in_main, block_of("large")).otherwise(F.col("large") + block_of("small"))
    met = F.expr("sequence(if(known = main, large, 0), large + small - 1)")
    return (members.join(sizes, "area").withColumn("block", block).withColumn("other", F.explode(met)).where("block <> other")
            .select("doc_id", "known", "area", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))


def confirmed_links(placed: DataFrame, texts: DataFrame, words: int, similarity: float, least: int) -> DataFrame:
    """Links (a, b) that connect the same documents as all links between documents that meet."""

    def links(frame: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, words) for text in frame["text"]]
        found = joining_links(frame["doc_id"].to_numpy(), frame["known"].to_numpy(), sets, similarity, least)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.join(texts, "doc_id").groupBy("area", "i", "j").applyInPandas(links, "a long, b long")


def joining_links(ids: np.ndarray, known: np.ndarray, sets: list[np.ndarray], similarity: float, least: int) -> list[tuple]:
    """Links that join the components ``known`` as all links among the sets do."""
    minhash = MinHash(COORDINATES)
    signatures = np.stack([minhash(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, members = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), np.int32)
    component = np.unique(known, return_inverse=True)[1]
    links = []
    for u in range(len(ids)):
        others = np.flatnonzero((component != component[u])
                                & (sizes >= similarity * sizes[u] - 1) & (sizes * similarity <= sizes[u] + 1))
        others = others[(signatures[others] == signatures[u]).sum(axis=1) >= least]
        if not len(others):
            continue
        own = members[starts[u] : starts[u] + sizes[u]]
        marked[own] = 1
        common = np.array([marked[members[starts[v] : starts[v] + sizes[v]]].sum() for v in others])
        marked[own] = 0
        for v in others[common >= similarity * (sizes[u] + sizes[others] - common) - 1e-9]:
            if component[v] != component[u]:
                links.append((ids[u], ids[v]))
                component[component == component[v]] = component[u]
    return links


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, Jaccard 0.8."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
