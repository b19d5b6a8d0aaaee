"""Language-model scores, vector clusters and ranked search against brute force.

All texts and vectors here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffrisk.llm import centroids, term_scan

ODD = [None, "", " \n\t", "!?", "The", "the the THE", "é" * 30_000, "x-1 " * 20_000, "a\0b\x7fc", "ÄRGER ärger Ärger's"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Texts in which some words follow others, an odd rest, and repeated rows."""
    rnd = random.Random(3)
    after = {"red": ["wine", "car"], "old": ["red", "man"], "the": ["old", "red", "sea"]}
    out = []
    for _ in range(300):
        words = ["the"]
        for _ in range(rnd.randint(5, 60)):
            follow = after.get(words[-1]) if rnd.random() < 0.8 else None
            words.append(rnd.choice(follow or ["the", "sea", "wine", "car", "man", f"w{rnd.randint(0, 400)}"]))
        out.append(" ".join(words).capitalize())
    return out + ODD + ["old red flag"] * 80


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "the sea"), (None, "the sea"), (7, texts[7])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for name in ("score", "row", "rank", "item_id", "word", "n", "term"):
        df = df.withColumn(name, F.lit("x"))
    return df


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + ["</end>"]


def brute_force_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    drawn = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    middle = [v for _, v in drawn[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        near = assign()
        for c in range(len(middle)):
            own = [v for (_, v), (_, n) in zip(kept, near) if n == c]
            if own:
                middle[c] = [sum(x) // len(own) for x in zip(*own)]
    near = assign()
    by_cluster = Counter()
    for d, c in near:
        by_cluster[c] += d
    return sorted((i, c, d, by_cluster[c], sum(by_cluster.values()), hashlib.sha256(",".join(map(str, middle[c])).encode()).hexdigest())
                  for (i, _), (d, c) in zip(kept, near))


@pytest.mark.parametrize("n", [5, 300])
def test_clusters_equal_brute_force(spark, n):
    x = np.random.default_rng(4).normal(size=(n, 64)).astype(np.float32)
    x[n // 2 :: 3] = x[0]  # many equal vectors: ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[1].tolist())]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    table = table.withColumn("cluster", F.lit("x")).withColumn("whole", F.lit("x"))
    assert sorted(map(tuple, centroids.cluster_vectors(table).collect())) == brute_force_clusters(rows)


def test_clusters_of_few_and_huge_vectors(spark):
    table = spark.createDataFrame([(1, [3e38, 0.0]), (2, [-3e38, 0.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table, dimensions=2, clusters=1).collect()
    assert len(got) == 3 and all(r.cluster == 0 and r.distance > 0 for r in got)
    assert centroids.cluster_vectors(table).count() == 0


def brute_force_search(docs, items, k=10):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 75 + (75 * sum(c.values()) * total) // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 3])
def test_search_equals_brute_force(spark, texts, docs, monkeypatch, block):
    monkeypatch.setattr(term_scan, "BLOCK_ITEMS", block)
    items = [(0, "The red wine, the WINE!"), (1, None), (2, "..."), (3, "nowhere"), (4, "Ärger x 1 b"), (5, "w1 w2 w3 sea"), (6, "the"),
             (7, texts[20]), (8, "é" * 30_000)]
    table = spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("x"))
    plain = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = term_scan.ranked_search(plain, table)
    assert sorted(map(tuple, got.collect())) == brute_force_search(list(enumerate(texts)), items)


def test_search_with_repeated_and_missing_ids(spark, docs):
    items = spark.createDataFrame([(1, "the sea"), (1, "the sea")], "item_id long, text string")
    got = term_scan.ranked_search(docs, items, k=500).collect()
    assert sum(r.doc_id is None for r in got) == 4 and sum(r.doc_id == 7 for r in got) == 4
    assert term_scan.ranked_search(docs.limit(0), items).count() == 0
    assert term_scan.ranked_search(docs, items.limit(0)).count() == 0
