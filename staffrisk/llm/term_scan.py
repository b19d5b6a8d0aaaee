"""Ranked search by scanning texts with one automaton of all query terms, without an index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows
from staffrisk.session import materialize

# Terms are maximal runs of ASCII letters, ASCII digits and all characters beyond ASCII. This table
# lower-cases A-Z and turns every other ASCII byte into the boundary that guards the terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 0 for b in range(256))
BLOCK_ITEMS, BLOCK_BYTES = 4096, 1 << 22  # most items, and about the most bytes of them, in one automaton
DOCUMENTS_AT_ONCE = 128
NO_ID = (1 << 63) - 1


def guarded(text: str | None) -> bytes:
    """The text's terms in lower case with boundaries between and around them."""
    return b"\0" + (text or "").encode().translate(TERM_BYTES) + b"\0"


def n_terms(data: bytes) -> int:
    inside = np.frombuffer(data, np.uint8) != 0
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


class Terms:
    """The terms of a block of items: an automaton that finds them, and the items of each.

    ``places`` lists the terms of one item after another, repeats included; item i
    begins at ``starts[i]``.
    """

    def __init__(self, texts: list[str | None]):
        number: dict[bytes, int] = {}
        places = [[number.setdefault(t, len(number)) for t in guarded(text).split(b"\0") if t] for text in texts]
        self.items = [i for i, own in enumerate(places) if own]
        self.places = np.array([t for own in places for t in own], np.int64)
        self.starts = np.cumsum([0] + [len(places[i]) for i in self.items])[:-1]
        self.size = len(number)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, n in number.items():
            self.automaton.add_word((b"\0" + term + b"\0").decode("latin-1"), n)
        if number:
            self.automaton.make_automaton()

    def frequencies(self, data: bytes) -> np.ndarray:
        """How often each term occurs in a guarded text."""
        found = np.fromiter((n for _, n in self.automaton.iter(data.decode("latin-1"))), np.int64)
        return np.bincount(found, minlength=self.size)


class Best:
    """The ``k`` best documents of each item so far: highest score first, then smallest id."""

    def __init__(self, items: int, k: int):
        self.ids = np.full((k, items), NO_ID)
        self.scores = np.zeros((k, items), np.int64)

    def add(self, ids: list[int], scores: np.ndarray) -> None:
        hit = np.flatnonzero((scores >= np.maximum(1, self.scores[-1])).any(axis=0))
        both = np.vstack([self.scores[:, hit], scores[:, hit]])
        names = np.vstack([self.ids[:, hit], np.repeat(np.array(ids)[:, None], len(hit), axis=1)])
        order = np.lexsort((names, -both), axis=0)[: len(self.ids)]
        self.scores[:, hit] = np.take_along_axis(both, order, 0)
        self.ids[:, hit] = np.take_along_axis(names, order, 0)


def blocks_of(items: DataFrame) -> Iterator[list[tuple]]:
    """(item_id, text) of all items in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if len(block) == BLOCK_ITEMS or size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item's text best.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term weighs more the
    fewer documents hold it, counts less with each repeat, and less in long documents;
    all of it is integer arithmetic, so reruns and other machines agree. Returns item_id,
    rank (from 1), doc_id and score; only documents with a score above 0 are listed, equal
    scores in order of doc_id.

    The documents are scanned twice where they lie: once to count how many hold each
    term, and once to score them. No text or posting is shuffled: a task passes on only
    its own k best per item. Items go through in blocks of bounded size, each with an
    automaton of its own.

    Null texts have no terms. Each row of ``docs`` is a document and each row of
    ``items`` an item, also if its id is missing or repeated; documents without id come
    last among equal scores.
    """
    spark = docs.sparkSession
    result = None
    for block in blocks_of(items):
        shared = spark.sparkContext.broadcast(Terms([text for _, text in block]))
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found = best_documents(docs.select(F.col("doc_id").cast("long"), "text").where("text is not null"), shared, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = materialize(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                          .join(names, "item").select("item_id", "rank", "doc_id", "score"), "ranked")
        shared.destroy()
        result = top if result is None else result.union(top)
    if result is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return result


def best_documents(docs: DataFrame, shared, k: int) -> DataFrame:
    """(item, doc_id, score): each task's ``k`` best documents for each item of a block."""

    def count(source):
        terms = shared.value
        holding, n_docs, n_all = np.zeros(terms.size, np.int64), 0, 0
        for _, text in source:
            data = guarded(text)
            n = n_terms(data)
            if n:
                holding += terms.frequencies(data) > 0
                n_docs, n_all = n_docs + 1, n_all + n
        yield from ((t, n) for t, n in enumerate(holding.tolist()) if n)
        yield from ((-1, n_docs), (-2, n_all))

    if not shared.value.size:
        return docs.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    counts = dict(map_rows(docs, count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    total, length = counts.pop(-1, 0), counts.pop(-2, 0)
    weights = np.zeros(shared.value.size, np.int64)
    for term, n in counts.items():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1)))

    def rank(source):
        terms = shared.value
        best = Best(len(terms.items), k)
        ids, scores = [], []
        for doc_id, text in source:
            data = guarded(text)
            n = n_terms(data)
            if not n:
                continue
            times = terms.frequencies(data)
            damping = 8 * (25 + 75 * n * total // length)
            value = weights * (1_000_000_000 * times // (1000 * times + damping))
            ids.append(NO_ID if doc_id is None else doc_id)
            scores.append(np.add.reduceat(value[terms.places], terms.starts))
            if len(ids) == DOCUMENTS_AT_ONCE:
                best.add(ids, np.array(scores))
                ids, scores = [], []
        if ids:
            best.add(ids, np.array(scores))
        for at, item in enumerate(terms.items):
            for doc_id, score in zip(best.ids[:, at].tolist(), best.scores[:, at].tolist()):
                if score > 0:
                    yield item, None if doc_id == NO_ID else doc_id, score

    return map_rows(docs, rank, "item int, doc_id long, score long")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in words to each benchmark item."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/benchmark.parquet"))
