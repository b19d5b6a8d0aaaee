"""Quality rules: how far a text's characters and common words are from its language's."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows
from staffrisk.llm.shingles import window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
# Character classes of a byte: lower and upper case, digits, white space, sentence marks, other ASCII, beyond ASCII.
CLASSES = np.full(256, 5, np.uint8)
for number, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                  WHITE_SPACE.encode(), b".,;:!?'\"()-"]):
    CLASSES[list(members)] = number
CLASSES[128:] = 6
N_CLASSES = 7
COMMON_WORDS = 50
WORD_SPREAD = 0.22  # word distance that ordinary texts may have besides their sampling error
WORDS_AT_ONCE = 2_000_000  # word positions that a task counts before it passes the counts on


def quality_rules(docs: DataFrame, max_class_distance: float = 0.3, max_word_distance: float = 0.33,
                  min_class_words: int = 50) -> DataFrame:
    """Judge every document by fixed rules and by its divergence from language references.

    The references are, per value of ``lang``, the shares of byte classes and of the
    50 most common words over all documents. A document is compared with the
    reference it is nearest to, so its own label doesn't matter. It is rejected when
    the Jensen-Shannon distance (0 to 1) of its character classes or of its common
    words is above a limit. Short texts stray from the shares of their language by
    chance: the class limit holds from ``min_class_words`` words on, and the word limit
    is wider the shorter a text is (``word_limit``).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    class_distance, word_distance, base_failed and kept. base_failed: fewer than 20
    words, or over 30 % of words in repeated eight-word windows. A null text has no
    words. Without any labelled language, only the fixed rules judge.
    """
    references = language_references(docs)

    def rows(source):
        for doc_id, text in source:
            text = text or ""
            data = text.encode()
            words, _ = word_hashes(data)
            n = len(words)
            repeated = n_repeated(words)
            failed = n < 20 or 100 * repeated > 30 * n
            by_class, by_word = distances(data, references)
            far = (n >= min_class_words and by_class > max_class_distance
                   or by_word > word_limit(n, max_word_distance))
            lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
            yield (doc_id, n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
                   len(lines) - len(set(lines)), repeated, by_class, by_word, failed, not failed and not far)

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, class_distance double, word_distance double, base_failed boolean, kept boolean")


def word_limit(n_words: int, least: float) -> float:
    """Largest word distance of an ordinary text of ``n_words`` words, at least ``least``.

    A sample of n words has an expected divergence of about k / (8 n ln 2) bits from the
    shares of k common words it is drawn from.
    """
    return max(least, float(np.sqrt(WORD_SPREAD**2 + COMMON_WORDS / (8 * np.log(2) * max(1, n_words)))))


def n_repeated(words: np.ndarray, span: int = 8) -> int:
    """Words that lie in a run of ``span`` words found at least twice in the text."""
    windows = window_hashes(words, span)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    change[at] += 1
    change[at + span] -= 1
    return int((np.cumsum(change) > 0).sum())


@dataclass
class References:
    """Shares of byte classes and common words, one row per language."""

    classes: np.ndarray
    names: np.ndarray  # hashes of the common words of all languages, ascending
    places: np.ndarray  # per language, where its own common words are in names
    words: np.ndarray  # their shares, and last that of all other words


def language_references(docs: DataFrame) -> References:
    """Per language: byte-class shares, hashes of its common words and their shares.

    Counts cover all documents. They are added up per task before the shuffle; only
    some 60 numbers per language come to the driver.
    """
    counts = (map_rows(docs.where("text is not null and lang is not null").select("lang", "text"), count_parts,
                       "lang string, kind string, item long, n long")
              .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS).collect()
    langs = sorted({row.lang for row in top if row.kind == "word"})
    names = np.unique(np.array([row.item for row in top if row.kind == "word"], np.int64).astype(np.uint64))
    classes = np.zeros((len(langs), N_CLASSES))
    places = np.full((len(langs), COMMON_WORDS), len(names))
    words = np.zeros((len(langs), COMMON_WORDS + 1))
    total = {row.lang: row.n for row in top if row.kind == "total"}
    for row in top:
        if row.lang not in langs:
            continue
        at = langs.index(row.lang)
        if row.kind == "class":
            classes[at, row.item] = row.n
        elif row.kind == "word":
            places[at, row.place - 1] = np.searchsorted(names, np.int64(row.item).astype(np.uint64))
            words[at, row.place - 1] = row.n / total[row.lang]
    words[:, -1] = 1 - words.sum(axis=1)
    return References(classes / classes.sum(axis=1, keepdims=True), names, places, words)


def count_parts(source: Iterator[tuple]) -> Iterator[tuple]:
    """Counts of byte classes, of each word and of all words by language, in bounded batches."""
    waiting: dict[str, list] = {}
    size = 0

    def flush():
        for lang, (classes, total, words) in waiting.items():
            yield from ((lang, "class", k, int(n)) for k, n in enumerate(classes))
            yield lang, "total", 0, total
            names, counts = np.unique(np.concatenate(words).astype(np.int64), return_counts=True)
            yield from ((lang, "word", w, n) for w, n in zip(names.tolist(), counts.tolist()))

    for lang, text in source:
        data = text.encode()
        words, _ = word_hashes(data.lower())
        have = waiting.setdefault(lang, [np.zeros(N_CLASSES, np.int64), 0, []])
        have[0] += class_counts(data)
        have[1] += len(words)
        have[2].append(words)
        size += len(words)
        if size > WORDS_AT_ONCE:
            yield from flush()
            waiting, size = {}, 0
    yield from flush()


def class_counts(data: bytes) -> np.ndarray:
    return np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=N_CLASSES)


def distances(data: bytes, references: References) -> tuple[float, float]:
    """Jensen-Shannon distances of byte classes and common words to the language nearest by words."""
    words, _ = word_hashes(data.lower())
    names = references.names
    if not len(names) or not len(words):
        return 0.0, 0.0
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    found = np.append(np.bincount(at[names[at] == words], minlength=len(names)), 0) / len(words)
    shares = np.empty_like(references.words)
    shares[:, :-1] = found[references.places]
    shares[:, -1] = 1 - shares[:, :-1].sum(axis=1)
    by_word = jensen_shannon(shares, references.words)
    nearest = int(np.argmin(by_word))
    by_class = jensen_shannon(class_counts(data)[None] / len(data), references.classes[nearest : nearest + 1])
    return float(by_class[0]), float(by_word[nearest])


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Square root of the Jensen-Shannon divergence in bits, by row: 0 for equal shares, 1 for disjoint ones."""
    both = np.stack([p, q, (p + q) / 2])
    entropy = -(both * np.log2(np.maximum(both, 1e-300))).sum(axis=2)
    return np.sqrt(np.maximum(0, entropy[2] - (entropy[0] + entropy[1]) / 2))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts of all documents."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
