"""Language identification with string kernels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.llm.rows import map_rows, release_memory
from staffrisk.llm.samples import sample_texts
from staffrisk.llm.shingles import mix
from staffrisk.session import ship_package

BUCKETS = 1 << 15  # n-grams are hashed into so many presence flags
LONGEST_GRAM = 3
SAMPLE_ROWS = 4000  # most training documents, shared evenly among the languages
LANDMARKS = 400
RIDGE = 1e-3
CHUNK = 1 << 16
UNDETERMINED = "und"


def presence(text: str) -> np.ndarray:
    """Which character n-grams (1 to 3, lower case) a whole text contains, as 0/1 flags."""
    flags = np.zeros(BUCKETS, np.uint8)
    for at in range(0, len(text), CHUNK):
        part = text[at : at + CHUNK + LONGEST_GRAM - 1].lower().encode("utf-32-le", "surrogatepass")
        points = np.frombuffer(part, np.uint32)
        gram = np.zeros(len(points), np.uint32)
        for n in range(LONGEST_GRAM):
            size = len(points) - n
            if size <= 0:
                break
            gram = gram[:size] * np.uint32(0x9E3779B1) + points[n:] + np.uint32(1)
            flags[(gram * np.uint32(0x85EBCA77)) >> np.uint32(17)] = 1
    return flags


@dataclass
class LanguageModel:
    """One column of n-gram weights per language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter."""
        known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        if known and self.languages:
            flags = np.stack([presence(texts[i]) for i in known]).astype(np.float32)
            scores = flags @ self.weights / np.sqrt(flags.sum(axis=1, keepdims=True))
            best = scores.argmax(axis=1)
            for i, at, score in zip(known, best, scores.max(axis=1)):
                out[i] = (self.languages[at], float(np.clip(score, 0, 1)))
        return out


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from the texts of ``docs`` whose ``lang`` isn't null.

    The kernel of two texts is the number of n-grams present in both, over the
    geometric mean of their own numbers. Ridge regression of each language against
    the rest is solved on the kernel with a few hundred landmark texts (Nyström).
    As the kernel is a product of flags, the landmarks then fold into one weight per
    n-gram and language, and scoring is one matrix product per batch.

    At most SAMPLE_ROWS different texts are used, spread over the languages; the
    driver receives their flags, 4 KB each.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")

    def flags(source):
        for lang, text in source:
            if any(map(str.isalpha, text)):
                yield lang, np.packbits(presence(text)).tobytes()

    found = sorted(map(tuple, map_rows(sample_texts(labelled, SAMPLE_ROWS), flags, "lang string, flags binary").collect()))
    languages = sorted({lang for lang, _ in found})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    packed = np.frombuffer(b"".join(bytes(f) for _, f in found), np.uint8).reshape(len(found), -1)
    y = np.array([[lang == other for other in languages] for lang, _ in found], float)
    order = np.argsort(mix(np.arange(len(found), dtype=np.uint64)))
    marks = unit_flags(packed[order[:LANDMARKS]])
    to_marks = np.concatenate([unit_flags(packed[at : at + 200]) @ marks.T for at in range(0, len(found), 200)]).astype(float)
    among = (marks @ marks.T).astype(float) + 1e-6 * np.eye(len(marks))
    solved = np.linalg.solve(to_marks.T @ to_marks + RIDGE * len(found) * among, to_marks.T @ y)
    return LanguageModel(languages, marks.T @ solved.astype(np.float32))


def unit_flags(packed: np.ndarray) -> np.ndarray:
    """Presence flags of some texts, scaled so that products of rows are kernel values."""
    flags = np.unpackbits(packed, axis=1).astype(np.float32)
    return flags / np.sqrt(flags.sum(axis=1, keepdims=True))


def language_of(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A column struct<lang_pred string, score double> for a text column."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for at in range(0, len(texts), 128):
                found += shared.value.predict(texts.iloc[at : at + 128].tolist())
            yield pd.DataFrame(found, columns=["lang_pred", "score"])
        release_memory()

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def held_out(doc_id: str | Column) -> Column:
    """A fifth of the documents, by a checksum of their id, on which no model is fitted."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every document.

    The model is fitted on labelled documents that aren't held out. ``lang_pred`` is
    ``und`` for null texts, texts without letters, and all texts if no label exists.
    """
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        language_of(docs.sparkSession, model, "text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
