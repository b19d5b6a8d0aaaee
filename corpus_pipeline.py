"""From raw documents to token ids: the stages that prepare a training corpus.

``run(spark, data_dir)`` applies all stages to the documents of a folder. Each stage
is written to the folder named in ``spark.checkpoint.dir`` before the next reads it,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffrisk.llm import byte_pairs, language, mixing, near_copies, personal_data
from staffrisk.llm.marks import with_mark
from staffrisk.session import drop_intermediate_tables, intermediate_tables, materialize, scratch_path, store

# Held-out clean texts score 0.29 and more, texts in other scripts or of random letters below 0.1.
LEAST_LANGUAGE_SCORE = 0.15
ROW_KEY = "_row_key"


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents are in.

    Texts without letters, and those that score below LEAST_LANGUAGE_SCORE in every
    language, are dropped. If no language could be learned, all texts with letters stay.
    """
    model = language.fit_language_model(docs.where(~language.held_out("doc_id")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(spark, model, "text")
    return docs.where((found["lang_pred"] != language.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add a key per row, as a doc_id may be missing or repeated: a hash of its place in the stored table."""
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW_KEY)
    try:
        return docs.select("*", place)
    except AnalysisException:  # not read from files
        return materialize(docs, "rows").select("*", place)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles.

    The row with the smallest doc_id stays. Only texts of rows that may be dropped are
    shuffled; all others pass straight through.
    """
    rows = with_row_key(docs)
    groups = near_copies.near_copies(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"))
    groups = groups.where("n_shingles > 0").select(F.col("doc_id").alias(ROW_KEY), "component_id")
    members = materialize(rows.select(ROW_KEY, "doc_id").join(groups, ROW_KEY), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY))[ROW_KEY]
    kept = members.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = materialize(members.join(kept, "component_id").where(F.col(ROW_KEY) != F.col("first")).select(ROW_KEY), "dropped")
    marked = with_mark(rows, ROW_KEY, dropped)
    rest = marked.where("marked").join(dropped, ROW_KEY, "left_anti")
    return marked.where("not marked").select(*docs.columns).union(rest.select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace mail addresses, IP addresses, card and phone numbers by their kind."""
    field = personal_data.fit_field(docs)
    text = personal_data.without_personal_data(spark, field, "text")
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return byte_pairs.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    What a stage stored on its way is deleted once its result is written.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        before = intermediate_tables()
        docs = store(stage(spark, docs, data_dir), scratch_path(spark, name))
        drop_intermediate_tables(spark, since=before)
    return STAGES[-1][1](spark, docs, data_dir)
