"""Mixing document sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffrisk.functions.ordering import with_position
from staffrisk.session import materialize

WORDS = r"[^\x20\x09-\x0D]++"
STEPS = 1 << 30  # resolution of the hash that draws a document's last copy


def n_words(text: str | Column) -> Column:
    """Maximal runs without ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_rates(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                 most_repeats: int = 2) -> DataFrame:
    """How often to repeat each source so that the mix has the wanted weights.

    ``sizes`` has (source, size) per document. Sources in code-point order, null
    last, take ``weights`` in turn and share ``share`` times all words. No source is
    repeated more than ``most_repeats`` times; what it can't use goes to the others
    by weight until none is above its limit. Returns source, source_size, target and
    rate (target over size, 0 for a source without words), one row per source.

    Each step of the sharing is one small sum over the table of sources, of which
    only two numbers reach the driver.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1
    weighed = materialize(
        with_position(sources, [F.asc_nulls_last("source")])
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))), "sources")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * most_repeats
    level, full = 0.0, -1
    while True:  # ends when no further source reaches its limit
        over = F.col("weight") * level >= limit
        row = weighed.agg(F.sum(F.when(over, limit).otherwise(0)).alias("used"),
                          F.sum(F.when(over, 0).otherwise(F.col("weight"))).alias("weight"),
                          F.count(F.when(over, 1)).alias("full")).first()
        if row.full == full or not row.weight:
            break
        full, level = row.full, max(level, (share * total - row.used) / row.weight)
    target = F.least(F.col("weight") * F.lit(float(level)), limit.cast("double"))
    return weighed.select("source", "source_size", target.alias("target"), F.when(
        F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))


def draw_of(doc_id: str, text: str, seed: int) -> Column:
    """A number per document that decides about its last copy.

    It follows from the id, the text and the seed, so reruns agree, and texts without an id
    or with a repeated one are still drawn on their own. Rows equal in both are drawn together.
    """
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def copies(draw: str | Column, rate: str | Column) -> Column:
    """floor(rate) copies, and one more with the probability of the fraction."""
    draw, rate = (F.col(c) if isinstance(c, str) else c for c in (draw, rate))
    chance = F.pmod(draw, F.lit(STEPS)) / STEPS
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mix_sources(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """Repeat and leave out documents so that their sources come near their target sizes.

    Returns the columns of ``docs``. See ``source_rates`` for ``how``. The table of
    rates is written first, so that Spark knows its size and sends it to all tasks
    only if that is small; else it splits the largest sources between tasks.
    """
    names = docs.columns
    rates = materialize(source_rates(docs.select("source", n_words("text").alias("size")), **how)
                        .select(F.struct("source", "rate").alias("of")), "rates")
    mixed = docs.select(F.struct("*").alias("doc")).join(rates, F.expr("doc.source <=> of.source"))
    times = F.array_repeat(F.lit(0), copies(draw_of("doc.doc_id", "doc.text", seed), "of.rate"))
    return mixed.select("doc", F.explode(times)).select(*[F.col("doc")[name].alias(name) for name in names])


def mixture_sizes(docs: DataFrame, seed: int = 0, **how) -> DataFrame:
    """What ``mix_sources`` takes of every document, without copying any.

    doc_id, size (words), source_size, target (of its source) and taken (words that
    the mix takes of it, repeats counted), one row per row of ``docs``.
    """
    sizes = materialize(docs.select("doc_id", "source", n_words("text").alias("size"), draw_of("doc_id", "text", seed).alias("draw")), "sizes")
    rates = materialize(source_rates(sizes, **how), "rates")
    return (sizes.alias("d").join(rates.alias("s"), F.expr("d.source <=> s.source"))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * copies("draw", "rate")).alias("taken")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share each document has in a mix of all sources weighing 5, 2, 1 in turn."""
    return mixture_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
