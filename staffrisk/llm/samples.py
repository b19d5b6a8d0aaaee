"""Bounded samples of different texts, to learn models from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRAWS = 1 << 20


def sample_texts(texts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different texts, shared evenly among the values of ``lang``.

    Takes and returns the columns lang and text. Texts are picked by their hash. Copies
    count once, and are removed before the shuffle.
    """
    hashed = texts.select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = (hashed.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n"))
             .orderBy(F.desc("n"), "lang").limit(most).collect())
    if not sizes:
        return texts.select("lang", "text").limit(0)
    each = most // len(sizes)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row.lang, min(1.0, each / max(1, row.n)))])
    drawn = hashed.where(F.pmod("hash", F.lit(DRAWS)) < share[F.col("lang")] * DRAWS).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return drawn.withColumn("place", place).where(F.col("place") <= each).select("lang", "text")
