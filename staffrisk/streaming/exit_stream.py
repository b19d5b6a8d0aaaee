"""Separations as a stream: running count of resignations per month.

An employee counts once, by the separation that the clean exits table would
choose (earliest exit date, a resignation first, then the lowest exit id).
Each batch appends the choice among its own rows, one row per employee. The counts apply
the same rule to the choices of all batches, so a repeat or a re-keyed copy never adds
one, whichever batch it arrives in, and a month from which a separation moved away loses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffrisk.functions.calendar import month_start
from staffrisk.functions.text import normalise_label
from staffrisk.sources.schemas import EXITS
from staffrisk.sources.sinks import append_batch, newest
from staffrisk.streaming.starting import start

CHOICE_ORDER = ["exit_date", "_not_resign", "exit_id"]


def exit_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(EXITS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


def resignation_counts(chosen: DataFrame, late_days: int = 30) -> DataFrame:
    v = chosen.where(F.col("exit_type") == "resign")
    late = F.col("recorded_at") > F.col("exit_date") + F.expr(f"INTERVAL {late_days} DAYS")
    return v.groupBy(month_start("exit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("resignations"), F.count_if(late).alias("late"))


def start_resignation_counts(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    rows = stream.select(
        "emp_id", "exit_id", "exit_date", "recorded_at", normalise_label("exit_type").alias("exit_type"),
    ).withColumn("_not_resign", F.when(F.col("exit_type") == "resign", 0).otherwise(1))

    def choose(batch: DataFrame, batch_id: int) -> None:
        append_batch(newest(batch, ["emp_id"], CHOICE_ORDER, F.min), batch_id, table_path)

    w = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(choose)
    return start(w, trigger)


def current_resignation_counts(spark: SparkSession, table_path: str, late_days: int = 30) -> DataFrame:
    """Resignations per month over all batches so far."""
    return resignation_counts(newest(spark.read.parquet(table_path), ["emp_id"], CHOICE_ORDER, F.min), late_days)
