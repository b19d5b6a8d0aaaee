"""Writers for result tables: merged tables, tables that grow by batches, and CSV lists.

A merged table is a folder with one whole Parquet table per merge, numbered upwards.
Readers take the last one that is complete, so a job that stops anywhere leaves the old
table. Earlier numbers can be deleted once no job reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _last_merge(spark: SparkSession, path: str, of: str = "merge-*/_SUCCESS") -> int:
    """Number of the last table that was written to the end, 0 before the first."""
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{of}")
    found = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(wanted) or []
    names = [part for f in found for part in f.getPath().toString().split("/") if part.startswith("merge-")]
    return max((int(name.partition("-")[2]) for name in names), default=0)


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The merged table at ``path``, or None before the first merge."""
    last = _last_merge(spark, path)
    return spark.read.parquet(f"{path}/merge-{last}") if last else None


def merge(path: str, updates: DataFrame, keys: list[str], version: str | None = None) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return the new table.

    Without ``version``, the stored rows of every key in ``updates`` are replaced; a key may
    be part of what identifies a row, such as a year, so that rows that no longer exist
    go too. With it, the row with the greatest version of each key stays, whether it is
    stored or new. Merging the same rows again changes nothing.
    """
    spark = updates.sparkSession
    stored = read_merged(spark, path)
    if version:
        merged = newest(updates if stored is None else stored.unionByName(updates), keys, [version])
    elif stored is None:
        merged = updates
    else:
        merged = stored.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)
    return write_merged(path, merged)


def write_merged(path: str, rows: DataFrame) -> DataFrame:
    """Let ``rows``, which may be derived from the table at ``path``, be its new content."""
    spark = rows.sparkSession
    folder = f"{path}/merge-{_last_merge(spark, path, 'merge-*') + 1}"  # also after merges that stopped halfway
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def newest(df: DataFrame, keys: list[str], order: list[str], pick=F.max) -> DataFrame:
    """Per key the row that is greatest (or least, with F.min) by ``order``."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    return df.groupBy(*keys).agg(pick(F.struct(*order, *rest)).alias("_r")).select(*keys, "_r.*").select(*df.columns)


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append a stream's batch with its number; a repeated batch adds equal rows, which readers drop."""
    batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key the row of the last batch that has it."""
    return newest(spark.read.parquet(path), keys, [] if "batch" in keys else ["batch"])


def write_group_csv(df: DataFrame, path: str, group: str, order: str) -> None:
    """One CSV folder per value of ``group`` (``group=<value>``) with a header row.

    Rows are range-partitioned on (group, order) and sorted inside each
    partition, so each folder's part files, read in name order, list the rows in
    ``order`` and a large group is written by many tasks.
    """
    (df.repartitionByRange(F.col(group).asc_nulls_first(), F.col(order))
     .sortWithinPartitions(F.col(group).asc_nulls_first(), F.col(order))
     .write.mode("overwrite").option("header", "true").partitionBy(group).csv(path))
