"""Reading source tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffrisk.sources.schemas import HR_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check(path: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{path}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{path}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


def load_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None, **options) -> DataFrame:
    """Read one table with a declared schema.

    Parquet files carry their own schema; it is compared with the declared one
    (only footers are read) and the read fails on a missing column or another
    type. Text formats such as CSV have no schema of their own, so one is required.
    """
    if fmt == "parquet":
        if schema is None:
            raise ValueError("declare the schema of " + path)
        _check(path, spark.read.parquet(path).schema, schema)
        return spark.read.schema(schema).parquet(path)
    if schema is None:
        raise ValueError(f"{fmt} needs an explicit schema")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        options.setdefault("header", "true")
        options.setdefault("mode", "FAILFAST")
    return reader.format(fmt).options(**options).load(path)


def load_hr_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the eight HR tables, stored as ``<data_dir>/<name>.parquet``."""
    return load_table(spark, f"{data_dir.rstrip('/')}/{name}.parquet", "parquet", HR_SCHEMAS[name])


def read_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows as stored, column count and distinct first-column values.

    Each table is scanned once; the distinct count aggregates partially before
    its shuffle, so repeated values cost little.
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(first)).alias("d"),
                   F.max(F.col(first).isNull().cast("int")).alias("has_null"))
            .select(F.lit(name).alias("table_name"), "n_rows",
                    F.lit(len(df.columns)).cast("int").alias("n_columns"),
                    (F.col("d") + F.coalesce(F.col("has_null"), F.lit(0))).cast("long").alias("n_distinct_first"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
