"""Row functions over Arrow batches: the one place where operators leave the JVM."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from staffrisk.session import ship_package

ROWS_AT_ONCE = 256  # rows held as Python objects at a time, which bounds a worker's memory


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks, and what they keep adds to the memory of later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has and needs it
    if trim:
        trim(0)


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each partition's rows, given and returned as tuples.

    No shuffle; the function keeps whatever state it needs within a partition.
    """
    ship_package(df.sparkSession)
    struct = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def batches(source):
        def rows():
            for batch in source:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(at, ROWS_AT_ONCE)
                    yield from zip(*(column.to_pylist() for column in part.columns))

        out = []
        for row in function(rows()):
            out.append(row)
            if len(out) == ROWS_AT_ONCE:
                yield to_batch(out, arrow)
                out = []
        if out:
            yield to_batch(out, arrow)
        del out
        release_memory()

    return df.mapInArrow(batches, struct)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def map_columns(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``function`` to each partition's Arrow batches; it gives whole columns, one tuple per batch.

    For operators that return many rows of plain numbers, which need not become Python objects.
    """
    ship_package(df.sparkSession)
    struct = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(struct)

    def batches(source):
        for columns in function(source):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)
        release_memory()

    return df.mapInArrow(batches, struct)
