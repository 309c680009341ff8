"""Helpers to run NumPy code on Spark's partitions and to keep intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fraudlens.session import new_work_dir

BATCH_ROWS = 1000  # whole texts of so many rows are held at once


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(T.StructType.fromDDL(ddl))


def _released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give the memory of freed batches back at the end of a task; Python workers live on."""
    yield from batches
    pa.default_memory_pool().release_unused()


def map_columns(df: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply a function of columns (name to list) to every small batch of rows.

    The function returns the columns of ``schema``, with any number of rows.
    """
    out = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                columns = function(batch.slice(start, BATCH_ROWS).to_pydict())
                yield pa.RecordBatch.from_pydict(columns, schema=out)

    return df.mapInArrow(lambda batches: _released(apply(batches)), schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column_function(function: Callable[[list], list], kind: str) -> Callable[..., Column]:
    """A function of columns that applies ``function`` to every small batch of values of one.

    Only that column is sent to Python and only the result comes back.
    """
    out = arrow_schema(f"x {kind}").field(0).type

    def apply(values: pa.Array) -> pa.Array:
        parts = [function(values.slice(at, BATCH_ROWS).to_pylist()) for at in range(0, len(values), BATCH_ROWS)]
        pa.default_memory_pool().release_unused()
        return pa.array([x for part in parts for x in part], out)

    return F.arrow_udf(apply, kind)


def told_apart(docs: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """The rows of ``docs``, and the name of a whole-number column that no two of them share.

    That is ``doc_id`` where no id is missing or repeated. Otherwise the rows are stored with a number
    each, in a column whose name was free.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs, "doc_id"
    name = free_name(docs, "row_number")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), purpose), name


def without_rows(rows: DataFrame, name: str, dropped: DataFrame, purpose: str) -> DataFrame:
    """The rows whose column ``name`` is not in ``dropped(doc_id)``.

    The list of dropped rows is stored first. Its size is then known, and only a long one
    makes Spark shuffle the rows.
    """
    return rows.join(stored(dropped.select(F.col("doc_id").alias(name)), purpose), name, "left_anti")


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], dict | None],
               schema: str) -> DataFrame:
    """Apply a function to every group of rows with equal keys.

    Rows are dealt out and sorted by the keys, and groups follow each other in one
    stream, which suits very many small groups. One group is held in memory at a time, so
    callers split groups that have no bound.
    """
    out = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in keys]
            start = 0
            for row, key in enumerate(zip(*columns, strict=True)):
                if key != last:
                    if last is not None:
                        held.append(batch.slice(start, row - start))
                        yield from result(held)
                    held, start, last = [], row, key
            held.append(batch.slice(start))
        if last is not None:
            yield from result(held)

    def result(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = function(pa.Table.from_batches(parts))
        if columns is not None:
            yield pa.RecordBatch.from_pydict(columns, schema=out)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda batches: _released(apply(batches)), schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the folder that all executors share and read it back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
