"""Comparison of a loaded table with its source, as bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unmatched_rows(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ between two tables with the same columns.

    A source row and a target row match when all columns are equal, null equal to null;
    each row matches one other at most, so repeats must occur equally often. Returns
    ``key``, ``n_source``, ``n_target`` and ``n_matched`` for keys with an unmatched row on either
    side. Neither row order nor partitioning matters. Tables without the same columns are an error.
    """
    if set(source.columns) != set(target.columns):
        raise ValueError(f"columns differ: {sorted(set(source.columns) ^ set(target.columns))}")
    columns = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate([key, *(c for c in source.columns if c != key)])]
    names = [f"c{i}" for i in range(len(columns))]
    both = source.select(*columns, F.lit(1).alias("s")).unionByName(target.select(*columns, F.lit(0).alias("s")))
    # Equal rows are counted on either side; the key alone then needs only these counts.
    counts = both.groupBy(*names).agg(F.sum("s").alias("s"), F.sum(1 - F.col("s")).alias("t"))
    found = counts.groupBy("c0").agg(F.sum("s").alias("n_source"), F.sum("t").alias("n_target"),
                                     F.sum(F.least("s", "t")).alias("n_matched"))
    return found.where("n_matched < greatest(n_source, n_target)").withColumnRenamed("c0", key)
