"""Warehouse tables: a folder of Parquet files, a catalog table, or JDBC.

``target`` containing ``/`` or ``:`` is a path; otherwise it is a catalog
table name.  ``jdbc_url`` switches to a database (properties such as user,
password, driver and batchsize pass through).

A Parquet folder is replaced safely: the new rows are written beside the old ones and become
the table in one step, so a stopped job leaves the old table. Such a folder is to be
read with ``read_table``. Catalog tables and databases are overwritten by Spark itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.sources.parts import current_parts, replace_tables

WHOLE = "table"

def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def write_table(df: DataFrame, target: str, mode: str, jdbc_url: str | None = None,
                properties: dict | None = None, fmt: str = "parquet") -> None:
    if jdbc_url:
        df.write.mode(mode).jdbc(jdbc_url, target, properties=properties or {})
    elif _is_path(target):
        df.write.mode(mode).format(fmt).save(target)
    else:
        df.write.mode(mode).format(fmt).saveAsTable(target)


def _data_folder(spark: SparkSession, target: str, jdbc_url: str | None = None, fmt: str = "parquet", **_) -> str:
    """Where the rows of a table lie: in the folder of the last replacement, if there was one."""
    if jdbc_url or fmt != "parquet" or not _is_path(target):
        return target
    part = current_parts(spark, target).get(WHOLE)
    return part.folder if part else target


def append_table(df: DataFrame, target: str, **kw) -> None:
    """Append rows, creating the table when absent; nothing is deduplicated."""
    write_table(df, _data_folder(df.sparkSession, target, **kw), "append", **kw)


def replace_table(df: DataFrame, target: str, **kw) -> None:
    """Write rows in place of whatever the table held."""
    if kw.get("jdbc_url") or kw.get("fmt", "parquet") != "parquet" or not _is_path(target):
        write_table(df, target, "overwrite", **kw)
    else:
        replace_tables({WHOLE: df}, target)


def read_table(spark: SparkSession, target: str, jdbc_url: str | None = None,
               properties: dict | None = None, fmt: str = "parquet",
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a stored table in full.

    For JDBC, a numeric ``partition_column`` with bounds splits the read into
    ``num_partitions`` parallel range queries.
    """
    if jdbc_url:
        if partition_column:
            return spark.read.jdbc(jdbc_url, target, column=partition_column,
                                   lowerBound=lower_bound, upperBound=upper_bound,
                                   numPartitions=num_partitions, properties=properties or {})
        return spark.read.jdbc(jdbc_url, target, properties=properties or {})
    if _is_path(target):
        return spark.read.format(fmt).load(_data_folder(spark, target, fmt=fmt))
    return spark.table(target)
