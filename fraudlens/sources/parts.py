"""Tables made of named parts that are replaced whole, several of them in one step.

A writer puts new rows into a folder of their own and then adds one small file to a log that
says which folder holds which part. That file appears at once or not at all, so readers find
all old parts or all new ones, however often a writer is stopped. Folders that a reader may
still use are never deleted; remove old ones once no job reads them.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.session import path_exists

LOG_SCHEMA = "number long, name string, folder string, mark string, columns string"


class Part(NamedTuple):
    """A part and where it lies; ``folder`` is empty when it has no rows. ``mark`` is the writer's own note."""

    name: str
    folder: str
    mark: str
    columns: str


def _log(root: str) -> str:
    return f"{root}/_log/entries"


def new_folder(root: str) -> str:
    return f"{root}/_rows/{uuid.uuid4().hex}"


def current_parts(spark: SparkSession, root: str) -> dict[str, Part]:
    """The latest entry of every part; none when nothing was ever committed."""
    return {name: part for name, (_, part) in _entries(spark, root).items()}


def _entries(spark: SparkSession, root: str) -> dict[str, tuple[int, Part]]:
    if not path_exists(spark, f"{_log(root)}/part-*"):
        return {}
    rows = spark.read.schema(LOG_SCHEMA).parquet(_log(root))
    latest = rows.groupBy("name").agg(F.max(F.struct("number", "folder", "mark", "columns")).alias("e")).collect()
    return {r["name"]: (r["e"]["number"], Part(r["name"], *r["e"][1:])) for r in latest}


def commit_parts(spark: SparkSession, root: str, parts: list[Part]) -> None:
    """Make all the given parts current in one step; other parts stay as they are."""
    number = 1 + max((n for n, _ in _entries(spark, root).values()), default=0)
    if parts:
        spark.createDataFrame([(number, *p) for p in parts], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log(root))


def write_tables(tables: dict[str, DataFrame], root: str) -> list[Part]:
    """Write whole tables, each a part of its own, for ``commit_parts``."""
    written = [Part(name, new_folder(root), "", rows.schema.json()) for name, rows in tables.items()]
    for part, rows in zip(written, tables.values(), strict=True):
        rows.write.parquet(part.folder)
    return written


def replace_tables(tables: dict[str, DataFrame], root: str) -> None:
    """Replace whole tables in one step."""
    written = write_tables(tables, root)
    for rows in [*tables.values()][:1]:
        commit_parts(rows.sparkSession, root, written)


def write_parts(rows: DataFrame, name: str, root: str, marks: dict[str, str], empty: frozenset[str] = frozenset()) -> list[Part]:
    """Write the parts that ``marks`` names, for ``commit_parts``: the rows whose column ``name`` has that name.

    The column itself is not kept. ``empty`` has the names of parts without rows.
    """
    kept, folder = rows.drop(name), new_folder(root)
    columns = [F.col(f"`{c}`") for c in kept.columns]
    if set(marks) - empty:
        # Dealt out by part and a little more, so that a large part has several writers.
        spread = F.pmod(F.xxhash64(*columns), F.lit(8))
        dealt = rows.select(F.md5(F.col(name).cast("binary")).alias("part"), F.struct(*columns).alias("row"), spread.alias("spread")).repartition("part", "spread")
        dealt.drop("spread").write.partitionBy("part").parquet(folder)
    return [Part(n, "" if n in empty else f"{folder}/part={hashlib.md5(n.encode()).hexdigest()}", mark, kept.schema.json())
            for n, mark in marks.items()]


def read_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of one and the same state, also if they are replaced while they are read."""
    return {p.name: spark.read.schema(_schema(p)).parquet(p.folder) for p in current_parts(spark, root).values()}


def read_parts(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """The rows of all parts written by ``write_parts``, or of those named."""
    parts = [p for p in current_parts(spark, root).values() if names is None or p.name in names]
    if not parts:
        raise ValueError(f"no such table at {root}")
    schema, folders = _schema(parts[0]), [p.folder for p in parts if p.folder]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(T.StructType([T.StructField("row", schema)])).parquet(*folders).select("row.*")


def _schema(part: Part) -> T.StructType:
    return T.StructType.fromJson(json.loads(part.columns))
