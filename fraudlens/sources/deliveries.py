"""Repeatable loads of delivered files: each file's rows are a part of the target table."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.parts import commit_parts, current_parts, write_parts


def _file_name(spark: SparkSession, delivery: str) -> Column:
    """The entry of the delivery folder, a file or a folder of part files, that a row comes from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(delivery)
    depth = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).depth()
    return F.split(F.regexp_replace(F.col("_metadata.file_path"), "^[a-z0-9]+:(//[^/]*)?/+", ""), "/")[depth]


def load_delivery(spark: SparkSession, delivery: str, target: str,
                  transform: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> dict[str, int]:
    """Load the Parquet files of a folder into ``target``, each file at most once.

    A file is known by its name in the folder. One with the length and time of the last load
    is not read again. Others are compared by a fingerprint of their rows: unchanged content
    adds nothing, and changed content replaces exactly the rows that this file brought
    before. All files of a delivery become visible in one step, so a load that was stopped can
    be repeated. Files missing from a delivery keep their rows. Two loads into one target must not run at once.

    Returns the number of rows of each file that was loaded. Read the target with ``read_parts``.
    """
    name, known = _file_name(spark, delivery), current_parts(spark, target)
    notes = {n: json.loads(part.mark) for n, part in known.items()}
    path = F.col("_metadata.file_path")
    stamp = F.hex(F.bit_xor(F.xxhash64(path, "length", F.unix_micros("modificationTime"))))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(delivery)
    stamps = {r["name"]: r["stamp"] for r in files.groupBy(name.alias("name")).agg(stamp.alias("stamp")).collect()}
    touched = [n for n, s in stamps.items() if notes.get(n, {}).get("stamp") != s]
    if not touched:
        return {}
    rows = spark.read.option("recursiveFileLookup", True).parquet(*[f"{delivery.rstrip('/')}/{n}" for n in touched])
    columns = [F.col(f"`{c}`") for c in rows.columns]
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    # Two sums that don't depend on the order of the rows.
    prints = rows.groupBy(name.alias("name")).agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(nulls, *columns)).alias("x"),
        F.sum(F.xxhash64(*columns, nulls).cast("decimal(20,0)")).alias("s")).collect()
    contents = {r["name"]: (r["n"], f"{r['n']} {r['x']} {r['s']}") for r in prints}
    changed, current = {}, []
    for n in touched:
        count, content = contents.get(n, (0, ""))
        mark = json.dumps({"stamp": stamps[n], "content": content})
        if n in known and notes[n]["content"] == content:  # not to be read next time
            current.append(known[n]._replace(mark=mark))
        else:
            changed[n] = mark
    if changed:
        loaded = transform(rows.withColumn("_file", name)).where(F.col("_file").isin([*changed]))
        current += write_parts(loaded, "_file", target, changed, frozenset(changed) - contents.keys())
    commit_parts(spark, target, current)
    return {n: contents.get(n, (0,))[0] for n in changed}
