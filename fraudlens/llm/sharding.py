"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. Every shard owns several virtual nodes, and a row
belongs to the next node clockwise of its cell. A shard takes no more rows than its load
allows; the rows of a cell that find it full go on clockwise to the next shard with room.
Only the row counts of the cells are needed to decide this, and their number is fixed.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def ring_shards(docs: DataFrame, shards: int = 16, nodes: int = 64, slack: float = 0.0) -> DataFrame:
    """Deal out the rows of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot`` (the row's place in its shard, from 0). Without slack all
    shards have equal counts, but for one row where they don't divide evenly. With slack
    a shard holds up to ``1 + slack`` times its share, and fewer rows move when the number
    of shards changes. A null text counts as empty; a null ``doc_id`` has a place on the
    ring like any other value. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    place = F.xxhash64("doc_id")
    rows = rows.withColumn("place", place).withColumn("cell", _cell(place))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    spark = docs.sparkSession
    spans = spark.sql(
        "SELECT inline(from_json(:spans, 'array<struct<cell:int,first:long,last:long,shard:int,slot:long>>'))",
        args={"spans": json.dumps(ring_spans(counts, shards, nodes, slack))})
    order = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    # At most one span for each cell and shard border: the table has a fixed bound.
    return (ranked.join(F.broadcast(spans), "cell").where("rank >= first and rank < last")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("slot") + F.col("rank") - F.col("first")).alias("slot")))


def _cell(place: Column) -> Column:
    return F.shiftrightunsigned(place, 64 - 14).cast("int")


def ring_spans(counts: dict[int, int], shards: int, nodes: int, slack: float = 0.0) -> list[dict]:
    """Which ranks of every cell go to which shard, and from which slot on."""
    total = sum(counts.values())
    if slack:
        room = [-int(-total * (1 + slack) // shards)] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    ring = sorted((zlib.crc32(f"{s}:{n}".encode()) * CELLS >> 32, s) for s in range(shards) for n in range(nodes))
    filled, spans, at = [0] * shards, [], 0
    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        first, node = 0, at
        while first < counts[cell]:
            shard = ring[node % len(ring)][1]
            taken = min(counts[cell] - first, room[shard] - filled[shard])
            if taken:
                spans.append({"cell": cell, "first": first, "last": first + taken,
                              "shard": shard, "slot": filled[shard]})
                filled[shard] += taken
                first += taken
            node += 1
    return spans
