"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node of an edge list ``(a, b)``.

    Returns ``(id, component)`` for nodes that have a link to another node. Edges are
    turned towards smaller neighbours until every component is a star around its smallest
    id. Only minima are gathered, so a node with very many links needs no large group.
    """
    ends = edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    stars = stored(ends.where("low < high").distinct(), "components")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        wide = (both.where("other > node").join(least, "node")
                .select(F.col("least").alias("low"), F.col("other").alias("high"))
                .where("low < high"))
        wide = stored(wide, "components")  # one row an edge at most; copies go below
        least = wide.groupBy("high").agg(F.min("low").alias("least"))
        narrow = wide.join(least, "high").select(
            "least", F.explode(F.array("low", "high")).alias("high"))
        stars = stored(narrow.toDF("low", "high").where("low < high").distinct(), "components")
    return stars.groupBy("high").agg(F.min("low").alias("component")).select(
        F.col("high").alias("id"), "component").union(
        stars.select(F.col("low"), F.col("low")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)")),
                           F.bit_xor(F.xxhash64("high", "low"))).first())
