"""How far the values of each period differ from those of the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _running(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add the counts up to each row's value and below it, within ``keys``, over all parts.

    Parts hold consecutive ranges of values, so a part only needs its own rows and the
    total of the parts before it; no task sorts a whole distribution.
    """
    sums = counts.groupBy(*keys, "part").agg(F.sum("n").alias("n"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*[counts[k] for k in (*keys, "part")]).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.sum(counts["n"]).over(inside) + F.col("offset")
    same = [counts[k].eqNullSafe(offsets[k]) for k in (*keys, "part")]
    return counts.join(offsets, same).select(*[counts[c] for c in counts.columns], upto.alias("upto")).withColumn(
        "below", F.col("upto") - F.col("n"))


def feature_drift(df: DataFrame, period: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """Compare every period's values of each column with those of all rows.

    Returns ``period``, ``feature``, ``n`` (the period's rows) and ``drift`` between 0 and 1: for text
    half the sum of the differences between the shares of each value, for numbers the largest
    difference between the shares of values up to any x. Columns hold no nulls; rows
    without a period count as one period. Counts of equal values are checkpointed, so the
    input is read once.
    """
    def counted(columns: list[str], kind: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns]
        each = df.select(F.col(period).alias("period"), F.explode(F.array(*pairs)).alias("e")).select("period", "e.*")
        counts = each.groupBy("feature", "value", "period").agg(F.count("*").alias("n"))
        return counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    def drifts(columns: list[str], kind: str, compared) -> DataFrame:
        counts = counted(columns, kind)
        sizes = counts.where(F.col("feature") == columns[0]).groupBy(F.col("period").alias("own")).agg(F.sum("n").alias("size"))
        total = sizes.agg(F.sum("size")).first()[0] or 0
        sized = counts.join(F.broadcast(sizes), F.col("period").eqNullSafe(F.col("own"))).drop("own")
        return compared(sized, F.lit(total)).select(F.col("period").alias(period), "feature", F.col("size").alias("n"), "drift")

    def by_share(counts: DataFrame, total: Column) -> DataFrame:
        overall = counts.groupBy("feature", "value").agg(F.sum("n").alias("all"))
        gap = F.abs(F.col("n") / F.col("size") - F.col("all") / total)
        absent = (total - F.sum("all")) / total  # the share of values that the period lacks
        return counts.join(overall, ["feature", "value"]).groupBy("feature", "period", "size").agg(
            ((F.sum(gap) + absent) / 2).alias("drift"))

    def by_distribution(counts: DataFrame, total: Column) -> DataFrame:
        overall = _running(counts.groupBy("feature", "value", "part").agg(F.sum("n").alias("n")), ["feature"])
        overall = overall.select("feature", "value", F.col("upto").alias("all_upto"), F.col("below").alias("all_below"))
        # Between two values of the period its share stands still, so the gap is widest at one of them.
        gaps = [F.abs(F.col(side) / F.col("size") - F.col(f"all_{side}") / total) for side in ("upto", "below")]
        return _running(counts, ["feature", "period"]).join(overall, ["feature", "value"]).groupBy("feature", "period", "size").agg(
            F.max(F.greatest(*gaps)).alias("drift"))

    return drifts(texts, "string", by_share).unionByName(drifts(numbers, "double", by_distribution))
