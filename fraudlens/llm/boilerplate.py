"""Boilerplate lines: lines that a large share of a site's pages have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import stored

RATIO = 0.005
MIN_PAGES = 5
# Share of pages on which a line of one character stands by chance; it falls with the square of the length.
CHANCE = 0.8
DEVIATIONS = 2  # by which the measured share must exceed the ratio


def drop_boilerplate(docs: DataFrame, host: str = "source", ratio: float = RATIO,
                     min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop lines that more than ``ratio`` of their host's pages contain.

    Needs ``text`` and the column ``host``; returns all columns, ``text`` without those
    lines, and ``n_dropped_lines`` (an own column of that name is replaced). Lines are
    compared without the spaces around them; blank lines stay. A page on which nothing else
    stands becomes an empty or blank text.

    Pages with equal texts count as one, and so do most pages with mostly equal lines, so the
    copies and versions of a page don't make its lines boilerplate. The share must be surely
    above the ratio, which takes more of the pages on a small site, and ``min_pages`` at least.
    Very short lines, such as sentences of one word, repeat by chance and need a larger share.
    A null text stays null; rows without a host form a site of their own.
    """
    line = F.split("text", "\n")
    pages = docs.where("text is not null").select(
        F.col(host).alias("host"), F.xxhash64("text").alias("page"),
        F.array_sort(F.array_distinct(F.transform(
            F.filter(line, lambda x: F.trim(x) != ""),
            lambda x: F.struct(F.xxhash64(F.trim(x)).alias("line"), F.char_length(F.trim(x)).alias("length"))))).alias("lines"))
    pages = pages.groupBy("host", "page").agg(F.first("lines").alias("lines"))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    # Sorted by hash, pages with mostly equal lines mostly agree in the lines in the middle.
    middle = F.slice("lines", F.greatest(F.floor(F.size("lines") / 2).cast("int"), F.lit(1)), 4)["line"]
    lines = pages.where(F.size("lines") > 0).select("host", middle.alias("middle"), F.inline("lines"))
    other = F.xxhash64(F.slice(F.array_remove("middle", F.col("line")), 1, 3))
    counts = (lines.select("host", "line", "length", other.alias("other")).distinct()
              .groupBy("host", "line", "length").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    needed = F.greatest(F.lit(ratio), CHANCE / (F.col("length") * F.col("length")))
    # A host has at most (lines of a page on average) / ratio such lines.
    # Stored, its size is known, and the texts are only shuffled if it is large.
    common = stored(counts.join(totals, counts["host"].eqNullSafe(totals["host"]))
                    .where(_least_share("n", "pages") > needed)
                    .groupBy(counts["host"].alias("_host")).agg(F.collect_set("line").alias("_common")), "boilerplate")
    marked = docs.join(common, docs[host].eqNullSafe(common["_host"]), "left").withColumn("_kept", F.filter(
        line, lambda x: (F.trim(x) == "") | ~F.array_contains("_common", F.xxhash64(F.trim(x)))))
    dropped = F.coalesce(F.size(line) - F.size("_kept"), F.lit(0))
    changed = F.col("_common").isNotNull() & F.col("text").isNotNull()
    return marked.withColumns({
        "text": F.when(changed, F.array_join("_kept", "\n")).otherwise(F.col("text")),
        "n_dropped_lines": F.when(changed, dropped).otherwise(0),
    }).drop("_host", "_common", "_kept")


def _least_share(part: str, whole: str) -> Column:
    """Lower end of the score interval for the share that ``part`` of ``whole`` cases show."""
    n, share = F.col(whole), F.col(part) / F.col(whole)
    z = DEVIATIONS
    spread = F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    return (share + z * z / (2 * n) - z * spread) / (1 + z * z / n)
