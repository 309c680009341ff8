"""Benchmark passages in documents, found by winnowed fingerprints.

Texts are hashed in runs of ``GRAM`` words, and of every window of such runs the smallest
hash is kept as a fingerprint. Two texts that share ``span`` words share all runs of one
window and so its fingerprint. Equal fingerprints are extended word by word on both sides,
and count when at least ``span`` words agree. Benchmark items with fewer words are sought
as a whole, by a hash of all their words.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns, stored
from fraudlens.llm.words import alnum_words, run_hashes, word_hashes

GRAM = 5
FILTER_BITS = 1 << 22
PRINT = "struct<place:int,size:int,print:long,words:array<long>>"


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """Mark the words of ``docs(doc_id, text)`` inside passages of ``benchmark(item_id, text)``.

    A passage is ``span`` consecutive words of an item, or all words of a shorter one.
    Returns per row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage),
    ``spans`` (merged ``(start, end)`` word ranges) and ``items`` (sorted distinct ids, as
    strings, of the items found; an item without id counts for the words alone). Null and
    wordless texts have no words; repeated rows are marked each. Other columns are not read.
    """
    if span < GRAM:
        raise ValueError(f"span must be at least {GRAM}")
    items = stored(map_columns(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text"),
                               lambda c: _prints(c, "item_id", span, None, None),
                               f"item_id string, n_words long, prints array<{PRINT}>"), "contamination")
    # An item that repeats a passage has it once here, whatever the places.
    prints = items.select("item_id", F.inline("prints")).drop("place").distinct()
    short = sorted(r["n_words"] for r in items.where(f"n_words between 1 and {span - 1}")
                   .select("n_words").distinct().collect())
    known = _filter(prints)
    rows = stored(map_columns(docs.select("doc_id", "text"), lambda c: _prints(c, "doc_id", span, short, known),
                              f"doc_id long, n_words long, prints array<{PRINT}>")
                  .withColumn("row", F.monotonically_increasing_id()), "contamination")
    wanted = prints.select("item_id", F.col("print"), F.col("size"), F.col("words").alias("item_words"))
    met = rows.select("row", F.inline("prints")).join(wanted, ["print", "size"])
    found = map_columns(met.select("row", "item_id", "place", "size", "words", "item_words"),
                        lambda c: _extended(c, span), "row long, item_id string, start int, end int")
    found = stored(found.distinct(), "contamination")
    spans = _merged(found.select("row", "start", "end").distinct())
    names = found.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (rows.drop("prints").join(spans, "row", "left").join(names, "row", "left")
            .select("doc_id", "n_words", F.coalesce(hit, F.lit(0)).alias("n_hit"), "spans",
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def winnowed(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash (the first of equal ones) of every window."""
    if len(hashes) < window:
        return np.empty(0, np.int64)
    least = sliding_window_view(hashes, window).argmin(axis=1) + np.arange(len(hashes) - window + 1)
    return least[np.r_[True, least[1:] != least[:-1]]]


def _prints(columns: dict, name: str, span: int, short: list[int] | None, known: np.ndarray | None) -> dict:
    """Fingerprints with the words around them; those of documents pass the filter first."""
    counts, prints = [], []
    reach = span - GRAM
    for text in columns["text"]:
        hashes = word_hashes(alnum_words(text))
        grams = run_hashes(hashes, GRAM)
        found = []
        places = winnowed(grams, reach + 1)
        if known is not None:
            places = places[_passes(grams[places], known)]
        if len(places):
            edge = np.zeros(reach, np.uint64)
            around = sliding_window_view(np.concatenate([edge, hashes, edge]), GRAM + 2 * reach)
            found = [(p, GRAM, g, w) for p, g, w in zip(
                places.tolist(), grams[places].view(np.int64).tolist(), around[places].view(np.int64), strict=True)]
        for length in short if short is not None else [len(hashes)] * (0 < len(hashes) < span):
            whole = run_hashes(hashes, length) + np.uint64(length)
            at = np.arange(len(whole)) if known is None else np.flatnonzero(_passes(whole, known))
            found += [(p, -length, g, []) for p, g in zip(at.tolist(), whole[at].view(np.int64).tolist(), strict=True)]
        counts.append(len(hashes))
        prints.append([dict(zip(("place", "size", "print", "words"), f, strict=True)) for f in found])
    return {name: columns[name], "n_words": counts, "prints": prints}


def _filter(prints: DataFrame) -> np.ndarray:
    """One bit for every fingerprint of the benchmark, in a bitmap of fixed size."""
    bit = F.col("print").bitwiseAND(FILTER_BITS - 1)
    words = prints.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(63).cast("int").alias("bit"))
    out = np.zeros(FILTER_BITS // 64, np.int64)
    for r in words.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect():
        out[r["word"]] = r["bits"]
    return out.view(np.uint64)


def _passes(prints: np.ndarray, known: np.ndarray) -> np.ndarray:
    bit = prints & np.uint64(FILTER_BITS - 1)
    return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _extended(columns: dict, span: int) -> dict:
    """Word ranges that agree around equal fingerprints, if long enough."""
    place, size = np.array(columns["place"], np.int64), np.array(columns["size"], np.int64)
    start, end = place.copy(), place - size
    run = np.flatnonzero(size > 0)
    if len(run):
        mine = np.array([columns["words"][i] for i in run])
        same = (mine == np.array([columns["item_words"][i] for i in run])) & (mine != 0)
        reach = span - GRAM
        left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
        right = np.cumprod(same[:, reach + GRAM:], axis=1).sum(axis=1)
        long = (left + right >= reach) & same[:, reach:reach + GRAM].all(axis=1)
        start[run] = place[run] - left
        end[run] = np.where(long, place[run] + GRAM + right, -1)
    kept = np.flatnonzero(end > start)
    return {"row": [columns["row"][i] for i in kept], "item_id": [columns["item_id"][i] for i in kept],
            "start": start[kept].astype(np.int32), "end": end[kept].astype(np.int32)}


def _merged(found: DataFrame) -> DataFrame:
    """Join the overlapping and adjoining ranges of every row."""
    order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") > before, 1).otherwise(0)
    numbered = found.withColumn("apart", apart).withColumn("number", F.sum("apart").over(order))
    joined = numbered.groupBy("row", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return joined.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
