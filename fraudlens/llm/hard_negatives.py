"""Hard negatives: rows of another label that score nearly as high as a true match.

Scores are inner products. Every vector is stored with the mean and the deviation of its
segments, for ever shorter segments. For two vectors, the product of the means of each
segment plus or minus the product of the deviations bounds the score, so most pairs are
ruled out level by level, before exact scores are computed for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.frames import arrow_schema, map_columns, stored

SEGMENTS = (16, 4, 2)  # components of a segment, level by level
BLOCK_ROWS = 4096
QUERY_ROWS = 32
LARGEST = 1 << 28  # larger components count as this, so that scores stay whole numbers of 64 bits


class Rows(NamedTuple):
    """A block of vectors: ``means`` and ``spreads`` have a matrix for each level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: list[np.ndarray]
    spreads: list[np.ndarray]


def summarised(vectors: np.ndarray) -> np.ndarray:
    """Means and deviations of the segments of all levels, times the root of the segments' length."""
    parts = []
    for length in SEGMENTS:
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).reshape(len(vectors), -1, length)
        parts += [padded.mean(axis=2) * length**0.5, padded.std(axis=2) * length**0.5]
    return np.concatenate(parts, axis=1).astype(np.float32)


def _rows(table: pa.Table) -> Rows:
    def matrix(name: str) -> np.ndarray:
        return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(table.num_rows, -1)

    vectors, summary = matrix("vector"), matrix("summary")
    ends = np.cumsum([-(-vectors.shape[1] // length) for length in SEGMENTS for _ in range(2)])
    parts = np.split(summary, ends[:-1], axis=1)
    return Rows(table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors, parts[::2], parts[1::2])


def best_in_ranges(queries: Rows, owner: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool,
                   rows: Rows, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each range of scores: places of ranges and of rows, and scores.

    Range i belongs to query ``owner[i]`` and has whole numbers from ``low[i]`` to ``high[i]``. Rows have
    the query's label if ``same``, else another one; a query never finds itself.
    """
    may = (queries.labels[:, None] == rows.labels) == same
    may &= queries.ids[:, None] != rows.ids
    may = may[owner]
    low, high = low[:, None], high[:, None]
    norms = [np.sqrt(np.square(r.vectors).sum(axis=1).max(initial=0)) for r in (queries, rows)]
    slack = 1 + 1e-5 * norms[0] * norms[1]  # for rounding
    for q_means, q_spreads, means, spreads in zip(queries.means, queries.spreads, rows.means, rows.spreads, strict=True):
        middle, spread = q_means @ means.T, q_spreads @ spreads.T + slack
        most, least = (middle + spread)[owner], (middle - spread)[owner]
        may &= (most >= low) & (least <= high)
        if len(rows.ids) > k:  # k rows that surely lie in the range rule out all that surely score less
            sure = np.where(may & (least >= low) & (most <= high), least, -np.inf)
            may &= most >= np.partition(sure, -k, axis=1)[:, -k, None]
    left = np.flatnonzero(may.any(axis=0))
    if not len(left):
        return left, left, left
    exact = norms[0] * norms[1] < 2**52
    kind = np.float64 if exact else np.int64
    scores = (queries.vectors.astype(kind) @ rows.vectors[left].astype(kind).T)[owner].astype(np.int64)
    may = may[:, left] & (scores >= low) & (scores <= high)
    if len(left) > k:
        lowest = np.iinfo(np.int64).min
        may &= scores >= np.partition(np.where(may, scores, lowest), -k, axis=1)[:, -k, None]
    at, found = np.nonzero(may)
    scores = scores[at, found]
    order = np.lexsort((rows.ids[left[found]], -scores, at))
    at, found, scores = at[order], found[order], scores[order]
    first = np.arange(len(at)) - np.searchsorted(at, at) < k
    return at[first], left[found[first]], scores[first]


def prepare_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """Usable vectors as whole numbers with their summaries, dealt to blocks; and the number of blocks."""
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & number.isNotNull() & F.coalesce(finite, F.lit(False)))
    count, width = usable.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks, width = count // BLOCK_ROWS + 1, max(1, width or 0)
    whole = F.transform(number, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    single = (usable.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
              .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))

    def summarise(columns: dict) -> dict:
        padded = np.zeros((len(columns["vec_id"]), width))
        for row, vector in zip(padded, columns["vector"], strict=True):
            row[:len(vector)] = vector
        return {"vec_id": columns["vec_id"], "label": columns["label"], "vector": [*padded.astype(np.int32)], "summary": [*summarised(padded)]}

    table = map_columns(single, summarise, "vec_id long, label long, vector array<int>, summary array<float>")
    return stored(table.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), "hard_negatives"), blocks


def search(table: DataFrame, blocks: int, queries: DataFrame, same: bool, k: int) -> DataFrame:
    """The k best rows for each range of each query: ``anchor_id, range_id, rank, vec_id, score``.

    ``queries`` has the columns of ``table`` and ``ranges``, an array of ``(id, low, high)``. Every query
    visits every block of rows; a task holds one block and lets the queries pass.
    """
    kind = "array<struct<id:bigint,low:bigint,high:bigint>>"
    visits = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    both = table.withColumn("ranges", F.lit(None).cast(kind)).unionByName(visits.withColumn("ranges", F.col("ranges").cast(kind)))
    schema = "anchor_id long, range_id long, vec_id long, score long"
    out = arrow_schema(schema)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, rows = None, [], None
        for batch in batches:
            numbers, asks = batch["block"].to_numpy(), batch["ranges"].is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                if numbers[start] != block:
                    block, held, rows = numbers[start], [], None
                part = batch.slice(start, end - start)
                if not asks[start]:
                    held.append(part)
                    continue
                if rows is None and held:
                    rows, held = _rows(pa.Table.from_batches(held)), []
                for at in range(0, part.num_rows if rows else 0, QUERY_ROWS):
                    yield answer(part.slice(at, QUERY_ROWS), rows)

    def answer(part: pa.RecordBatch, rows: Rows) -> pa.RecordBatch:
        asked = _rows(pa.Table.from_batches([part]))
        ranges = part["ranges"].to_pylist()
        owner = np.repeat(np.arange(len(ranges)), [len(r) for r in ranges])
        ids, low, high = (np.array([r[name] for own in ranges for r in own], np.int64) for name in ("id", "low", "high"))
        at, found, scores = best_in_ranges(asked, owner, low, high, same, rows, k)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (asked.ids[owner[at]], ids[at], rows.ids[found], scores)], schema=out)

    dealt = both.repartition("block").sortWithinPartitions("block", F.col("ranges").isNotNull())
    best = Window.partitionBy("anchor_id", "range_id").orderBy(F.desc("score"), "vec_id")
    return dealt.mapInArrow(visit, schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Mine negatives for the rows of ``vectors(vec_id, label, embedding)`` that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product of such
    vectors. An anchor's positives are the ``positives`` other rows of its label that score
    highest. Returned for each are the ``negatives`` highest rows of other labels that score from
    ``least_percent`` of the positive's score up to that score: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``. Equal scores go by ``vec_id``.

    Rows without id, label or vector, or with a component that is null or not finite, take no part.
    Of rows with one ``vec_id`` the smallest takes part; shorter vectors end in zeros. Other
    columns are not read. The work grows with the number of anchors times that of rows.
    """
    table, blocks = prepare_vectors(vectors, scale)
    asked = table.where(anchors)
    limit = F.lit(1 << 62)
    every = F.array(F.struct(F.lit(0).cast("long").alias("id"), (-limit).alias("low"), limit.alias("high")))
    found = stored(search(table, blocks, asked.withColumn("ranges", every), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "hard_negatives")
    # No score lies between a part of a negative score and that score.
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    ranges = found.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), low.alias("low"), F.col("positive_score").alias("high"))).alias("ranges"))
    near = search(table, blocks, asked.join(ranges, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), False, negatives)
    return near.select("anchor_id", F.col("range_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("score").alias("negative_score")).join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
