"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. Level 0 has the lowest chunk of every id and a
bitmap of those that go on; level 1 has the next chunk of these alone, and so on. A
directory of set bits before each block of 512 leads from one level to the next, so any
token is read by a few lookups, without decoding a block.

A store is a Parquet folder, one row for each segment of whole documents, so it can lie on
any file system that Spark knows. Segments follow each other in ascending ``doc_id`` order
by ``part`` and ``segment``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.frames import arrow_schema, map_columns
from fraudlens.llm.tokens import vocabulary_file, word_encoder

SEGMENT_TOKENS = 1 << 20
BLOCK_BITS = 512
LEVELS = "array<struct<chunks:binary,marks:binary,ranks:binary>>"
SEGMENT = f"part int, segment int, size long, doc_ids array<long>, ends array<long>, levels {LEVELS}"


def write_tokens(docs: DataFrame, path: str, end_id: int = 1, vocabulary: str | None = None) -> None:
    """Encode ``docs(doc_id, text)`` and write the store ``path``.

    Each document is the ids of its text (a null text is empty) and ``end_id``. Rows with
    equal ids stand next to each other, null ids first. Other columns are not read.
    """
    vocabulary = vocabulary or vocabulary_file()
    end, schema = end_id.to_bytes(4, "little"), arrow_schema(SEGMENT)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, ids, held, size = 0, 0, [], [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000).to_pydict()
                part = rows["part"][0]
                texts = word_encoder(vocabulary).encode(rows["text"])
                for doc_id, text in zip(rows["doc_id"], texts, strict=True):
                    ids.append(doc_id)
                    held.append(text + end)
                    size += len(held[-1]) // 4
                    if size >= SEGMENT_TOKENS:
                        yield _segment(part, number, ids, held, schema)
                        number, ids, held, size = number + 1, [], [], 0
        if ids:
            yield _segment(part, number, ids, held, schema)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(segments, SEGMENT).write.parquet(path)


def _segment(part: int, number: int, ids: list, held: list[bytes], schema: pa.Schema) -> pa.RecordBatch:
    tokens = np.frombuffer(b"".join(held), "<u4")
    return pa.RecordBatch.from_pydict({
        "part": [part], "segment": [number], "size": [len(tokens)], "doc_ids": [ids],
        "ends": [np.cumsum([len(h) // 4 for h in held])], "levels": [encode(tokens)]}, schema=schema)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (tokens of all before it), ``ids``."""
    return _read(spark, path, "ids binary", lambda ids: {"ids": ids})


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_documents``, with ``n_tokens`` and ``ids_crc32`` in place of the ids."""
    return _read(spark, path, "n_tokens long, ids_crc32 long",
                 lambda ids: {"n_tokens": [len(i) // 4 for i in ids], "ids_crc32": [zlib.crc32(i) for i in ids]})


def _read(spark: SparkSession, path: str, columns: str, function) -> DataFrame:
    stored = spark.read.parquet(path)
    # Sums by part first: the windows then see one row a segment or a part.
    sizes = stored.select("part", "segment", "size")
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", before(Window.orderBy("part")).alias("first"))
    starts = sizes.select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("within"))
    starts = starts.join(parts, "part").select("part", "segment", (F.col("first") + F.col("within")).alias("first"))

    def documents(rows: dict) -> dict:
        out: dict[str, list] = {"part": [], "segment": [], "doc_id": [], "start": [], "ids": []}
        for i, levels in enumerate(rows["levels"]):
            data, ends = decode(levels).tobytes(), rows["ends"][i]
            begins = [0, *ends[:-1]]
            out["part"] += [rows["part"][i]] * len(ends)
            out["segment"] += [rows["segment"][i]] * len(ends)
            out["doc_id"] += rows["doc_ids"][i]
            out["start"] += begins
            out["ids"] += [data[4 * a:4 * b] for a, b in zip(begins, ends, strict=True)]
        return out | function(out.pop("ids"))

    found = map_columns(stored.select("part", "segment", "doc_ids", "ends", "levels"), documents,
                        f"part int, segment int, doc_id long, start long, {columns}")
    return found.join(starts, ["part", "segment"]).withColumn(
        "start", F.col("start") + F.col("first")).drop("part", "segment", "first")


def encode(ids: np.ndarray) -> list[dict[str, bytes]]:
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.int64) if len(more) else []
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "marks": bits.tobytes(),
                       "ranks": np.cumsum([0, *blocks], dtype="<i8").tobytes()})
        ids = ids[more] >> 8
    return levels


def decode(levels: list[dict[str, bytes]]) -> np.ndarray:
    ids = np.empty(0, "<u4")
    for level in reversed(levels):
        own = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["marks"], np.uint8), count=len(own), bitorder="little").astype(bool)
        own[more] |= ids << 8
        ids = own
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a segment."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * depth)
        marks = level["marks"]
        if not marks[place // 8] >> (place % 8) & 1:
            break
        block = place // BLOCK_BITS
        first = block * BLOCK_BITS // 8
        before = int.from_bytes(marks[first:place // 8 + 1], "little") & ((1 << (place - 8 * first)) - 1)
        place = int(np.frombuffer(level["ranks"], "<i8", 1, 8 * block)[0]) + before.bit_count()
    return value
