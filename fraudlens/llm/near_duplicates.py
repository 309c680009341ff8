"""Near-duplicate documents: an exact Jaccard join on word shingles by signature trees.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 75 percent. The steps:

1. Documents with equal sets are one *representative*, so exact copies cost nothing more.
2. A sketch of the smallest shingle hashes says which representatives can meet. Linked
   documents share at least ``shared_at_least`` sketch entries (for longer texts but for a
   chance below 1e-10 a pair, as small as that of two equal hashes), so each keeps all but
   its most frequent ``shared_at_least - 1`` entries, and both still keep a common one.
   Passages that very many documents share are thereby left out of most blocks.
3. Every document is compared with the first of each of its blocks. This joins large
   groups of copies by as many comparisons as they have members.
4. In each block with documents of different components, a signature tree (nodes with
   OR-combined shingle bitmaps and size ranges) is traversed against itself. Pairs of
   nodes go when their largest possible overlap is too small or all their documents are
   already connected. The pairs that remain are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components
from fraudlens.llm.frames import map_columns, map_groups, stored
from fraudlens.llm.words import shingle_set

SKETCH = 40
FANOUT = 8
BLOCK_ROWS = 4096  # larger blocks are dealt out as pairs of parts
PAIRS_AT_ONCE = 1 << 19  # words of bitmaps compared in one step


def near_duplicates(docs: DataFrame, percent: int = 75, length: int = 5) -> DataFrame:
    """Group near-duplicate documents of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``n_shingles`` (size of the document's set) and ``component_id``,
    the smallest ``doc_id`` that links lead to, itself included. A text without words,
    null too, has no shingles and no links. Rows that repeat a ``doc_id`` are versions of
    one document and share its component; a null ``doc_id`` stays null and takes no part.
    Other columns are not read. ``percent`` is at least 50.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    docs = docs.select("doc_id", "text")
    signed = stored(map_columns(docs, lambda c: _sketches(c, length),
                                "doc_id long, n_shingles long, content binary, sketch array<long>"),
                    "near_duplicates")
    named = signed.where("doc_id is not null and n_shingles > 0")
    firsts = stored(named.groupBy("content").agg(F.min("doc_id").alias("first_id")),
                    "near_duplicates")
    blocks = _blocks(named.join(firsts.select(F.col("first_id").alias("doc_id")).distinct(),
                                "doc_id", "left_semi"), percent)
    members = blocks.groupBy("doc_id").agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    sets = stored(map_columns(docs.join(members.select("doc_id"), "doc_id", "left_semi"),
                              lambda c: _sets(c, length),
                              "doc_id long, size int, bitmap binary, shingles array<long>"),
                  "near_duplicates")
    versions = named.select("doc_id", "content").join(firsts, "content").select(
        F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    several = named.groupBy("doc_id").agg(F.countDistinct("content").alias("n")).where("n > 1")
    versions = versions.join(several.select(F.col("doc_id").alias("b")), "b", "left_semi")

    tried = stored(blocks.where("doc_id <> hub").select(
        F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), "near_duplicates")
    links = stored(_linked(tried, sets, percent).union(versions.select("a", "b")), "near_duplicates")
    joined = stored(connected_components(links), "near_duplicates")
    open_blocks = _open_blocks(blocks, joined)
    dealt = open_blocks.join(members, "doc_id").join(
        sets.select("doc_id", "size", "bitmap"), "doc_id")
    near = map_groups(dealt, ["entry", "part", "other_part"],
                      lambda group: _tree_pairs(group, percent), "a long, b long")
    more = stored(_linked(near.distinct().join(tried, ["a", "b"], "left_anti"), sets, percent),
                  "near_duplicates")
    joined = connected_components(links.union(more))

    groups = firsts.join(joined.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "content", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(groups, "content", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .otherwise(F.col("doc_id")).alias("component_id"))


def shared_at_least(size: int, percent: int) -> int:
    """Sketch entries that a document of so many shingles shares with any linked one.

    While a sketch holds the whole set, the shared part of the set bounds it. Else the
    sketch entries of the union are a random choice of its shingles, of which at least
    ``percent`` are shared; fewer than the result are so with a chance below 1e-10.
    """
    if size * 100 <= percent * SKETCH:
        return max(1, math.ceil(size * percent / 100))
    share, below, count = percent / 100, 0.0, 0
    while count < SKETCH:
        below += math.comb(SKETCH, count) * share**count * (1 - share)**(SKETCH - count)
        if below > 1e-10:
            break
        count += 1
    return max(1, count)


def _sketches(columns: dict, length: int) -> dict:
    sets = [shingle_set(text, length) for text in columns["text"]]
    return {"doc_id": columns["doc_id"], "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "sketch": [s[:SKETCH].view(np.int64) for s in sets]}


def _sets(columns: dict, length: int) -> dict:
    sets = [shingle_set(text, length) for text in columns["text"]]
    return {"doc_id": columns["doc_id"], "size": [len(s) for s in sets],
            "bitmap": [_bitmap(s) for s in sets], "shingles": [s.view(np.int64) for s in sets]}


def _bitmap(shingles: np.ndarray) -> bytes:
    """Marks of the shingles in 8 to 16 bits for each, a power of two and at least 64."""
    bits = 1 << max(6, (8 * max(1, len(shingles)) - 1).bit_length())
    marks = np.zeros(bits, np.uint8)
    marks[shingles & np.uint64(bits - 1)] = 1
    return np.packbits(marks, bitorder="little").tobytes()


def _blocks(sketches: DataFrame, percent: int) -> DataFrame:
    """Rows ``(entry, doc_id, hub, n)`` of the sketch entries by which documents can meet."""
    entries = sketches.select("doc_id", "n_shingles", F.explode("sketch").alias("entry"))
    shared = entries.groupBy("entry").agg(F.count("*").alias("n")).where("n > 1")
    bound = [shared_at_least(size, percent) for size in range(SKETCH + 1)]
    least = F.element_at(F.array(*map(F.lit, bound)),
                         F.least(F.col("n_shingles"), F.lit(SKETCH)).cast("int") + 1)
    order = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.desc("entry"))
    kept = (entries.join(shared, "entry").withColumn("place", F.row_number().over(order))
            .where(F.col("place") >= least).select("entry", "doc_id"))
    kept = stored(kept, "near_duplicates")
    hubs = kept.groupBy("entry").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n"))
    return stored(kept.join(hubs.where("n > 1"), "entry"), "near_duplicates")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity reaches the bound, compared shingle by shingle."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("both", both)
            .where(100 * F.col("both") >= percent * (F.size("left") + F.size("right") - F.col("both")))
            .select("a", "b"))


def _open_blocks(blocks: DataFrame, joined: DataFrame) -> DataFrame:
    """Blocks that hold several components, the large ones as pairs of parts."""
    rows = blocks.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    rows = stored(rows, "near_duplicates")
    mixed = (rows.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("entry"))
    rows = rows.join(mixed, "entry", "left_semi")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return rows.select("entry", "doc_id", "component", "own", F.least("own", "other").alias("part"),
                       F.greatest("own", "other").alias("other_part"))


class SignatureTree:
    """Documents and, level by level, nodes over ``FANOUT`` of them.

    A node knows the OR of its documents' bitmaps, the range of their sizes and components
    and the largest number of shingles that fall on a bit with another of its document.
    """

    def __init__(self, rows: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray, components: np.ndarray):
        order = np.lexsort((sizes, components))
        self.rows = rows[order]
        bitmaps, sizes, components = bitmaps[order], sizes[order], components[order]
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, components, components, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, first, last, hidden = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(low, starts),
                np.maximum.reduceat(high, starts), np.minimum.reduceat(first, starts),
                np.maximum.reduceat(last, starts), np.maximum.reduceat(hidden, starts)))


def tree_join(left: SignatureTree, right: SignatureTree, percent: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows of the documents that may link, by a traversal of both trees from their roots."""
    depth = max(len(left.levels), len(right.levels)) - 1
    found = []
    todo = [(depth, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        depth, a, b = todo.pop()
        a_level, b_level = min(depth, len(left.levels) - 1), min(depth, len(right.levels) - 1)
        x, y = left.levels[a_level], right.levels[b_level]
        if len(a) > (step := max(1, PAIRS_AT_ONCE // x[0].shape[1])):
            todo += [(depth, a[i:i + step], b[i:i + step]) for i in range(0, len(a), step)]
            continue
        fits = (100 * x[2][a] >= percent * y[1][b]) & (100 * y[2][b] >= percent * x[1][a])
        fits &= (x[3][a] != y[4][b]) | (x[4][a] != y[3][b])
        a, b = a[fits], b[fits]
        most = np.bitwise_count(x[0][a] & y[0][b]).sum(axis=1, dtype=np.int64) + np.minimum(x[5][a], y[5][b])
        fits = (100 + percent) * most >= percent * (x[1][a] + y[1][b])
        a, b = a[fits], b[fits]
        if not len(a):
            continue
        if depth == 0:
            found.append((left.rows[a], right.rows[b]))
            continue
        a, a_from = _below(a, a_level, left, depth)
        b, b_from = _below(b, b_level, right, depth)
        a, b = np.repeat(a, b_from, axis=1).ravel(), np.tile(b, (1, a_from)).ravel()
        fits = (a >= 0) & (b >= 0)
        if left is right:
            fits &= a <= b
        todo.append((depth - 1, a[fits], b[fits]))
    return found


def _below(nodes: np.ndarray, level: int, tree: SignatureTree, depth: int) -> tuple[np.ndarray, int]:
    """Children of nodes, or the nodes again while the other tree is deeper; -1: none."""
    if level < depth:
        return nodes[:, None], 1
    children = nodes[:, None] * FANOUT + np.arange(FANOUT)
    return np.where(children < len(tree.levels[level - 1][0]), children, -1), FANOUT


def _tree_pairs(group: pa.Table, percent: int) -> dict | None:
    """Pairs of one block that may link and belong to it: those whose first common entry it is."""
    if group.num_rows < 2:
        return None
    columns = {k: group.column(k).to_numpy() for k in ("doc_id", "size", "component", "own")}
    entry, part, other = (group.column(k)[0].as_py() for k in ("entry", "part", "other_part"))
    bitmaps = group.column("bitmap").to_pylist()
    width = np.array([len(b) for b in bitmaps])

    def tree(chosen: np.ndarray, to: int) -> SignatureTree:
        bits = np.stack([_folded(np.frombuffer(bitmaps[i], np.uint64), to // 8) for i in chosen])
        return SignatureTree(chosen, bits, columns["size"][chosen].astype(np.int64), columns["component"][chosen])

    found = []
    for w in np.unique(width):
        for wide in (w, 2 * w):
            sides = [(w, part, wide, other)] + [(w, other, wide, part)] * (part != other and wide != w)
            for low, mine, high, yours in sides:
                a = np.flatnonzero((width == low) & (columns["own"] == mine))
                b = np.flatnonzero((width == high) & (columns["own"] == yours))
                if len(a) and len(b):
                    left = tree(a, w)
                    same = part == other and wide == w
                    found += tree_join(left, left if same else tree(b, w), percent)
    if not found:
        return None
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    entries = group.column("entries").to_pylist()
    own = [i for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True))
           if x != y and min(set(entries[x]).intersection(entries[y])) == entry]
    ids = np.stack([columns["doc_id"][a[own]], columns["doc_id"][b[own]]])
    return {"a": ids.min(axis=0), "b": ids.max(axis=0)}


def _folded(bits: np.ndarray, words: int) -> np.ndarray:
    while len(bits) > words:
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits
