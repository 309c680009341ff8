"""Training sequences packed by best fit, with a certificate of how few there can be.

Pieces of documents are dealt to groups, and each group is packed by best-fit decreasing.
Dual feasible functions give a lower bound for the number of sequences of any set of
pieces, and so certify each group. While the groups together need more than the bound of
all pieces, they exchange pieces: a group above its own bound hands on those of its loosest
sequences, a group that meets its bound only those of the loosest one. They are pooled into
fewer groups and packed anew, until the bound is met or a single group was left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.frames import map_columns, map_groups, stored
from fraudlens.llm.tokens import vocabulary_file, word_encoder

GROUP_ROWS = 100_000


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int = 0,
                   vocabulary: str | None = None) -> DataFrame:
    """Pack the token ids of ``docs(doc_id, text)`` into sequences of at most ``length``.

    A document is the ids of its text and then ``end_id``; a null text counts as empty.
    Only longer documents are cut, into pieces of ``length`` and a rest. Returns per
    piece: ``doc_id``, ``piece``, ``start`` (in its document), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset`` (in its sequence, without
    gaps). Repeated rows are packed each. Other columns are not read. ``vocabulary`` is
    the text of a tokenizer file.
    """
    pieces = token_pieces(docs, length, end_id, vocabulary).drop("ids_crc32")
    return _with_places(stored(pieces.withColumn("uid", F.monotonically_increasing_id()), "packing"), length)


def pack_lengths(docs: DataFrame, length: int = 2048, end_id: int = 0,
                 vocabulary: str | None = None) -> DataFrame:
    """As ``pack_documents``, with the checksum ``ids_crc32`` of each piece in place of its ids."""
    pieces = token_pieces(docs, length, end_id, vocabulary).drop("ids")
    return _with_places(stored(pieces.withColumn("uid", F.monotonically_increasing_id()), "packing"), length)


def token_pieces(docs: DataFrame, length: int, end_id: int, vocabulary: str | None = None) -> DataFrame:
    vocabulary = vocabulary or vocabulary_file()
    end = end_id.to_bytes(4, "little")

    def cut(columns: dict) -> dict:
        rows = []
        for doc_id, ids in zip(columns["doc_id"], word_encoder(vocabulary).encode(columns["text"]), strict=True):
            ids += end
            rows += [(doc_id, i, i * length, len(part) // 4, zlib.crc32(part), part) for i, part in enumerate(
                ids[at:at + 4 * length] for at in range(0, len(ids), 4 * length))]
        names = ("doc_id", "piece", "start", "length", "ids_crc32", "ids")
        return dict(zip(names, map(list, zip(*rows, strict=True)), strict=True))

    return map_columns(docs.select("doc_id", "text"), cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _with_places(pieces: DataFrame, length: int) -> DataFrame:
    """Give every piece its sequence; pieces of full length are sequences by themselves."""
    places = pack(pieces.where(F.col("length") < length).select("uid", "length"), length)
    whole = pieces.where(F.col("length") == length).select(
        "uid", (-1 - F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.join(places.union(whole), "uid").drop("uid")


def pack(items: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pack ``items(uid, length)``; returns ``uid``, ``sequence_id`` (from 0 up) and ``offset``.

    A group has about ``group_rows`` items and hands on about a twentieth of them at most.
    """
    sizes = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    counts = np.zeros(capacity + 1, np.int64)  # one entry for each length, however many items
    counts[list(sizes)] = list(sizes.values())
    bound, total, done, settled = lower_bound(counts), int(counts.sum()), 0, None
    pooled, open_items, level = total, items, 0
    while True:
        groups = max(1, -(-pooled // group_rows))
        dealt = open_items.withColumn("pool", F.pmod(F.xxhash64("uid", F.lit(level)), F.lit(groups)).cast("int"))
        packed = stored(map_groups(dealt, ["pool"], lambda g, lv=level: _packed(g, capacity, lv, group_rows // 20),
                                   "uid long, length long, sequence_id long, offset long, loose boolean"), "packing")
        used = {r["loose"]: (r["bins"], r["rows"]) for r in packed.groupBy("loose").agg(
            F.count_if(F.col("offset") == 0).alias("bins"), F.count("*").alias("rows")).collect()}
        needed = done + sum(bins for bins, _ in used.values())
        if needed <= bound or groups == 1:
            last = packed.select("uid", "sequence_id", "offset")
            return last if settled is None else settled.union(last)
        tight = packed.where("not loose").select("uid", "sequence_id", "offset")
        settled = tight if settled is None else settled.union(tight)
        done += used.get(False, (0, 0))[0]
        open_items = packed.where("loose").select("uid", "length")
        pooled, level = used.get(True, (0, 0))[1], level + 1


def lower_bound(counts: np.ndarray) -> int:
    """Fewest bins that items of these counts by size can need.

    For each threshold up to half the capacity, items above capacity less threshold count
    as full bins, items below the threshold as nothing and all others by their size.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    least = np.arange(capacity // 2 + 1)
    below = np.where(least > 0, volume[least - 1], 0)
    full = number[-1] - number[capacity - least]
    return int((full - (-(volume[capacity - least] - below) // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item by best-fit decreasing."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0  # bit r of rooms: some bin has r left
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, bins
            bins += 1
        place[item], offset[item] = target, capacity - room
        if left := room - size:
            by_room[left].append(target)
            rooms |= 1 << left
    return place, offset


def _packed(group: pa.Table, capacity: int, level: int, handed_on: int) -> dict:
    """Pack one group and mark the sequences to pack anew.

    These are its loosest ones, with about ``handed_on`` pieces, or only the loosest if the
    group's own bound certifies that it needs so many sequences.
    """
    uid, lengths = group.column("uid").to_numpy(), group.column("length").to_numpy()
    order = np.lexsort((uid, lengths))
    uid, lengths = uid[order], lengths[order]
    place, offset = best_fit(lengths, capacity)
    bins = int(place.max()) + 1
    room = capacity - np.bincount(place, lengths, bins)
    members = np.bincount(place, minlength=bins)
    loosest = np.argsort(-room, kind="stable")
    loose = np.zeros(bins, bool)
    certified = bins == lower_bound(np.bincount(lengths, minlength=capacity + 1))
    loose[loosest[:1 if certified else np.searchsorted(np.cumsum(members[loosest]), handed_on) + 1]] = True
    first = (level << 56) + (group.column("pool")[0].as_py() << 32)
    return {"uid": uid, "length": lengths, "sequence_id": first + place, "offset": offset, "loose": loose[place]}
