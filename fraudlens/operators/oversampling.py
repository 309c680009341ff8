"""SMOTE for a distributed training set (Chawla et al., JAIR 2002).

With M minority and J majority rows, J - M synthetic minority rows are added.
Each is x + u (z - x): x a random minority row, z one of its k nearest other
minority rows (Euclidean over the features, ties by smaller key), and one u
in [0, 1) for every feature.  Features whose training values are all whole
numbers are truncated toward zero afterwards.

The exact neighbour search sorts the rows into boxes and compares a row only with
boxes that can hold one of its neighbours.  The approximate variant sorts the
rows along several random projections and compares each row only with a
fixed window of rows around it in each order, so its work is linear.

All draws are hashes of (seed, purpose, index), so results do not depend on
partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.sampling import bucket_count, uniform_hash
from fraudlens.session import shared_root


def _materialized(points: DataFrame) -> DataFrame:
    """The class rows written once to the shared checkpoint folder.

    The neighbour searches run a dozen passes over them (counts, spreads,
    quantiles per projection, block pairs); without the cut each pass would
    recompute whatever built the features.
    """
    shared_root(points.sparkSession)
    return points.checkpoint()


def _projection_ranks(proj: DataFrame, key: str, buckets: int = 256) -> DataFrame:
    """Replace q by a dense 0-based ``rank`` in (q, key) order within each projection ``p``.

    Ranks are per-bucket row numbers plus the rows in earlier buckets of the
    same projection.  Bucket edges are approximate quantiles of q per
    projection (one grouped pass, a handful of rows joined back), so buckets
    are balanced and equal q values share a bucket.
    """
    fractions = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    edges = proj.groupBy("p").agg(
        F.percentile_approx("q", fractions, max(10_000, 4 * buckets)).alias("edges"))
    tagged = (proj.join(F.broadcast(edges), "p")
                  .withColumn("bkt", F.size(F.filter("edges", lambda e: e < F.col("q"))))
                  .drop("edges"))
    sizes = tagged.groupBy("p", "bkt").agg(F.count(F.lit(1)).alias("c"))
    offsets = sizes.select("p", "bkt", (F.sum("c").over(Window.partitionBy("p").orderBy("bkt"))
                                        - F.col("c")).alias("off"))
    rank = F.col("off") + F.row_number().over(Window.partitionBy("p", "bkt").orderBy("q", key)) - 1
    return (tagged.join(F.broadcast(offsets), ["p", "bkt"])
                  .withColumn("rank", rank.cast("long"))
                  .drop("bkt", "off", "q"))


def _attach_features(nn: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """(r, found): the neighbours ``nn`` of each ``r`` in order, with keys ``kz`` and features ``fz``."""
    feats = points.select(F.col(key).cast("long").alias("kz"), F.col("features").alias("fz"))
    long = nn.select("r", F.posexplode("nn").alias("j", "e")).select("r", "j", F.col("e.kz").alias("kz"))
    return (long.join(feats, "kz").groupBy("r")
                .agg(F.sort_array(F.collect_list(F.struct("j", "kz", "fz"))).alias("found")))


def _block_top_k(k: int):
    """pandas function: top-k references for the query rows of one block pair."""
    import numpy as np
    import pandas as pd

    def run(pdf: "pd.DataFrame") -> "pd.DataFrame":
        q = pdf[pdf["role"] == 0]
        ref = pdf[pdf["role"] == 1]
        if q.empty or ref.empty:
            return pd.DataFrame({"qk": [], "d": [], "kz": []})
        rx = np.stack(ref["features"].to_numpy()).astype(np.float64)
        rk = ref["k"].to_numpy(np.int64)
        # references in key order, so a stable sort on distance breaks ties by key
        by_key = np.argsort(rk, kind="stable")
        rx, rk = rx[by_key], rk[by_key]
        out_d, out_k = [], []
        qx_all = np.stack(q["features"].to_numpy()).astype(np.float64)
        step = max(1, 4_000_000 // (rx.shape[0] * rx.shape[1]))
        for s0 in range(0, len(qx_all), step):
            d = ((qx_all[s0:s0 + step, None, :] - rx[None, :, :]) ** 2).sum(axis=2)
            order = np.argsort(d, axis=1, kind="stable")[:, :k]
            out_d.append(np.take_along_axis(d, order, axis=1))
            out_k.append(rk[order])
        d, kz = np.concatenate(out_d), np.concatenate(out_k)
        return pd.DataFrame({"qk": np.repeat(q["k"].to_numpy(np.int64), d.shape[1]), "d": d.ravel(),
                             "kz": kz.ravel()})

    return run


def _window_top_k(k: int, width: int):
    """pandas function: for the core rows of one rank chunk of one projection,
    the k best of the rows within ``width`` ranks (the chunk carries a halo of
    ``width`` rows from each neighbouring chunk)."""
    import numpy as np
    import pandas as pd

    def run(pdf: "pd.DataFrame") -> "pd.DataFrame":
        pdf = pdf.sort_values("rank")
        x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
        keys = pdf["k"].to_numpy(np.int64)
        n = len(keys)
        # column width + o - 1 holds the row o ranks above, column width - o the row o below
        dist = np.full((n, 2 * width), np.inf)
        cand = np.full((n, 2 * width), -1, dtype=np.int64)
        for o in range(1, min(width, n - 1) + 1):
            d = ((x[o:] - x[:-o]) ** 2).sum(axis=1)
            dist[:n - o, width + o - 1], cand[:n - o, width + o - 1] = d, keys[o:]
            dist[o:, width - o], cand[o:, width - o] = d, keys[:-o]
        core = pdf["core"].to_numpy(bool)
        dist, cand, qk = dist[core], cand[core], keys[core]
        order = np.lexsort((cand, dist), axis=-1)[:, :k]
        best, kz = np.take_along_axis(dist, order, 1), np.take_along_axis(cand, order, 1)
        found = np.isfinite(best)
        return pd.DataFrame({"qk": np.broadcast_to(qk[:, None], best.shape)[found],
                             "d": best[found], "kz": kz[found]})

    return run


# The class is cut into at most BOX_SLICES ** 3 boxes, so their bounds always fit in
# every task; bounds are kept for the BOUNDED_FEATURES features of largest spread.
BOX_SLICES = 16
BOUNDED_FEATURES = 6


def _distinct_vectors(points: DataFrame, key: str, n: int) -> DataFrame:
    """(v, features, keys): each distinct vector with its ``n`` smallest keys; ``v`` is the first.

    Keys are reduced in salted groups first, so a vector of very many rows needs no large group.
    """
    def least(keys: Column) -> Column:
        return F.slice(F.sort_array(keys), 1, n).alias("keys")

    salted = points.select("features", F.col(key).cast("long").alias("k"),
                           F.pmod(F.xxhash64(key), F.lit(256)).alias("salt"))
    return (salted.groupBy("features", "salt").agg(least(F.collect_list("k")))
                  .groupBy("features").agg(least(F.flatten(F.collect_list("keys"))))
                  .select(F.col("keys")[0].alias("v"), "features", "keys"))


def _boxed(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, list[int]]:
    """Add ``box``: slices of about equal counts along the three widest features in turn.

    Also returns the widest features.
    """
    n_feat = len(vectors.first()["features"])
    count, *spread = vectors.agg(
        F.count(F.lit(1)), *[F.stddev_pop(F.col("features")[i]) for i in range(n_feat)]).first()
    widest = sorted(range(n_feat), key=lambda i: -(spread[i] or 0.0))[:BOUNDED_FEATURES]
    slices = min(BOX_SLICES, math.ceil((count / block_rows) ** (1 / 3)))
    boxed = vectors.withColumn("box", F.lit(0))
    for i in widest[:3] if slices > 1 else []:
        value = F.col("features")[i]
        shares = F.array(*[F.lit(s / slices) for s in range(1, slices)])
        edges = boxed.groupBy("box").agg(F.percentile_approx(value, shares, 1000).alias("edges"))
        place = F.size(F.filter("edges", lambda e: e < value))
        boxed = boxed.join(edges, "box").withColumn("box", F.col("box") * slices + place).drop("edges")
    return boxed, widest


def _search(queries: DataFrame, references: DataFrame, k: int) -> DataFrame:
    """The k best references of block ``rb`` for each row of ``queries(qb, rb, k, features)``."""
    pairs = queries.select("qb", "rb").distinct()
    refs = references.withColumnRenamed("block", "rb").join(pairs, "rb")
    both = [rows.select("qb", "rb", F.lit(role).alias("role"), "k", "features")
            for role, rows in enumerate((queries, refs))]
    return both[0].unionByName(both[1]).groupBy("qb", "rb").applyInPandas(
        _block_top_k(k), "qk long, d double, kz long")


def _near_boxes(rows: DataFrame, bounds: list, widest: list[int]) -> DataFrame:
    """(qb, k, features, box, parts) for every box that may hold a point within a row's ``limit``."""
    import numpy as np
    import pandas as pd

    boxes, parts = (np.array([r[c] for r in bounds]) for c in ("box", "parts"))
    low, high = (np.array([r[c] for r in bounds], dtype=np.float64) for c in ("low", "high"))

    def near(batches):
        for whole in batches:
            for start in range(0, len(whole), 128):
                pdf = whole.iloc[start:start + 128]
                x = np.stack(pdf["features"].to_numpy())[:, None, widest]
                gap = np.maximum(np.maximum(low - x, x - high), 0.0)
                # a little less than the distance to the box, as sums are rounded
                least = (gap ** 2).sum(axis=2) * (1 - 1e-9)
                row, box = np.nonzero(least <= pdf["limit"].to_numpy()[:, None])
                yield pd.DataFrame({"qb": pdf["block"].to_numpy()[row], "k": pdf["v"].to_numpy()[row],
                                    "features": pdf["features"].to_numpy()[row], "box": boxes[box],
                                    "parts": parts[box]})

    return rows.select("block", "v", "features", "limit").mapInPandas(
        near, "qb long, k long, features array<double>, box int, parts int")


def exact_neighbours(points: DataFrame, key: str, k: int = 5, block_rows: int = 2048) -> DataFrame:
    """(key, features, neighbours) with the k nearest other rows' features.

    Equal vectors are searched once.  Vectors are dealt to boxes of near ones, and boxes of
    more than ``block_rows`` to several blocks.  Each vector is compared with its own block
    first, then only with blocks whose box is no farther than its k-th neighbour so far.
    A task holds two blocks at most.  Ties in distance go to the smaller key.
    """
    total = points.count()
    if total <= k:
        raise ValueError(f"need more than {k} minority rows, found {total}")
    # Of equal vectors only the first k + 1 rows can be neighbours; one may be the row itself.
    boxed, widest = _boxed(_materialized(_distinct_vectors(points, key, k + 1)), block_rows)
    boxed = _materialized(boxed)
    ends = [F.array(*[end(F.col("features")[i]) for i in widest]).alias(name)
            for name, end in (("low", F.min), ("high", F.max))]
    bounds = boxed.groupBy("box").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("parts"), *ends)

    def block(part: Column) -> Column:
        return F.col("box").cast("long") * (1 << 32) + part

    blocks = boxed.join(F.broadcast(bounds.select("box", "parts")), "box").withColumn(
        "block", block(F.pmod(F.xxhash64("v"), F.col("parts"))))
    references = blocks.select("block", F.explode("keys").alias("k"), "features")
    own = _materialized(_search(blocks.select(
        F.col("block").alias("qb"), F.col("block").alias("rb"), F.col("v").alias("k"), "features"), references, k + 1))
    limits = own.groupBy(F.col("qk").alias("v")).agg(
        F.when(F.count(F.lit(1)) > k, F.max("d")).otherwise(F.lit(float("inf"))).alias("limit"))
    further = _near_boxes(blocks.join(limits, "v"), bounds.collect(), widest)
    further = further.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    further = further.withColumn("rb", block(F.col("part"))).where(F.col("rb") != F.col("qb"))
    best = own.unionByName(_search(further, references, k + 1))
    nn = best.groupBy(F.col("qk").alias("r")).agg(
        F.slice(F.sort_array(F.collect_list(F.struct("d", "kz"))), 1, k + 1).alias("nn"))
    found = _attach_features(nn, points, key).join(boxed.select(F.col("v").alias("r"), "features"), "r")
    others = F.slice(F.filter("found", lambda e: e["kz"] != F.col(key)), 1, k)
    return points.select(key, "features").join(found, "features").select(
        key, "features", others["fz"].alias("neighbours"))


def approximate_neighbours(points: DataFrame, key: str, k: int = 5, projections: int = 8,
                           width: int = 24, seed: int = 42, chunk_rows: int = 4096) -> DataFrame:
    """Approximate k nearest neighbours from several random-projection orders.

    Each projection sorts the rows along a random direction; candidates are
    the ``width`` rows on either side in each order.  Work per row is fixed
    (at most 2 * width * projections candidates) whatever the class size.
    All projections run in one plan: rows are exploded once per projection
    and ranked by a window partitioned on the projection; each chunk of
    ``chunk_rows`` consecutive ranks (plus ``width`` rows either side) is one
    task that computes its window distances with NumPy and emits only each
    row's k best, so a row's features cross the shuffle about once per
    projection and pairs are never materialised as rows.
    """
    import random

    total = points.count()
    if total <= k:
        raise ValueError(f"need more than {k} minority rows, found {total}")
    n_feat = len(points.select("features").first()["features"])
    scale = points.agg(*[F.stddev_pop(F.col("features")[i]).alias(str(i)) for i in range(n_feat)]).first()
    rng = random.Random(seed)
    # random directions, weighted by each feature's spread
    directions = [[rng.gauss(0.0, 1.0) * (scale[str(i)] or 0.0) for i in range(n_feat)]
                  for _ in range(projections)]
    # one dot product per direction; a literal matrix and higher-order
    # functions keep the expression small whatever the feature count
    matrix = F.array(*[F.array(*[F.lit(float(x)) for x in w]) for w in directions])
    dots = F.transform(matrix, lambda w: F.aggregate(
        F.zip_with(w, F.col("features"), lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x))
    proj = points.select(key, "features", F.posexplode(dots).alias("p", "q"))
    ranked = _projection_ranks(proj, key, bucket_count(total))
    # contiguous rank chunks per projection; rows near a chunk edge are also
    # sent to the neighbouring chunk, so each chunk sees every candidate of
    # its own rows
    chunk = max(chunk_rows, 4 * width)
    c = F.floor(F.col("rank") / chunk).cast("long")
    within = F.col("rank") - c * chunk
    copies = F.array(
        F.struct(c.alias("c"), F.lit(True).alias("core")),
        F.when(within < width, F.struct((c - 1).alias("c"), F.lit(False).alias("core"))),
        F.when(within >= chunk - width, F.struct((c + 1).alias("c"), F.lit(False).alias("core"))))
    rows = (ranked.select("p", "rank", F.col(key).cast("long").alias("k"), "features",
                          F.explode(copies).alias("t"))
                  .where(F.col("t").isNotNull() & (F.col("t.c") >= 0) & (F.col("t.c") * chunk < total))
                  .select("p", "rank", "k", "features", "t.c", "t.core"))
    best = rows.groupBy("p", "c").applyInPandas(_window_top_k(k, width), "qk long, d double, kz long")
    # the same pair can come from several projections
    nn = best.groupBy(F.col("qk").alias("kx")).agg(F.slice(
        F.sort_array(F.array_distinct(F.collect_list(F.struct("d", "kz")))), 1, k).alias("nn"))
    found = _attach_features(nn.withColumnRenamed("kx", "r"), points, key)
    return points.select(key, "features").join(found, F.col(key) == F.col("r")).select(
        key, "features", F.col("found.fz").alias("neighbours"))


def whole_number_mask(df: DataFrame, n_feat: int) -> list[bool]:
    """Per feature: whether every training value is a whole number.

    A few rows show most features with fractions.  All rows are then searched for one with a
    fraction in any other feature, by one comparison of arrays a row, until there is none.
    """
    fractional: set[int] = set()
    rows = df.select("features").limit(1000).collect()
    while rows:
        fractional.update(i for r in rows for i, v in enumerate(r["features"] or ())
                          if v is not None and not (abs(v) < 2**63 and float(v).is_integer()))
        ends = [-1, *sorted(fractional), n_feat]

        def has_fraction(vector: Column) -> Column:
            others = F.concat(F.array().cast("array<double>"), *[
                F.slice(vector, low + 2, high - low - 1) for low, high in zip(ends, ends[1:]) if high - low > 1])
            return ~others.eqNullSafe(others.try_cast("array<bigint>").cast("array<double>"))

        # Named once, a vector that is still to be built is built once a row and not for every slice.
        found = F.get(F.filter(F.array("features"), has_fraction), F.lit(0))
        rows = df.agg(F.max(found).alias("features")).where("features is not null").collect()
    return [i not in fractional for i in range(n_feat)]


def smote(train: DataFrame, key: str = "transaction_id", label: str = "label", k: int = 5,
          seed: int = 42, approximate: bool = False) -> DataFrame:
    """Training rows plus synthetic minority rows, with ``synthetic`` flag.

    Output columns: key (null for synthetic rows), synthetic, label, features.
    """
    counts = {int(r[label]): int(r["n"]) for r in
              train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = train.select(key, F.lit(False).alias("synthetic"), F.col(label).cast("int").alias(label),
                             "features")
    if len(counts) < 2:
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m, deficit = counts[minority], counts[majority] - counts[minority]
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {m}")
    if deficit == 0:
        return originals
    points = _materialized(train.where(F.col(label) == minority).select(key, "features"))
    n_feat = len(points.first()["features"])
    mask = whole_number_mask(train, n_feat)
    nn = (approximate_neighbours(points, key, k, seed=seed) if approximate
          else exact_neighbours(points, key, k))
    # number the minority rows 0..m-1 so a draw can address a parent
    parents = _dense_index(nn, key, bucket_count(m))
    spark = train.sparkSession
    draws = spark.range(deficit).select(
        F.col("id"),
        F.floor(uniform_hash("id", seed, "smote-parent") * m).cast("long").alias("_i"),
        uniform_hash("id", seed, "smote-neighbour").alias("_v"),
        uniform_hash("id", seed, "smote-gap").alias("_u"))
    z = F.element_at("neighbours", (F.floor(F.col("_v") * F.size("neighbours")) + 1).cast("int"))
    joined = draws.join(parents, "_i").withColumn("_z", z)
    x = F.col("features")
    parts = []
    for i in range(n_feat):
        v = x[i] + F.col("_u") * (F.col("_z")[i] - x[i])
        parts.append(F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double") if mask[i] else v)
    truncated = F.array(*parts)
    synth = joined.select(F.lit(None).cast("long").alias(key), F.lit(True).alias("synthetic"),
                          F.lit(minority).cast("int").alias(label), truncated.alias("features"))
    return originals.unionByName(synth)


def _dense_index(df: DataFrame, key: str, buckets: int = 256) -> DataFrame:
    """Add ``_i``, a dense, repeatable 0-based index, without one big task."""
    h = F.floor(uniform_hash(key, 0, "index") * buckets).cast("int")
    tagged = df.withColumn("_b", h)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select("_b", (F.sum("_c").over(Window.orderBy("_b")) - F.col("_c")).alias("_o"))
    idx = F.col("_o") + F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1
    return (tagged.join(F.broadcast(offsets), "_b")
                  .withColumn("_i", idx.cast("long")).drop("_b", "_o"))


def neighbour_recall(points: DataFrame, key: str, k: int = 5, **approximate) -> DataFrame:
    """How many of each row's exact k nearest neighbours the approximate search finds.

    Both searches run over the same rows; neighbours are compared by their
    feature vectors, so an equally distant copy of a neighbour counts as found.
    Returns one row: rows, k, exact (distinct exact neighbours summed over
    rows), found, recall and rows_complete (rows whose every exact neighbour
    was found).
    """
    points = _materialized(points.select(key, "features"))
    exact = exact_neighbours(points, key, k).select(key, F.array_distinct("neighbours").alias("e"))
    approx = approximate_neighbours(points, key, k, **approximate).select(key, F.col("neighbours").alias("a"))
    per_row = exact.join(approx, key, "left").select(
        F.size("e").alias("ne"),
        F.size(F.array_intersect("e", F.coalesce("a", F.array().cast("array<array<double>>")))).alias("nf"))
    return per_row.agg(
        F.count(F.lit(1)).alias("rows"), F.lit(k).alias("k"),
        F.sum("ne").cast("long").alias("exact"), F.sum("nf").cast("long").alias("found"),
        (F.sum("nf") / F.sum("ne")).alias("recall"),
        F.count_if(F.col("nf") == F.col("ne")).alias("rows_complete"))
