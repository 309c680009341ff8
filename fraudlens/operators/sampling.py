"""Seeded, partition-independent sampling, exact stratified splits and top-k.

Randomness comes from hashing ``seed:purpose`` with the row key, so the same
seed gives the same rows however the data is partitioned.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform_hash(key: str | Column, seed: int, purpose: str) -> Column:
    """A repeatable draw in [0, 1) per key for one purpose."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(f"{seed}:{purpose}"), k)
    return h.bitwiseAND(F.lit(_MASK53)).cast("double") / F.lit(float(1 << 53))


def top_k(df: DataFrame, by: str, key: str, k: int = 10) -> DataFrame:
    """The k rows with the largest ``by`` (ties: smaller key first).

    Adds ``rank`` (1 for the largest) and returns rows in ascending order of
    ``by``.  Each task keeps its own k best before one small merge.
    """
    order = [F.desc(by), F.asc(key)]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy(F.desc("rank"))


def sample_n(df: DataFrame, n: int | None, key: str, seed: int = 42,
             purpose: str = "sample", buckets: int = 1 << 16,
             max_ranked: int = 1_000_000) -> DataFrame:
    """An exact-size uniform sample of min(n, rows) rows without replacement.

    Rows are ranked by a seeded hash u of their key and the n smallest are
    kept, so every subset of size n is equally likely.  A histogram of u
    (one aggregation pass, ``buckets`` counts to the driver) finds the bucket
    where the running count reaches n; while that bucket holds more than
    ``max_ranked`` rows the search zooms into it with another pass.
    Only rows of that bucket are ordered, to find the last one chosen; all rows up to it
    are then kept by one filter and stay where they are.  ``n=None`` keeps every row.
    """
    if n is None:
        return df
    if n < 1:
        return df.limit(0)
    tagged = df.withColumn("_u", uniform_hash(key, seed, purpose))
    lo, hi, below, total = 0.0, 1.0, 0, None
    while True:
        width = (hi - lo) / buckets
        span = tagged.where((F.col("_u") >= F.lit(lo)) & (F.col("_u") < F.lit(hi)))
        hist = (span.groupBy(F.floor((F.col("_u") - F.lit(lo)) / F.lit(width)).alias("b"))
                    .agg(F.count(F.lit(1)).alias("c")).collect())
        counts = sorted((int(r["b"]), int(r["c"])) for r in hist)
        if total is None:
            total = sum(c for _, c in counts)
            if n >= total:
                return df
        running, cut, inside = below, None, 0
        for b, c in counts:
            if running + c >= n:
                cut, inside = b, c
                break
            running += c
        if inside <= max_ranked or width <= 1e-15:
            bucket = F.floor((F.col("_u") - F.lit(lo)) / F.lit(width))
            zoomed = (F.col("_u") >= F.lit(lo)) & (F.col("_u") < F.lit(hi))
            at_cut = tagged.where(zoomed & (bucket == F.lit(cut)))
            order = F.struct("_u", key)
            # The last row chosen, and the next one: where both are alike, only a limit can part them.
            last = at_cut.select(order.alias("at")).orderBy("at").offset(n - running - 1).limit(2).collect()
            if len(last) < 2 or last[0] != last[1]:
                end = F.struct(F.lit(last[0]["at"]["_u"]).alias("_u"), F.lit(last[0]["at"][key]).cast(df.schema[key].dataType).alias(key))
                return tagged.where(order <= end).drop("_u")
            below_cut = tagged.where((F.col("_u") < F.lit(lo)) | (zoomed & (bucket < F.lit(cut))))
            return below_cut.unionByName(at_cut.orderBy("_u", key).limit(n - running)).drop("_u")
        below, lo, hi = running, lo + cut * width, lo + (cut + 1) * width


def _share(keep: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``keep`` rows among classes in proportion to ``counts``.

    Round down, then give the leftover rows to the largest remainders, ties
    to the smaller label.  Exact integer arithmetic.
    """
    total = sum(counts.values())
    base = {c: keep * n // total for c, n in counts.items()}
    rem = {c: keep * n % total for c, n in counts.items()}
    left = keep - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def split_quotas(counts: dict[int, int], holdout: float = 0.30,
                 test_share: float = 0.50) -> dict[int, tuple[int, int, int]]:
    """Rows per class for (train, validation, test).

    Holdout H = ceil(holdout * N); test T = ceil(test_share * H).  Training
    keeps N - H rows and validation H - T, each shared among classes by
    ``_share``.  A class with fewer than two rows at a stage is an error.
    """
    total = sum(counts.values())
    for c, n in counts.items():
        if n < 2:
            raise ValueError(f"class {c} has {n} row(s); at least 2 are needed to split")
    hold = math.ceil(Fraction(str(holdout)) * total)
    test = math.ceil(Fraction(str(test_share)) * hold)
    train = _share(total - hold, counts)
    rest = {c: counts[c] - train[c] for c in counts}
    for c, n in rest.items():
        if n < 2:
            raise ValueError(f"class {c} has {n} held-out row(s); at least 2 are needed")
    val = _share(hold - test, rest)
    return {c: (train[c], val[c], rest[c] - val[c]) for c in counts}


def bucket_count(total: int, rows_per_bucket: int = 1_000_000, least: int = 256) -> int:
    """Buckets for ranking ``total`` rows in windows: at least ``least``, doubled
    until a bucket holds about ``rows_per_bucket`` rows, so each window (one
    task's sort) stays bounded as the data grows."""
    buckets = least
    while total / buckets > rows_per_bucket:
        buckets *= 2
    return buckets


def stratified_split(df: DataFrame, label: str, key: str, holdout: float = 0.30,
                     test_share: float = 0.50, seed: int = 42,
                     rows_per_bucket: int = 500_000) -> DataFrame:
    """Add ``split`` (train / validation / test) with exact class quotas.

    Rows of a class are ranked by a seeded hash; the first quota go to
    training, the next to validation, the rest to test.  The ranking is
    computed per (class, hash bucket), plus the running count of earlier
    buckets, so no task holds a whole class even when one class is almost
    every row.
    """
    u = uniform_hash(key, seed, "split")
    sized = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {int(r[label]): int(r["n"]) for r in sized}
    quotas = split_quotas(counts, holdout, test_share)
    total = sum(counts.values())
    buckets = bucket_count(total, rows_per_bucket)
    tagged = (df.withColumn("_u", u)
                .withColumn("_b", F.floor(F.col("_u") * buckets).cast("int")))
    sizes = tagged.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select(
        label, "_b",
        (F.sum("_c").over(Window.partitionBy(label).orderBy("_b")) - F.col("_c")).alias("_off"))
    rank = (F.col("_off") + F.row_number().over(
        Window.partitionBy(label, "_b").orderBy("_u", key)) - 1)
    train_q = F.lit(None).cast("long")
    val_q = F.lit(None).cast("long")
    for c, (tr, va, _) in quotas.items():
        train_q = F.when(F.col(label) == c, F.lit(tr)).otherwise(train_q)
        val_q = F.when(F.col(label) == c, F.lit(tr + va)).otherwise(val_q)
    split = (F.when(F.col("_rank") < train_q, F.lit("train"))
              .when(F.col("_rank") < val_q, F.lit("validation"))
              .otherwise(F.lit("test")))
    return (tagged.join(offsets, [label, "_b"])
                  .withColumn("_rank", rank)
                  .withColumn("split", split)
                  .drop("_u", "_b", "_off", "_rank"))
