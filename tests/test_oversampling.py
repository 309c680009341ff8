import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.oversampling import (approximate_neighbours, exact_neighbours, neighbour_recall,
                                              smote, whole_number_mask)


def points(spark, n, dims=3, seed=1, whole=False):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = [float(rng.randint(0, 5)) if whole else round(rng.uniform(0, 10), 1) for _ in range(dims)]
        rows.append((i, v))
    return spark.createDataFrame(rows, "transaction_id long, features array<double>")


def brute_force(rows, k):
    out = {}
    for key, x in rows:
        ds = sorted((sum((a - b) ** 2 for a, b in zip(x, z)), kz) for kz, z in rows if kz != key)
        out[key] = [kz for _, kz in ds[:k]]
    return out


def test_exact_neighbours_match_brute_force(spark):
    df = points(spark, 120, whole=True)  # many ties in distance
    rows = [(r.transaction_id, r.features) for r in df.collect()]
    want = brute_force(rows, 5)
    by_key = dict(rows)
    got = {r.transaction_id: r.neighbours for r in exact_neighbours(df, "transaction_id", 5, 4).collect()}
    assert set(got) == set(want)
    for key, feats in got.items():
        assert feats == [by_key[k] for k in want[key]]


def test_approximate_neighbours_recall(spark):
    df = points(spark, 300, dims=4, seed=3)
    rows = [(r.transaction_id, r.features) for r in df.collect()]
    want = brute_force(rows, 5)
    by_key = dict(rows)
    got = {r.transaction_id: r.neighbours for r in approximate_neighbours(df, "transaction_id", 5).collect()}
    hits = sum(len({tuple(f) for f in got[k]} & {tuple(by_key[j]) for j in want[k]}) for k in want)
    recall = hits / (5 * len(want))
    assert recall >= 0.8, recall


def test_approximate_neighbours_do_not_depend_on_chunking(spark):
    df = points(spark, 250, dims=3, seed=4, whole=True)  # ties across chunk edges

    def run(chunk_rows):
        out = approximate_neighbours(df, "transaction_id", 5, projections=3, width=6,
                                     chunk_rows=chunk_rows)
        return {r.transaction_id: [tuple(f) for f in r.neighbours] for r in out.collect()}

    whole = run(10_000)
    assert len(whole) == 250
    assert run(24) == whole  # many chunks of 24 ranks, each with a halo of 6 either side


def test_neighbour_recall_matches_brute_force(spark):
    df = points(spark, 200, dims=4, seed=9)
    rows = [(r.transaction_id, r.features) for r in df.collect()]
    want = brute_force(rows, 5)
    by_key = dict(rows)
    approx = {r.transaction_id: {tuple(f) for f in r.neighbours}
              for r in approximate_neighbours(df, "transaction_id", 5, projections=3, width=6).collect()}
    exact = {k: {tuple(by_key[j]) for j in v} for k, v in want.items()}
    found = sum(len(exact[k] & approx.get(k, set())) for k in exact)
    total = sum(len(v) for v in exact.values())
    rep = neighbour_recall(df, "transaction_id", 5, projections=3, width=6).first()
    assert (rep.rows, rep.k, rep.exact, rep.found) == (200, 5, total, found)
    assert rep.recall == pytest.approx(found / total)
    assert rep.rows_complete == sum(exact[k] <= approx.get(k, set()) for k in exact)


def training_rows(spark, neg=94, pos=6):
    rng = random.Random(7)
    rows = [(i, 0, [rng.uniform(0, 100), float(rng.randint(0, 3))]) for i in range(neg)]
    rows += [(neg + i, 1, [rng.uniform(200, 300), float(rng.randint(0, 3))]) for i in range(pos)]
    return spark.createDataFrame(rows, "transaction_id long, label int, features array<double>")


def test_smote_balances_and_interpolates(spark):
    train = training_rows(spark)
    out = smote(train, "transaction_id", "label", k=5, seed=42)
    synth = out.where("synthetic").collect()
    assert len(synth) == 88
    assert out.where(~F.col("synthetic")).count() == 100
    pos = [r.features for r in train.where("label = 1").collect()]
    lo = [min(p[i] for p in pos) for i in range(2)]
    hi = [max(p[i] for p in pos) for i in range(2)]
    for r in synth:
        assert r.label == 1 and r.transaction_id is None
        assert all(lo[i] <= r.features[i] <= hi[i] for i in range(2))
        assert r.features[1] == int(r.features[1])  # whole-number feature stays whole
    again = smote(train.repartition(3), "transaction_id", "label", k=5, seed=42)
    assert sorted(map(tuple, (r.features for r in again.where("synthetic").collect()))) == \
        sorted(map(tuple, (r.features for r in synth)))


def test_smote_needs_six_minority_rows(spark):
    with pytest.raises(ValueError):
        smote(training_rows(spark, pos=5), "transaction_id", "label", k=5)


def test_whole_number_features_are_found_in_all_rows(spark):
    nan = float("nan")
    plain = [([1.0, -0.0, 2.0, None, 0.0, 3.0],)] * 1500
    rare = [([1.0, 2.0, 2.5, None, 0.0, 3.0],), ([0.0, 2.0, 2.0, 7.0, nan, 3.0],), ([0.0, 2.0, 2.0, None, 1.0, -0.5],)]
    rows = spark.createDataFrame(plain + rare, "features array<double>")
    assert whole_number_mask(rows, 6) == [True, True, False, True, False, False]
    assert whole_number_mask(rows.limit(0), 2) == [True, True]


def plan_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_vectors_are_built_once_a_row_to_find_whole_numbers(spark, monkeypatch):
    rows = spark.range(1500).select(F.array(*[F.sqrt(F.col("id") + n) if n % 2 else F.col("id") * 1.0 for n in range(10)]).alias("features"))
    plans, agg = [], type(rows).agg

    def noted(df, *columns):
        plans.append(plan_text(agg(df, *columns)))
        return agg(df, *columns)

    monkeypatch.setattr(type(rows), "agg", noted)
    assert whole_number_mask(rows, 10) == [n % 2 == 0 for n in range(10)]
    assert plans and all(plan.count("sqrt(") == 5 for plan in plans)
