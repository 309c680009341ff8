"""Card histories, purchase points, reconciliation, drift and thresholds on small rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import drift, history
from fraudlens.operators.reconciliation import unmatched_rows

TXNS = "transaction_id long, card_id long, merchant_id long, transaction_date timestamp_ntz, amount string"
START = dt.datetime(2020, 1, 1)


def made_txns(count, cards=3, days=90, seed=1):
    """Made-up card use, with one busy card, equal instants, refunds and unreadable amounts."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        card = 0 if draw.random() < 0.6 else draw.randrange(cards)
        at = START + dt.timedelta(minutes=draw.randrange(days * 24) * 60)
        amount = draw.choice(["$10.10", "$-5.00", "$1,000.01", " $7.35", None, "12d"])
        rows.append((i, card, draw.randrange(4), at, amount))
    return rows


def money(text):
    text = (text or "").strip().replace("$", "").replace(",", "")
    return float(text) if text and "d" not in text else None


def expected_history(rows):
    out = {}
    for i, card, merchant, at, _ in rows:
        before = [r for r in rows if r[1] == card and r[3] < at]
        recent = [r for r in before if at - r[3] <= dt.timedelta(hours=24)]

        def spend(chosen):
            return [m for r in chosen if (m := money(r[4])) is not None and m > 0]

        out[i] = (len(recent), sum(spend(recent)), sum(spend(before)) / len(spend(before)) if spend(before) else None,
                  min((at - r[3]).total_seconds() for r in before) if before else None, all(r[2] != merchant for r in before))
    return out


@pytest.mark.parametrize("slice_days", [1, 7, 400])
def test_card_history_equals_brute_force(spark, slice_days):
    rows = made_txns(400)
    table = spark.createDataFrame(rows + rows[:50], TXNS)  # delivered copies change nothing
    got = {r.transaction_id: tuple(r)[1:] for r in history.card_history(table, slice_days).collect()}
    want = expected_history(rows)
    assert got.keys() == want.keys()
    for i in want:
        assert got[i] == pytest.approx(want[i]), rows[i]


def test_later_transactions_change_no_history(spark):
    rows = made_txns(300)
    cut = START + dt.timedelta(days=45)
    early = [r for r in rows if r[3] <= cut]
    part = history.card_history(spark.createDataFrame(early, TXNS)).collect()
    whole = history.card_history(spark.createDataFrame(rows, TXNS)).where(F.col("transaction_id").isin([r[0] for r in early])).collect()
    assert sorted(part) == sorted(whole)
    assert history.card_history(spark.createDataFrame([], TXNS)).count() == 0


def test_rows_shortly_before_events(spark):
    draw, width = random.Random(3), 2 * history.DAY
    rows = [(draw.randrange(3), draw.randrange(20) * history.DAY // 2) for _ in range(200)]
    events = [(draw.randrange(3), draw.randrange(20) * history.DAY // 2) for _ in range(15)]
    got = history.shortly_before(spark.createDataFrame(rows, "k long, at long"), spark.createDataFrame(events, "k long, at long"), "k", 2)
    want = [(k, at, len({e for o, e in events if o == k and at < e <= at + width})) for k, at in rows]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_purchase_points(spark):
    """Card 1 has its first fraud on day 40, at merchant 9; card 2 has none."""
    visits = [(1, 1, 5, 9, None), (2, 1, 6, 10, None), (3, 1, 7, 39, None), (4, 1, 9, 40, None), (5, 1, 8, 41, None),
              (6, 2, 6, 20, None), (7, 2, 7, 20, None), (8, 2, 7, 21, None)]
    rows = [(i, card, m, START + dt.timedelta(days=d), a) for i, card, m, d, a in visits]
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, 1), (6, 0), (99, 1)], "transaction_id long, label int")
    got = history.common_purchase_points(spark.createDataFrame(rows + rows, TXNS), labels)
    assert sorted(tuple(r) for r in got.collect()) == [(6, 2, 1, 0.5), (7, 2, 1, 0.5)]


def test_reconciliation(spark):
    schema = "id long, city string, amount double"
    source = [(1, "A", 1.0), (1, "A", 1.0), (2, None, None), (3, "C", 3.0), (4, "D", 4.0), (5, "e", 5.0), (None, "X", 0.0)]
    target = [(1, "A", 1.0), (2, None, None), (2, None, None), (4, "D", 4.0), (5, "E", 5.0), (6, "F", 6.0), (None, "X", 0.0)]
    found = unmatched_rows(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), "id").collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, 1), (2, 1, 2, 1), (3, 1, 0, 0), (5, 1, 1, 0), (6, 0, 1, 0)]
    table = spark.createDataFrame(source, schema)
    assert unmatched_rows(table, table.orderBy(F.desc("amount")).select("amount", "city", "id"), "id").count() == 0
    with pytest.raises(ValueError):
        unmatched_rows(table, table.drop("city"), "id")


def test_drift_equals_brute_force(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    draw = random.Random(4)
    rows = [(p, round(draw.gauss(p, 2), 1), draw.choice("ab" if p else "abc")) for p in (0, 0, 1, 3) for _ in range(60)]
    got = drift.feature_drift(spark.createDataFrame(rows, "p int, x double, t string"), "p", ["x"], ["t"])
    want = []
    for p in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == p]

        def share(chosen, test):
            return sum(map(test, chosen)) / len(chosen)

        steps = [abs(share(own, lambda r: r[1] <= x) - share(rows, lambda r: r[1] <= x)) for x in {r[1] for r in rows}]
        texts = [abs(share(own, lambda r: r[2] == t) - share(rows, lambda r: r[2] == t)) for t in "abc"]
        want += [(p, "x", len(own), pytest.approx(max(steps))), (p, "t", len(own), pytest.approx(sum(texts) / 2))]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want, key=lambda r: r[:2])
    single = drift.feature_drift(spark.createDataFrame(rows, "p int, x double, t string").withColumn("p", F.lit(1)), "p", ["x"], ["t"])
    assert {r.drift for r in single.collect()} == {0.0}
