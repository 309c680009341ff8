"""What a card did before each of its transactions, and events that lie near others in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.money import parse_money
from fraudlens.operators.warehouse import distinct_transactions

SECOND = 1_000_000
DAY = 86_400 * SECOND
SLICE_DAYS = 30


def _micros(name: str):
    return F.unix_micros(F.col(name).cast("timestamp"))


def card_history(txns: DataFrame, slice_days: int = SLICE_DAYS) -> DataFrame:
    """Describe for each distinct transaction the earlier ones of its card.

    Returns ``transaction_id``, ``n_24h`` and ``spend_24h`` (number and positive amounts at most
    24 hours back), ``mean_spend`` (of all earlier positive amounts), ``seconds_since_last`` and
    ``new_merchant``. Transactions at the same instant don't see each other, so later
    transactions never change a row. Amounts that can't be read don't count as spend.

    A card's transactions are first summed for each instant. These sums are cut into
    slices of ``slice_days``; a slice gets the running totals of all slices before it and the
    last 24 hours of the one before, so that a busy card is shared by many tasks. Sums are
    exact decimals: neither partitioning nor later rows can change their last digits.
    """
    rows = distinct_transactions(txns.select("transaction_id", "card_id", "merchant_id", "transaction_date", "amount")).select(
        "transaction_id", "card_id", "merchant_id", _micros("transaction_date").alias("at"),
        parse_money("amount").try_cast("decimal(28,8)").alias("amount"))
    width = slice_days * DAY
    spent = F.when(F.col("amount") > 0, F.col("amount"))
    instants = rows.groupBy("card_id", "at").agg(
        F.count("*").alias("n"), F.sum(spent).alias("spend"), F.count(spent).alias("n_spend"))
    instants = instants.withColumn("slice", F.floor(F.col("at") / width))

    before = Window.partitionBy("card_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = instants.groupBy("card_id", "slice").agg(
        F.sum("spend").alias("spend"), F.sum("n_spend").alias("n_spend"), F.max("at").alias("last"))
    handed_on = totals.select("card_id", "slice", F.sum("spend").over(before).alias("spend_before"),
                              F.sum("n_spend").over(before).alias("n_before"), F.max("last").over(before).alias("last_before"))

    next_start = (F.col("slice") + 1) * width
    look_back = instants.where(F.col("at") >= next_start - DAY).withColumn("slice", F.col("slice") + 1)
    both = instants.withColumn("own", F.lit(True)).unionByName(look_back.withColumn("own", F.lit(False)))
    in_slice = Window.partitionBy("card_id", "slice").orderBy("at")
    day, earlier = in_slice.rangeBetween(-DAY, -1), in_slice.rangeBetween(Window.unboundedPreceding, -1)
    own = F.col("own")
    seen = both.select(
        "card_id", "slice", "at", "own", F.sum("n").over(day).alias("n_24h"), F.sum("spend").over(day).alias("spend_24h"),
        F.sum(F.when(own, F.col("spend"))).over(earlier).alias("spend"),
        F.sum(F.when(own, F.col("n_spend"))).over(earlier).alias("n_spend"), F.max("at").over(earlier).alias("last")).where("own")
    zero = F.lit(0).cast("decimal(38,8)")
    total = F.coalesce("spend", zero) + F.coalesce("spend_before", zero)
    count = F.coalesce("n_spend", F.lit(0)) + F.coalesce("n_before", F.lit(0))
    features = seen.join(handed_on, ["card_id", "slice"]).select(
        "card_id", "at", F.coalesce("n_24h", F.lit(0)).alias("n_24h"),
        F.coalesce("spend_24h", zero).cast("double").alias("spend_24h"),
        F.when(count > 0, total.cast("double") / count).alias("mean_spend"),
        ((F.col("at") - F.greatest("last", "last_before")) / SECOND).alias("seconds_since_last"))
    firsts = rows.groupBy("card_id", "merchant_id").agg(F.min("at").alias("first_visit"))
    return rows.join(features, ["card_id", "at"]).join(firsts, ["card_id", "merchant_id"]).select(
        "transaction_id", "n_24h", "spend_24h", "mean_spend", "seconds_since_last",
        (F.col("at") <= F.col("first_visit")).alias("new_merchant"))


def shortly_before(rows: DataFrame, events: DataFrame, key: str, days: int) -> DataFrame:
    """Mark the rows that lie at most ``days`` before an event of the same key.

    ``rows`` and ``events`` have ``key`` and ``at`` (microseconds). Returns the rows with the number
    ``n_events`` of such events; a row at the instant of an event is not before it. Time is cut
    into buckets of ``days``: an event meets only the rows of its own bucket and of the one
    before, so a key with very many rows is dealt to as many tasks as it has buckets.
    """
    width = days * DAY
    bucket = F.floor(F.col("at") / width)
    dealt = events.select(F.col(key), F.col("at").alias("event_at"), F.explode(F.array(bucket, bucket - 1)).alias("bucket"))
    near = dealt.groupBy(key, "bucket").agg(F.collect_set("event_at").alias("event_ats"))
    joined = rows.withColumn("bucket", bucket).join(near, [key, "bucket"], "left")
    found = F.filter("event_ats", lambda e: (F.col("at") < e) & (F.col("at") >= e - width))
    return joined.withColumn("n_events", F.coalesce(F.size(found), F.lit(0))).drop("bucket", "event_ats")


def common_purchase_points(txns: DataFrame, labels: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that cards visited at most ``days`` before their first fraud.

    ``labels(transaction_id, label)`` has 1 for fraud. Returns for each merchant with a victim
    ``merchant_id``, ``n_cards`` (cards ever seen there), ``n_victims`` and their ``share``. Repeated
    transactions and visits change nothing.
    """
    visits = txns.select("transaction_id", "card_id", "merchant_id", _micros("transaction_date").alias("at"))
    fraud = labels.where("label = 1").select("transaction_id").distinct()
    first = visits.join(fraud, "transaction_id").groupBy("card_id").agg(F.min("at").alias("at"))
    distinct = visits.select("card_id", "merchant_id", "at").distinct()
    cards = shortly_before(distinct, first, "card_id", days).groupBy("merchant_id", "card_id").agg(
        F.max(F.col("n_events") > 0).alias("victim"))
    found = cards.groupBy("merchant_id").agg(F.count("*").alias("n_cards"), F.count_if("victim").alias("n_victims"))
    return found.where("n_victims > 0").withColumn("share", F.col("n_victims") / F.col("n_cards"))
