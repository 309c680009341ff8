"""The star join behind every model and profile: one row per transaction.

Transactions are deduplicated on their key (delivered copies are identical),
then enriched with holder, card, merchant-category and label attributes by
left joins whose right sides are made unique first, so rows are never lost or
multiplied.  The label table is aggregated on the same key as the
transactions, so the two meet without a second exchange of the big side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.labels import read_key, read_label, read_whole_number
from fraudlens.functions.money import parse_money

# Columns of the modelling view, in order.
MASTER_COLUMNS = [
    "transaction_id", "transaction_date", "client_id", "card_id", "merchant_id",
    "merchant_city", "merchant_state", "amount", "use_chip", "current_age",
    "gender", "yearly_income", "total_debt", "credit_score", "card_brand",
    "card_type", "credit_limit", "mcc_description", "is_fraud",
]


def distinct_transactions(txns: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction key; delivered copies are identical rows.

    Because copies are identical, one row per key is the same as one row per
    distinct content, but keeping the first row per key lets the optimizer
    prune every column the caller does not use: a profile of ``amount``
    scans and shuffles only the key and the amount.  Rows without a key
    (none are expected; Parquet statistics skip them cheaply) are kept once
    per distinct content.  Both parts are hash-partitioned on the key, so a
    following join on the key needs no second exchange.
    """
    k = F.col(key)
    keyed = txns.where(k.isNotNull()).dropDuplicates([key])
    unkeyed = txns.where(k.isNull()).repartition(key).distinct()
    return keyed.unionByName(unkeyed)


def labels_by_transaction(flags: DataFrame, position: str | None = None,
                          key_col: str = "transaction_id",
                          label_col: str = "is_fraud") -> DataFrame:
    """Label rows keyed by the numeric transaction id they name.

    Keys are trimmed and must be the decimal text of a number.  When several
    rows name the same transaction the one latest in ``position`` order wins
    (or an arbitrary one when no position is given).  ``label`` is 1, 0 or
    null for an unreadable spelling; ``raw_label`` keeps the text.
    """
    keyed = flags.select(
        read_key(key_col).alias("transaction_id"),
        read_label(label_col).alias("label"),
        F.col(label_col).alias("raw_label"),
        *( [F.col(position).alias("_pos")] if position else [] ),
    ).where(F.col("transaction_id").isNotNull())
    # two aggregates: where the text is not used it is dropped, and numbers need no sort
    return keyed.groupBy("transaction_id").agg(*[
        (F.max_by(c, "_pos") if position else F.first(c)).alias(c) for c in ("label", "raw_label")])


def category_codes(codes: DataFrame) -> DataFrame:
    """Merchant codes keyed by the integer value of their code text.

    The code list is bounded by four-character codes (at most 10,000 rows),
    so it is broadcast; codes that read to the same number keep one row.
    """
    return (codes.select(read_whole_number("mcc").cast("int").alias("mcc"),
                         F.col("description"))
                 .where(F.col("mcc").isNotNull())
                 .groupBy("mcc").agg(F.min("description").alias("description")))


def enrich(t: DataFrame, holders: DataFrame, cards: DataFrame, codes: DataFrame,
           labels: DataFrame | None = None) -> DataFrame:
    """Left-join distinct transactions to labels, holders, cards and codes.

    Works on batch and streaming transactions alike (lookups are static).
    Right sides are made unique on their keys, so rows never multiply.
    AQE broadcasts holders and cards when they are measured small and
    sort-merges them otherwise; the code list is always broadcast.
    """
    h = holders.select(
        "client_id", "current_age", "gender",
        parse_money("yearly_income").alias("yearly_income"),
        parse_money("total_debt").alias("total_debt"),
        "credit_score").dropDuplicates(["client_id"])
    c = cards.select(
        "card_id", "card_brand", "card_type",
        parse_money("credit_limit").alias("credit_limit")).dropDuplicates(["card_id"])
    m = F.broadcast(category_codes(codes).withColumnRenamed("description", "mcc_description"))
    if labels is None:
        t = t.withColumn("is_fraud", F.lit(None).cast("int"))
    else:
        t = t.join(labels, "transaction_id", "left")
    joined = (t.join(h, "client_id", "left")
               .join(c, "card_id", "left")
               .join(m, "mcc", "left"))
    return joined.select(
        "transaction_id", "transaction_date", "client_id", "card_id", "merchant_id",
        "merchant_city", "merchant_state", parse_money("amount").alias("amount"),
        "use_chip", "current_age", "gender", "yearly_income", "total_debt",
        "credit_score", "card_brand", "card_type", "credit_limit",
        "mcc_description", F.col("is_fraud").cast("int").alias("is_fraud"))


def master_view(txns: DataFrame, holders: DataFrame, cards: DataFrame,
                codes: DataFrame, flags: DataFrame,
                label_position: str | None = None) -> DataFrame:
    """The denormalised modelling view (one row per distinct transaction)."""
    t = distinct_transactions(txns.select(
        "transaction_id", "transaction_date", "client_id", "card_id", "merchant_id",
        "merchant_city", "merchant_state", "amount", "use_chip", "mcc"))
    labels = labels_by_transaction(flags, label_position).select(
        "transaction_id", F.col("label").alias("is_fraud"))
    return enrich(t, holders, cards, codes, labels)
