"""Data-quality audits and business reports over raw transactions.

Every report counts a transaction once: delivered copies share a key and are
identical, so reports first keep one row per key (a shuffle on the key that
the label join then reuses).  Group-bys aggregate partially in each task
before the exchange, so a merchant or card holding a large share of the rows
only sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.labels import read_key, read_label, read_whole_number
from fraudlens.functions.money import money_state, parse_money
from fraudlens.functions.text import normalize_zip, trim_space
from fraudlens.operators.warehouse import category_codes, distinct_transactions, labels_by_transaction


def labelled(txns: DataFrame, flags: DataFrame, cols, position: str | None = None) -> DataFrame:
    """Distinct transactions (selected ``cols``) with ``label`` and ``raw_label``.

    ``label`` is 1, 0 or null (unlabelled or unreadable); ``raw_label`` is
    null only for unlabelled transactions.
    """
    keep = list(dict.fromkeys(["transaction_id", *cols]))
    t = distinct_transactions(txns.select(*keep))
    return t.join(labels_by_transaction(flags, position), "transaction_id", "left")


def rate_by(df: DataFrame, keys) -> DataFrame:
    """n_labelled, n_fraud and fraud_rate per group over readable labels."""
    return (df.where(F.col("label").isNotNull())
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n_labelled"),
                   F.sum("label").cast("long").alias("n_fraud"))
              .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_labelled")))


def label_coverage(txns: DataFrame, flags: DataFrame, position: str | None = None) -> DataFrame:
    """Counts of fraud, not_fraud, unreadable, unlabelled and stray labels."""
    lab = labelled(txns, flags, [], position)
    per_txn = lab.agg(
        F.count_if(F.col("label") == 1).alias("fraud"),
        F.count_if(F.col("label") == 0).alias("not_fraud"),
        F.count_if(F.col("label").isNull() & F.col("raw_label").isNotNull()).alias("unreadable"),
        F.count_if(F.col("raw_label").isNull()).alias("unlabelled"),
    ).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("long").alias("n"))
        for c in ("fraud", "not_fraud", "unreadable", "unlabelled")])))
    ids = txns.select("transaction_id").distinct()
    keyed = flags.select(F.col("transaction_id").alias("raw_key"),
                         read_key("transaction_id").alias("transaction_id"))
    stray = (keyed.join(ids, "transaction_id", "left_anti")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit("stray").alias("category"), F.col("n").cast("long")))
    return per_txn.unionByName(stray)


def normalize_labels(flags: DataFrame, position: str | None = None,
                     key_col: str = "transaction_id", label_col: str = "is_fraud",
                     strict: bool = True) -> tuple[DataFrame, DataFrame]:
    """(labels, quarantine): numeric keys with 0/1 labels, and rejected rows.

    The key is trimmed and read as a whole number; the label must read as
    yes/true/1 or no/false/0.  In strict mode an unreadable row fails the
    job; otherwise it goes to the quarantine.  When several readable rows
    name the same number, the latest in ``position`` order wins.
    """
    parsed = flags.select(
        F.col(key_col).alias("raw_key"), F.col(label_col).alias("raw_label"),
        read_whole_number(key_col).alias("transaction_id"),
        read_label(label_col).alias("is_fraud"),
        *([F.col(position).alias("_pos")] if position else []))
    readable = F.col("transaction_id").isNotNull() & F.col("is_fraud").isNotNull()
    good = parsed.where(readable)
    if strict:
        good = parsed.withColumn("_ok", F.when(readable, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable fraud label: key="),
                                   F.coalesce("raw_key", F.lit("null")), F.lit(" label="),
                                   F.coalesce("raw_label", F.lit("null")))))).where("_ok").drop("_ok")
    pick = (F.max_by("is_fraud", "_pos") if position else F.first("is_fraud"))
    labels = good.groupBy("transaction_id").agg(pick.cast("int").alias("is_fraud"))
    quarantine = parsed.where(~readable).select("raw_key", "raw_label")
    return labels, quarantine


def label_value_audit(flags: DataFrame, label_col: str = "is_fraud") -> DataFrame:
    return (flags.groupBy(F.col(label_col).alias("raw_value"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("reads_as", read_label("raw_value")))


def fraud_rate_by_mcc(txns: DataFrame, flags: DataFrame, codes: DataFrame,
                      position: str | None = None) -> DataFrame:
    rates = rate_by(labelled(txns, flags, ["mcc"], position), ["mcc"])
    return (rates.join(F.broadcast(category_codes(codes)), "mcc", "left")
                 .select("mcc", "description", "n_labelled", "n_fraud", "fraud_rate"))


def fraud_rate_by_card(txns: DataFrame, flags: DataFrame, cards: DataFrame,
                       position: str | None = None) -> DataFrame:
    lab = labelled(txns, flags, ["card_id"], position).where(F.col("label").isNotNull())
    c = cards.select("card_id", "card_brand", "card_type").dropDuplicates(["card_id"])
    return rate_by(lab.join(c, "card_id", "left"), ["card_brand", "card_type"])


def duplicate_keys(txns: DataFrame, key: str = "transaction_id") -> DataFrame:
    return (txns.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))


def orphan_references(txns: DataFrame, holders: DataFrame, cards: DataFrame,
                      codes: DataFrame) -> DataFrame:
    """Transactions whose card, holder or merchant code is unknown."""
    t = distinct_transactions(txns.select("transaction_id", "card_id", "client_id", "mcc"))
    known_cards = cards.select("card_id").distinct().withColumn("_card", F.lit(True))
    known_clients = holders.select("client_id").distinct().withColumn("_client", F.lit(True))
    known_codes = F.broadcast(category_codes(codes).select("mcc").withColumn("_mcc", F.lit(True)))
    j = (t.join(known_cards, "card_id", "left")
          .join(known_clients, "client_id", "left")
          .join(known_codes, "mcc", "left"))
    out = j.select("transaction_id",
                   F.col("_card").isNull().alias("missing_card"),
                   F.col("_client").isNull().alias("missing_client"),
                   F.col("_mcc").isNull().alias("missing_mcc"))
    return out.where(F.col("missing_card") | F.col("missing_client") | F.col("missing_mcc"))


def late_arrivals(txns: DataFrame, min_days: int = 2) -> DataFrame:
    t = distinct_transactions(txns.select("transaction_id", "transaction_date", "loaded_at"))
    days = F.datediff(F.to_date("loaded_at"), F.to_date("transaction_date"))
    return t.withColumn("days_late", days.cast("int")).where(F.col("days_late") >= min_days)


def error_code_counts(txns: DataFrame, flags: DataFrame, position: str | None = None) -> DataFrame:
    lab = labelled(txns, flags, ["errors"], position).where(F.col("errors").isNotNull())
    parts = (lab.select("transaction_id", "label",
                        F.explode(F.split("errors", ",")).alias("e"))
                .select("transaction_id", "label", trim_space("e").alias("error"))
                .where(F.col("error") != "")
                .dropDuplicates(["transaction_id", "error"]))
    return parts.groupBy("error").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("label").alias("n_labelled"),
        F.count_if(F.col("label") == 1).alias("n_fraud"))


def zip_normalize(txns: DataFrame) -> DataFrame:
    t = distinct_transactions(txns.select("transaction_id", "zip"))
    return t.where(F.col("zip").isNotNull()).select("transaction_id", normalize_zip("zip").alias("zip5"))


def mcc_usage(txns: DataFrame, codes: DataFrame) -> DataFrame:
    used = (distinct_transactions(txns.select("transaction_id", "mcc"))
                .groupBy("mcc").agg(F.count(F.lit(1)).alias("n")))
    c = codes.select("mcc", "description", read_whole_number("mcc").cast("int").alias("_code"))
    return (c.join(used.withColumnRenamed("mcc", "_code"), "_code", "left")
             .select("mcc", trim_space("description").alias("description"),
                     F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def dark_web_card_activity(txns: DataFrame, cards: DataFrame, flags: DataFrame,
                           position: str | None = None) -> DataFrame:
    exposed = (cards.where(F.lower(trim_space("card_on_dark_web")) == "yes")
                    .select("card_id").distinct())
    # Few cards are exposed: their transactions are picked before any large shuffle.
    lab = labelled(txns.join(exposed, "card_id", "left_semi"), flags, ["card_id", "amount"], position)
    per_card = lab.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1).alias("n_fraud"),
        F.sum(parse_money("amount")).alias("total_amount"))
    return (exposed.join(per_card, "card_id", "left")
                   .select("card_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                           F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
                           "total_amount"))


def money_audit(df: DataFrame, cols) -> DataFrame:
    """Readable, missing and malformed counts and the readable range per column."""
    exprs = []
    for c in cols:
        s, v = money_state(c), parse_money(c)
        exprs += [F.count_if(s == "readable").alias(f"{c}__r"),
                  F.count_if(s == "missing").alias(f"{c}__m"),
                  F.count_if(s == "malformed").alias(f"{c}__x"),
                  F.min(v).alias(f"{c}__lo"), F.max(v).alias(f"{c}__hi")]
    return df.agg(*exprs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__r").cast("long").alias("n_readable"),
                 F.col(f"{c}__m").cast("long").alias("n_missing"),
                 F.col(f"{c}__x").cast("long").alias("n_malformed"),
                 F.col(f"{c}__lo").alias("min_value"), F.col(f"{c}__hi").alias("max_value"))
        for c in cols])))


def daily_totals(txns: DataFrame) -> DataFrame:
    t = distinct_transactions(txns.select("transaction_id", "transaction_date", "amount"))
    v = parse_money("amount")
    return (t.withColumn("v", v)
             .groupBy(F.to_date("transaction_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("v"))), F.lit(0.0)).alias("spend"),
                  F.coalesce(F.sum(F.when(F.col("v") < 0, F.col("v"))), F.lit(0.0)).alias("refunds"),
                  F.count_if(F.col("v") < 0).alias("n_refunds")))


def client_monthly_spend(txns: DataFrame) -> DataFrame:
    t = distinct_transactions(txns.select("transaction_id", "client_id", "transaction_date", "amount")
                              ).withColumn("v", parse_money("amount"))
    return (t.groupBy("client_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"),
                  F.coalesce(F.sum(F.when(F.col("v") > 0, F.col("v"))), F.lit(0.0)).alias("spend"),
                  F.coalesce(F.sum(F.when(F.col("v") < 0, F.col("v"))), F.lit(0.0)).alias("refunds")))


def score_band(col: str = "credit_score") -> Column:
    """Credit score band: poor <580, fair <670, good <740, very good <800, else excellent."""
    s = F.col(col)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
             .when(s < 580, "poor").when(s < 670, "fair").when(s < 740, "good")
             .when(s < 800, "very good").otherwise("excellent"))


def debt_to_income(holders: DataFrame) -> DataFrame:
    h = holders.select("client_id", parse_money("yearly_income").alias("yearly_income"),
                       parse_money("total_debt").alias("total_debt"), "credit_score")
    ratio = F.when(F.col("yearly_income") != 0, F.col("total_debt") / F.col("yearly_income"))
    return h.select("client_id", "yearly_income", "total_debt", ratio.alias("ratio"),
                    score_band().alias("score_band"))


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def merchant_fraud_ranking(txns: DataFrame, flags: DataFrame, k: int = 20,
                           position: str | None = None) -> DataFrame:
    rates = rate_by(labelled(txns, flags, ["merchant_id"], position), ["merchant_id"])
    return ranked(rates.where(F.col("n_fraud") >= 1),
                  [F.desc("n_fraud"), F.desc("fraud_rate"), F.asc("merchant_id")], k)


def refund_share_by_merchant(txns: DataFrame) -> DataFrame:
    t = (distinct_transactions(txns.select("transaction_id", "merchant_id", "amount"))
             .withColumn("v", parse_money("amount")).where(F.col("v").isNotNull()))
    return (t.groupBy("merchant_id")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("v") < 0).alias("n_refund"))
             .withColumn("share", F.col("n_refund") / F.col("n")))


def top_merchants_by_volume(txns: DataFrame, k: int = 10) -> DataFrame:
    t = distinct_transactions(txns.select("transaction_id", "merchant_id", "amount"))
    per = t.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum(parse_money("amount")).alias("spend"))
    return ranked(per, [F.desc("n"), F.asc("merchant_id")], k)


# Amount bands of the fraud-by-amount report, in order: (name, upper bound,
# exclusive).  Negative amounts are refunds; the last band has no upper bound.
AMOUNT_BANDS = [("refund", 0.0), ("under_10", 10.0), ("10_to_100", 100.0),
                ("100_to_1000", 1000.0), ("1000_and_above", None)]


def amount_band(amount: Column) -> Column:
    """Band order (1-based) of a parsed amount; 0 for a missing or unreadable one."""
    band = F.when(amount.isNull(), F.lit(0))
    for i, (_, upper) in enumerate(AMOUNT_BANDS[:-1], start=1):
        band = band.when(amount < upper, F.lit(i))
    return band.otherwise(F.lit(len(AMOUNT_BANDS)))


def fraud_rate_by_amount_band(txns: DataFrame, flags: DataFrame,
                              position: str | None = None) -> DataFrame:
    """Fraud rate of labelled transactions per amount band, every band listed.

    Transactions whose amount is missing or unreadable form band 0
    (``unknown``) so that every labelled transaction is counted once.  The
    counts have at most one row per band, so they are broadcast onto the
    band list; empty bands report zero counts and a null rate.
    """
    # copies of a transaction are identical, so the band is taken before the
    # de-duplication and the shuffle carries a small int instead of the text
    banded = txns.withColumn("band_order", amount_band(parse_money("amount")))
    rates = rate_by(labelled(banded, flags, ["band_order"], position), ["band_order"])
    spark = txns.sparkSession
    names = [(0, "unknown")] + [(i, n) for i, (n, _) in enumerate(AMOUNT_BANDS, start=1)]
    grid = spark.createDataFrame(names, "band_order int, amount_band string")
    return (grid.join(F.broadcast(rates), "band_order", "left")
            .select("band_order", "amount_band",
                    F.coalesce("n_labelled", F.lit(0)).cast("long").alias("n_labelled"),
                    F.coalesce("n_fraud", F.lit(0)).cast("long").alias("n_fraud"),
                    "fraud_rate"))
