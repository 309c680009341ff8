"""Label, data-quality and business reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import audits, cleaning
from fraudlens.operators.warehouse import distinct_transactions
from fraudlens.plans import inputs
from fraudlens.plans.sql_text import (DISTINCT_TXNS_SQL, LABELLED_TXNS_SQL, code_sql,
                                      key_sql, label_sql, money_sql, trim_sql)
from fraudlens.session import new_work_dir

HOLDER_MONEY_COLUMNS = ["per_capita_income", "yearly_income", "total_debt"]


def _labelled(spark, folder, cols):
    return audits.labelled(inputs.txns(spark, folder), inputs.flags(spark, folder), cols, "row_pos")


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.label_coverage(inputs.txns(spark, folder), inputs.flags(spark, folder), "row_pos")


def label_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Readable labels; unreadable rows are written to a quarantine table."""
    labels, quarantine = audits.normalize_labels(inputs.flags(spark, folder), "row_pos", strict=False)
    quarantine.write.mode("overwrite").parquet(new_work_dir(spark, "label_quarantine"))
    return labels


def label_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.label_value_audit(inputs.flags(spark, folder, position=False))


def fraud_rate_by_mcc(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fraud_rate_by_mcc(inputs.txns(spark, folder), inputs.flags(spark, folder),
                                    inputs.codes(spark, folder), "row_pos")


def fraud_rate_by_use_chip(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rate_by(_labelled(spark, folder, ["use_chip"]), ["use_chip"])


def fraud_rate_by_card(spark: SparkSession, folder: str) -> DataFrame:
    return audits.fraud_rate_by_card(inputs.txns(spark, folder), inputs.flags(spark, folder),
                                     inputs.cards(spark, folder), "row_pos")


def fraud_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    lab = _labelled(spark, folder, ["transaction_date"]).withColumn(
        "hour", F.hour("transaction_date").cast("int"))
    return audits.rate_by(lab, ["hour"])


def fraud_rate_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rate_by(_labelled(spark, folder, ["merchant_state"]), ["merchant_state"])


def fraud_rate_by_amount_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate per amount band: refunds, under $10, $10-100, $100-1,000, above."""
    return audits.fraud_rate_by_amount_band(inputs.txns(spark, folder), inputs.flags(spark, folder),
                                            "row_pos")


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_keys(inputs.txns(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_references(inputs.txns(spark, folder), inputs.holders(spark, folder),
                                    inputs.cards(spark, folder), inputs.codes(spark, folder))


def amount_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    t = distinct_transactions(inputs.txns(spark, folder).select("transaction_id", "amount"))
    return cleaning.money_quarantine(t, "amount")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(inputs.txns(spark, folder))


def error_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.error_code_counts(inputs.txns(spark, folder), inputs.flags(spark, folder), "row_pos")


def zip_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return audits.zip_normalize(inputs.txns(spark, folder))


def mcc_usage(spark: SparkSession, folder: str) -> DataFrame:
    return audits.mcc_usage(inputs.txns(spark, folder), inputs.codes(spark, folder))


def dark_web_card_activity(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dark_web_card_activity(inputs.txns(spark, folder), inputs.cards(spark, folder),
                                         inputs.flags(spark, folder), "row_pos")


def holder_money_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.money_audit(inputs.holders(spark, folder), HOLDER_MONEY_COLUMNS)


def money_strip_symbol(spark: SparkSession, folder: str) -> DataFrame:
    t = inputs.txns(spark, folder).select("transaction_id", "amount")
    return cleaning.strip_money_symbol(t, "amount").select("transaction_id", "amount", "malformed")


def money_clean_columns(spark: SparkSession, folder: str) -> DataFrame:
    h = inputs.holders(spark, folder).select("client_id", *HOLDER_MONEY_COLUMNS)
    return cleaning.clean_money(h, HOLDER_MONEY_COLUMNS, strict=True)


def money_auto_detect(spark: SparkSession, folder: str) -> DataFrame:
    cleaned, _ = cleaning.auto_clean_money(inputs.cards(spark, folder), strict=False)
    return cleaned


def daily_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.daily_totals(inputs.txns(spark, folder))


def client_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    return audits.client_monthly_spend(inputs.txns(spark, folder))


def debt_to_income(spark: SparkSession, folder: str) -> DataFrame:
    return audits.debt_to_income(inputs.holders(spark, folder))


def merchant_fraud_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return audits.merchant_fraud_ranking(inputs.txns(spark, folder), inputs.flags(spark, folder),
                                         20, "row_pos")


def refund_share_by_merchant(spark: SparkSession, folder: str) -> DataFrame:
    return audits.refund_share_by_merchant(inputs.txns(spark, folder))


def top_merchants_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return audits.top_merchants_by_volume(inputs.txns(spark, folder), 10)


def _rate_sql(keys: str, select_keys: str | None = None, source: str = LABELLED_TXNS_SQL) -> str:
    sel = select_keys or keys
    return f"""
SELECT {sel}, count(*) AS n_labelled, CAST(sum(label) AS BIGINT) AS n_fraud,
       sum(label) / count(*) AS fraud_rate
FROM ({source}) WHERE label IS NOT NULL GROUP BY {keys}
"""


_LABELS_DEDUP = f"""(SELECT k, max(v) AS label, max(raw) AS raw_label
   FROM (SELECT {key_sql('transaction_id')} AS k, {label_sql('is_fraud')} AS v, is_fraud AS raw
         FROM fraud_flags) WHERE k IS NOT NULL GROUP BY k)"""

LABEL_COVERAGE_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id FROM card_txns),
j AS (SELECT t.transaction_id, l.label, l.raw_label FROM t LEFT JOIN {_LABELS_DEDUP} l
      ON l.k = t.transaction_id)
SELECT 'fraud' AS category, count(*) FILTER (WHERE label = 1) AS n FROM j
UNION ALL SELECT 'not_fraud', count(*) FILTER (WHERE label = 0) FROM j
UNION ALL SELECT 'unreadable', count(*) FILTER (WHERE label IS NULL AND raw_label IS NOT NULL) FROM j
UNION ALL SELECT 'unlabelled', count(*) FILTER (WHERE raw_label IS NULL) FROM j
UNION ALL SELECT 'stray', count(*) FROM fraud_flags f
  WHERE {key_sql('f.transaction_id')} IS NULL
     OR {key_sql('f.transaction_id')} NOT IN (SELECT transaction_id FROM t)
"""

LABEL_NORMALIZE_SQL = f"""
SELECT k AS transaction_id, CAST(max(v) AS INTEGER) AS is_fraud
FROM (SELECT CASE WHEN regexp_matches({trim_sql('transaction_id')}, '^[+-]?[0-9]+$')
                  THEN TRY_CAST({trim_sql('transaction_id')} AS BIGINT) END AS k,
             {label_sql('is_fraud')} AS v FROM fraud_flags)
WHERE k IS NOT NULL AND v IS NOT NULL GROUP BY k
"""

LABEL_VALUE_AUDIT_SQL = f"""
SELECT is_fraud AS raw_value, count(*) AS n, {label_sql('is_fraud')} AS reads_as
FROM fraud_flags GROUP BY is_fraud
"""

FRAUD_RATE_BY_MCC_SQL = f"""
SELECT r.mcc, m.description, r.n_labelled, r.n_fraud, r.fraud_rate
FROM ({_rate_sql('mcc')}) r
LEFT JOIN (SELECT code, min(description) AS description
           FROM (SELECT {code_sql('mcc')} AS code, description FROM merchant_codes)
           WHERE code IS NOT NULL GROUP BY code) m ON m.code = r.mcc
"""

FRAUD_RATE_BY_USE_CHIP_SQL = _rate_sql("use_chip")

FRAUD_RATE_BY_CARD_SQL = _rate_sql(
    "c.card_brand, c.card_type",
    source=f"SELECT x.*, c.card_brand, c.card_type FROM ({LABELLED_TXNS_SQL}) x "
           "LEFT JOIN payment_cards c ON c.card_id = x.card_id").replace(
    "GROUP BY c.card_brand, c.card_type", "GROUP BY card_brand, card_type").replace(
    "SELECT c.card_brand, c.card_type,", "SELECT card_brand, card_type,")

FRAUD_RATE_BY_HOUR_SQL = _rate_sql("hour(transaction_date)",
                                   "CAST(hour(transaction_date) AS INTEGER) AS hour")

FRAUD_RATE_BY_STATE_SQL = _rate_sql("merchant_state")

FRAUD_RATE_BY_AMOUNT_BAND_SQL = f"""
WITH bands(band_order, amount_band) AS (VALUES (0, 'unknown'), (1, 'refund'), (2, 'under_10'),
     (3, '10_to_100'), (4, '100_to_1000'), (5, '1000_and_above')),
r AS (SELECT CASE WHEN amount_value IS NULL THEN 0 WHEN amount_value < 0 THEN 1
                  WHEN amount_value < 10 THEN 2 WHEN amount_value < 100 THEN 3
                  WHEN amount_value < 1000 THEN 4 ELSE 5 END AS band_order,
             count(*) AS n_labelled, CAST(sum(label) AS BIGINT) AS n_fraud,
             sum(label) / count(*) AS fraud_rate
      FROM ({LABELLED_TXNS_SQL}) WHERE label IS NOT NULL GROUP BY 1)
SELECT b.band_order, b.amount_band, coalesce(r.n_labelled, 0) AS n_labelled,
       coalesce(r.n_fraud, 0) AS n_fraud, r.fraud_rate
FROM bands b LEFT JOIN r ON r.band_order = b.band_order
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS copies FROM card_txns GROUP BY transaction_id HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = f"""
SELECT transaction_id, missing_card, missing_client, missing_mcc FROM (
  SELECT t.transaction_id,
         t.card_id NOT IN (SELECT card_id FROM payment_cards WHERE card_id IS NOT NULL) AS missing_card,
         t.client_id NOT IN (SELECT client_id FROM card_holders WHERE client_id IS NOT NULL) AS missing_client,
         t.mcc NOT IN (SELECT {code_sql('mcc')} FROM merchant_codes WHERE {code_sql('mcc')} IS NOT NULL) AS missing_mcc
  FROM (SELECT DISTINCT transaction_id, card_id, client_id, mcc FROM card_txns) t)
WHERE missing_card OR missing_client OR missing_mcc
"""

AMOUNT_QUARANTINE_SQL = f"""
SELECT transaction_id, amount AS raw_amount,
       CASE WHEN amount IS NULL THEN 'missing' ELSE 'malformed' END AS reason
FROM (SELECT DISTINCT transaction_id, amount FROM card_txns)
WHERE amount IS NULL OR {money_sql('amount')} IS NULL
"""

LATE_ARRIVALS_SQL = """
SELECT transaction_id, transaction_date, loaded_at,
       CAST(CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE) AS INTEGER) AS days_late
FROM (SELECT DISTINCT transaction_id, transaction_date, loaded_at FROM card_txns)
WHERE CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE) >= 2
"""

ERROR_CODE_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT transaction_id, label, {trim_sql('e')} AS error
           FROM (SELECT transaction_id, label, unnest(string_split(errors, ',')) AS e
                 FROM ({LABELLED_TXNS_SQL}) WHERE errors IS NOT NULL)
           WHERE {trim_sql('e')} <> '')
SELECT error, count(*) AS n, count(label) AS n_labelled, count(*) FILTER (WHERE label = 1) AS n_fraud
FROM p GROUP BY error
"""

ZIP_NORMALIZE_SQL = f"""
WITH z AS (SELECT transaction_id, regexp_replace({trim_sql('zip')}, '\\.0$', '') AS s
           FROM (SELECT DISTINCT transaction_id, zip FROM card_txns) WHERE zip IS NOT NULL),
p AS (SELECT transaction_id, CASE WHEN length(s) < 5 THEN lpad(s, 5, '0') ELSE s END AS s FROM z)
SELECT transaction_id, CASE WHEN regexp_matches(s, '^[0-9]+$') THEN s END AS zip5 FROM p
"""

MCC_USAGE_SQL = f"""
SELECT m.mcc, {trim_sql('m.description')} AS description, CAST(coalesce(u.n, 0) AS BIGINT) AS n
FROM merchant_codes m
LEFT JOIN (SELECT mcc, count(*) AS n FROM (SELECT DISTINCT transaction_id, mcc FROM card_txns)
           GROUP BY mcc) u ON u.mcc = {code_sql('m.mcc')}
"""

DARK_WEB_CARD_ACTIVITY_SQL = f"""
SELECT c.card_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n, CAST(coalesce(a.n_fraud, 0) AS BIGINT) AS n_fraud,
       a.total_amount
FROM (SELECT DISTINCT card_id FROM payment_cards WHERE lower({trim_sql('card_on_dark_web')}) = 'yes') c
LEFT JOIN (SELECT card_id, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_fraud,
                  sum(amount_value) AS total_amount
           FROM ({LABELLED_TXNS_SQL}) GROUP BY card_id) a ON a.card_id = c.card_id
"""

HOLDER_MONEY_AUDIT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {money_sql(c)} IS NOT NULL) AS n_readable,
       count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {money_sql(c)} IS NULL) AS n_malformed,
       min({money_sql(c)}) AS min_value, max({money_sql(c)}) AS max_value
FROM card_holders""" for c in HOLDER_MONEY_COLUMNS)

MONEY_STRIP_SYMBOL_SQL = f"""
SELECT transaction_id, {money_sql('amount', ('$',))} AS amount,
       amount IS NOT NULL AND {money_sql('amount', ('$',))} IS NULL AS malformed
FROM card_txns
"""

MONEY_CLEAN_COLUMNS_SQL = f"""
SELECT client_id, {money_sql('per_capita_income')} AS per_capita_income,
       {money_sql('yearly_income')} AS yearly_income, {money_sql('total_debt')} AS total_debt
FROM card_holders
"""

MONEY_AUTO_DETECT_SQL = f"""
SELECT card_id, client_id, card_brand, card_type, card_number, expires, has_chip, num_cards_issued,
       {money_sql('credit_limit')} AS credit_limit, acct_open_date, year_pin_last_changed,
       card_on_dark_web
FROM payment_cards
"""

DAILY_TRANSACTION_TOTALS_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS day, count(*) AS n,
       coalesce(sum(amount_value) FILTER (WHERE amount_value > 0), 0.0) AS spend,
       coalesce(sum(amount_value) FILTER (WHERE amount_value < 0), 0.0) AS refunds,
       count(*) FILTER (WHERE amount_value < 0) AS n_refunds
FROM ({DISTINCT_TXNS_SQL}) GROUP BY 1
"""

CLIENT_MONTHLY_SPEND_SQL = f"""
SELECT client_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS n,
       coalesce(sum(amount_value) FILTER (WHERE amount_value > 0), 0.0) AS spend,
       coalesce(sum(amount_value) FILTER (WHERE amount_value < 0), 0.0) AS refunds
FROM ({DISTINCT_TXNS_SQL}) GROUP BY 1, 2
"""

DEBT_TO_INCOME_SQL = f"""
SELECT client_id, yi AS yearly_income, td AS total_debt,
       CASE WHEN yi <> 0 THEN td / yi END AS ratio,
       CASE WHEN credit_score IS NULL THEN NULL WHEN credit_score < 580 THEN 'poor'
            WHEN credit_score < 670 THEN 'fair' WHEN credit_score < 740 THEN 'good'
            WHEN credit_score < 800 THEN 'very good' ELSE 'excellent' END AS score_band
FROM (SELECT client_id, credit_score, {money_sql('yearly_income')} AS yi,
             {money_sql('total_debt')} AS td FROM card_holders)
"""

MERCHANT_FRAUD_RANKING_SQL = f"""
SELECT merchant_id, n_labelled, n_fraud, fraud_rate, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n_fraud DESC, fraud_rate DESC, merchant_id) AS rk
  FROM ({_rate_sql('merchant_id')}) WHERE n_fraud >= 1) WHERE rk <= 20
"""

REFUND_SHARE_BY_MERCHANT_SQL = f"""
SELECT merchant_id, count(*) AS n, count(*) FILTER (WHERE amount_value < 0) AS n_refund,
       count(*) FILTER (WHERE amount_value < 0) / count(*) AS share
FROM ({DISTINCT_TXNS_SQL}) WHERE amount_value IS NOT NULL GROUP BY merchant_id
"""

TOP_MERCHANTS_BY_VOLUME_SQL = f"""
SELECT merchant_id, n, spend, CAST(rk AS INTEGER) AS rank FROM (
  SELECT merchant_id, count(*) AS n, sum(amount_value) AS spend,
         row_number() OVER (ORDER BY count(*) DESC, merchant_id) AS rk
  FROM ({DISTINCT_TXNS_SQL}) GROUP BY merchant_id) WHERE rk <= 10
"""
