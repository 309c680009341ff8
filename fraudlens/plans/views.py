"""Queries over the modelling view: the view itself, its model-table forms
and its profiles (correlation, histogram, density, quantiles, summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators import cleaning, profiling
from fraudlens.operators.sampling import top_k
from fraudlens.plans import inputs
from fraudlens.plans.sql_text import MASTER_VIEW_SQL

# Columns removed before modelling: identifiers, date and location.
IDENTIFIER_COLUMNS = ["client_id", "card_id", "transaction_date", "merchant_id",
                      "merchant_city", "merchant_state"]
# The numeric columns profiled for correlation, label last.
NUMERIC_COLUMNS = ["amount", "credit_limit", "yearly_income", "total_debt",
                   "current_age", "is_fraud"]


def master_view(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction with holder, card, category and label attributes."""
    return inputs.view(spark, folder)


def model_table(spark: SparkSession, folder: str) -> DataFrame:
    """The view without identifier, date and location columns (key kept)."""
    return cleaning.drop_columns(inputs.view(spark, folder), IDENTIFIER_COLUMNS)


def drop_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return model_table(spark, folder)


def select_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.select_columns(inputs.view(spark, folder), ["transaction_id", *NUMERIC_COLUMNS])


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_missing(inputs.view(spark, folder).select("transaction_id", "amount"),
                                 "amount")


def filled_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model table with every missing value set to zero."""
    return cleaning.fill_zero(model_table(spark, folder))


def fill_zero(spark: SparkSession, folder: str) -> DataFrame:
    return filled_table(spark, folder)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_counts(filled_table(spark, folder), "is_fraud")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation(inputs.view(spark, folder), NUMERIC_COLUMNS)


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(inputs.view(spark, folder).select("amount"), "amount", bins=50)


def amount_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.density(inputs.view(spark, folder).select("amount"), "amount", 200, 50)


def amount_density_binned(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.density_binned(inputs.view(spark, folder).select("amount"), "amount", 200, 50)


def amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.quantiles_approx(inputs.view(spark, folder).select("amount"), "amount")


def amount_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.summary_by_class(inputs.view(spark, folder), "amount", "is_fraud")


def top_k_amounts(spark: SparkSession, folder: str) -> DataFrame:
    amounts = inputs.view(spark, folder).where(F.col("amount").isNotNull())
    return top_k(amounts.select("transaction_id", "amount"), "amount", "transaction_id", k=10)


MASTER_VIEW_REFERENCE_SQL = MASTER_VIEW_SQL

DROP_IDENTIFIERS_SQL = f"""
SELECT transaction_id, amount, use_chip, current_age, gender, yearly_income, total_debt,
       credit_score, card_brand, card_type, credit_limit, mcc_description, is_fraud
FROM ({MASTER_VIEW_SQL})
"""

SELECT_NUMERIC_SQL = f"""
SELECT transaction_id, amount, credit_limit, yearly_income, total_debt, current_age, is_fraud
FROM ({MASTER_VIEW_SQL})
"""

DROP_MISSING_SQL = f"""
SELECT transaction_id, amount FROM ({MASTER_VIEW_SQL}) WHERE amount IS NOT NULL AND NOT isnan(amount)
"""

FILL_ZERO_SQL = f"""
SELECT transaction_id, coalesce(amount, 0.0) AS amount, coalesce(use_chip, '0') AS use_chip,
       coalesce(current_age, 0) AS current_age, coalesce(gender, '0') AS gender,
       coalesce(yearly_income, 0.0) AS yearly_income, coalesce(total_debt, 0.0) AS total_debt,
       coalesce(credit_score, 0) AS credit_score, coalesce(card_brand, '0') AS card_brand,
       coalesce(card_type, '0') AS card_type, coalesce(credit_limit, 0.0) AS credit_limit,
       coalesce(mcc_description, '0') AS mcc_description, coalesce(is_fraud, 0) AS is_fraud
FROM ({MASTER_VIEW_SQL})
"""

CLASS_BALANCE_SQL = f"""
SELECT c.is_fraud, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM (VALUES (0), (1)) AS c(is_fraud)
LEFT JOIN (SELECT coalesce(is_fraud, 0) AS k, count(*) AS n FROM ({MASTER_VIEW_SQL}) GROUP BY 1) m
  ON m.k = c.is_fraud
"""

_NUM = ["amount", "credit_limit", "yearly_income", "total_debt", "current_age", "is_fraud"]

CORRELATION_MATRIX_SQL = "WITH v AS (" + MASTER_VIEW_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2
                 AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
                 AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
            THEN regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                 / sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                        * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))) END AS r
FROM v""" for a in _NUM for b in _NUM)

AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT amount FROM ({MASTER_VIEW_SQL}) WHERE amount IS NOT NULL),
s AS (SELECT CASE WHEN min(amount) = max(amount) THEN min(amount) - 0.5 ELSE min(amount) END AS lo,
             CASE WHEN min(amount) = max(amount) THEN max(amount) + 0.5 ELSE max(amount) END AS hi
      FROM v HAVING count(*) > 0),
b AS (SELECT least(CAST(floor((amount - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS bin, count(*) AS n
      FROM v, s GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * (hi - lo) / 50 AS bin_lo,
       lo + (g.bin + 1) * (hi - lo) / 50 AS bin_hi, CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM s, range(50) AS g(bin) LEFT JOIN b ON b.bin = g.bin
"""

AMOUNT_DENSITY_SQL = f"""
WITH v AS (SELECT amount FROM ({MASTER_VIEW_SQL}) WHERE amount IS NOT NULL),
s AS (SELECT count(*) AS n, min(amount) AS lo, max(amount) AS hi,
             stddev_samp(amount) * pow(count(*), -0.2) AS h
      FROM v HAVING count(*) >= 2 AND min(amount) < max(amount)),
g AS (SELECT CAST(i AS INTEGER) AS i, lo + i * (hi - lo) / 199 AS x FROM s, range(200) AS r(i))
SELECT g.i, g.x,
       sum(exp(-0.5 * pow((g.x - v.amount) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((g.x - v.amount) / s.h, 2))) / (s.n * s.h * sqrt(2 * pi()))
         * s.n * (s.hi - s.lo) / 50 AS scaled
FROM g, s, v GROUP BY g.i, g.x, s.n, s.h, s.hi, s.lo
"""

AMOUNT_SUMMARY_BY_CLASS_SQL = f"""
SELECT is_fraud, count(*) AS n, count(amount) AS n_amount, avg(amount) AS mean_amount,
       min(amount) AS min_amount, max(amount) AS max_amount, stddev_samp(amount) AS stddev_amount
FROM ({MASTER_VIEW_SQL}) GROUP BY is_fraud
"""

TOP_K_AMOUNTS_SQL = f"""
SELECT transaction_id, amount, CAST(rk AS INTEGER) AS rank FROM (
  SELECT transaction_id, amount, row_number() OVER (ORDER BY amount DESC, transaction_id) AS rk
  FROM ({MASTER_VIEW_SQL}) WHERE amount IS NOT NULL) WHERE rk <= 10
"""
