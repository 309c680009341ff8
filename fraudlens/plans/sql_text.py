"""SQL fragments for the reference queries (DuckDB dialect) that state the
results of the DataFrame jobs independently, as tests of them."""


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def money_sql(x: str, symbols: tuple[str, ...] = ("$", ",")) -> str:
    t = trim_sql(x)
    for s in symbols:
        t = f"replace({t}, '{s}', '')"
    return (f"(CASE WHEN regexp_matches({t}, '^-?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({t} AS DOUBLE) END)")


def label_sql(x: str) -> str:
    t = f"lower({trim_sql(x)})"
    return (f"(CASE WHEN {t} IN ('yes', 'true', '1') THEN 1 "
            f"WHEN {t} IN ('no', 'false', '0') THEN 0 END)")


def key_sql(x: str) -> str:
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_matches({t}, '^(0|-?[1-9][0-9]{{0,18}})$') "
            f"THEN CAST({t} AS BIGINT) END)")


def code_sql(x: str) -> str:
    t = trim_sql(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN CAST({t} AS INTEGER) END)"


# The modelling view: distinct transactions left-joined to labels, holders,
# cards and merchant codes.
MASTER_VIEW_SQL = f"""
SELECT t.transaction_id, t.transaction_date, t.client_id, t.card_id, t.merchant_id,
       t.merchant_city, t.merchant_state, {money_sql('t.amount')} AS amount, t.use_chip,
       h.current_age, h.gender, {money_sql('h.yearly_income')} AS yearly_income,
       {money_sql('h.total_debt')} AS total_debt, h.credit_score, c.card_brand, c.card_type,
       {money_sql('c.credit_limit')} AS credit_limit, m.description AS mcc_description,
       l.is_fraud
FROM (SELECT DISTINCT transaction_id, transaction_date, client_id, card_id, merchant_id,
             merchant_city, merchant_state, amount, use_chip, mcc FROM card_txns) t
LEFT JOIN (SELECT k AS transaction_id, max(v) AS is_fraud
           FROM (SELECT {key_sql('transaction_id')} AS k, {label_sql('is_fraud')} AS v FROM fraud_flags)
           WHERE k IS NOT NULL GROUP BY k) l ON l.transaction_id = t.transaction_id
LEFT JOIN card_holders h ON h.client_id = t.client_id
LEFT JOIN payment_cards c ON c.card_id = t.card_id
LEFT JOIN (SELECT code, min(description) AS description
           FROM (SELECT {code_sql('mcc')} AS code, description FROM merchant_codes)
           WHERE code IS NOT NULL GROUP BY code) m ON m.code = t.mcc
"""

# Distinct transactions with parsed amount and label reading (null when unlabelled
# or unreadable), the base of the label-rate reports.
LABELLED_TXNS_SQL = f"""
SELECT t.*, {money_sql('t.amount')} AS amount_value, l.label
FROM (SELECT DISTINCT * FROM card_txns) t
LEFT JOIN (SELECT k, max(v) AS label
           FROM (SELECT {key_sql('transaction_id')} AS k, {label_sql('is_fraud')} AS v FROM fraud_flags)
           WHERE k IS NOT NULL GROUP BY k) l ON l.k = t.transaction_id
"""

DISTINCT_TXNS_SQL = f"""
SELECT t.*, {money_sql('t.amount')} AS amount_value FROM (SELECT DISTINCT * FROM card_txns) t
"""
