"""Warehouse loads: transactions, the full warehouse, resumable and
streaming loads, and the plain table reads and writes they build on.

Targets are created under the shared folder (one fresh folder per run) and
read back, so each job returns what it actually wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.money import MONEY_PATTERN, money_text, parse_money
from fraudlens.plans.sql_text import money_sql
from fraudlens.operators import cleaning
from fraudlens.plans import inputs
from fraudlens.plans.modelling import TRAIN_SAMPLE, _trees, fitted_model
from fraudlens.sources import deliveries
from fraudlens.sources.files import TIMESTAMP_FORMAT, read_csv
from fraudlens.sources.parts import read_parts
from fraudlens.sources.tables import append_table, read_table, replace_table
from fraudlens.streaming import transactions as streams
from fraudlens.session import load_table, new_work_dir, shared_root

WAREHOUSE_TABLES = [("card_txns", "transactions"), ("card_holders", "holders"),
                    ("payment_cards", "cards"), ("fraud_flags", "labels"),
                    ("merchant_codes", "codes")]


def parse_amount_symbol_only(df: DataFrame) -> DataFrame:
    """``amount`` as a double after trimming and deleting ``$`` only."""
    return cleaning.strip_money_symbol(df, "amount").drop("malformed")


def load_transaction_table(df: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Append transactions with amount parsed; malformed rows also go to a quarantine.

    The load is lenient: a malformed amount becomes null in the target and
    the raw row is appended to ``quarantine`` with its text.
    """
    bad = df.where(F.col("amount").isNotNull() & ~money_text("amount", "$").rlike(MONEY_PATTERN))
    append_table(bad.withColumnRenamed("amount", "raw_amount"), quarantine)
    append_table(parse_amount_symbol_only(df), target)
    loaded = read_table(df.sparkSession, target)
    return loaded


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transaction table with amount converted; report rows loaded."""
    root = new_work_dir(spark, "load_transactions")
    loaded = load_transaction_table(inputs.txns(spark, folder), f"{root}/transactions",
                                    f"{root}/transactions_quarantine")
    print(f"rows loaded: {loaded.count()}")
    return loaded


def load_warehouse_tables(spark: SparkSession, tables: dict[str, DataFrame],
                          root: str) -> DataFrame:
    """Append the three master tables with money converted, replace labels and codes.

    Money columns are detected once per table.  Returns (table_name,
    rows_written, money_columns), with the rows that this load wrote.
    """
    reports = []
    for source, name in WAREHOUSE_TABLES:
        df, target = tables[source], f"{root}/{name}"
        money: list[str] = []
        written = Observation()
        if name in ("transactions", "holders", "cards"):
            df, money = cleaning.auto_clean_money(df, strict=False)
            append_table(df.observe(written, F.count(F.lit(1)).alias("rows")), target)
        else:
            replace_table(df.observe(written, F.count(F.lit(1)).alias("rows")), target)
        cols = F.array(*[F.lit(c) for c in sorted(money)]) if money else F.array().cast("array<string>")
        reports.append(spark.range(1).select(
            F.lit(name).alias("table_name"), F.lit(written.get["rows"]).cast("long").alias("rows_written"),
            cols.alias("money_columns")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    tables = {src: load_table(spark, folder, src) for src, _ in WAREHOUSE_TABLES}
    return load_warehouse_tables(spark, tables, new_work_dir(spark, "warehouse"))


def resumable_load(spark: SparkSession, source: str, schema: T.StructType, target: str,
                   progress: str, files_per_batch: int | None = None) -> DataFrame:
    """Load transactions in committed batches; rerun after a stop to resume.

    Progress (which batches are committed) lives in ``progress``; committed
    batches are skipped on restart and a batch cut short is discarded and
    written again.
    """
    streams.append_stream(spark, source, schema, target, progress,
                          transform=parse_amount_symbol_only, files_per_batch=files_per_batch)
    return read_table(spark, target)


def _txn_schema(spark: SparkSession, folder: str) -> T.StructType:
    return inputs.txns(spark, folder).schema


def _txn_source(folder: str) -> str:
    return f"{folder.rstrip('/')}/card_txns.parquet"


# Files that one committed batch of a load reads at most.
FILES_PER_BATCH = 100


def _stream_source(folder: str) -> str:
    """A pattern for the transaction table, be it one file or a folder of part files."""
    return f"{folder.rstrip('/')}/card_txns.parque[t]"


def _stream_root(spark: SparkSession, job: str, folder: str) -> str:
    """Where a streaming job keeps the results and the progress for an input folder.

    It is the same as in the last run while the files that were read then are unchanged, so a job that was
    stopped goes on where it was. When one of them is gone or changed, the job starts anew.
    """
    root = f"{shared_root(spark)}/{job}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:20]}"
    return streams.run_folder(spark, _stream_source(folder), root)


def resume_transaction_load(spark: SparkSession, folder: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load transactions in batches; a later call goes on after the last committed one."""
    root = _stream_root(spark, "resume_load", folder)
    return resumable_load(spark, _stream_source(folder), _txn_schema(spark, folder),
                          f"{root}/transactions", f"{root}/_progress", files_per_batch)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the holder table twice to a new target and read it back."""
    target = f"{new_work_dir(spark, 'append')}/holders"
    holders = inputs.holders(spark, folder)
    append_table(holders, target)
    append_table(holders, target)
    return read_table(spark, target)


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the card table twice in replace mode and read it back."""
    target = f"{new_work_dir(spark, 'replace')}/cards"
    cards = inputs.cards(spark, folder)
    replace_table(cards, target)
    replace_table(cards, target)
    return read_table(spark, target)


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, _txn_source(folder))


def stream_transaction_load(spark: SparkSession, folder: str,
                            files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root = _stream_root(spark, "stream_load", folder)
    streams.load_stream(spark, _stream_source(folder), _txn_schema(spark, folder),
                        f"{root}/transactions", f"{root}/_progress", files_per_batch)
    return read_table(spark, f"{root}/transactions")


def stream_daily_totals(spark: SparkSession, folder: str,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    root = _stream_root(spark, "stream_daily", folder)
    streams.daily_totals_stream(spark, _stream_source(folder), _txn_schema(spark, folder),
                                f"{root}/daily", f"{root}/_progress", files_per_batch=files_per_batch)
    return read_table(spark, f"{root}/daily")


def stream_fraud_scoring(spark: SparkSession, folder: str,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    model = fitted_model(spark, folder, TRAIN_SAMPLE)
    pipeline, _, _ = _trees(spark, model)
    root = _stream_root(spark, f"stream_scores/{model.rsplit('/', 1)[-1]}", folder)
    streams.scoring_stream(spark, _stream_source(folder), _txn_schema(spark, folder),
                           f"{root}/scores", f"{root}/_progress", pipeline,
                           inputs.holders(spark, folder), inputs.cards(spark, folder),
                           inputs.codes(spark, folder), files_per_batch)
    return read_table(spark, f"{root}/scores")


# The transaction table as loaded: repeats kept, amount parsed after
# deleting only the dollar sign.
LOAD_TRANSACTIONS_SQL = f"""
SELECT transaction_id, transaction_date, client_id, card_id, {money_sql('amount', ('$',))} AS amount,
       use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors, loaded_at
FROM card_txns
"""

RESUME_TRANSACTION_LOAD_SQL = LOAD_TRANSACTIONS_SQL

LOAD_WAREHOUSE_SQL = """
SELECT 'transactions' AS table_name, count(*) AS rows_written, ['amount'] AS money_columns FROM card_txns
UNION ALL SELECT 'holders', count(*), ['per_capita_income', 'total_debt', 'yearly_income'] FROM card_holders
UNION ALL SELECT 'cards', count(*), ['credit_limit'] FROM payment_cards
UNION ALL SELECT 'labels', count(*), CAST([] AS VARCHAR[]) FROM fraud_flags
UNION ALL SELECT 'codes', count(*), CAST([] AS VARCHAR[]) FROM merchant_codes
"""

TABLE_APPEND_SQL = "SELECT * FROM card_holders UNION ALL SELECT * FROM card_holders"

TABLE_REPLACE_SQL = "SELECT * FROM payment_cards"

TABLE_SCAN_SQL = "SELECT * FROM card_txns"

STREAM_TRANSACTION_LOAD_SQL = f"""
SELECT transaction_id, transaction_date, client_id, card_id, {money_sql('amount')} AS amount,
       use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors, loaded_at
FROM (SELECT DISTINCT * FROM card_txns)
"""

STREAM_DAILY_TOTALS_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS day,
       count(*) FILTER (WHERE loaded_at < CAST(CAST(transaction_date AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)) AS n,
       sum({money_sql('amount')}) FILTER (WHERE loaded_at < CAST(CAST(transaction_date AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)) AS total_amount,
       count(*) FILTER (WHERE loaded_at >= CAST(CAST(transaction_date AS DATE) + INTERVAL 8 DAY AS TIMESTAMP)) AS n_late
FROM (SELECT DISTINCT * FROM card_txns) GROUP BY 1
"""


def load_csv_table(spark: SparkSession, path: str, table: str, money: list[str], schema: T.StructType | None = None,
                   timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Append headed CSV files to a named table, created when absent, and return the table.

    The columns ``money`` become numbers, malformed ones null; others get the types of ``schema`` or
    stay text. Reports the number of rows loaded.
    """
    if schema is not None:
        schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in money else f for f in schema])
    rows = read_csv(spark, path, schema, multi_line=True, timestamp_format=timestamp_format)
    written = Observation()
    append_table(cleaning.clean_money(rows, money, strict=False).observe(written, F.count(F.lit(1)).alias("rows")), table)
    print(f"rows loaded: {written.get['rows']}")
    return read_table(spark, table)


def load_delivery(spark: SparkSession, delivery: str, target: str) -> DataFrame:
    """Load a folder of transaction files so that a repeated delivery changes nothing.

    Only new and changed files are loaded; a changed file replaces the rows that it brought
    before. Amounts become numbers, malformed ones null. Returns the whole target table.
    """
    deliveries.load_delivery(spark, delivery, target, lambda rows: rows.withColumn("amount", parse_money("amount")))
    return read_parts(spark, target)


def load_csv(spark: SparkSession, path: str, target: str, replace: bool = False) -> DataFrame:
    """Load headed CSV files into a named table or folder, with money columns as numbers.

    Rows are appended unless ``replace`` is set; a malformed amount becomes null.
    """
    rows, _ = cleaning.auto_clean_money(read_csv(spark, path, multi_line=True), strict=False)
    (replace_table if replace else append_table)(rows, target)
    return read_table(spark, target)


def load_label_document(spark: SparkSession, path: str, target: str, entry_lines: bool = False) -> DataFrame:
    """Replace the labels table from JSON documents {"target": {key: label}}.

    Keys and labels keep their text; a repeated key keeps its last label.  The
    documents are checked first, so a document without ``target`` fails the
    load before anything is written.  With ``entry_lines`` the files are the parts of one
    document with a line for each entry, and are parsed by many tasks.
    """
    from fraudlens.sources import files

    has_member = files.json_lines_have_member if entry_lines else files.json_has_member
    read = files.read_json_lines_map if entry_lines else files.read_json_map
    if not has_member(spark, path, "target"):
        raise ValueError(f"a JSON document under {path} has no member 'target'")
    replace_table(read(spark, path, "transaction_id", "is_fraud", root="target"), target)
    return read_table(spark, target)


def load_code_document(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Replace the merchant-code table from flat JSON objects {code: description}."""
    from fraudlens.sources.files import read_json_map

    replace_table(read_json_map(spark, path, "mcc", "description"), target)
    return read_table(spark, target)
