"""Loading the five raw tables and building the modelling view from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators.warehouse import master_view
from fraudlens.session import load_table, with_row_position

TABLES = ["card_txns", "card_holders", "payment_cards", "fraud_flags", "merchant_codes"]


def txns(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "card_txns")


def holders(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "card_holders")


def cards(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "payment_cards")


def codes(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "merchant_codes")


def flags(spark: SparkSession, folder: str, position: bool = True) -> DataFrame:
    """Fraud labels; with ``position`` each row carries its place in the file."""
    df = load_table(spark, folder, "fraud_flags")
    return with_row_position(df) if position else df


def view(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling view over the tables in ``folder``."""
    return master_view(txns(spark, folder), holders(spark, folder), cards(spark, folder),
                       codes(spark, folder), flags(spark, folder), label_position="row_pos")
