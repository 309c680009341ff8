"""Fraud labels as delivered: text keys and free-form yes/no values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.text import trim_space

# Label spellings accepted after trimming and lower-casing.
TRUE_WORDS = ["yes", "true", "1"]
FALSE_WORDS = ["no", "false", "0"]

# The canonical decimal text of a 64-bit key: no sign on zero, no leading zeros.
_DECIMAL_KEY = r"^(0|-?[1-9][0-9]{0,18})$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_label(col: Column | str) -> Column:
    """1 for yes/true/1, 0 for no/false/0 (trimmed, any case), else null."""
    t = F.lower(trim_space(_col(col)))
    return (F.when(t.isin(TRUE_WORDS), F.lit(1))
             .when(t.isin(FALSE_WORDS), F.lit(0))
             .cast("int"))


def label_reads(col: Column | str) -> Column:
    """Whether the label text reads as 0 or 1."""
    return read_label(col).isNotNull()


def read_key(col: Column | str) -> Column:
    """The trimmed key as a bigint when it is the decimal text of a number.

    Joining on this value is the same as comparing the trimmed key with the
    decimal text of a numeric transaction id, but runs on 8-byte integers.
    """
    t = trim_space(_col(col))
    return F.when(t.rlike(_DECIMAL_KEY), t.try_cast("bigint"))


def read_whole_number(col: Column | str) -> Column:
    """The trimmed key read as a whole number (leading zeros allowed)."""
    t = trim_space(_col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
