"""Column cleaning: money text to numbers, dropping and selecting columns,
missing-value handling and quarantines of unreadable values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.money import MONEY_PATTERN, money_text, parse_money


def _money_column(name: str, symbols: str, strict: bool) -> Column:
    raw = F.col(name)
    t = money_text(raw, symbols)
    value = t.try_cast("double")
    readable = t.rlike(MONEY_PATTERN)
    is_nan = F.lower(t) == "nan"
    bad = raw.isNotNull() & ~readable & ~is_nan
    if strict:
        return (F.when(bad, F.raise_error(F.concat(F.lit(f"malformed money in {name}: "), raw)))
                 .when(readable, value).cast("double"))
    return F.when(readable, value).cast("double")


def clean_money(df: DataFrame, cols, strict: bool = True, symbols: str = "$,") -> DataFrame:
    """Convert the listed money-text columns to doubles.

    Symbols are deleted wherever they occur after trimming; the text ``nan``
    (any case) and null give null.  A malformed value fails the job when
    ``strict`` and gives null otherwise.  Listed columns that are absent are
    skipped.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: _money_column(c, symbols, strict) for c in present})


def detect_money_columns(df: DataFrame, marker: str = "$") -> list[str]:
    """Text columns in which any non-null value contains ``marker``.

    Decided once over the whole table by one aggregation pass.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return []
    row = df.agg(*[F.coalesce(F.bool_or(F.col(c).contains(marker)), F.lit(False)).alias(c)
                   for c in text_cols]).first()
    return [c for c in text_cols if row[c]]


def auto_clean_money(df: DataFrame, exclude=(), strict: bool = False,
                     symbols: str = "$,") -> tuple[DataFrame, list[str]]:
    """Find the money-text columns of a table and convert each of them."""
    money = [c for c in detect_money_columns(df) if c not in set(exclude)]
    return clean_money(df, money, strict=strict, symbols=symbols), money


def strip_money_symbol(df: DataFrame, col: str = "amount") -> DataFrame:
    """Delete only ``$`` and parse; thousands separators make a value malformed.

    Adds ``malformed``: true for non-null text that does not parse.
    """
    t = money_text(col, "$")
    ok = t.rlike(MONEY_PATTERN)
    return df.withColumns({
        "malformed": F.col(col).isNotNull() & ~ok,
        col: F.when(ok, t.try_cast("double")).cast("double"),
    })


def money_quarantine(df: DataFrame, col: str = "amount", key: str = "transaction_id",
                     symbols: str = "$,") -> DataFrame:
    """Rows whose money text is missing or malformed, with the raw text."""
    reason = (F.when(F.col(col).isNull(), F.lit("missing"))
               .when(~money_text(col, symbols).rlike(MONEY_PATTERN), F.lit("malformed")))
    return (df.select(key, F.col(col).alias(f"raw_{col}"), reason.alias("reason"))
              .where(F.col("reason").isNotNull()))


def drop_columns(df: DataFrame, cols) -> DataFrame:
    """Drop the listed columns, ignoring names that are absent."""
    return df.drop(*[c for c in cols if c in df.columns])


def select_columns(df: DataFrame, cols) -> DataFrame:
    """Keep exactly the listed columns, in order; an absent one is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*cols)


def drop_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is neither null nor NaN."""
    c = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return df.where(c.isNotNull() & ~F.isnan(c))
    return df.where(c.isNotNull())


def fill_zero(df: DataFrame) -> DataFrame:
    """Replace every missing value with zero of the column's kind.

    Null or NaN numbers become 0, null text becomes ``"0"`` and null booleans
    false, so an unlabelled row reads as class 0.  Types are kept.
    """
    out = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        t = f.dataType
        if isinstance(t, (T.DoubleType, T.FloatType)):
            out[f.name] = F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast(t)
        elif isinstance(t, T.NumericType):
            out[f.name] = F.coalesce(c, F.lit(0)).cast(t)
        elif isinstance(t, T.StringType):
            out[f.name] = F.coalesce(c, F.lit("0"))
        elif isinstance(t, T.BooleanType):
            out[f.name] = F.coalesce(c, F.lit(False))
    return df.withColumns(out) if out else df


__all__ = [
    "clean_money", "detect_money_columns", "auto_clean_money", "strip_money_symbol",
    "money_quarantine", "drop_columns", "select_columns", "drop_missing", "fill_zero",
    "parse_money",
]
