"""Money text such as ``$13.22``, ``$-77.00`` or ``$24,696.19``.

A value is trimmed, the given symbols are deleted wherever they occur, and
the remainder must be an optional minus, digits and an optional fraction.
Anything else is malformed.  Null stays null: missing is not malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.text import trim_space

# What is left of a money value once its symbols are removed.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_text(col: Column | str, symbols: str = "$,") -> Column:
    """The trimmed text with every symbol character deleted."""
    return F.translate(trim_space(_col(col)), symbols, "")


def parse_money(col: Column | str, symbols: str = "$,") -> Column:
    """Money text to double; null for null or malformed text."""
    t = money_text(col, symbols)
    return F.when(t.rlike(MONEY_PATTERN), t.try_cast("double"))


def money_state(col: Column | str, symbols: str = "$,") -> Column:
    """``readable``, ``missing`` (null) or ``malformed`` for each value."""
    c = _col(col)
    t = money_text(c, symbols)
    return (F.when(c.isNull(), F.lit("missing"))
             .when(t.rlike(MONEY_PATTERN), F.lit("readable"))
             .otherwise(F.lit("malformed")))
