"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_zip(col: Column | str) -> Column:
    """Repair a postal code that was read as a number (``2044.0``).

    Trims, drops one trailing ``.0``, left-pads with zeros to five characters;
    anything that is not then all digits gives null.
    """
    t = F.regexp_replace(trim_space(col), r"\.0$", "")
    padded = F.when(F.length(t) < 5, F.lpad(t, 5, "0")).otherwise(t)
    return F.when(padded.rlike(r"^[0-9]+$"), padded)
