"""Column expressions shared by the operators (all built-in, JVM-side)."""

from fraudlens.functions.labels import label_reads, read_key, read_label
from fraudlens.functions.money import MONEY_PATTERN, money_text, parse_money, money_state
from fraudlens.functions.text import normalize_zip, trim_space

__all__ = [
    "MONEY_PATTERN", "money_text", "parse_money", "money_state",
    "label_reads", "read_key", "read_label", "normalize_zip", "trim_space",
]
