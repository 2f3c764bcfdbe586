"""Column expressions shared by the operators; all are built-in Spark expressions."""

from clickcart.functions.numeric import (
    div_round_half_away,
    pct,
    round_half_away,
    to_cents,
)
from clickcart.functions.text import BLANK_CHARS, clean_tag, trim_blanks
from clickcart.functions.time import day_start, month_start

__all__ = [
    "BLANK_CHARS",
    "clean_tag",
    "day_start",
    "div_round_half_away",
    "month_start",
    "pct",
    "round_half_away",
    "to_cents",
    "trim_blanks",
]
