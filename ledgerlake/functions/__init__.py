"""Column expressions shared by the operators and plans."""

from ledgerlake.functions.decimal import (
    decimal_mean,
    money,
    parse_balance,
    parse_price,
    ratio,
    whole,
)
from ledgerlake.functions.timefmt import from_iso, from_micros, iso_utc, to_micros

__all__ = [
    "decimal_mean", "money", "parse_balance", "parse_price", "ratio", "whole",
    "from_iso", "from_micros", "iso_utc", "to_micros",
]
