"""Time parsing and formatting on columns (the session zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_micros(c: Column | str) -> Column:
    """Epoch microseconds -> timestamp."""
    return F.timestamp_micros(F.col(c) if isinstance(c, str) else c)


def from_iso(c: Column | str) -> Column:
    """ISO-8601 text with an offset and optional fraction -> the instant it names."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp")


def to_micros(c: Column | str) -> Column:
    """Timestamp -> epoch microseconds."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def iso_utc(c: Column | str, drop_zero_fraction: bool = True) -> Column:
    """Timestamp -> ``yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00`` (UTC).

    The six-digit fraction is left out when it is zero, as Python's
    ``datetime.isoformat`` does.
    """
    col = F.col(c) if isinstance(c, str) else c
    full = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    short = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    body = F.when(F.unix_micros(col) % 1_000_000 == 0, short).otherwise(full) \
        if drop_zero_fraction else full
    return F.concat(body, F.lit("+00:00"))
