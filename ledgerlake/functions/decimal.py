"""Exact decimal arithmetic on columns.

Money and share amounts stay decimals end to end. ``decimal(18,4)`` holds every
source value and multiplies without loss, so products are rounded once with
``round`` (half away from zero on decimals).

Quotients are the hard part: Spark's decimal division keeps as little as six
fraction digits when the operands are wide, and rounding that result again can
go wrong next to a tie. :func:`ratio` therefore divides twice, as on paper: first
for the whole part, then its exact remainder for the decimal places. Either
quotient is checked by multiplying back. The result is the exact half-away-from-zero
rounding of the true quotient, or an error when it does not fit.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import BALANCE, PRICE


def strict_decimal(c: Column | str, dtype: T.DecimalType) -> Column:
    """Decimal text -> ``dtype``; text that is not a number, or does not fit
    exactly, fails the job, whatever the session's ANSI setting."""
    col = F.col(c) if isinstance(c, str) else c
    rounded = col.try_cast(dtype)
    parsed = F.when(rounded == col.try_cast(T.DecimalType(38, 18)), rounded)
    bad = F.raise_error(F.concat(F.lit(f"not a {dtype.simpleString()}: "), col))
    return F.when(col.isNotNull() & parsed.isNull(), bad.cast(dtype)).otherwise(parsed)


def parse_price(c: Column | str) -> Column:
    """Decimal text with four places -> decimal(18,4); bad text fails the job."""
    return strict_decimal(c, PRICE)


def parse_balance(c: Column | str) -> Column:
    """Decimal text with two places -> decimal(18,2); bad text fails the job."""
    return strict_decimal(c, BALANCE)


def money(c: Column, places: int = 2, precision: int = 38) -> Column:
    """Round an exact decimal half away from zero to ``decimal(precision, places)``."""
    return F.round(c, places).cast(T.DecimalType(precision, places))


def whole(c: Column) -> Column:
    """A long count as an exact decimal, so quotients stay decimal."""
    return c.cast(T.DecimalType(20, 0))


def _whole_quotient(a: Column, b: Column) -> Column:
    """``floor(a / b)`` of exact decimals, ``b`` above 0."""
    q = F.floor(a / b)  # one too high where the division rounded up to a whole number
    return q - F.when(q * b > a, 1).otherwise(0)


def ratio(num: Column, den: Column, places: int,
          precision: int = 38, scale_by: int = 1) -> Column:
    """``round(num * scale_by / den, places)`` exactly; NULL when ``den`` is 0 or either is NULL.

    ``num`` and ``den`` must be decimals with up to six places (wrap counts in
    :func:`whole`). A result too large for ``decimal(precision, places)`` fails the
    job, whatever the session's ANSI setting.
    """
    result = T.DecimalType(precision, places)
    factor = F.lit(2 * 10 ** places).cast(T.DecimalType(places + 1, 0))
    a, b = F.abs(num) * F.lit(scale_by).cast(T.DecimalType(len(str(scale_by)), 0)), F.abs(den)
    units = _whole_quotient(a, b)
    rest = a - units * b
    parts = _whole_quotient(rest * factor + b, b * 2).cast(T.DecimalType(places + 1, 0))
    last_place = F.lit(Decimal(1).scaleb(-places)).cast(T.DecimalType(places + 1, places))
    total = (units.cast(T.DecimalType(precision - places, 0)) + parts * last_place).cast(result)
    signed = F.when((num < 0) != (den < 0), -total).otherwise(total)
    too_large = F.raise_error(F.lit(f"a quotient does not fit {result.simpleString()}")).cast(result)
    return F.when(num.isNotNull() & (den != 0), F.coalesce(signed, too_large)).cast(result)


def decimal_mean(total: Column, count: Column, places: int,
                 precision: int = 38) -> Column:
    """Exact mean ``round(sum / count, places)``; NULL for an empty group."""
    return ratio(total, whole(count), places, precision)
