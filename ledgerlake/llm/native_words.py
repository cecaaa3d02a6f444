"""Word windows as Spark column expressions, evaluated once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when used inside a lambda."""
    return F.transform(F.array(value), body)[0]


def window_hashes(words: Column, length: int) -> Column:
    """The 64-bit hash of every run of ``length`` words, in order; empty when there are fewer."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - (length - 1)),
        lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(F.array().cast("array<bigint>"))


def covered(starts: Column, length: int) -> Column:
    """How many words lie in runs of ``length`` that begin at the ascending ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end")),
        lambda s, p: F.struct(
            (s["n"] + p + length - F.greatest(s["end"], p.cast("long"))).cast("long").alias("n"),
            (p + length).cast("long").alias("end")),
        lambda s: s["n"])
