"""Keep one row per key, chosen by an ordering.

``row_number() == 1`` over a key window is planned by Spark as a
``WindowGroupLimit`` on both sides of the shuffle: each map task first keeps
only its best row per key, so a hot key (one account holding a third of the
rows) reaches the reducer as one row per map task, not as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_in_key"


def top_per_key(df: DataFrame, keys: Sequence[str | Column],
                order: Sequence[Column], n: int = 1,
                keep_rank: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key under ``order`` (nulls in keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(_RN, F.row_number().over(w))
    out = ranked.filter(F.col(_RN) <= n) if n > 1 else ranked.filter(F.col(_RN) == 1)
    if keep_rank:
        return out.withColumnRenamed(_RN, keep_rank)
    return out.drop(_RN)


def first_per_key(df: DataFrame, keys: Sequence[str | Column],
                  order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    return top_per_key(df, keys, order, 1)
