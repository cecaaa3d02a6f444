"""As-of join: each row with the newest row of another table at or before its time.

Both tables are laid out by key and time span and sorted together, so one pass
per span finds the newest earlier row. What was newest before a span is carried
into it as one more row. A busy key is therefore spread over as many tasks as it
has spans, and no task ever holds a key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Spread of the left rows that cannot have a match over tasks.
_NO_KEY_SPANS = 1024


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              take: Sequence[str], span_seconds: int = 3600) -> DataFrame:
    """``left`` with a struct ``match`` of ``right_time`` and the ``take`` columns, NULL without a match.

    The match has the same ``key``, equal text by text, and the latest ``right_time``
    at or before ``left_time``. Among equal times the greatest ``take`` values win, compared in
    their order. Left rows without a key or time stay, without a match. ``left`` is
    read twice: first for its spans alone.
    """
    span = lambda c: F.floor(F.unix_micros(c) / F.lit(span_seconds * 1_000_000)).cast("long")
    can_match = F.col(key).isNotNull() & F.col(left_time).isNotNull()
    rows = left.select(
        F.when(can_match, F.col(key)).alias("key"), F.col(left_time).alias("at"), F.struct("*").alias("row"),
        F.when(can_match, span(F.col(left_time)))
        .otherwise(F.pmod(F.xxhash64(*left.columns), F.lit(_NO_KEY_SPANS))).alias("span"))
    matches = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(right_time).alias("at"), F.struct(right_time, *take).alias("match"),
        span(F.col(right_time)).alias("span"))

    newest = (matches.select("key", "span", "match")
              .unionByName(rows.where("key IS NOT NULL").select("key", "span"), allowMissingColumns=True)
              .groupBy("key", "span").agg(F.max("match").alias("match")))
    before = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (newest.select("key", "span", F.last("match", ignorenulls=True).over(before).alias("match"))
               .where("match IS NOT NULL").withColumn("at", F.col(f"match.{right_time}")))

    so_far = (Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull(), "match")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    together = rows.unionByName(matches.unionByName(carried), allowMissingColumns=True)
    return (together.withColumn("match", F.last("match", ignorenulls=True).over(so_far))
            .where("row IS NOT NULL").select("row.*", "match"))
