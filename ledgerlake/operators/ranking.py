"""Global ``rank()`` without moving every row into one task.

``rank().over(Window.orderBy(...))`` has no partition, so Spark plans it as an
``Exchange SinglePartition``: the whole table goes through one task. The rank of
a row only depends on how many rows have a strictly better score, so we:

1. count rows per distinct score (a partial aggregate, map-side combined);
2. rank that small table of distinct scores with a running sum;
3. join the rank back on the score, null-safely.

Only step 2 runs in one task, and it holds one row per distinct score. The rows
are stored before step 1, so they are computed once although they are read twice;
adaptive execution splits the join of a very common score over several tasks. The
result equals ``rank()`` including ties and NULL scores (which rank last, after
every non-null score, as ``desc_nulls_last`` orders them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def global_rank(df: DataFrame, score: str, rank_col: str, descending: bool = True,
                broadcast_ranks: bool = False) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows with a better ``score`` (NULL scores last).

    ``broadcast_ranks`` broadcasts the table of distinct scores for the join
    back; pass it only when that table has a proven small bound, which also
    keeps a very common score from landing in one join partition.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        F.col(score).alias("__score"),
        (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    if broadcast_ranks:
        ranks = F.broadcast(ranks)
    return df.join(ranks, df[score].eqNullSafe(ranks["__score"]), "left").drop("__score")


def rank_within(df: DataFrame, partition: list[str], score: str, rank_col: str) -> DataFrame:
    """``rank()`` within each partition by ``score`` descending, NULL scores last."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))
