"""Connected components of a link table, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the least node around it."""
    if larger:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    out = moved.where("b > a") if larger else moved
    pairs = out.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        pairs = pairs.union(least.select("a", F.col("m").alias("b")))
    return pairs.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least reachable node) for every node with a link.

    ``edges`` has the integer columns ``a`` and ``b``. Alternates large-star and
    small-star steps until the links no longer change; each step is stored, so
    a lost executor repeats one step at most.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    state = None
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(total) == state or not total[0]:
            break
        state = tuple(total)
        edges = stored(_hook(_hook(edges, True), False))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
