"""Sharding by sampled splitters, with nearly equal bytes per shard.

Rows are ordered by a key whose upper bits come from the text and whose lower
bits come from the row, so equal texts are neighbours and a very frequent text
still spreads over many keys. Splitters are quantiles of a key sample in which
a row's chance grows with its size; they cut the order into ranges of similar
bytes. Exact totals per range then place every row in the whole order, and a
shard takes the rows of its equal part of all bytes, which subdivides ranges
that hold more than a shard's share.

Null texts have no bytes. Repeated rows are separate rows; an empty table gives
no rows. No shard exceeds the mean by more than the largest row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import stored, table
from ledgerlake.session import ship_package

SHARDS = 40
ROW_BYTES = 16
#: Ranges of the order, and sampled keys per range: what reaches the driver does not grow with the rows.
RANGES = 4096
SAMPLES = 20


def _splitters(rows: DataFrame) -> np.ndarray:
    """Quantiles of a size-weighted key sample of about ``RANGES * SAMPLES`` keys."""
    total = rows.agg(F.sum("size")).first()[0]
    chance = F.col("size") * (RANGES * SAMPLES / max(total or 1, 1))
    drawn = F.pmod(F.xxhash64(F.lit("draw"), "key", "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    keys = np.sort(rows.where(drawn < chance).select("key").toPandas()["key"].to_numpy(dtype=np.int64))
    return np.unique(keys[np.linspace(0, len(keys) - 1, RANGES).astype(int)]) if len(keys) else keys


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and the row's ``slot`` in it."""
    ship_package(docs.sparkSession)
    low = (1 << 20) - 1
    text = F.coalesce("text", F.lit(""))
    key = (F.xxhash64(text).bitwiseAND(F.lit(~low))
           .bitwiseOR(F.xxhash64(F.lit("row"), "doc_id").bitwiseAND(F.lit(low))))
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")))
    splitters = _splitters(rows)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype(np.int32))

    rows = rows.withColumn("range", range_of("key"))
    totals = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("range").collect()
    before, bytes_before, rows_before = [], 0, 0
    for r in totals:  # one row per range
        before.append((r.range, bytes_before, rows_before))
        bytes_before += r.bytes
        rows_before += r.n
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "range int, bytes_before long, rows_before long"))
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumns({"bytes_in": F.sum("size").over(inside), "rows_in": F.count("*").over(inside)})
              .join(starts, "range")
              .withColumn("end", F.col("bytes_before") + F.col("bytes_in"))
              .withColumn("row", F.col("rows_before") + F.col("rows_in")))
    # A row belongs where its last byte falls.
    share = F.floor((F.col("end") - 1).cast("decimal(38,0)") * shards / F.lit(max(bytes_before, 1)))
    placed = stored(placed.select("doc_id", "size", "text_crc32", share.cast("int").alias("shard"), "row"))
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first")))  # one row per shard
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard",
                                              (F.col("row") - F.col("first")).alias("slot"))


def shard_by_bytes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_by_bytes(table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
