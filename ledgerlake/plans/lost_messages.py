"""Broker messages that the ingest lost: offsets neither stored in bronze nor still unread.

A topic partition may hold billions of offsets, so they are compared in blocks:
within a block each message with the one before it, and between blocks the last
message of one with the first of the next. Blocks are small and spread over as many
tasks as the number of messages asks for, so a task's memory does not grow with the log.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze, read_messages

BLOCK_OFFSETS = 1 << 14
TASK_MESSAGES = 500_000  # some 300 MB; compressed they are so small that Spark would join millions into one task
_LOG = ["topic", "partition"]


def known_messages(bronze: Bronze, backlog: DataFrame) -> DataFrame:
    """``topic, partition, offset`` with ``ingested_at`` or ``sent_at`` of every row that shows a message."""
    none = F.lit(None).cast("timestamp")
    stored = [bronze.table(t).select(F.col("_kafka_topic").alias("topic"), F.col("_kafka_partition").alias("partition"),
                                     F.col("_kafka_offset").alias("offset"), F.col("_ingested_at").alias("ingested_at"),
                                     none.alias("sent_at")) for t in BRONZE_TABLES]
    unread = backlog.where(F.col("topic").isin(*[topic for topic, _, _ in S.TOPIC_TABLES.values()])).select(
        "topic", F.col("partition").cast("long").alias("partition"), "offset", none.alias("ingested_at"),
        F.col("timestamp").alias("sent_at"))
    return reduce(DataFrame.unionByName, stored, unread)


def lost_message_ranges(known: DataFrame, block_offsets: int = BLOCK_OFFSETS,
                        task_messages: int = TASK_MESSAGES) -> DataFrame:
    """One row per unbroken run of missing offsets between two known ones of a topic partition.

    ``seen_before`` and ``seen_after`` are the times of the known messages around
    the run: of their first ingest, else of the broker.
    """
    block = [*_LOG, "block"]
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, -(-known.count() // task_messages))
    messages = (known.withColumn("block", F.floor(F.col("offset") / F.lit(block_offsets)))
                .repartition(tasks, *block)  # serves the grouping and both comparisons
                .groupBy(*block, "offset")
                .agg(F.coalesce(F.min("ingested_at"), F.min("sent_at")).alias("seen"))
                .select(*block, F.struct("offset", "seen").alias("message")))
    inside = messages.select(*_LOG, F.lag("message").over(Window.partitionBy(*block).orderBy("message")).alias("before"),
                             F.col("message").alias("after"))
    ends = messages.groupBy(*block).agg(F.min("message").alias("after"), F.max("message").alias("last"))
    between = ends.select(*_LOG, F.lag("last").over(Window.partitionBy(*_LOG).orderBy("block")).alias("before"), "after")
    first, last = F.col("before.offset") + 1, F.col("after.offset") - 1
    return inside.unionByName(between).where(first <= last).select(
        *_LOG, first.alias("first_offset"), last.alias("last_offset"), (last - first + 1).alias("missing"),
        F.col("before.seen").alias("seen_before"), F.col("after.seen").alias("seen_after"))


def lost_message_ranges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lost_message_ranges(known_messages(read_bronze(spark, source_dir), read_messages(spark, source_dir)))
