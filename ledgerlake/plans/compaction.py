"""Compaction of the bronze tables: every broker message once, in few large files."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.plans.audits import partition_sizes
from ledgerlake.plans.tables import replacing, stored_copy
from ledgerlake.session import warehouse_root
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze
from ledgerlake.streaming.ingest import STORAGE_PARTITIONS, stored_schema, with_folders


def once_per_message(rows: DataFrame) -> DataFrame:
    """Of each broker message's rows the one ingested first, unchanged."""
    return first_per_key(rows, S.MESSAGE_ID, [F.col("_ingested_at")])


def compact_bronze(spark: SparkSession, bronze: Bronze, paths: Mapping[str, str]) -> DataFrame:
    """Replace the stored table at ``paths[name]`` with a compacted ``bronze`` table, for all four tables.

    ``bronze`` may read from the same paths. Files are as large as adaptive execution
    makes its partitions (``spark.sql.adaptive.advisoryPartitionSizeInBytes``); a
    storage partition below that size is one file. The old tables stay in place
    until all four new ones are written. Returns the rows of each storage partition
    before and after.
    """
    before = stored_copy(spark, partition_sizes({t: bronze.table(t) for t in BRONZE_TABLES}), "sizes_before")
    with ExitStack() as swaps:
        for name in BRONZE_TABLES:
            aside = swaps.enter_context(replacing(spark, paths[name]))
            folders = STORAGE_PARTITIONS[name]
            (with_folders(once_per_message(bronze.table(name)), name).hint("rebalance", *folders)
             .write.partitionBy(*folders).parquet(aside))
    after = partition_sizes({t: spark.read.schema(stored_schema(t)).parquet(paths[t]) for t in BRONZE_TABLES})
    part, none = ["table_name", "ingested_day", "ticker"], F.lit(0).cast("long")
    return (before.select(*part, F.col("rows").alias("rows_before"), none.alias("rows_after"))
            .unionByName(after.select(*part, none.alias("rows_before"), F.col("rows").alias("rows_after")))
            .groupBy(*part).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")))


def bronze_compaction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the compacted bronze tables to the warehouse; return rows per storage partition before and after."""
    root = f"{warehouse_root(spark)}/bronze"
    return compact_bronze(spark, read_bronze(spark, source_dir), {t: f"{root}/{t}" for t in BRONZE_TABLES})
