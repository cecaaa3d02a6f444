"""The account change log as dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import parse_balance
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.sources.bronze import read_bronze_table

MESSAGE = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]
DETAILS = ["owner_name", "email", "balance"]


def account_history(bronze_accounts: DataFrame) -> DataFrame:
    """One row per version of an account's name, email and balance, valid from one time to the next.

    Messages count in the order of their first arrival. A message that changes
    none of these details starts no version, a delete ends the current one. A
    message only has to be compared with the one before it, which either holds the
    current version's details or is a delete.
    """
    changes = bronze_accounts.where("account_id IS NOT NULL AND _cdc_op IS NOT NULL")
    messages = first_per_key(changes, MESSAGE, [F.col("_ingested_at")]).select(
        "account_id", "owner_name", "email", parse_balance("balance").alias("balance"),
        (F.col("_cdc_op") == "d").alias("deleted"), "_ingested_at", "_kafka_partition", "_kafka_offset")
    # All windows share one shuffle and one sort by account and arrival.
    log = Window.partitionBy("account_id").orderBy("_ingested_at", "_kafka_partition", "_kafka_offset")
    details = F.struct(*DETAILS)
    closed = F.coalesce(F.lag("deleted").over(log), F.lit(True))
    turns = messages.withColumn("closed", closed).withColumn("before", F.lag(details).over(log)).where(
        F.when(F.col("deleted"), ~F.col("closed")).otherwise(F.col("closed") | ~details.eqNullSafe(F.col("before"))))
    so_far = log.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumn("version", F.count_if(~F.col("deleted")).over(so_far))
            .withColumn("valid_to", F.lead("_ingested_at").over(log)).where("NOT deleted")
            .select("account_id", F.col("version").cast("long").alias("version"), *DETAILS,
                    F.col("_ingested_at").alias("valid_from"), "valid_to"))


def account_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_history(read_bronze_table(spark, source_dir, "accounts"))
