"""Incremental silver maintenance: merge newly ingested bronze rows into stored
silver tables instead of rebuilding them.

* trades: insert-only by ``trade_id`` (the first arrival of a trade never
  changes, so a stored trade is left untouched);
* accounts: upsert by ``account_id``, the later ingest winning;
* positions: upsert by ``(account_id, ticker)``, the newer version by event
  time winning, with closed positions kept in the stored state so a late,
  older open version can never revive them.

Stored states keep the ordering columns (ingest time and message position) so
that a later merge can decide which version is newer. Each merged table
equals the full rebuild of the same silver table over all rows merged so far,
and repeating a merge changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import from_micros, parse_balance, parse_price
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.operators.upsert import insert_new, read_keyed, upsert, write_keyed
from ledgerlake.plans import silver as SV
from ledgerlake.session import run_dir
from ledgerlake.sources.bronze import read_bronze_table

ORDER_COLUMNS = ["_ingested_at", "_kafka_partition", "_kafka_offset"]
# Silver trades are stored by trade-id range: new trades carry new ids, so an
# insert-only merge reads the stored ids of a few recent ranges only.
TRADE_ID_RANGE = 1_000_000


def _account_state(bronze_accounts: DataFrame) -> DataFrame:
    op = F.col("_cdc_op")
    live = bronze_accounts.filter(op.isNotNull() & (op != "d") & F.col("account_id").isNotNull())
    latest = first_per_key(live, ["account_id"], SV.latest_arrival())
    return latest.select(
        "account_id", "owner_name", "email",
        parse_balance("balance").alias("balance"),
        from_micros("created_at").alias("created_at"),
        *ORDER_COLUMNS,
    )


def _position_state(bronze_positions: DataFrame) -> DataFrame:
    latest = SV.latest_positions(bronze_positions)
    return latest.select(
        "position_id", "account_id", "ticker",
        parse_price("shares_held").alias("shares_held"),
        parse_price("avg_buy_price").alias("avg_buy_price"),
        from_micros("last_updated").alias("last_updated"),
        *ORDER_COLUMNS,
    )


def merge_trades(spark: SparkSession, path: str, new_bronze_rows: DataFrame,
                 buckets: int = 16) -> None:
    """Insert trades whose ``trade_id`` is not stored yet (their first new arrival)."""
    insert_new(spark, path, SV.silver_trades(new_bronze_rows), ["trade_id"], buckets,
               key_range=TRADE_ID_RANGE)


def merge_accounts(spark: SparkSession, path: str, new_bronze_rows: DataFrame,
                   buckets: int = 16) -> None:
    """Upsert account versions; a later ingest replaces the stored version."""
    upsert(spark, path, _account_state(new_bronze_rows), ["account_id"],
           SV.latest_arrival(), buckets)


def merge_positions(spark: SparkSession, path: str, new_bronze_rows: DataFrame,
                    buckets: int = 16) -> None:
    """Upsert position versions; only a newer version (event time first) replaces one."""
    upsert(spark, path, _position_state(new_bronze_rows), ["account_id", "ticker"],
           SV.latest_position(), buckets)


def _split(df: DataFrame, cut: datetime):
    c = F.lit(cut)
    return df.filter(F.col("_ingested_at") < c), df.filter(F.col("_ingested_at") >= c)


def incremental_trades(spark: SparkSession, bronze_trades: DataFrame, path: str,
                       cut: datetime, buckets: int = 16) -> DataFrame:
    """Build silver trades from rows before ``cut``, then merge the rest in."""
    first, later = _split(bronze_trades, cut)
    write_keyed(SV.silver_trades(first), path, ["trade_id"], buckets, key_range=TRADE_ID_RANGE)
    merge_trades(spark, path, later, buckets)
    return read_keyed(spark, path).select(*SV.TRADE_COLUMNS)


def incremental_accounts(spark: SparkSession, bronze_accounts: DataFrame, path: str,
                         cut: datetime, buckets: int = 16) -> DataFrame:
    first, later = _split(bronze_accounts, cut)
    write_keyed(_account_state(first), path, ["account_id"], buckets)
    merge_accounts(spark, path, later, buckets)
    return read_keyed(spark, path).select(*SV.ACCOUNT_COLUMNS)


def incremental_positions(spark: SparkSession, bronze_positions: DataFrame, path: str,
                          cut: datetime, buckets: int = 16) -> DataFrame:
    first, later = _split(bronze_positions, cut)
    write_keyed(_position_state(first), path, ["account_id", "ticker"], buckets)
    merge_positions(spark, path, later, buckets)
    stored = read_keyed(spark, path)
    return stored.filter(F.col("shares_held") > 0).select(*SV.POSITION_COLUMNS)


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

MERGE_CUT = datetime(2026, 4, 15, tzinfo=timezone.utc)


def silver_trades_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_dir(spark, "silver_trades_merge") + "/silver_trades"
    return incremental_trades(spark, read_bronze_table(spark, source_dir, "trades"), path, MERGE_CUT)


def silver_accounts_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_dir(spark, "silver_accounts_merge") + "/silver_accounts"
    return incremental_accounts(spark, read_bronze_table(spark, source_dir, "accounts"), path,
                                MERGE_CUT)


def silver_positions_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_dir(spark, "silver_positions_merge") + "/position_state"
    return incremental_positions(spark, read_bronze_table(spark, source_dir, "positions"), path,
                                 MERGE_CUT)
