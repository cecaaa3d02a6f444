"""Silver layer: typed, deduplicated current state cleaned from bronze.

Each cleaner filters before it chooses, so the filters reach the Parquet scan,
and chooses with :func:`first_per_key`, whose per-task top-1 runs before the
shuffle. Ordering ties are broken on the message position (partition, offset)
so a result never depends on input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import from_iso, from_micros, parse_balance, parse_price
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.plans.tables import materialize
from ledgerlake.sources.bronze import read_bronze_table, read_position_changes

TRADE_COLUMNS = ["trade_id", "account_id", "ticker", "trade_type", "quantity",
                 "price", "traded_at", "_ingested_at", "_cdc_op"]
POSITION_COLUMNS = ["position_id", "account_id", "ticker", "shares_held",
                    "avg_buy_price", "last_updated", "_ingested_at"]
ACCOUNT_COLUMNS = ["account_id", "owner_name", "email", "balance", "created_at"]
PRICE_COLUMNS = ["ticker", "open_price", "high_price", "low_price", "close_price",
                 "volume", "fetched_at", "_ingested_at"]



def first_arrival() -> list:
    """Order of "first arrival": earliest ingest, then lowest message position."""
    return [F.col("_ingested_at").asc(), F.col("_kafka_partition").asc(),
            F.col("_kafka_offset").asc()]


def latest_arrival() -> list:
    """Order of "latest arrival": latest ingest, then highest message position."""
    return [F.col("_ingested_at").desc(), F.col("_kafka_partition").desc(),
            F.col("_kafka_offset").desc()]


def latest_position() -> list:
    """Order of "latest position version": event time first (null is oldest)."""
    return [F.col("last_updated").desc_nulls_last(), *latest_arrival()]


def live_trade_rows(bronze_trades: DataFrame) -> DataFrame:
    """Trade rows cleaning may keep: a change op other than snapshot or delete."""
    op = F.col("_cdc_op")
    return bronze_trades.filter(op.isNotNull() & ~op.isin("r", "d")
                                & F.col("trade_id").isNotNull())


def typed_trades(df: DataFrame) -> DataFrame:
    return df.select(
        "trade_id", "account_id", "ticker", "trade_type", "quantity",
        parse_price("price").alias("price"),
        from_micros("traded_at").alias("traded_at"),
        "_ingested_at", "_cdc_op",
    )


def silver_trades(bronze_trades: DataFrame) -> DataFrame:
    """One typed row per trade: its first live arrival (later corrections ignored)."""
    kept = first_per_key(live_trade_rows(bronze_trades), ["trade_id"], first_arrival())
    return typed_trades(kept)


def live_position_rows(bronze_positions: DataFrame, include_deletes: bool = False) -> DataFrame:
    op = F.col("_cdc_op")
    keep = op.isNotNull() & F.col("position_id").isNotNull() & F.col("shares_held").isNotNull()
    if not include_deletes:
        keep = keep & (op != "d")
    return bronze_positions.filter(keep)


def typed_positions(df: DataFrame) -> DataFrame:
    return df.select(
        "position_id", "account_id", "ticker",
        parse_price("shares_held").alias("shares_held"),
        parse_price("avg_buy_price").alias("avg_buy_price"),
        from_micros("last_updated").alias("last_updated"),
        "_ingested_at",
    )


def latest_positions(bronze_positions: DataFrame, include_deletes: bool = False) -> DataFrame:
    """Latest version per (account, ticker) by event time, closed ones included."""
    return first_per_key(live_position_rows(bronze_positions, include_deletes),
                         ["account_id", "ticker"], latest_position())


def silver_positions(bronze_positions: DataFrame) -> DataFrame:
    """Open positions: the latest live version per key, kept if shares > 0.

    The open filter runs after the choice, so an older open version can never
    stand in for a newer closed one.
    """
    typed = typed_positions(latest_positions(bronze_positions))
    return typed.filter(F.col("shares_held") > 0)


def silver_positions_current(bronze_positions: DataFrame) -> DataFrame:
    """Like :func:`silver_positions`, but a key whose latest change is a delete is gone."""
    latest = latest_positions(bronze_positions, include_deletes=True)
    live = latest.filter(F.col("_cdc_op") != "d")
    return typed_positions(live).filter(F.col("shares_held") > 0)


def typed_accounts(df: DataFrame) -> DataFrame:
    return df.select(
        "account_id", "owner_name", "email",
        parse_balance("balance").alias("balance"),
        from_micros("created_at").alias("created_at"),
    )


def silver_accounts(bronze_accounts: DataFrame) -> DataFrame:
    """Latest ingested live version per account; delete rows are ignored."""
    op = F.col("_cdc_op")
    live = bronze_accounts.filter(op.isNotNull() & (op != "d") & F.col("account_id").isNotNull())
    return typed_accounts(first_per_key(live, ["account_id"], latest_arrival()))


def silver_accounts_current(bronze_accounts: DataFrame) -> DataFrame:
    """Accounts with deletes applied: drop an account whose latest change is a delete."""
    rows = bronze_accounts.filter(F.col("_cdc_op").isNotNull() & F.col("account_id").isNotNull())
    latest = first_per_key(rows, ["account_id"], latest_arrival())
    return typed_accounts(latest.filter(F.col("_cdc_op") != "d"))


def silver_market_prices(bronze_prices: DataFrame) -> DataFrame:
    """Typed quote snapshots with ticker, close and time present; no deduplication."""
    complete = bronze_prices.filter(F.col("ticker").isNotNull() & F.col("close_price").isNotNull()
                                    & F.col("fetched_at").isNotNull())
    return complete.select(
        "ticker",
        *[parse_price(c).alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        "volume",
        from_iso("fetched_at").alias("fetched_at"),
        "_ingested_at",
    )


def unwrap_changes(changes: DataFrame, fields=S.POSITION_FIELDS) -> DataFrame:
    """Flatten change envelopes to row images, as the connector's unwrap step does.

    ``changes`` has ``op, ts_ms, before, after`` with the row-image ``fields``.
    A delete carries its ``before`` image, every other op its ``after`` image;
    ``__deleted`` flags the deletes. Rows with no op or no image give no row.
    """
    is_delete = F.col("op") == "d"
    image = F.when(is_delete, F.col("before")).otherwise(F.col("after"))
    flat = changes.filter(F.col("op").isNotNull()).select(
        image.alias("img"),
        F.when(is_delete, F.lit("true")).otherwise(F.lit("false")).alias("__deleted"),
        F.col("op").alias("_cdc_op"),
        "ts_ms",
    ).filter(F.col("img").isNotNull())
    return flat.select(*[F.col(f"img.{n}").alias(n) for n, _ in fields],
                       "__deleted", "_cdc_op", "ts_ms")


def unwrap_position_changes(changes: DataFrame) -> DataFrame:
    """Position change envelopes flattened to position row images."""
    return unwrap_changes(changes, S.POSITION_FIELDS)


def positions_from_changes(changes: DataFrame) -> DataFrame:
    """Open positions straight from change envelopes (delete envelopes ignored)."""
    after = changes.filter(F.col("op").isin("r", "c", "u") & F.col("after").isNotNull()
                           & F.col("after.position_id").isNotNull()
                           & F.col("after.shares_held").isNotNull())
    rows = after.select(*[F.col(f"after.{n}").alias(n) for n, _ in S.POSITION_FIELDS], "ts_ms")
    latest = first_per_key(rows, ["account_id", "ticker"],
                           [F.col("last_updated").desc_nulls_last(), F.col("ts_ms").desc(),
                            F.col("position_id").desc(), F.col("shares_held").desc(),
                            F.col("avg_buy_price").desc()])
    typed = latest.select(
        "position_id", "account_id", "ticker",
        parse_price("shares_held").alias("shares_held"),
        parse_price("avg_buy_price").alias("avg_buy_price"),
        from_micros("last_updated").alias("last_updated"),
    )
    return typed.filter(F.col("shares_held") > 0)


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def silver_trades_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver trades table in full and return it as stored."""
    return materialize(spark, silver_trades(read_bronze_table(spark, source_dir, "trades")),
                       "silver_trades")


def silver_positions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver positions table in full and return it as stored."""
    return materialize(spark, silver_positions(read_bronze_table(spark, source_dir, "positions")),
                       "silver_positions")


def silver_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver accounts table in full and return it as stored."""
    return materialize(spark, silver_accounts(read_bronze_table(spark, source_dir, "accounts")),
                       "silver_accounts")


def silver_market_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the silver market prices table in full and return it as stored."""
    return materialize(spark, silver_market_prices(
        read_bronze_table(spark, source_dir, "market_prices")), "silver_market_prices")


def silver_accounts_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_accounts_current(read_bronze_table(spark, source_dir, "accounts"))


def silver_positions_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_positions_current(read_bronze_table(spark, source_dir, "positions"))


def position_changes_unwrap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unwrap_position_changes(read_position_changes(spark, source_dir))


def silver_positions_from_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return positions_from_changes(read_position_changes(spark, source_dir))
