"""Reports on single trades: price against the market, realised gains, holding periods."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import money, ratio
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.ledger import HOT_KEY_ROWS
from ledgerlake.operators.trade_replay import covered_sales, holding_periods
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import stored_copy
from ledgerlake.sources.bronze import read_bronze_table


def trade_slippage(trades: DataFrame, prices: DataFrame, span_seconds: int = 3600) -> DataFrame:
    """Each trade with the newest quote of its ticker at or before it, and what the difference cost.

    ``slippage`` is positive where the account paid more, or got less, than the
    quote. Trades without such a quote, ticker or time stay, with NULL figures.
    """
    quoted = asof_join(trades, prices, "ticker", "traded_at", "fetched_at", ["_ingested_at", "close_price"],
                       span_seconds)
    quote, price = F.col("match.close_price"), F.col("price")
    cost = money((price - quote) * F.col("quantity"))
    return quoted.select(
        "trade_id", "account_id", "ticker", "trade_type", "quantity", "price", "traded_at",
        quote.alias("quote_price"), F.col("match.fetched_at").alias("quote_at"),
        ratio(price - quote, quote, 2, scale_by=100).alias("price_gap_pct"),
        F.when(F.col("trade_type") == "BUY", cost).when(F.col("trade_type") == "SELL", -cost).alias("slippage"))


def _amount(units: str) -> Column:
    return (F.col(units).cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).cast(S.PRICE)


def realized_gains(trades: DataFrame, hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Profit or loss of every sale against the average cost of the shares it sold.

    Sales that met no shares are left out; ``shares_uncovered`` is the part of a
    sale beyond the shares held.
    """
    sale = covered_sales(trades, hot_rows).select(
        "trade_id", "account_id", "ticker", F.timestamp_micros("sold_at_us").alias("sold_at"),
        _amount("sold_units").alias("shares_sold"), _amount("uncovered_units").alias("shares_uncovered"),
        _amount("price_units").alias("sale_price"), _amount("cost_units").alias("avg_buy_price"))
    shares, price, cost = map(F.col, ("shares_sold", "sale_price", "avg_buy_price"))
    return sale.select("*", money(shares * price).alias("proceeds"), money(shares * cost).alias("cost_basis"),
                       money((price - cost) * shares).alias("realized_pnl"))


def position_turnover(trades: DataFrame, hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """How often each holding ran flat, how long holdings lasted, and since when one is open."""
    seconds = lambda c: F.col(c).cast("double") / 1_000_000
    return holding_periods(trades, hot_rows).select(
        "account_id", "ticker", F.col("closed").cast("long").alias("times_flat"),
        seconds("shortest").alias("shortest_held_seconds"), seconds("longest").alias("longest_held_seconds"),
        F.when(F.col("closed") > 0, seconds("total") / F.col("closed")).alias("avg_held_seconds"),
        F.timestamp_micros("open_since_us").alias("open_since"))


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def _trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trades as stored: every report reads them twice."""
    return stored_copy(spark, SV.silver_trades(read_bronze_table(spark, source_dir, "trades")), "silver_trades")


def trade_slippage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prices = SV.silver_market_prices(read_bronze_table(spark, source_dir, "market_prices"))
    return trade_slippage(_trades(spark, source_dir), prices)


def realized_gains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return realized_gains(_trades(spark, source_dir))


def position_turnover_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_turnover(_trades(spark, source_dir))
