"""Position keeping from the trade record.

* :func:`position_ledger` replays every cleaned trade (the batch form of the
  live position keeper).
* :func:`position_ledger_by_period` folds one calendar month at a time onto
  the stored holdings of earlier months and stores the keys traded that month.
* :func:`ledger_portfolio_summary` values replayed holdings at market.
* :func:`position_reconciliation` compares captured positions with replayed
  ones, key by key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.functions import money
from ledgerlake.operators.ledger import (
    HOT_KEY_ROWS,
    daily_holdings,
    eligible_trades,
    replay_holdings,
)
from ledgerlake.operators.upsert import table_exists
from ledgerlake.plans import gold
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import stored_copy
from ledgerlake.session import run_dir
from ledgerlake.sources.bronze import read_bronze_table

log = logging.getLogger(__name__)

HOLDING_COLUMNS = ["account_id", "ticker", "shares_held", "avg_buy_price", "last_updated"]
HOLDING_KEYS = ["account_id", "ticker"]
HOLDINGS_BY_PERIOD = T.StructType([
    T.StructField("account_id", S.LONG), T.StructField("ticker", S.STR), T.StructField("shares_held", S.PRICE),
    T.StructField("avg_buy_price", S.PRICE), T.StructField("last_updated", T.TimestampType()),
    T.StructField("period", S.STR),
])


def position_ledger(trades: DataFrame) -> DataFrame:
    """Holdings per (account, ticker) after all trades, closed holdings included."""
    return replay_holdings(trades).select(*HOLDING_COLUMNS)


def _latest_holdings(stored: DataFrame) -> DataFrame:
    """Each key's holding after the last stored period in which it traded."""
    state = F.struct("shares_held", "avg_buy_price", "last_updated")
    return stored.groupBy(*HOLDING_KEYS).agg(F.max_by(state, "period").alias("s")).select(*HOLDING_KEYS, "s.*")


def position_ledger_by_period(spark: SparkSession, trades: DataFrame, holdings_path: str,
                              periods: Sequence[str] | None = None) -> DataFrame:
    """Fold trades month by month (UTC) and store the holdings after each month at ``holdings_path``.

    A month's folder holds the keys traded in it. Its trades are folded onto each
    key's latest earlier holding, and its folder is replaced as a whole. Running a
    month again, or all of them, or going on after a run that stopped halfway
    therefore gives the same holdings. ``periods`` (``yyyy-MM``) limits the run to
    some months; those after a month whose trades changed must run again too.
    Returns the holdings after the last stored month.
    """
    by_month = stored_copy(spark, eligible_trades(trades).withColumn("period", F.date_format("traded_at", "yyyy-MM")),
                           "trades_by_month", partition_by="period")
    months = [r[0] for r in by_month.select("period").distinct().orderBy("period").collect()]
    # Look for hot keys once for all periods rather than once per period.
    hot = (by_month.groupBy("period", *HOLDING_KEYS).agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > HOT_KEY_ROWS))
    hot_rows = HOT_KEY_ROWS if not hot.isEmpty() else None
    if not table_exists(spark, holdings_path):
        spark.createDataFrame([], HOLDINGS_BY_PERIOD).write.partitionBy("period").parquet(holdings_path)
    for month in months if periods is None else sorted(set(months) & set(periods)):
        traded = by_month.filter(F.col("period") == month)
        stored = spark.read.schema(HOLDINGS_BY_PERIOD).parquet(holdings_path).filter(F.col("period") < month)
        keys = traded.select(*HOLDING_KEYS).distinct()
        opening = _latest_holdings(stored.join(keys, [stored[k].eqNullSafe(keys[k]) for k in HOLDING_KEYS], "left_semi"))
        folded = replay_holdings(traded.drop("period"), opening, hot_rows=hot_rows)
        (folded.withColumn("period", F.lit(month)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(holdings_path))
        log.info("holdings stored for period %s", month)
    return _latest_holdings(spark.read.schema(HOLDINGS_BY_PERIOD).parquet(holdings_path)).select(*HOLDING_COLUMNS)


def ledger_portfolio_summary(holdings: DataFrame, accounts: DataFrame,
                             prices: DataFrame) -> DataFrame:
    """Replayed open holdings marked to the newest quote (portfolio summary rules)."""
    return gold.mark_to_market(holdings.filter(F.col("shares_held") > 0), accounts, prices)


def position_reconciliation(captured: DataFrame, holdings: DataFrame) -> DataFrame:
    """Captured open positions against replayed open holdings, null-safe on the keys."""
    c = captured.select(F.col("account_id").alias("c_acct"), F.col("ticker").alias("c_tick"),
                        F.col("shares_held").alias("captured_shares"),
                        F.col("avg_buy_price").alias("captured_cost"), F.lit(True).alias("c_has"))
    ledger = holdings.filter(F.col("shares_held") > 0).select(
        F.col("account_id").alias("l_acct"), F.col("ticker").alias("l_tick"),
        F.col("shares_held").alias("ledger_shares"), F.col("avg_buy_price").alias("ledger_cost"),
        F.lit(True).alias("l_has"))
    j = c.join(ledger, F.col("c_acct").eqNullSafe(F.col("l_acct"))
               & F.col("c_tick").eqNullSafe(F.col("l_tick")), "full_outer")
    status = (F.when(F.col("c_has").isNull(), "LEDGER_ONLY")
              .when(F.col("l_has").isNull(), "CAPTURED_ONLY")
              .when(F.col("captured_shares") != F.col("ledger_shares"), "SHARES_DIFFER")
              .when(~F.col("captured_cost").eqNullSafe(F.col("ledger_cost")), "COST_DIFFER")
              .otherwise("MATCH"))
    return j.select(
        F.when(F.col("c_has"), F.col("c_acct")).otherwise(F.col("l_acct")).alias("account_id"),
        F.when(F.col("c_has"), F.col("c_tick")).otherwise(F.col("l_tick")).alias("ticker"),
        F.col("captured_shares").cast(S.PRICE), F.col("captured_cost").cast(S.PRICE),
        F.col("ledger_shares").cast(S.PRICE), F.col("ledger_cost").cast(S.PRICE),
        status.alias("status"),
    )


def _fill_forward(df: DataFrame, keys: list[str], day: str, last_day) -> DataFrame:
    """One row per key and date from each row's ``day`` up to the key's next row
    (or ``last_day``), carrying the row's values."""
    nxt = F.lead(day).over(Window.partitionBy(*keys).orderBy(day))
    until = F.coalesce(F.date_sub(nxt, 1), F.lit(last_day))
    return df.withColumn("__until", until).filter(F.col(day) <= F.col("__until")) \
        .withColumn("d", F.explode(F.sequence(F.col(day), F.col("__until")))) \
        .drop("__until", day)


def account_daily_equity(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """End-of-day value per account over the trading days, from the trade record.

    Holdings are replayed from the trades with an exact closing state per key
    and day; each trading day (a date with quotes) values the holding at the
    ticker's last close on or before that day. ``cost_basis`` and
    ``unrealized_pnl`` follow the portfolio summary's rounding.
    """
    # Sold-out days stay in, so the forward fill stops a holding where it ends.
    states = daily_holdings(trades).filter(F.col("has_holding"))
    closes = prices.groupBy("ticker", F.to_date("fetched_at").alias("qday")).agg(
        F.max_by("close_price", F.struct("fetched_at", "_ingested_at", "close_price"))
        .alias("close"))
    calendar = closes.select(F.col("qday").alias("d")).distinct()
    last_day = calendar.agg(F.max("d")).collect()[0][0]  # one value
    if last_day is None:
        return trades.sparkSession.createDataFrame([], EQUITY)
    held = _fill_forward(states, ["account_id", "ticker"], "day", last_day) \
        .filter(F.col("shares_units") > 0)
    marks = _fill_forward(closes, ["ticker"], "qday", last_day)
    days = held.join(F.broadcast(calendar), "d", "left_semi")  # one row per trading day
    valued = days.join(marks, ["ticker", "d"], "inner")
    unit = F.lit(Decimal("0.0001"))
    shares = F.col("shares_units").cast(T.DecimalType(20, 0)) * unit
    cost = F.col("cost_units").cast(T.DecimalType(20, 0)) * unit
    rows = valued.select(
        "account_id", "d",
        money(shares * F.col("close")).alias("mv"),
        money(shares * cost).alias("cb"),
        money((F.col("close") - cost) * shares).alias("up"))
    out = rows.groupBy("account_id", F.col("d").alias("equity_date")).agg(
        F.count(F.lit(1)).cast("long").alias("positions_held"),
        F.sum("mv").cast(S.MONEY).alias("market_value"),
        F.sum("cb").cast(S.MONEY).alias("cost_basis"),
        F.sum("up").cast(S.MONEY).alias("unrealized_pnl"))
    return out


EQUITY = T.StructType([
    T.StructField("account_id", S.LONG), T.StructField("equity_date", S.DATE),
    T.StructField("positions_held", S.LONG), T.StructField("market_value", S.MONEY),
    T.StructField("cost_basis", S.MONEY), T.StructField("unrealized_pnl", S.MONEY),
])


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def _trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned trades as stored: the replay reads them twice, first to look for busy keys."""
    return stored_copy(spark, SV.silver_trades(read_bronze_table(spark, source_dir, "trades")), "silver_trades")


def position_ledger_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_ledger(_trades(spark, source_dir))


def position_ledger_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    path = run_dir(spark, "holdings") + "/holdings"
    return position_ledger_by_period(spark, _trades(spark, source_dir), path)


def ledger_portfolio_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    accounts = SV.silver_accounts(read_bronze_table(spark, source_dir, "accounts"))
    prices = SV.silver_market_prices(read_bronze_table(spark, source_dir, "market_prices"))
    return ledger_portfolio_summary(position_ledger(_trades(spark, source_dir)), accounts, prices)


def account_daily_equity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    prices = SV.silver_market_prices(read_bronze_table(spark, source_dir, "market_prices"))
    return account_daily_equity(_trades(spark, source_dir), prices)


def position_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    captured = SV.silver_positions(read_bronze_table(spark, source_dir, "positions"))
    return position_reconciliation(captured, position_ledger(_trades(spark, source_dir)))
