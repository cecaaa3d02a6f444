"""Gold layer: report-shaped marts over the silver tables.

Plan notes:

* The quote board reads the quotes once: one top-7-per-ticker pass (a
  ``WindowGroupLimit`` before and after the shuffle) gives both the newest
  quote and the seven-snapshot mean.
* Trades are aggregated to (account, ticker) before the account join, with a
  map-side partial aggregate, so a market-making account that owns a large
  share of the trades never reaches one reducer as raw rows.
* Global ranks use :func:`global_rank` instead of an unpartitioned window.
* No join is hinted. Adaptive execution measures each side at run time and
  broadcasts one only when it is below the broadcast threshold, otherwise it
  keeps the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import decimal_mean, money, ratio, whole
from ledgerlake.operators.dedup import top_per_key
from ledgerlake.operators.ranking import global_rank, rank_within
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import materialize
from ledgerlake.sources.bronze import read_bronze


def newest_quote() -> list:
    """Newest quote first; ties go to the later ingest, then the higher close."""
    return [F.col("fetched_at").desc(), F.col("_ingested_at").desc(),
            F.col("close_price").desc()]


def quote_board(prices: DataFrame, window: int = 7) -> DataFrame:
    """Per ticker: newest close and time, and the mean close of the newest ``window``."""
    top = top_per_key(prices.select("ticker", "close_price", "fetched_at", "_ingested_at"),
                      ["ticker"], newest_quote(), n=window, keep_rank="__rn")
    first = F.col("__rn") == 1
    agg = top.groupBy("ticker").agg(
        F.max(F.when(first, F.col("close_price"))).alias("current_price"),
        F.max(F.when(first, F.col("fetched_at"))).alias("price_as_of"),
        F.count(F.lit(1)).alias("snapshots_used"),
        F.sum("close_price").alias("__close_sum"),
    )
    return agg.select(
        "ticker",
        F.col("current_price").cast(S.PRICE).alias("current_price"),
        "price_as_of",
        F.col("snapshots_used").cast("long").alias("snapshots_used"),
        decimal_mean(F.col("__close_sum"), F.col("snapshots_used"), 9, 22).alias("price_7day_avg"),
    )


def mark_to_market(positions: DataFrame, accounts: DataFrame, prices: DataFrame) -> DataFrame:
    """Value open positions at the newest quote (orphans and unpriced tickers drop out)."""
    board = quote_board(prices).drop("snapshots_used")
    owners = accounts.select("account_id", "owner_name", "email")
    joined = (positions.select("account_id", "ticker", "shares_held", "avg_buy_price")
              .join(owners, "account_id", "inner")
              .join(board, "ticker", "inner"))
    shares, cost, price = F.col("shares_held"), F.col("avg_buy_price"), F.col("current_price")
    status = (F.when(price > cost, "PROFIT").when(price < cost, "LOSS").otherwise("BREAKEVEN"))
    return joined.select(
        "account_id", "owner_name", "email", "ticker",
        shares.cast(S.PRICE).alias("shares_held"),
        cost.cast(S.PRICE).alias("avg_buy_price"),
        price.alias("current_price"),
        "price_as_of",
        F.col("price_7day_avg"),
        money(shares * cost).alias("total_invested"),
        money(shares * price).alias("market_value"),
        money((price - cost) * shares).alias("unrealized_pnl"),
        ratio(price - cost, cost, 2, scale_by=100).alias("pnl_pct"),
        status.alias("position_status"),
    )


# Report orders of the marts, for callers that want sorted output (a global
# sort is a range-partitioning shuffle, so it is opt-in).
REPORT_ORDER = {
    "portfolio_summary": lambda: [F.col("unrealized_pnl").desc_nulls_last()],
    "trading_activity": lambda: [F.col("account_id").asc(), F.col("total_trades").desc()],
    "price_analytics": lambda: [F.col("ticker").asc(), F.col("price_date").desc()],
    "account_performance": lambda: [F.col("performance_rank").asc()],
}


def in_report_order(df: DataFrame, mart: str) -> DataFrame:
    """``df`` sorted the way the mart's report lists it."""
    return df.orderBy(*REPORT_ORDER[mart]())


def portfolio_summary(positions: DataFrame, accounts: DataFrame, prices: DataFrame,
                      ordered: bool = False) -> DataFrame:
    """Gold portfolio summary; ``ordered`` sorts by unrealised profit, largest first."""
    out = mark_to_market(positions, accounts, prices)
    return in_report_order(out, "portfolio_summary") if ordered else out


def _side(side: str) -> Column:
    return F.col("trade_type") == side


def activity_by_ticker(trades: DataFrame, accounts: DataFrame) -> DataFrame:
    """Buy and sell statistics per (account, ticker) with the share of the account's trades."""
    value = money(F.col("quantity") * F.col("price"))
    buy, sell = _side("BUY"), _side("SELL")
    per_key = trades.withColumn("__value", value).groupBy("account_id", "ticker").agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(buy).alias("total_buys"),
        F.count_if(sell).alias("total_sells"),
        F.sum(F.when(buy, F.col("quantity"))).alias("__bought"),
        F.sum(F.when(sell, F.col("quantity"))).alias("__sold"),
        F.sum(F.when(buy, F.col("price"))).alias("__buy_px_sum"),
        F.count(F.when(buy, F.col("price"))).alias("__buy_px_n"),
        F.sum(F.when(sell, F.col("price"))).alias("__sell_px_sum"),
        F.count(F.when(sell, F.col("price"))).alias("__sell_px_n"),
        F.sum(F.when(buy, F.col("__value"))).alias("__spent"),
        F.sum(F.when(sell, F.col("__value"))).alias("__received"),
        F.min("traded_at").alias("first_trade_at"),
        F.max("traded_at").alias("last_trade_at"),
    )
    owned = per_key.join(accounts.select("account_id", "owner_name"), "account_id", "inner")
    account_total = F.sum("total_trades").over(Window.partitionBy("account_id"))
    return owned.withColumn("__account_trades", account_total).select(
        "account_id", "owner_name", "ticker",
        F.col("total_trades").cast("long").alias("total_trades"),
        F.col("total_buys").cast("long").alias("total_buys"),
        F.col("total_sells").cast("long").alias("total_sells"),
        F.coalesce(F.col("__bought"), F.lit(0)).cast("long").alias("total_shares_bought"),
        F.coalesce(F.col("__sold"), F.lit(0)).cast("long").alias("total_shares_sold"),
        decimal_mean(F.col("__buy_px_sum"), F.col("__buy_px_n"), 4, 18).alias("avg_buy_price"),
        decimal_mean(F.col("__sell_px_sum"), F.col("__sell_px_n"), 4, 18).alias("avg_sell_price"),
        F.coalesce(F.col("__spent"), F.lit(0)).cast(S.MONEY).alias("total_spent"),
        F.coalesce(F.col("__received"), F.lit(0)).cast(S.MONEY).alias("total_received"),
        "first_trade_at", "last_trade_at",
        ratio(whole(F.col("total_trades")), whole(F.col("__account_trades")), 1, scale_by=100)
        .alias("pct_of_account_trades"),
    )


def trading_activity(trades: DataFrame, accounts: DataFrame, ordered: bool = False) -> DataFrame:
    """:func:`activity_by_ticker` with each row's global rank by trades.

    ``ordered`` sorts by account, then most trades first.
    """
    # d distinct trade counts need at least 1 + 2 + ... + d trades, so the table
    # of distinct counts has at most sqrt(2 * trades) rows: safe to broadcast.
    ranked = global_rank(activity_by_ticker(trades, accounts), "total_trades", "activity_rank",
                         broadcast_ranks=True).select(*ACTIVITY_COLUMNS)
    return in_report_order(ranked, "trading_activity") if ordered else ranked


ACTIVITY_COLUMNS = [
    "account_id", "owner_name", "ticker", "total_trades", "total_buys", "total_sells",
    "total_shares_bought", "total_shares_sold", "avg_buy_price", "avg_sell_price",
    "total_spent", "total_received", "first_trade_at", "last_trade_at",
    "activity_rank", "pct_of_account_trades",
]


def daily_bars(prices: DataFrame, chronological: bool = False) -> DataFrame:
    """Compress snapshots into one bar per (ticker, UTC date); repeats counted.

    By default the bar's open and close are the day's lowest open and highest
    close. ``chronological`` takes the open of the earliest snapshot (ties: the
    lowest open) and the close of the latest one (ties: the highest close).
    """
    day = F.to_date("fetched_at").alias("price_date")
    if chronological:
        first_open = F.when(F.col("open_price").isNotNull(),
                            F.struct(F.col("fetched_at"), F.col("open_price")))
        last_close = F.when(F.col("close_price").isNotNull(),
                            F.struct(F.col("fetched_at"), F.col("close_price")))
        o = F.min_by("open_price", first_open).alias("day_open")
        c = F.max_by("close_price", last_close).alias("day_close")
    else:
        o = F.min("open_price").alias("day_open")
        c = F.max("close_price").alias("day_close")
    return prices.groupBy("ticker", day).agg(
        o,
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        c,
        F.sum("volume").alias("day_volume"),
        F.count(F.lit(1)).alias("snapshot_count"),
    )


def price_analytics(prices: DataFrame, chronological: bool = False, window: int = 7,
                    ordered: bool = False) -> DataFrame:
    """Daily bars with moving averages, momentum, volume rank and day-over-day change.

    ``ordered`` sorts by ticker, newest day first.
    """
    bars = daily_bars(prices, chronological)
    by_day = Window.partitionBy("ticker").orderBy("price_date")
    frame = by_day.rowsBetween(-(window - 1), Window.currentRow)
    close_sum, close_n, volume_sum, volume_n = map(F.col, ("__closes", "__n_closes", "__volumes", "__n_volumes"))
    with_frames = bars.select(
        "*",
        F.sum("day_close").over(frame).alias("__closes"), F.count("day_close").over(frame).alias("__n_closes"),
        F.sum("day_volume").over(frame).alias("__volumes"), F.count("day_volume").over(frame).alias("__n_volumes"),
        F.lag("day_close", 1).over(by_day).alias("prev_day_close"),
    ).select(
        *bars.columns, "prev_day_close",
        decimal_mean(close_sum, close_n, 4, 18).alias("close_7day_avg"),
        ratio(whole(volume_sum), whole(volume_n), 0).alias("volume_7day_avg"),
        F.when(F.col("day_close") * whole(close_n) > close_sum, "ABOVE_AVG").otherwise("BELOW_AVG")
        .alias("vs_7day_avg"),
    )
    ranked = rank_within(with_frames, ["price_date"], "day_volume", "volume_rank_today")
    out = ranked.select(
        "ticker", "price_date",
        F.col("day_open").cast(S.PRICE).alias("day_open"),
        F.col("day_high").cast(S.PRICE).alias("day_high"),
        F.col("day_low").cast(S.PRICE).alias("day_low"),
        F.col("day_close").cast(S.PRICE).alias("day_close"),
        F.col("day_volume").cast("long").alias("day_volume"),
        F.col("snapshot_count").cast("long").alias("snapshot_count"),
        F.round(F.col("day_high") - F.col("day_low"), 4).cast(S.PRICE).alias("daily_range"),
        ratio(F.col("day_close") - F.col("day_open"), F.col("day_open"), 2, scale_by=100)
        .alias("daily_return_pct"),
        "close_7day_avg", "volume_7day_avg", "vs_7day_avg", "volume_rank_today",
        F.col("prev_day_close").cast(S.PRICE).alias("prev_day_close"),
        F.round(F.col("day_close") - F.col("prev_day_close"), 4).cast(S.PRICE)
        .alias("day_over_day_change"),
    )
    return in_report_order(out, "price_analytics") if ordered else out


def _activity_rollup(activity: DataFrame, *more: Column) -> DataFrame:
    return activity.groupBy("account_id").agg(
        *more,
        F.count(F.lit(1)).alias("tickers_traded"),
        F.sum("total_trades").alias("lifetime_trades"),
        F.sum("total_buys").alias("lifetime_buys"),
        F.sum("total_sells").alias("lifetime_sells"),
        F.sum("total_spent").alias("lifetime_spent"),
        F.sum("total_received").alias("lifetime_received"),
        F.min("first_trade_at").alias("first_ever_trade"),
        F.max("last_trade_at").alias("last_ever_trade"),
    )


def account_lifetime_activity(activity: DataFrame) -> DataFrame:
    """Lifetime trading totals per account that traded (open positions or not)."""
    return _activity_rollup(activity, F.max("owner_name").alias("owner_name")).select(
        "account_id", "owner_name",
        F.col("tickers_traded").cast("long"),
        F.col("lifetime_trades").cast("long"),
        F.col("lifetime_buys").cast("long"),
        F.col("lifetime_sells").cast("long"),
        F.col("lifetime_spent").cast(S.MONEY),
        F.col("lifetime_received").cast(S.MONEY),
        "first_ever_trade", "last_ever_trade",
    )


def account_performance(portfolio: DataFrame, activity: DataFrame,
                        ordered: bool = False) -> DataFrame:
    """Roll portfolio rows and lifetime activity up to accounts, labelled and ranked.

    ``ordered`` sorts by performance rank.
    """
    held = portfolio.groupBy("account_id").agg(
        F.max("owner_name").alias("owner_name"),
        F.max("email").alias("email"),
        F.count_distinct("ticker").alias("stocks_held"),
        F.sum("total_invested").alias("total_invested"),
        F.sum("market_value").alias("total_market_value"),
        F.sum("unrealized_pnl").alias("total_unrealized_pnl"),
        F.max("pnl_pct").alias("best_position_pnl_pct"),
        F.min("pnl_pct").alias("worst_position_pnl_pct"),
        F.count_if(F.col("position_status") == "PROFIT").alias("profitable_positions"),
        F.count_if(F.col("position_status") == "LOSS").alias("losing_positions"),
    )
    life = _activity_rollup(activity)
    joined = held.join(life, "account_id", "left")
    ret = ratio(F.col("total_unrealized_pnl").cast(S.MONEY),
                F.col("total_invested").cast(S.MONEY), 2, scale_by=100)
    shaped = joined.withColumn("portfolio_return_pct", ret)
    r = F.col("portfolio_return_pct")
    label = (F.when(r >= 5, "STRONG GAIN").when(r >= 0, "SLIGHT GAIN")
             .when(r >= -5, "SLIGHT LOSS").otherwise("SIGNIFICANT LOSS"))
    ranked = global_rank(shaped.withColumn("performance_label", label),
                         "portfolio_return_pct", "performance_rank")
    out = ranked.select(
        "account_id", "owner_name", "email",
        F.col("stocks_held").cast("long"),
        F.col("total_invested").cast(S.MONEY),
        F.col("total_market_value").cast(S.MONEY),
        F.col("total_unrealized_pnl").cast(S.MONEY),
        "portfolio_return_pct",
        F.col("best_position_pnl_pct").cast(S.MONEY),
        F.col("worst_position_pnl_pct").cast(S.MONEY),
        F.col("profitable_positions").cast("long"),
        F.col("losing_positions").cast("long"),
        F.col("lifetime_trades").cast("long"),
        F.col("lifetime_spent").cast(S.MONEY),
        F.col("lifetime_received").cast(S.MONEY),
        "first_ever_trade", "last_ever_trade",
        "performance_label", "performance_rank",
    )
    return in_report_order(out, "account_performance") if ordered else out


def stale_quote_positions(positions: DataFrame, prices: DataFrame, as_of,
                          max_age_seconds: int = 86_400) -> DataFrame:
    """Open positions whose newest quote is older than ``max_age_seconds`` at
    ``as_of`` (``STALE``), or that have no quote at all (``NO_QUOTE``).

    ``as_of`` is a point in time; with the market's newest quote time it flags
    tickers whose quotes lag the rest of the market.

    These are the positions a portfolio summary values on old prices or drops.
    """
    board = quote_board(prices).select("ticker", "current_price", "price_as_of")
    joined = positions.select("account_id", "ticker", "shares_held").join(board, "ticker", "left")
    age_us = F.lit(as_of).cast("timestamp")
    age = F.floor((F.unix_micros(age_us) - F.unix_micros("price_as_of")).cast("decimal(20,0)")
                  / F.lit(1_000_000)).cast("long")
    flagged = joined.withColumn("quote_age_seconds", age).withColumn(
        "status", F.when(F.col("price_as_of").isNull(), "NO_QUOTE")
        .when(F.col("quote_age_seconds") > max_age_seconds, "STALE"))
    return flagged.filter(F.col("status").isNotNull()).select(
        "account_id", "ticker", "shares_held", "current_price", "price_as_of",
        "quote_age_seconds", "status")


def ticker_daily_flow(trades: DataFrame) -> DataFrame:
    """Order flow per ticker and UTC trade date: sides, shares, value and accounts.

    ``net_shares`` is bought minus sold; ``traded_value`` sums the rounded trade
    values of both sides; ``accounts`` counts distinct trading accounts
    exactly. Trades without a time are left out; a null ticker is a group.
    """
    rows = trades.filter(F.col("traded_at").isNotNull()).withColumn(
        "__value", money(F.col("quantity") * F.col("price")))
    buy, sell = _side("BUY"), _side("SELL")
    agg = rows.groupBy("ticker", F.to_date("traded_at").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(buy).alias("buys"),
        F.count_if(sell).alias("sells"),
        F.coalesce(F.sum(F.when(buy, F.col("quantity"))), F.lit(0)).alias("shares_bought"),
        F.coalesce(F.sum(F.when(sell, F.col("quantity"))), F.lit(0)).alias("shares_sold"),
        F.coalesce(F.sum(F.when(buy | sell, F.col("__value"))), F.lit(0)).alias("traded_value"),
        F.count_distinct("account_id").alias("accounts"),
    )
    return agg.select(
        "ticker", "trade_date",
        *[F.col(c).cast("long").alias(c) for c in ("trades", "buys", "sells",
                                                   "shares_bought", "shares_sold")],
        (F.col("shares_bought") - F.col("shares_sold")).cast("long").alias("net_shares"),
        F.col("traded_value").cast(S.MONEY).alias("traded_value"),
        F.col("accounts").cast("long").alias("accounts"),
    )


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def _silver(spark: SparkSession, source_dir: str):
    b = read_bronze(spark, source_dir)
    return (SV.silver_trades(b.trades), SV.silver_positions(b.positions),
            SV.silver_accounts(b.accounts), SV.silver_market_prices(b.market_prices))


def portfolio_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the gold portfolio summary table and return it as stored."""
    _, positions, accounts, prices = _silver(spark, source_dir)
    return materialize(spark, portfolio_summary(positions, accounts, prices),
                       "gold_portfolio_summary")


def trading_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the gold trading activity table and return it as stored."""
    trades, _, accounts, _ = _silver(spark, source_dir)
    return materialize(spark, trading_activity(trades, accounts), "gold_trading_activity")


def price_analytics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the gold price analytics table and return it as stored."""
    return materialize(spark, price_analytics(_silver(spark, source_dir)[3]),
                       "gold_price_analytics")


def price_analytics_chronological_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_analytics(_silver(spark, source_dir)[3], chronological=True)


def latest_quote_board_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quote_board(_silver(spark, source_dir)[3])


def account_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the gold account performance table and return it as stored."""
    trades, positions, accounts, prices = _silver(spark, source_dir)
    return materialize(spark, account_performance(portfolio_summary(positions, accounts, prices),
                                                  activity_by_ticker(trades, accounts)),
                       "gold_account_performance")


def stale_quote_positions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staleness against the newest quote of the whole market (one scalar)."""
    _, positions, _, prices = _silver(spark, source_dir)
    newest = prices.agg(F.max("fetched_at")).collect()[0][0]
    return stale_quote_positions(positions, prices, newest)


def ticker_daily_flow_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticker_daily_flow(_silver(spark, source_dir)[0])


def account_lifetime_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    trades, _, accounts, _ = _silver(spark, source_dir)
    return account_lifetime_activity(activity_by_ticker(trades, accounts))
