"""One-day value at risk of each account, from what its open positions did on past market days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans import silver as SV
from ledgerlake.sources.bronze import read_bronze_table


def _price_moves(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Closes by ticker and UTC day, and per ticker its last close and the days on which its close moved.

    A close holds until the next quote, so days without one have no move.
    """
    closes = (prices.groupBy("ticker", F.to_date("fetched_at").alias("day"))
              .agg(F.max(F.struct("fetched_at", "_ingested_at", "close_price")).alias("quote"))
              .select("ticker", "day", F.col("quote.close_price").alias("close")))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("day")).cast("double")
    moves = closes.withColumn("move", F.col("close").cast("double") / F.nullif(before, F.lit(0.0)) - 1)
    return closes, moves.groupBy("ticker").agg(
        F.max_by("close", "day").alias("last_close"),
        F.collect_list(F.when(F.col("move") != 0, F.struct("day", "move"))).alias("moves"))


def portfolio_value_at_risk(positions: DataFrame, prices: DataFrame, worst_percent: int = 5) -> DataFrame:
    """What each account would have lost on its worst ``worst_percent`` of past days with today's positions.

    Every quoted day but the first is a scenario. ``value_at_risk`` is the loss on
    the best of the worst days, ``expected_shortfall`` their mean loss; both are
    negative where even these days gained. Positions without any quote are left out.

    An account has at most one result per day, whatever its number of positions, so
    the arrays here are no longer than the calendar.
    """
    closes, moves = _price_moves(prices)
    # One entry without a day carries the position itself.
    position = F.array(F.struct(F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("move")))
    held = positions.join(moves, "ticker").select(
        "account_id", (F.col("shares_held") * F.col("last_close")).alias("value"),
        F.explode(F.concat(position, "moves")).alias("on"))
    by_day = held.groupBy("account_id", F.col("on.day").alias("day")).agg(
        F.count("*").alias("positions"), F.sum("value").alias("value"),
        F.sum(F.col("value").cast("double") * F.col("on.move")).alias("result"))
    now, count = F.col("day").isNull(), F.col("scenarios").cast("int")
    accounts = by_day.groupBy("account_id").agg(
        F.max(F.when(now, F.col("positions"))).alias("positions"),
        F.max(F.when(now, F.col("value"))).cast("double").alias("market_value"),
        F.collect_list(F.when(~now, F.col("result"))).alias("results"),
    ).withColumn("scenarios", closes.agg(F.count_distinct("day") - 1).scalar())
    quiet_days = F.array_repeat(F.lit(0.0), count - F.size("results"))
    worst = F.slice(F.sort_array(F.concat("results", quiet_days)), 1,
                    F.ceil(F.col("scenarios") * worst_percent / 100).cast("int"))
    loss = F.aggregate("worst", F.lit(0.0), lambda total, result: total - result)
    some = F.col("scenarios") > 0
    return accounts.withColumn("worst", worst).select(
        "account_id", "positions", "market_value", "scenarios",
        F.when(some, F.lit(0.0) - F.array_max("worst")).alias("value_at_risk"),
        F.when(some, loss / F.size("worst")).alias("expected_shortfall"))


def portfolio_value_at_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return portfolio_value_at_risk(SV.silver_positions(read_bronze_table(spark, source_dir, "positions")),
                                   SV.silver_market_prices(read_bronze_table(spark, source_dir, "market_prices")))
