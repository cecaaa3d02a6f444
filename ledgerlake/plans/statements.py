"""Monthly account statements from the trade record."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.functions import money
from ledgerlake.operators.ledger import HOT_KEY_ROWS, KEYS, eligible_trades
from ledgerlake.operators.trade_replay import traded_months
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import stored_copy
from ledgerlake.sources.bronze import read_bronze_table


def _month(time: str | Column) -> Column:
    """Months since January 1970."""
    return (F.year(time) * 12 + F.month(time) - (1970 * 12 + 1)).cast("long")


def _until_next(rows: DataFrame, keys: list[str], last_month: Column, goes_on: Column) -> DataFrame:
    """Repeats each month's row, with ``at`` as its month, up to the key's next row or the last month."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return (rows.withColumn("last", F.when(goes_on, F.coalesce(following - 1, last_month)).otherwise(F.col("month")))
            .where("last >= month").withColumn("at", F.explode(F.sequence("month", "last"))))


def monthly_statements(trades: DataFrame, prices: DataFrame, hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Per holding and UTC month its shares before and after, purchases, sales, gain and value at month end.

    Months without trades have a row while shares are held, up to the last month
    with any trade. ``trades`` is read twice.
    """
    last_month = eligible_trades(trades).agg(_month(F.max("traded_at"))).scalar()
    months = (_until_next(traded_months(trades, hot_rows).withColumn("last_month", last_month), KEYS,
                          F.col("last_month"), F.col("closing") > 0))
    traded = F.col("at") == F.col("month")
    amount = lambda units: (units.cast("decimal(20,0)") * F.lit(Decimal("0.0001"))).cast(S.PRICE)
    if_traded = lambda c, other=F.lit(0): F.when(traded, F.col(c)).otherwise(other)
    holdings = months.select(
        "account_id", "at", "ticker", amount(if_traded("opening", F.col("closing"))).alias("opening_shares"),
        amount(if_traded("bought")).alias("shares_bought"), amount(if_traded("sold")).alias("shares_sold"),
        amount(F.col("closing")).alias("closing_shares"), amount(F.col("cost")).alias("avg_buy_price"),
        (if_traded("gain_cents").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(S.MONEY).alias("realized_pnl"))

    quotes = (prices.groupBy("ticker", _month("fetched_at").alias("month"))
              .agg(F.max(F.struct("fetched_at", "_ingested_at", "close_price")).alias("quote"))
              .withColumn("last_month", last_month))
    closes = _until_next(quotes, ["ticker"], F.col("last_month"), F.lit(True)).select(
        "ticker", "at", F.col("quote.close_price").alias("closing_price"))
    return holdings.join(closes, ["ticker", "at"], "left").select(
        "account_id", F.add_months(F.lit("1970-01-01").cast("date"), F.col("at").cast("int")).alias("month"), "ticker",
        "opening_shares", "shares_bought", "shares_sold", "closing_shares", "avg_buy_price", "realized_pnl",
        "closing_price", money(F.col("closing_shares") * F.col("closing_price")).alias("closing_value"))


def monthly_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    trades = stored_copy(spark, SV.silver_trades(read_bronze_table(spark, source_dir, "trades")), "silver_trades")
    return monthly_statements(trades, SV.silver_market_prices(read_bronze_table(spark, source_dir, "market_prices")))
