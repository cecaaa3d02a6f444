"""Single-rule edge cases of the cleaning, valuation and gate rules."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.plans import gold, quality, silver

T0 = datetime(2024, 1, 2, 15, 0)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(t, o, h, lo, c, v, f, T0 if i is None else i, S.PRICES_TOPIC, 0, n)
         for n, (t, o, h, lo, c, v, f, i) in enumerate(rows)], S.BRONZE_PRICES)


def test_offset_times_land_on_their_utc_date(spark):
    p = silver.silver_market_prices(_prices(spark, [
        ("X", "1", "1", "1", "1", 1, "2024-01-02T23:30:00-05:00", None)]))
    day = gold.price_analytics(p).collect()[0].price_date
    assert day == datetime(2024, 1, 3).date()


def test_seven_newest_snapshots(spark):
    rows = [("X", "1", "1", "1", str(c), 1, f"2024-01-02T15:0{c}:00+00:00", None) for c in range(1, 9)]
    board = gold.quote_board(silver.silver_market_prices(_prices(spark, rows))).collect()[0]
    assert (board.current_price, board.snapshots_used, board.price_7day_avg) == (D("8"), 7, D("5"))


def _value(spark, shares, cost, price):
    positions = spark.createDataFrame([(1, 1, "X", D(shares), None if cost is None else D(cost),
                                        datetime(2024, 1, 2), datetime(2024, 1, 2))],
                                      "position_id long, account_id long, ticker string, "
                                      "shares_held decimal(18,4), avg_buy_price decimal(18,4), "
                                      "last_updated timestamp, _ingested_at timestamp")
    accounts = spark.createDataFrame([(1, "o", "e", D("1.00"), datetime(2024, 1, 1))],
                                     "account_id long, owner_name string, email string, "
                                     "balance decimal(18,2), created_at timestamp")
    prices = silver.silver_market_prices(_prices(spark, [
        ("X", "1", "1", "1", price, 1, "2024-01-02T15:00:00+00:00", None)]))
    return gold.portfolio_summary(positions, accounts, prices).collect()[0]


def test_tiny_position_rounds_to_zero(spark):
    assert _value(spark, "0.0001", "49.9950", "50").total_invested == D("0.00")


def test_zero_cost_has_no_percentage(spark):
    r = _value(spark, "1", "0", "10")
    assert r.pnl_pct is None and r.position_status == "PROFIT"


@pytest.mark.parametrize("pnl,label", [("5.00", "STRONG GAIN"), ("0.00", "SLIGHT GAIN"),
                                       ("-5.00", "SLIGHT LOSS"), ("-5.01", "SIGNIFICANT LOSS")])
def test_performance_labels(spark, pnl, label):
    portfolio = spark.createDataFrame(
        [(1, "o", "e", "X", D("100.00"), D("100.00") + D(pnl), D(pnl), D(pnl), "PROFIT")],
        "account_id long, owner_name string, email string, ticker string, "
        "total_invested decimal(38,2), market_value decimal(38,2), unrealized_pnl decimal(38,2), "
        "pnl_pct decimal(38,2), position_status string")
    activity = spark.createDataFrame([], "account_id long, total_trades long, total_buys long, "
                                         "total_sells long, total_spent decimal(38,2), "
                                         "total_received decimal(38,2), first_trade_at timestamp, "
                                         "last_trade_at timestamp")
    row = gold.account_performance(portfolio, activity).collect()[0]
    assert (row.portfolio_return_pct, row.performance_label) == (D(pnl), label)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_decimal_text_fails_the_job(spark, ansi):
    trades = spark.createDataFrame(
        [(1, 1, "X", "BUY", 1, "abc", 0, T0, S.TRADES_TOPIC, 0, 1, "c")],  # made-up bad price text
        S.BRONZE_TRADES)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            silver.silver_trades(trades).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_empty_bronze_fails_the_gate(spark):
    tables = {n: spark.createDataFrame([], S.BRONZE_SCHEMAS[n])
              for n in ("trades", "positions", "accounts", "market_prices")}
    with pytest.raises(quality.BronzeEmpty):
        quality.validate_bronze(spark, tables, datetime(2026, 6, 1, tzinfo=timezone.utc))


def test_older_version_arriving_later_does_not_win(spark):
    rows = [(1, 1, "X", "5", "10.0000", 2_000, datetime(2024, 1, 2, 15, 0), S.POSITIONS_TOPIC, 0, 1, "u"),
            (1, 1, "X", "9", "10.0000", 1_000, datetime(2024, 1, 3, 15, 0), S.POSITIONS_TOPIC, 0, 2, "u")]
    got = silver.silver_positions(spark.createDataFrame(rows, S.BRONZE_POSITIONS)).collect()
    assert [r.shares_held for r in got] == [D("5")]


def test_same_ingest_time_ties_on_the_message_position(spark):
    t = datetime(2024, 1, 2, 15, 0)
    acc = [(1, "first", "a@x", "1.00", 0, t, S.ACCOUNTS_TOPIC, 0, 1, "u"),
           (1, "second", "a@x", "1.00", 0, t, S.ACCOUNTS_TOPIC, 0, 2, "u")]
    assert silver.silver_accounts(spark.createDataFrame(acc, S.BRONZE_ACCOUNTS)).collect()[0] \
        .owner_name == "second"
    trd = [(1, 1, "X", "BUY", 1, "1.0000", 0, t, S.TRADES_TOPIC, 0, 1, "c"),
           (1, 1, "X", "BUY", 2, "1.0000", 0, t, S.TRADES_TOPIC, 0, 2, "c")]
    assert silver.silver_trades(spark.createDataFrame(trd, S.BRONZE_TRADES)).collect()[0].quantity == 1
    null_op = [(2, 1, "X", "BUY", 1, "1.0000", 0, t, S.TRADES_TOPIC, 0, 3, None)]
    assert silver.silver_trades(spark.createDataFrame(null_op, S.BRONZE_TRADES)) \
        .filter(F.col("trade_id") == 2).count() == 0


def test_decimal_text_is_taken_exactly_or_not_at_all(spark):
    from ledgerlake.functions.decimal import parse_price
    from ledgerlake.plans.audits import _VALID_DECIMAL
    good = spark.createDataFrame([("1.2345",), ("1.50000",), (None,)], "p string")
    assert [r[0] for r in good.select(parse_price("p")).collect()] == [D("1.2345"), D("1.5000"), None]
    with pytest.raises(PySparkException):
        spark.createDataFrame([("1.23456",)], "p string").select(parse_price("p")).collect()
    texts = spark.createDataFrame([("1.5",), ("1.5\n",)], "p string")
    assert [r[0] for r in texts.select(texts.p.rlike(_VALID_DECIMAL)).collect()] == [True, False]
