"""Statements do not depend on how a busy holding's trades are cut, and add up."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.plans.statements import monthly_statements
from ledgerlake.plans.trade_reports import realized_gains
from tests.helpers import bag
from tests.test_ledger import SCHEMA
from tests.test_risk import PRICES
from tests.test_trade_reports import _trades


def test_months_add_up_however_trades_are_cut(spark):
    start = datetime(2025, 11, 30)
    rows = [(*r[:6], start + timedelta(hours=i % 2900)) for i, r in enumerate(_trades(4, 3000))]  # four months and more
    trades = spark.createDataFrame(rows, SCHEMA).repartition(5)
    prices = spark.createDataFrame([("H", Decimal("2.5"), start, start), ("H", Decimal(3), start, start),
                                    ("H", Decimal(9), start + timedelta(days=70), start)], PRICES)
    whole = monthly_statements(trades, prices, hot_rows=None).collect()
    assert bag(whole) == bag(monthly_statements(trades, prices, hot_rows=60).collect())
    held = {}
    for r in sorted(whole, key=lambda r: r.month):
        assert r.opening_shares == held.get((r.account_id, r.ticker), 0)
        held[r.account_id, r.ticker] = r.closing_shares
        assert r.closing_shares == r.opening_shares + r.shares_bought - r.shares_sold
        if r.ticker == "H":
            assert r.closing_price == (3 if r.month < datetime(2026, 2, 1).date() else 9)
    gains = realized_gains(trades, None).agg(F.sum("realized_pnl")).first()[0]
    assert sum(r.realized_pnl for r in whole) == gains


def test_quiet_months_have_a_row_while_shares_are_held(spark):
    at = lambda month: datetime(2026, month, 28, 23, 59)
    trades = spark.createDataFrame([(1, 1, "A", "BUY", 5, Decimal(2), at(1)), (2, 1, "A", "SELL", 9, Decimal(3), at(4)),
                                    (3, 2, "B", "SELL", 1, Decimal(1), at(6))], SCHEMA)
    rows = monthly_statements(trades, spark.createDataFrame([], PRICES)).orderBy("month").collect()
    assert [(r.month.month, r.opening_shares, r.closing_shares, r.realized_pnl) for r in rows] == [
        (1, 0, 5, 0), (2, 5, 5, 0), (3, 5, 5, 0), (4, 5, 0, 5)]
    assert monthly_statements(trades.limit(0), spark.createDataFrame([], PRICES)).count() == 0
