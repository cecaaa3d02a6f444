"""A small hand-built warehouse whose marts are worked out by hand.

Every bronze row n has offset n and is ingested (and happens) at
2024-01-02 15:00 plus n minutes unless a time is given. The values cover the
awkward cases: a deleted account that survives, an ignored correction, a
snapshot trade, a sale without a position, a closed position that must not
come back, a position without cost, an unpriced ticker and duplicate quotes.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from ledgerlake import schemas as S
from ledgerlake.operators.ledger import replay_holdings
from ledgerlake.plans import gold, quality, silver

BASE = datetime(2024, 1, 2, 15, 0)


def _us(ts: datetime) -> int:
    return int((ts - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _t(n: int) -> datetime:
    return BASE + timedelta(minutes=n)


def _lineage(n: int, topic: str):
    return (_t(n), topic, 0, n)


@pytest.fixture(scope="module")
def tables(spark):
    accounts = [(1, "1000.00", "r"), (1, "1500.00", "u"), (2, "2000.00", "r"),
                (2, "2000.00", "d"), (3, "3000.00", "r"), (4, "4000.00", "c")]
    acc_rows = [(a, f"owner{a}", f"user{a}@example.com", b, _us(datetime(2024, 1, 1)),
                 *_lineage(n, S.ACCOUNTS_TOPIC), op) for n, (a, b, op) in enumerate(accounts, 1)]
    trades = [(1, 1, "AAPL", "BUY", 10, "100.0000", "c"), (1, 1, "AAPL", "BUY", 99, "100.0000", "u"),
              (2, 1, "AAPL", "BUY", 5, "110.0000", "c"), (3, 1, "AAPL", "SELL", 3, "120.0000", ""),
              (4, 1, "MSFT", "BUY", 2, "400.0000", "c"), (5, 2, "AAPL", "BUY", 4, "125.0000", "c"),
              (6, 2, "MSFT", "SELL", 7, "390.0000", "c"), (7, 3, "AAPL", "BUY", 1, "100.0000", "r"),
              (8, 9, "AAPL", "BUY", 1, "100.0000", "c")]
    trade_rows = [(t, a, k, s, q, p, _us(_t(n)), *_lineage(n, S.TRADES_TOPIC), op)
                  for n, (t, a, k, s, q, p, op) in enumerate(trades, 1)]
    positions = [(1, 1, "AAPL", "10", "100.0000", "c"), (1, 1, "AAPL", "12", "103.3333", "u"),
                 (2, 1, "MSFT", "2", "400.0000", "c"), (3, 2, "AAPL", "4", "125.0000", "c"),
                 (4, 3, "AAPL", "1", "100.0000", "r"), (4, 3, "AAPL", "0", "100.0000", "u"),
                 (5, 4, "MSFT", "1", None, "c"), (6, 2, "TSLA", "1", "175.0000", "c")]
    pos_rows = [(i, a, k, s, c, _us(_t(n)), *_lineage(n, S.POSITIONS_TOPIC), op)
                for n, (i, a, k, s, c, op) in enumerate(positions, 1)]
    prices = [("AAPL", "2024-01-02T15:00:00+00:00", "100", "103", "99", "102", 100),
              ("AAPL", "2024-01-02T15:01:00+00:00", "102", "104", "97", "98", 200),
              ("AAPL", "2024-01-05T15:00:00+00:00", "108", "111", "107", "110", 50),
              ("AAPL", "2024-01-05T15:00:00+00:00", "108", "111", "107", "110", 50),
              ("MSFT", "2024-01-02T15:00:00+00:00", "400", "401", "399", "400", 300),
              ("MSFT", "2024-01-05T15:00:00+00:00", "400", "401", "399", None, 10)]
    price_rows = [(k, o, h, lo, c, v, f, *_lineage(n, S.PRICES_TOPIC))
                  for n, (k, f, o, h, lo, c, v) in enumerate(prices, 1)]
    b = {
        "accounts": spark.createDataFrame(acc_rows, S.BRONZE_ACCOUNTS),
        "trades": spark.createDataFrame(trade_rows, S.BRONZE_TRADES),
        "positions": spark.createDataFrame(pos_rows, S.BRONZE_POSITIONS),
        "market_prices": spark.createDataFrame(price_rows, S.BRONZE_PRICES),
    }
    st = silver.silver_trades(b["trades"])
    sp = silver.silver_positions(b["positions"])
    sa = silver.silver_accounts(b["accounts"])
    sm = silver.silver_market_prices(b["market_prices"])
    return b, st, sp, sa, sm


def _by(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_silver_counts(tables):
    _, st, sp, sa, sm = tables
    assert (st.count(), sp.count(), sa.count(), sm.count()) == (7, 5, 4, 5)


def test_portfolio_summary(tables):
    _, _, sp, sa, sm = tables
    rows = _by(gold.portfolio_summary(sp, sa, sm).collect(), "account_id", "ticker")
    want = {
        (1, "AAPL"): (D("110"), D("105"), D("1240.00"), D("1320.00"), D("80.00"), D("6.45"), "PROFIT"),
        (1, "MSFT"): (D("400"), D("400"), D("800.00"), D("800.00"), D("0.00"), D("0.00"), "BREAKEVEN"),
        (2, "AAPL"): (D("110"), D("105"), D("500.00"), D("440.00"), D("-60.00"), D("-12.00"), "LOSS"),
        (4, "MSFT"): (D("400"), D("400"), None, D("400.00"), None, None, "BREAKEVEN"),
    }
    assert set(rows) == set(want)
    for k, (price, avg, inv, mv, pnl, pct, status) in want.items():
        r = rows[k]
        assert (r.current_price, r.price_7day_avg, r.total_invested, r.market_value,
                r.unrealized_pnl, r.pnl_pct, r.position_status) == (price, avg, inv, mv, pnl, pct, status)


def test_trading_activity(tables):
    _, st, _, sa, _ = tables
    rows = _by(gold.trading_activity(st, sa).collect(), "account_id", "ticker")
    want = {
        (1, "AAPL"): (3, 2, 1, 15, 3, D("105"), D("120"), D("1550.00"), D("360.00"), 1, D("75.0")),
        (1, "MSFT"): (1, 1, 0, 2, 0, D("400"), None, D("800.00"), D("0.00"), 2, D("25.0")),
        (2, "AAPL"): (1, 1, 0, 4, 0, D("125"), None, D("500.00"), D("0.00"), 2, D("50.0")),
        (2, "MSFT"): (1, 0, 1, 0, 7, None, D("390"), D("0.00"), D("2730.00"), 2, D("50.0")),
    }
    assert set(rows) == set(want)
    cols = ["total_trades", "total_buys", "total_sells", "total_shares_bought", "total_shares_sold",
            "avg_buy_price", "avg_sell_price", "total_spent", "total_received", "activity_rank",
            "pct_of_account_trades"]
    for k, v in want.items():
        assert tuple(rows[k][c] for c in cols) == v, k


def test_price_analytics(tables):
    *_, sm = tables
    rows = _by(gold.price_analytics(sm).collect(), "ticker", "price_date")
    a5 = rows[("AAPL", datetime(2024, 1, 5).date())]
    a2 = rows[("AAPL", datetime(2024, 1, 2).date())]
    m2 = rows[("MSFT", datetime(2024, 1, 2).date())]
    assert (a5.day_open, a5.day_close, a5.day_volume, a5.snapshot_count, a5.daily_return_pct,
            a5.close_7day_avg, a5.volume_7day_avg, a5.vs_7day_avg, a5.prev_day_close,
            a5.day_over_day_change) == (D("108"), D("110"), 100, 2, D("1.85"), D("106"), D("200"),
                                        "ABOVE_AVG", D("102"), D("8"))
    assert (a2.day_open, a2.day_high, a2.day_low, a2.day_close, a2.daily_range,
            a2.daily_return_pct, a2.vs_7day_avg, a2.prev_day_close) == (
        D("100"), D("104"), D("97"), D("102"), D("7"), D("2.00"), "BELOW_AVG", None)
    assert (m2.volume_rank_today, a2.volume_rank_today, m2.vs_7day_avg) == (1, 1, "BELOW_AVG")
    assert len(rows) == 3


def test_account_performance(tables):
    _, st, sp, sa, sm = tables
    perf = gold.account_performance(gold.portfolio_summary(sp, sa, sm), gold.trading_activity(st, sa))
    rows = _by(perf.collect(), "account_id")
    assert set(rows) == {1, 2, 4}
    cols = ["stocks_held", "total_invested", "total_market_value", "total_unrealized_pnl",
            "portfolio_return_pct", "best_position_pnl_pct", "worst_position_pnl_pct",
            "profitable_positions", "losing_positions", "lifetime_trades", "lifetime_spent",
            "lifetime_received", "performance_label", "performance_rank"]
    assert tuple(rows[1][c] for c in cols) == (
        2, D("2040.00"), D("2120.00"), D("80.00"), D("3.92"), D("6.45"), D("0.00"), 1, 0, 4,
        D("2350.00"), D("360.00"), "SLIGHT GAIN", 1)
    assert tuple(rows[2][c] for c in cols) == (
        1, D("500.00"), D("440.00"), D("-60.00"), D("-12.00"), D("-12.00"), D("-12.00"), 0, 1, 2,
        D("500.00"), D("2730.00"), "SIGNIFICANT LOSS", 2)
    assert tuple(rows[4][c] for c in cols) == (
        1, None, D("400.00"), None, None, None, None, 0, 0, None, None, None, "SIGNIFICANT LOSS", 3)


def test_ledger(tables):
    _, st, *_ = tables
    rows = _by(replay_holdings(st).collect(), "account_id", "ticker")
    assert {k: (r.shares_held, r.avg_buy_price) for k, r in rows.items()} == {
        (1, "AAPL"): (D("12"), D("103.3333")), (1, "MSFT"): (D("2"), D("400")),
        (2, "AAPL"): (D("4"), D("125")), (9, "AAPL"): (D("1"), D("100")),
    }


def test_only_the_missing_cost_check_fails(spark, tables):
    _, st, sp, sa, sm = tables
    portfolio = gold.portfolio_summary(sp, sa, sm)
    activity = gold.trading_activity(st, sa)
    checks = quality.column_checks({
        "silver_trades": st, "silver_positions": sp, "silver_accounts": sa,
        "silver_market_prices": sm, "gold_portfolio_summary": portfolio,
        "gold_trading_activity": activity, "gold_price_analytics": gold.price_analytics(sm),
        "gold_account_performance": gold.account_performance(portfolio, activity),
    }).collect()
    assert len(checks) == 30
    failed = [(r.table_name, r.check_name, r.column_name) for r in checks if r.status == "FAIL"]
    assert failed == [("silver_positions", "not_null", "avg_buy_price")]


def test_report_orders(tables):
    _, st, sp, sa, sm = tables
    pnl = [r.unrealized_pnl for r in gold.portfolio_summary(sp, sa, sm, ordered=True).collect()]
    assert pnl == [D("80.00"), D("0.00"), D("-60.00"), None]
    perf = gold.account_performance(gold.portfolio_summary(sp, sa, sm),
                                    gold.trading_activity(st, sa), ordered=True).collect()
    assert [r.performance_rank for r in perf] == [1, 2, 3]
    act = gold.trading_activity(st, sa, ordered=True).collect()
    assert [(r.account_id, r.total_trades) for r in act] == [(1, 3), (1, 1), (2, 1), (2, 1)]


def test_position_reconciliation(tables):
    from ledgerlake.plans.ledger import position_reconciliation
    _, st, sp, *_ = tables
    got = {(r.account_id, r.ticker): r.status
           for r in position_reconciliation(sp, replay_holdings(st)).collect()}
    assert got == {(1, "AAPL"): "MATCH", (1, "MSFT"): "MATCH", (2, "AAPL"): "MATCH",
                   (4, "MSFT"): "CAPTURED_ONLY", (2, "TSLA"): "CAPTURED_ONLY",
                   (9, "AAPL"): "LEDGER_ONLY"}
