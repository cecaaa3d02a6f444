"""Physical plans: top-1 per key runs before the shuffle, filters reach the
scan, and batch operators stay free of Python UDFs."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import ledgerlake
from ledgerlake.plans import gold, silver
from ledgerlake.sources.bronze import read_bronze


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_first_uses_group_limit(spark, data_root):
    b = read_bronze(spark, f"{data_root}/sf0.001")
    for df in (silver.silver_trades(b.trades), silver.silver_positions(b.positions),
               silver.silver_accounts(b.accounts), gold.quote_board(silver.silver_market_prices(b.market_prices))):
        assert "WindowGroupLimit" in _plan(df)


def test_filters_and_pruning_reach_the_scan(spark, data_root):
    b = read_bronze(spark, f"{data_root}/sf0.001")
    plan = _plan(silver.silver_trades(b.trades))
    assert "PushedFilters: [IsNotNull(_cdc_op), Not(In(_cdc_op, [d,r])), IsNotNull(trade_id)]" in plan
    board = _plan(gold.quote_board(silver.silver_market_prices(b.market_prices)))
    assert "ReadSchema: struct<ticker:string,close_price:string,fetched_at:string,_ingested_at:timestamp>" in board


def test_no_python_in_batch_marts(spark, data_root):
    b = read_bronze(spark, f"{data_root}/sf0.001")
    st, sp = silver.silver_trades(b.trades), silver.silver_positions(b.positions)
    sa, sm = silver.silver_accounts(b.accounts), silver.silver_market_prices(b.market_prices)
    p = gold.portfolio_summary(sp, sa, sm)
    a = gold.trading_activity(st, sa)
    for df in (p, a, gold.price_analytics(sm), gold.account_performance(p, a)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(ledgerlake.__path__, "ledgerlake.") if ".llm" not in m.name]
    assert "ledgerlake.plans.gold" in names
    root = Path(ledgerlake.__file__).parents[1]
    subprocess.run([sys.executable, "-c", f"import {', '.join(names)}"], check=True, cwd=root)
