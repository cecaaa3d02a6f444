"""Slippage, realised gains and holding periods against plain replays."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.ledger import replay_holdings
from ledgerlake.plans.trade_reports import position_turnover, realized_gains
from tests.test_ledger import SCHEMA, T0

CENT = Decimal("0.01")


def _trades(seed: int, n: int):
    """Made-up trades: one key has most of them, times repeat, some rows are not eligible."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        busy = rnd.random() < 0.7
        rows.append((i, 1 if busy else rnd.choice([2, None]), "H" if busy else rnd.choice(["A", None]),
                     rnd.choice(["BUY", "SELL", "SELL", "HOLD"]), rnd.choice([rnd.randint(1, 90), 0]),
                     Decimal(rnd.randint(10_000, 900_000)) / 10_000, T0 + timedelta(seconds=rnd.randint(0, n // 2))))
    return rows


def _replay(rows):
    sales, periods, state, opened = {}, {}, {}, {}
    for i, account, ticker, side, q, p, ts in sorted(rows, key=lambda r: (r[6], r[0])):
        key = (account, ticker)
        if side not in ("BUY", "SELL") or q <= 0:
            continue
        shares, cost = state.get(key, (0, None))
        if side == "BUY":
            if not shares:
                opened[key] = ts
            periods.setdefault(key, [])
            new = (shares * cost + q * p) / (shares + q) if shares else p
            state[key] = shares + q, Decimal(new).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        elif shares:
            sold = min(shares, q)
            sales[i] = (account, ticker, ts, sold, q - sold, p, cost,
                        *((x * sold).quantize(CENT, ROUND_HALF_UP) for x in (p, cost, p - cost)))
            state[key] = shares - sold, cost
            if sold == shares:
                periods[key].append((ts - opened.pop(key)).total_seconds())
    turnover = {k: (len(v), min(v, default=None), max(v, default=None),
                    pytest.approx(sum(v) / len(v)) if v else None, opened.get(k)) for k, v in periods.items()}
    return sales, turnover


@pytest.mark.parametrize("hot_rows", [None, 60, 700])
def test_gains_and_periods_equal_a_replay(spark, hot_rows):
    rows = _trades(3, 2500)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sales, turnover = _replay(rows)
    gains = realized_gains(df, hot_rows)
    assert {r[0]: tuple(r)[1:] for r in gains.collect()} == sales
    assert {(r[0], r[1]): tuple(r)[2:] for r in position_turnover(df, hot_rows).collect()} == turnover
    bought = df.where("trade_type = 'BUY' AND quantity > 0").groupBy("account_id", "ticker").agg(F.sum("quantity"))
    sold = {(r[0], r[1]): r[2] for r in gains.groupBy("account_id", "ticker").agg(F.sum("shares_sold")).collect()}
    held = {(r.account_id, r.ticker): r.shares_held for r in replay_holdings(df).collect()}
    assert {(a, t): n - sold.get((a, t), 0) for a, t, n in bought.collect()} == held


def test_no_trades_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert realized_gains(none).count() == 0 and position_turnover(none).count() == 0


def test_asof_join_equals_a_search(spark):
    rnd = random.Random(4)
    when = lambda: rnd.choice([None, *(T0 + timedelta(seconds=60 * rnd.randint(0, 3000)) for _ in range(20))])
    key = lambda: rnd.choice(["H", "H", "H", "h", "A ", "late", None])
    left = [(i, key(), when(), "x") for i in range(1500)]
    right = [(key(), when(), rnd.randint(0, 3), rnd.randint(0, 9)) for _ in range(600)]
    right = [r if r[0] != "late" else ("late", T0 + timedelta(days=9), *r[2:]) for r in right]
    found = asof_join(spark.createDataFrame(left, "id long, k string, at timestamp, match_id string").repartition(3),
                      spark.createDataFrame(right, "k string, seen timestamp, a int, b int"), "k", "at", "seen", ["a", "b"])
    want = {}
    for i, k, at, _ in left:
        before = [r[1:] for r in right if k and at and r[0] == k and r[1] and r[1] <= at]
        want[i] = max(before, default=None)
    rows = found.collect()
    assert len(rows) == len(left)
    assert {r.id: r.match and tuple(r.match) for r in rows} == want
    assert found.columns == ["id", "k", "at", "match_id", "match"]


def test_a_busy_ticker_uses_several_tasks(spark):
    at = F.timestamp_seconds(F.col("id") * 60)
    rows = spark.range(20_000).select("id", F.lit("H").alias("k"), at.alias("at"))
    quotes = rows.select("k", F.col("at").alias("seen"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = asof_join(rows, quotes, "k", "at", "seen", ["id"])
        assert joined.where("match.id <> id").count() == 0
        tasks = {r.p for r in joined.select("match", F.spark_partition_id().alias("p")).collect() if r.match}
        assert len(tasks) > 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
