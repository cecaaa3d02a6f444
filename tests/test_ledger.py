"""The weighted-average-cost fold against a plain Python replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.operators.ledger import fold_state, replay_holdings
from ledgerlake.schemas import PRICE
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("trade_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("ticker", T.StringType()), T.StructField("trade_type", T.StringType()),
    T.StructField("quantity", T.LongType()), T.StructField("price", PRICE),
    T.StructField("traded_at", T.TimestampType()),
])
T0 = datetime(2026, 3, 2, 9, 30)


def _replay(trades):
    state = {}
    for tid, acct, tick, side, q, p, ts in sorted(trades, key=lambda t: (t[6], t[0])):
        if side not in ("BUY", "SELL") or q is None or q <= 0 or p is None:
            continue
        k = (acct, tick)
        if side == "BUY":
            if k not in state:
                state[k] = [Decimal(q), p, ts]
            else:
                s, c, _ = state[k]
                cost = ((s * c + q * p) / (s + q)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
                state[k] = [s + q, cost, ts]
        elif k in state:
            s, c, _ = state[k]
            state[k] = [max(s - q, Decimal(0)), c, ts]
    return {k: (v[0], v[1], v[2]) for k, v in state.items()}


def test_documented_sequence(spark):
    rows = [(1, 1, "X", "BUY", 10, Decimal("100"), T0), (2, 1, "X", "BUY", 5, Decimal("110"), T0 + timedelta(1)),
            (3, 1, "X", "SELL", 20, Decimal("1"), T0 + timedelta(2)),
            (4, 1, "X", "BUY", 3, Decimal("90"), T0 + timedelta(3))]
    got = replay_holdings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.shares_held, r.avg_buy_price) for r in got] == [(Decimal("3"), Decimal("90.0000"))]


def test_random_trades_match_python(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        acct = rnd.choice([1, 2, 3, None])
        tick = rnd.choice(["A", "B", None, "a "])
        side = rnd.choice(["BUY", "SELL", "SELL", "HOLD"])
        q = rnd.choice([rnd.randint(1, 60), 0, -1])
        p = Decimal(rnd.randint(10_000, 2_000_000)) / 10_000
        ts = T0 + timedelta(seconds=rnd.randint(0, 500))  # repeated times tie on trade_id
        rows.append((i, acct, tick, side, q, p, ts))
    got = {(r.account_id, r.ticker): (r.shares_held, r.avg_buy_price, r.last_updated)
           for r in replay_holdings(spark.createDataFrame(rows, SCHEMA), partitions=5).collect()}
    assert got == _replay(rows)
    assert all(v[0] >= 0 for v in got.values())


def test_folding_in_two_halves_equals_one_pass(spark):
    rnd = random.Random(11)
    rows = [(i, rnd.randint(1, 3), rnd.choice("AB"), rnd.choice(["BUY", "SELL"]), rnd.randint(1, 40),
             Decimal(rnd.randint(10_000, 900_000)) / 10_000, T0 + timedelta(minutes=i)) for i in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    first = fold_state(df.filter("trade_id < 200"))
    both = fold_state(df.filter("trade_id >= 200"), opening=first)
    again = fold_state(df, opening=both)  # replaying everything onto the state changes nothing
    cols = ["account_id", "ticker", "shares_held", "avg_buy_price", "last_updated", "has_holding"]
    one = {tuple(r[c] for c in cols) for r in fold_state(df).collect()}
    assert {tuple(r[c] for c in cols) for r in both.collect()} == one
    assert {tuple(r[c] for c in cols) for r in again.collect()} == one


def _state(df):
    cols = ["account_id", "ticker", "shares_held", "avg_buy_price", "last_updated", "has_holding",
            "mark_ts", "mark_id"]
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_hot_keys_fold_in_chunks_exactly(spark):
    # One account trades far more than the others, in large lots, as a market maker does.
    rnd = random.Random(21)
    rows = []
    for i in range(4000):
        hot = rnd.random() < 0.6
        acct = 1 if hot else rnd.choice([2, 3, None])
        tick = "H" if hot else rnd.choice(["A", None])
        q = rnd.randint(100, 5000) if hot else rnd.randint(1, 50)
        side = rnd.choice(["BUY", "BUY", "SELL"]) if rnd.random() < 0.5 else rnd.choice(["BUY", "SELL"])
        p = Decimal(rnd.randint(900_000, 1_100_000)) / 10_000
        rows.append((i, acct, tick, side, q, p, T0 + timedelta(seconds=rnd.randint(0, 20_000))))
    df = spark.createDataFrame(rows, SCHEMA)
    whole = _state(fold_state(df, hot_rows=None))
    assert _state(fold_state(df, hot_rows=50, partitions=6)) == whole
    assert _state(fold_state(df, hot_rows=400, partitions=3)) == whole


def test_hot_keys_continue_from_a_stored_state(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 1, 2]), "H", rnd.choice(["BUY", "SELL"]), rnd.randint(1, 900),
             Decimal(rnd.randint(10_000, 90_000)) / 10_000, T0 + timedelta(seconds=i)) for i in range(1500)]
    df = spark.createDataFrame(rows, SCHEMA)
    head = fold_state(df.filter("trade_id < 700"), hot_rows=None)
    replayed = df.filter("trade_id >= 500")  # overlaps the stored part: those trades are skipped
    want = _state(fold_state(df, hot_rows=None))
    assert _state(fold_state(replayed, opening=head, hot_rows=None)) == want
    assert _state(fold_state(replayed, opening=head, hot_rows=40, partitions=4)) == want


def test_hot_key_with_inventory_turnover(spark):
    # Sells outweigh buys, so the holding often runs flat and chunks close on their own.
    rnd = random.Random(8)
    rows = [(i, 7, "M", rnd.choice(["BUY", "SELL", "SELL"]), rnd.randint(100, 5000),
             Decimal(rnd.randint(500_000, 600_000)) / 10_000, T0 + timedelta(seconds=i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _state(fold_state(df, hot_rows=100, partitions=8)) == _state(fold_state(df, hot_rows=None))


def test_daily_states_of_hot_keys_match_one_pass(spark):
    from ledgerlake.operators.ledger import daily_holdings
    rnd = random.Random(13)
    rows = [(i, rnd.choice([1, 1, 2]), rnd.choice(["H", "H", None]), rnd.choice(["BUY", "SELL"]),
             rnd.randint(1, 3000), Decimal(rnd.randint(10_000, 30_000)) / 10_000,
             T0 + timedelta(hours=rnd.randint(0, 24 * 20))) for i in range(2500)]
    df = spark.createDataFrame(rows, SCHEMA)
    one = {tuple(r) for r in daily_holdings(df, hot_rows=None).collect()}
    assert {tuple(r) for r in daily_holdings(df, hot_rows=100, partitions=4).collect()} == one


def test_months_can_run_again(spark, tmp_path, monkeypatch):
    from ledgerlake.plans import ledger
    rnd = random.Random(17)
    rows = [(i, rnd.choice([1, 2, None]), rnd.choice(["A", None]), rnd.choice(["BUY", "SELL"]), rnd.randint(1, 90),
             Decimal(rnd.randint(10_000, 90_000)) / 10_000, T0 + timedelta(days=rnd.randint(0, 120))) for i in range(400)]
    df, path = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "holdings")
    holdings = lambda **kw: {tuple(r) for r in ledger.position_ledger_by_period(spark, df, path, **kw).collect()}
    want = {tuple(r) for r in replay_holdings(df).collect()}
    replay, calls = ledger.replay_holdings, []

    def stop_at_third(*args, **kw):
        calls.append(1)
        if len(calls) == 3:
            raise ValueError("made-up failure")
        return replay(*args, **kw)

    with monkeypatch.context() as m:
        m.setattr(ledger, "replay_holdings", stop_at_third)
        with pytest.raises(ValueError):
            holdings()
    assert holdings() == want
    assert holdings(periods=["2026-04"]) == want
    assert holdings() == want
