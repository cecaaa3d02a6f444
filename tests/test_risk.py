"""Value at risk equals a plain replay of the past days."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgerlake.plans.risk import portfolio_value_at_risk

POSITIONS = "account_id long, ticker string, shares_held decimal(18,4)"
PRICES = "ticker string, close_price decimal(18,4), fetched_at timestamp, _ingested_at timestamp"


def _replay(positions, prices):
    days = sorted({p[2].date() for p in prices})
    closes = {}
    for ticker in {p[0] for p in prices}:
        for day in days:
            seen = [(p[2], p[3], p[1]) for p in prices if p[0] == ticker and p[2].date() <= day]
            closes[ticker, day] = float(max(seen)[2]) if seen else None
    out = {}
    for account in {p[0] for p in positions}:
        held = [(float(n) * closes[t, days[-1]], t) for a, t, n in positions if a == account and (t, days[-1]) in closes]
        if not held:
            continue
        results = sorted(sum(v * (closes[t, day] / closes[t, before] - 1) if closes[t, before] else 0 for v, t in held)
                         for before, day in zip(days, days[1:]))
        worst = results[:math.ceil(len(results) / 20)]
        out[account] = (len(held), sum(v for v, _ in held), len(results),
                        *((-worst[-1], -sum(worst) / len(worst)) if worst else (None, None)))
    return out


@pytest.mark.parametrize("n_days", [45, 1])
def test_equals_a_replay(spark, n_days):
    rnd = random.Random(5)
    t0 = datetime(2026, 3, 2)
    # Made-up quotes: gaps, a worthless ticker, several quotes at one time.
    prices = [(t, Decimal(rnd.choice([0, 1, 5]) if t == "Z" else rnd.randint(900, 1100)) / 10,
               t0 + timedelta(days=rnd.randrange(n_days), hours=rnd.choice([0, 9, 23])),
               t0 + timedelta(seconds=rnd.randint(0, 3))) for t in rnd.choices(["A", "B", "Z", "a"], k=90)]
    positions = [(a, t, Decimal(rnd.randint(1, 400)) / 4) for a in (1, 2, None) for t in ("A", "B", "Z", "none", None)]
    positions.append((3, "none", Decimal(1)))
    got = portfolio_value_at_risk(spark.createDataFrame(positions, POSITIONS), spark.createDataFrame(prices, PRICES))
    want = _replay(positions, prices)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {
        k: tuple(x if x is None else pytest.approx(x, abs=1e-6) for x in v) for k, v in want.items()}


def test_no_quotes(spark):
    positions = spark.createDataFrame([(1, "A", Decimal(1))], POSITIONS)
    assert portfolio_value_at_risk(positions, spark.createDataFrame([], PRICES)).count() == 0
