"""Quote snapshots from downloaded bars, and their JSON messages."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pandas as pd

from ledgerlake import schemas as S
from ledgerlake.plans import market


def _bars(spark, rows):
    return spark.createDataFrame(rows, S.RAW_BARS)


def test_matches_a_pandas_replay(spark, data_root):
    path = f"{data_root}/sf0.01/raw_bars.parquet"
    got = {(r.poll_id, r.ticker): r for r in
           market.latest_complete_bars(spark.read.schema(S.RAW_BARS).parquet(path)).collect()}
    raw = pd.read_parquet(path).dropna(subset=["open", "high", "low", "close", "volume"])
    want = {}
    for (poll, ticker), g in raw.groupby(["poll_id", "ticker"]):
        bar = g.sort_values("bar_time").iloc[-1]
        want[(poll, ticker)] = tuple(Decimal(repr(round(float(bar[c]), 4)))
                                     for c in ("open", "high", "low", "close")) + (int(bar.volume),)
    assert set(got) == set(want)
    for k, v in want.items():
        r = got[k]
        assert (r.open_price, r.high_price, r.low_price, r.close_price, r.volume) == v


def test_rounds_on_the_exact_binary_value(spark):
    t = datetime(2026, 3, 2, 15, 0)
    # 0.00015 is stored just below the tie and 2.5 - 1e-9 just below 2.5: both round down.
    rows = [(1, t, "A", t, 0.00015, 2.0, 1.0, 2.4999999990, 10.9),
            (1, t, "A", datetime(2026, 3, 2, 14, 59), 9.0, 9.0, 9.0, 9.0, 1.0),
            (1, t, "B", t, float("nan"), 1.0, 1.0, 1.0, 1.0),
            (2, t, "B", t, 1.0, 1.0, 1.0, None, 1.0)]
    got = {(r.poll_id, r.ticker): r for r in market.latest_complete_bars(_bars(spark, rows)).collect()}
    assert set(got) == {(1, "A")}  # B has no complete bar in either poll
    a = got[(1, "A")]
    assert (a.open_price, a.close_price, a.volume) == (Decimal("0.0001"), Decimal("2.5000"), 10)


def test_message_format(spark):
    snaps = spark.createDataFrame(
        [(7, "ABC", Decimal("182.3400"), Decimal("100"), Decimal("0.0001"), Decimal("5.1230"), 12,
          datetime(2026, 3, 2, 15, 0, 0))],
        "poll_id long, ticker string, open_price decimal(18,4), high_price decimal(18,4), "
        "low_price decimal(18,4), close_price decimal(18,4), volume long, fetched_at timestamp")
    m = market.quote_messages(snaps).collect()[0]
    assert (m.poll_id, m.topic, bytes(m.key)) == (7, "market_prices", b"ABC")
    assert m.value == ('{"ticker": "ABC", "open_price": "182.34", "high_price": "100.0", '
                       '"low_price": "0.0001", "close_price": "5.123", "volume": 12, '
                       '"fetched_at": "2026-03-02T15:00:00+00:00"}')
    assert list(json.loads(m.value)) == ["ticker", "open_price", "high_price", "low_price",
                                         "close_price", "volume", "fetched_at"]
