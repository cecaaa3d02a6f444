"""Replay trades into holdings at weighted-average cost.

The holding rule is order-dependent: a BUY moves the cost to
``(shares * cost + q * p) / (shares + q)`` rounded to four places at every
step, and a SELL clamps shares at zero. Per-step rounding and the clamp rule
out a windowed sum, so the fold runs as a sorted streaming pass:

1. trades are hash-partitioned on (account, ticker) and sorted within each
   partition by key, then ``(traded_at, trade_id)``;
2. ``mapInArrow`` walks each partition's Arrow batches in order, keeping one
   key's state (shares, cost, last trade time) at a time and emitting the
   holding when the key changes.

No group is ever materialised: memory per task is one batch plus one state,
however many trades a key has. Amounts travel as integers in units of 10^-4,
so every step is exact integer arithmetic. Keys with more trades than
``hot_rows`` are not left to one task: they are cut into time chunks that fold
in parallel and are stitched together exactly
(:mod:`ledgerlake.operators.ledger_chunks`).

Opening holdings (from a previous period) enter the same stream ahead of the
period's trades, so folding period by period gives the same result as one
pass over all trades.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.session import ship_package

UNIT = 10_000  # amounts are carried in units of 0.0001

# Fold output: the holding plus the key's state (whether it holds a position
# and the last applied (traded_at, trade_id), its "mark").
_OUT_SCHEMA = T.StructType([
    T.StructField("account_id", S.LONG), T.StructField("ticker", S.STR),
    T.StructField("has_holding", T.BooleanType()),
    T.StructField("shares_units", S.LONG), T.StructField("cost_units", S.LONG),
    T.StructField("last_updated_us", S.LONG),
    T.StructField("mark_ts", S.LONG), T.StructField("mark_id", S.LONG),
])
_OUT_ARROW = pa.schema([
    ("account_id", pa.int64()), ("ticker", pa.string()), ("has_holding", pa.bool_()),
    ("shares_units", pa.int64()), ("cost_units", pa.int64()), ("last_updated_us", pa.int64()),
    ("mark_ts", pa.int64()), ("mark_id", pa.int64()),
])


def eligible_trades(trades: DataFrame) -> DataFrame:
    """Trades the position keeper applies: BUY or SELL, positive quantity, price and time."""
    return trades.filter(F.col("trade_type").isin("BUY", "SELL") & (F.col("quantity") > 0)
                         & F.col("price").isNotNull() & F.col("traded_at").isNotNull())


def _units(c) -> F.Column:
    return (c * F.lit(UNIT)).cast("long")


def trade_events(trades: DataFrame) -> DataFrame:
    """Eligible trades as fold events: side (1 BUY, 2 SELL), time and amounts in units."""
    return _trade_events(trades)


def _trade_events(trades: DataFrame) -> DataFrame:
    t = eligible_trades(trades)
    return t.select(
        "account_id", "ticker",
        F.when(F.col("trade_type") == "BUY", 1).otherwise(2).alias("kind"),
        F.unix_micros("traded_at").alias("ts"),
        "trade_id",
        (F.col("quantity") * F.lit(UNIT)).alias("qty_units"),
        _units(F.col("price")).alias("price_units"),
    )


def _opening_events(opening: DataFrame) -> DataFrame:
    has_state = "mark_ts" in opening.columns
    return opening.select(
        "account_id", "ticker", F.lit(0).alias("kind"),
        (F.col("mark_ts") if has_state else F.lit(None).cast("long")).alias("ts"),
        (F.col("mark_id") if has_state else F.lit(None).cast("long")).alias("trade_id"),
        _units(F.col("shares_held")).alias("qty_units"),
        _units(F.col("avg_buy_price")).alias("price_units"),
        (F.col("has_holding") if has_state else F.lit(True)).alias("has_holding"),
        F.unix_micros("last_updated").alias("last_us"),
    )


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = {f: [] for f in _OUT_ARROW.names}
    key = None
    seen = have = False
    shares = cost = last = 0
    mark = None

    def emit():
        if seen:
            out["account_id"].append(key[0])
            out["ticker"].append(key[1])
            out["has_holding"].append(have)
            out["shares_units"].append(shares if have else None)
            out["cost_units"].append(cost if have else None)
            out["last_updated_us"].append(last if have else None)
            out["mark_ts"].append(mark[0] if mark else None)
            out["mark_id"].append(mark[1] if mark else None)

    names = ("account_id", "ticker", "kind", "ts", "trade_id", "qty_units", "price_units",
             "has_holding", "last_us")
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in names]
        for acct, tick, kind, ts, tid, q, p, holding, last_us in zip(*cols):
            k = (acct, tick)
            if k != key:
                emit()
                key, seen, have, shares, cost, last, mark = k, False, False, 0, 0, 0, None
            seen = True
            if kind == 0:
                have = bool(holding)
                shares, cost, last = (q or 0), (p or 0), (last_us or 0)
                mark = (ts, tid) if ts is not None else None
                continue
            if mark is not None and (ts, tid) <= mark:
                continue  # at or before the last applied trade: a redelivery
            mark = (ts, tid)
            if kind == 1:
                if not have:
                    have, shares, cost = True, q, p
                else:
                    total = shares + q
                    num = shares * cost + q * p
                    cost = (2 * num + total) // (2 * total) if num >= 0 else \
                        -((2 * -num + total) // (2 * total))
                    shares = total
                last = ts
            elif have:
                shares = shares - q if shares > q else 0
                last = ts
        if len(out["account_id"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(out, schema=_OUT_ARROW)
            out = {f: [] for f in _OUT_ARROW.names}
    emit()
    if out["account_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=_OUT_ARROW)


def _trade_events_full(trades: DataFrame) -> DataFrame:
    return _trade_events(trades).select(
        "*", F.lit(None).cast("boolean").alias("has_holding"),
        F.lit(None).cast("long").alias("last_us"))


def _by_key(df: DataFrame, partitions: int | None, *cols: str) -> DataFrame:
    """Hash-partition on ``cols``; without an explicit count, adaptive execution
    sizes the partitions from the data."""
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def _fold_in_key_order(trades: DataFrame, opening: DataFrame | None,
                       partitions: int | None) -> DataFrame:
    """One sorted streaming pass over every key (state in units)."""
    ship_package(trades.sparkSession)
    events = _trade_events_full(trades)
    if opening is not None:
        events = _opening_events(opening).unionByName(events)
    ordered = (events.withColumn("kind_order", F.when(F.col("kind") == 0, 0).otherwise(1))
               .transform(lambda d: _by_key(d, partitions, "account_id", "ticker"))
               .sortWithinPartitions("account_id", "ticker", "kind_order", "ts", "trade_id")
               .drop("kind_order"))
    return ordered.mapInArrow(_fold_batches, _OUT_SCHEMA)


def _opening_units(opening: DataFrame) -> DataFrame:
    has_state = "mark_ts" in opening.columns
    return opening.select(
        "account_id", "ticker",
        (F.col("has_holding") if has_state else F.lit(True)).alias("has_holding"),
        _units(F.col("shares_held")).alias("shares_units"),
        _units(F.col("avg_buy_price")).alias("cost_units"),
        F.unix_micros("last_updated").alias("last_us"),
        (F.col("mark_ts") if has_state else F.lit(None).cast("long")).alias("mark_ts"),
        (F.col("mark_id") if has_state else F.lit(None).cast("long")).alias("mark_id"),
    )


def _after_marks(events: DataFrame, opening: DataFrame) -> DataFrame:
    marks = opening.select("account_id", "ticker", "mark_ts", "mark_id")
    j = _join_keys(events, marks, "left")
    later = F.col("mark_ts").isNull() | (F.struct("ts", "trade_id") > F.struct("mark_ts", "mark_id"))
    return j.filter(later).drop("mark_ts", "mark_id")


def _join_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (account_id, ticker), NULL equal to NULL, keeping one copy of the keys."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in KEYS else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in KEYS]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in KEYS])


KEYS = ["account_id", "ticker"]
# Keys with more trades than this are folded in parallel time chunks.
HOT_KEY_ROWS = 1_000_000


def fold_state(trades: DataFrame, opening: DataFrame | None = None,
               partitions: int | None = None, hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Per-key holding state after ``trades``: the holding, if any, and the mark.

    ``opening`` is either plain holdings (``account_id, ticker, shares_held,
    avg_buy_price, last_updated``) or a stored state from this function; with
    a state, trades at or before a key's mark are skipped.

    Keys with more than ``hot_rows`` eligible trades are split into time
    chunks folded in parallel (see :mod:`ledgerlake.operators.ledger_chunks`);
    all other keys take one sorted streaming pass.
    """
    n = partitions
    units = None
    if hot_rows:
        counts = _trade_events(trades).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
        hot = counts.filter(F.col("n") > hot_rows).select(*KEYS)
        if not hot.isEmpty():
            # At most (trades / hot_rows) keys: a proven bound, so the hot-key
            # list is broadcast and the hot trades never shuffle on their key.
            hot = F.broadcast(hot.checkpoint(eager=True))
            hot_events = _trade_events(_join_keys(trades, hot, "left_semi"))
            hot_open = None
            if opening is not None:
                hot_open = _opening_units(_join_keys(opening, hot, "left_semi")) \
                    .checkpoint(eager=True)
                hot_events = _after_marks(hot_events, F.broadcast(hot_open))
                opening = _join_keys(opening, hot, "left_anti")
            from ledgerlake.operators.ledger_chunks import fold_hot_keys
            units = fold_hot_keys(hot_events, hot_open, hot_rows, n)
            trades = _join_keys(trades, hot, "left_anti")
    cold = _fold_in_key_order(trades, opening, n)
    folded = cold if units is None else cold.unionByName(units)
    unit = F.lit(Decimal("0.0001"))
    return folded.select(
        "account_id", "ticker",
        (F.col("shares_units").cast(T.DecimalType(20, 0)) * unit)
        .cast(S.PRICE).alias("shares_held"),
        (F.col("cost_units").cast(T.DecimalType(20, 0)) * unit)
        .cast(S.PRICE).alias("avg_buy_price"),
        F.timestamp_micros("last_updated_us").alias("last_updated"),
        "has_holding", "mark_ts", "mark_id",
    )


_DAY_OUT = pa.schema([
    ("account_id", pa.int64()), ("ticker", pa.string()), ("day", pa.int32()),
    ("has_holding", pa.bool_()), ("shares_units", pa.int64()), ("cost_units", pa.int64()),
])
_DAY_SCHEMA = T.StructType([
    T.StructField("account_id", S.LONG), T.StructField("ticker", S.STR),
    T.StructField("day", T.IntegerType()), T.StructField("has_holding", T.BooleanType()),
    T.StructField("shares_units", S.LONG), T.StructField("cost_units", S.LONG),
])
_DAY_US = 86_400_000_000


def _fold_daily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`_fold_batches`, emitting each key's state at the end of each UTC day."""
    out = {f: [] for f in _DAY_OUT.names}
    cur = None
    have = False
    shares = cost = 0

    def emit():
        if cur is not None:
            out["account_id"].append(cur[0])
            out["ticker"].append(cur[1])
            out["day"].append(cur[2])
            out["has_holding"].append(have)
            out["shares_units"].append(shares if have else None)
            out["cost_units"].append(cost if have else None)

    names = ("account_id", "ticker", "kind", "ts", "qty_units", "price_units")
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in names]
        for acct, tick, kind, ts, q, p in zip(*cols):
            day = ts // _DAY_US
            if cur is None or (acct, tick) != cur[:2]:
                emit()
                have, shares, cost = False, 0, 0
                cur = (acct, tick, day)
            elif day != cur[2]:
                emit()
                cur = (acct, tick, day)
            if kind == 1:
                if not have or shares == 0:
                    cost = p
                else:
                    total = shares + q
                    cost = (2 * (shares * cost + q * p) + total) // (2 * total)
                have, shares = True, shares + q
            elif have:
                shares = shares - q if shares > q else 0
        if len(out["day"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(out, schema=_DAY_OUT)
            out = {f: [] for f in _DAY_OUT.names}
    emit()
    if out["day"]:
        yield pa.RecordBatch.from_pydict(out, schema=_DAY_OUT)


def daily_holdings(trades: DataFrame, partitions: int | None = None,
                   hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Closing holding of each (account, ticker) on every UTC day it traded.

    Returns ``account_id, ticker, day, has_holding, shares_units, cost_units``
    (amounts in 0.0001 units). Ordinary keys take one sorted pass; keys with
    more than ``hot_rows`` trades fold their days in parallel.
    """
    n = partitions
    ship_package(trades.sparkSession)
    events = _trade_events(trades)
    hot_part = None
    if hot_rows:
        counts = events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
        hot = counts.filter(F.col("n") > hot_rows).select(*KEYS)
        if not hot.isEmpty():
            hot = F.broadcast(hot.checkpoint(eager=True))
            from ledgerlake.operators.ledger_chunks import daily_states
            hot_part = daily_states(_join_keys(events, hot, "left_semi"), n)
            events = _join_keys(events, hot, "left_anti")
    cold = (_by_key(events, n, *KEYS).sortWithinPartitions(*KEYS, "ts", "trade_id")
            .mapInArrow(_fold_daily, _DAY_SCHEMA)
            .withColumn("day", F.date_from_unix_date("day")))
    return cold if hot_part is None else cold.unionByName(hot_part)


def replay_holdings(trades: DataFrame, opening: DataFrame | None = None,
                    partitions: int | None = None,
                    hot_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Holdings per (account, ticker) after applying ``trades`` in (traded_at, trade_id) order.

    ``trades`` has the silver trade columns. ``opening`` (optional) holds the
    holdings before these trades (``account_id, ticker, shares_held,
    avg_buy_price, last_updated``). Keys compare exactly, NULL as a value of its
    own. Returns one row per key that ever held a position, closed ones included.
    """
    state = fold_state(trades, opening, partitions, hot_rows)
    return state.filter(F.col("has_holding")).select(
        "account_id", "ticker", "shares_held", "avg_buy_price", "last_updated")
