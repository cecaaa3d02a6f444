"""What single trades do to holdings: sales with their cost, how long holdings last, and their months.

Trades are replayed as in :mod:`ledgerlake.operators.ledger`. Each key's trades run
through one task in order, except those of hot keys. Their time chunks run in
parallel, each from the exact holding before it, and what a chunk leaves open is
put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ledger import HOT_KEY_ROWS, KEYS, _by_key, _join_keys, trade_events
from ledgerlake.operators.ledger_chunks import _mean_step, with_opening_states
from ledgerlake.session import checkpoint_root, ship_package

_EVENT = (*KEYS, "chunk", "kind", "ts", "trade_id", "qty_units", "price_units", "s_in", "have_in", "c_in")

SALE_FIELDS = [("trade_id", "long"), ("account_id", "long"), ("ticker", "string"), ("sold_at_us", "long"),
               ("sold_units", "long"), ("uncovered_units", "long"), ("price_units", "long"), ("cost_units", "long")]
#: ``first_close``: when the holding that the chunk began with ran flat. The other
#: figures are of holdings begun in the chunk; ``last_open`` is of the one left open.
PERIOD_FIELDS = [("account_id", "long"), ("ticker", "string"), ("chunk", "long"), ("held", "boolean"),
                 ("first_close", "long"), ("closed", "long"), ("shortest", "long"), ("longest", "long"),
                 ("total", "long"), ("last_open", "long"), ("open_at_end", "boolean")]


def _ordered(trades: DataFrame, hot_rows: int | None, partitions: int | None) -> DataFrame:
    """Eligible trades by key, chunk and time, with the holding before their chunk."""
    spark = trades.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    events, hot_events = trade_events(trades), None
    if hot_rows:
        counts = events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
        hot = counts.where(F.col("n") > hot_rows).select(*KEYS).checkpoint()
        if not hot.isEmpty():
            hot = F.broadcast(hot)  # at most trades / hot_rows keys
            hot_events = with_opening_states(_join_keys(events, hot, "left_semi"), hot_rows, partitions)
            events = _join_keys(events, hot, "left_anti")
    zero = F.lit(0).cast("long")
    events = events.select("*", zero.alias("chunk"), zero.alias("s_in"), F.lit(False).alias("have_in"),
                           zero.alias("c_in")).select(*_EVENT)
    if hot_events is not None:
        events = events.unionByName(hot_events.select(*_EVENT))
    return (_by_key(events, partitions, *KEYS, "chunk")
            .sortWithinPartitions(*KEYS, "chunk", "ts", "trade_id"))


def _schema(fields) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def _batch(rows: list[tuple], fields) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def _events(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    for batch in batches:
        yield list(zip(*(batch.column(c).to_pylist() for c in _EVENT)))


def _sales(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for events in _events(batches):
        out = []
        for account, ticker, chunk, kind, ts, trade, quantity, price, s_in, _, c_in in events:
            if (account, ticker, chunk) != now:
                now, shares, cost = (account, ticker, chunk), s_in, c_in
            if kind == 1:
                cost = _mean_step(shares, cost, quantity, price) if shares else price
                shares += quantity
            elif shares:
                sold = min(shares, quantity)
                out.append((trade, account, ticker, ts, sold, quantity - sold, price, cost))
                shares -= sold
        yield _batch(out, SALE_FIELDS)


def covered_sales(trades: DataFrame, hot_rows: int | None = HOT_KEY_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """A row (``SALE_FIELDS``) for each SELL that met shares, with their cost before it."""
    return _ordered(trades, hot_rows, partitions).mapInArrow(_sales, _schema(SALE_FIELDS))


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, out = None, []

    def finish():
        if now is not None:
            out.append((*now, held, first_close, closed, shortest, longest, total, opened, shares > 0))

    for events in _events(batches):
        for account, ticker, chunk, kind, ts, _, quantity, _, s_in, have_in, _ in events:
            if (account, ticker, chunk) != now:
                finish()
                now, shares, held = (account, ticker, chunk), s_in, have_in
                first_close = shortest = longest = opened = None
                closed = total = 0
            if kind == 1:
                if not shares:
                    opened, held = ts, True
                shares += quantity
            elif shares:
                shares = max(shares - quantity, 0)
                if not shares and opened is None:
                    first_close = ts
                elif not shares:
                    lasted, opened = ts - opened, None
                    shortest = lasted if shortest is None else min(shortest, lasted)
                    longest = lasted if longest is None else max(longest, lasted)
                    closed, total = closed + 1, total + lasted
        yield _batch(out, PERIOD_FIELDS)
        out = []
    finish()
    yield _batch(out, PERIOD_FIELDS)


def holding_periods(trades: DataFrame, hot_rows: int | None = HOT_KEY_ROWS,
                    partitions: int | None = None) -> DataFrame:
    """Per key that ever held shares: how many holding periods closed, and their lengths in microseconds.

    Columns: the key, ``closed``, ``shortest``, ``longest``, ``total`` and
    ``open_since_us``, NULL when flat.
    """
    chunks = _ordered(trades, hot_rows, partitions).mapInArrow(_periods, _schema(PERIOD_FIELDS))
    # A holding that a chunk began with was opened last by one of the chunks before.
    before = Window.partitionBy(*KEYS).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.col("first_close") - F.last("last_open", ignorenulls=True).over(before)
    return (chunks.withColumn("carried", carried).groupBy(*KEYS).agg(
        F.max("held").alias("held"),
        (F.sum("closed") + F.count("carried")).alias("closed"),
        F.least(F.min("shortest"), F.min("carried")).alias("shortest"),
        F.greatest(F.max("longest"), F.max("carried")).alias("longest"),
        (F.sum("total") + F.coalesce(F.sum("carried"), F.lit(0))).alias("total"),
        F.when(F.max_by("open_at_end", "chunk"), F.max("last_open")).alias("open_since_us"))
        .where("held").drop("held"))


#: Amounts in units, ``gain_cents`` summed from sales rounded one by one; ``month`` counts from January 1970.
MONTH_FIELDS = [("account_id", "long"), ("ticker", "string"), ("chunk", "long"), ("month", "long"),
                ("opening", "long"), ("bought", "long"), ("sold", "long"), ("closing", "long"),
                ("cost", "long"), ("gain_cents", "long")]


def _cents(product: int) -> int:
    """A product of two amounts in units, rounded half away from zero to cents."""
    cents = (2 * abs(product) + 10 ** 6) // (2 * 10 ** 6)
    return -cents if product < 0 else cents


def _months(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, out, month_end = None, [], 0

    def finish():
        if now is not None:
            out.append((*now, month, opening, bought, sold, shares, cost, gain))

    for events in _events(batches):
        for account, ticker, chunk, kind, ts, _, quantity, price, s_in, _, c_in in events:
            same_key = (account, ticker, chunk) == now
            if not same_key or ts >= month_end:
                finish()
                if not same_key:
                    now, shares, cost = (account, ticker, chunk), s_in, c_in
                start = np.datetime64(ts, "us").astype("datetime64[M]")
                month, month_end = int(start.astype(int)), int((start + 1).astype("datetime64[us]").astype(int))
                opening, bought, sold, gain = shares, 0, 0, 0
            if kind == 1:
                cost = _mean_step(shares, cost, quantity, price) if shares else price
                shares, bought = shares + quantity, bought + quantity
            elif shares:
                covered = min(shares, quantity)
                shares, sold, gain = shares - covered, sold + covered, gain + _cents((price - cost) * covered)
        yield _batch(out, MONTH_FIELDS)
        out = []
    finish()
    yield _batch(out, MONTH_FIELDS)


def traded_months(trades: DataFrame, hot_rows: int | None = HOT_KEY_ROWS,
                  partitions: int | None = None) -> DataFrame:
    """What each key's trades of a UTC month did to its holding (``MONTH_FIELDS`` without the chunk)."""
    chunks = _ordered(trades, hot_rows, partitions).mapInArrow(_months, _schema(MONTH_FIELDS))
    return chunks.groupBy(*KEYS, "month").agg(
        F.min_by("opening", "chunk").alias("opening"), F.sum("bought").alias("bought"), F.sum("sold").alias("sold"),
        F.max_by("closing", "chunk").alias("closing"), F.max_by("cost", "chunk").alias("cost"),
        F.sum("gain_cents").alias("gain_cents")).where("opening > 0 OR bought > 0 OR sold > 0")
