"""The position fold for hot keys, split into chunks that run in parallel.

A key with more than ``hot_rows`` trades (a market-making account can hold a
third of all trades) would otherwise pass through one task. Its trades are cut
into time chunks of about ``hot_rows`` rows and folded chunk by chunk in
parallel. Two facts make this exact:

* **Shares** follow the clamped walk ``s = max(s + d, 0)``, whose closed form
  is ``s_n = S_n - min(-s_0, min_j S_j)`` over the prefix sums ``S``. Each
  chunk's opening shares therefore come from a prefix scan over the per-chunk
  sums and minimum prefixes (one small window per key over its chunks).
* **Cost** after a BUY is the rounded weighted mean of the old cost and the
  price, a non-decreasing function of the old cost, so every chunk maps its
  opening cost monotonically to its closing cost. The cost never leaves the
  range of the key's BUY prices (and opening cost). Folding a chunk from both
  ends of that range brackets the true result; when both ends give the same
  closing cost, that cost is exact whatever the chunk was opened with. A BUY
  on zero shares resets the cost to its price, so such chunks always agree.

The first chunk opens with the known opening cost, so it is exact. A BUY
shrinks the cost range by ``shares / (shares + q)``, so a chunk closes its
bracket when the inventory turns over within it. Chunks whose two ends still
differ form runs between closed chunks; each run is folded once more, in
order, from the exact closing cost of the closed chunk before it, and runs
fold in parallel. The whole fold therefore reads each hot trade at most twice,
and is as parallel as the inventory turnover allows: a key whose inventory
only ever grows degrades to one ordered pass, never to more work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ship_package

KEYS = ["account_id", "ticker"]
_DEC = T.DecimalType(38, 0)

_CHUNK_OUT = pa.schema([
    ("account_id", pa.int64()), ("ticker", pa.string()), ("chunk", pa.int64()),
    ("s_out", pa.int64()), ("has_buy", pa.bool_()), ("last_us", pa.int64()),
    ("lo_end", pa.int64()), ("hi_end", pa.int64()),
])
_CHUNK_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("s_out", T.LongType()),
    T.StructField("has_buy", T.BooleanType()), T.StructField("last_us", T.LongType()),
    T.StructField("lo_end", T.LongType()), T.StructField("hi_end", T.LongType()),
])


def _join(left: DataFrame, right: DataFrame, how: str, extra: list[str] | None = None) -> DataFrame:
    """Join on the keys (NULL equal to NULL) and ``extra`` columns, keeping one copy."""
    on = KEYS + (extra or [])
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in KEYS]
    cond += [left[c] == renamed[f"__r_{c}"] for c in extra or []]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{c}" for c in on])


def _mean_step(s: int, c: int, q: int, p: int) -> int:
    total = s + q
    num = s * c + q * p
    if num >= 0:
        return (2 * num + total) // (2 * total)
    return -((2 * -num + total) // (2 * total))


def _fold_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold each (key, chunk) from its opening shares and both cost bounds."""
    out = {f: [] for f in _CHUNK_OUT.names}
    cur = None
    st: dict = {}

    def emit():
        if cur is not None:
            out["account_id"].append(cur[0])
            out["ticker"].append(cur[1])
            out["chunk"].append(cur[2])
            for f in ("s_out", "has_buy", "last_us", "lo_end", "hi_end"):
                out[f].append(st[f])

    names = ("account_id", "ticker", "chunk", "kind", "ts", "qty_units", "price_units",
             "s_in", "have_in", "lo_in", "hi_in")
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in names]
        for acct, tick, chunk, kind, ts, q, p, s_in, have_in, lo, hi in zip(*cols):
            k = (acct, tick, chunk)
            if k != cur:
                emit()
                cur = k
                st = {"s_out": s_in, "have": bool(have_in), "has_buy": False, "last_us": None,
                      "lo_end": lo, "hi_end": hi}
            s = st["s_out"]
            if kind == 1:
                st["has_buy"] = True
                if not st["have"] or s == 0:
                    st["lo_end"] = st["hi_end"] = p
                else:
                    st["lo_end"] = _mean_step(s, st["lo_end"], q, p)
                    st["hi_end"] = _mean_step(s, st["hi_end"], q, p)
                st["s_out"] = s + q
                st["have"] = True
                st["last_us"] = ts
            elif st["have"]:
                st["s_out"] = s - q if s > q else 0
                st["last_us"] = ts
        if len(out["chunk"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(out, schema=_CHUNK_OUT)
            out = {f: [] for f in _CHUNK_OUT.names}
    emit()
    if out["chunk"]:
        yield pa.RecordBatch.from_pydict(out, schema=_CHUNK_OUT)


_RUN_OUT = pa.schema([
    ("account_id", pa.int64()), ("ticker", pa.string()), ("chunk", pa.int64()),
    ("cost_end", pa.int64()),
])
_RUN_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("ticker", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("cost_end", T.LongType()),
])


def _fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry the exact cost through each run of chunks, in chunk order."""
    out = {f: [] for f in _RUN_OUT.names}
    run = chunk_key = None
    cost = s = 0
    have = False

    def emit():
        if chunk_key is not None:
            out["account_id"].append(chunk_key[0])
            out["ticker"].append(chunk_key[1])
            out["chunk"].append(chunk_key[2])
            out["cost_end"].append(cost)

    names = ("account_id", "ticker", "run", "chunk", "kind", "qty_units", "price_units",
             "s_in", "have_in", "run_cost")
    for batch in batches:
        cols = [batch.column(n).to_pylist() for n in names]
        for acct, tick, r, chunk, kind, q, p, s_in, have_in, run_cost in zip(*cols):
            if (acct, tick, r) != run:
                emit()
                run, chunk_key, cost = (acct, tick, r), (acct, tick, chunk), run_cost
                s, have = s_in, bool(have_in)
            elif (acct, tick, chunk) != chunk_key:
                emit()
                chunk_key = (acct, tick, chunk)
                s, have = s_in, bool(have_in)
            if kind == 1:
                cost = p if not have or s == 0 else _mean_step(s, cost, q, p)
                s, have = s + q, True
            elif have:
                s = s - q if s > q else 0
        if len(out["chunk"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(out, schema=_RUN_OUT)
            out = {f: [] for f in _RUN_OUT.names}
    emit()
    if out["chunk"]:
        yield pa.RecordBatch.from_pydict(out, schema=_RUN_OUT)


def _with_inputs(folded: DataFrame, inputs: DataFrame) -> DataFrame:
    """Attach the cost bounds each chunk was folded from."""
    return _join(folded, inputs, "inner", ["chunk"])


def _by_key(df: DataFrame, partitions: int | None, *cols: str) -> DataFrame:
    return df.repartition(partitions, *cols) if partitions else df.repartition(*cols)


def _chunk_pass(rows: DataFrame, partitions: int | None) -> DataFrame:
    ship_package(rows.sparkSession)
    ordered = (_by_key(rows, partitions, *KEYS, "chunk")
               .sortWithinPartitions(*KEYS, "chunk", "ts", "trade_id"))
    return ordered.mapInArrow(_fold_chunks, _CHUNK_SCHEMA)


def key_stats(events: DataFrame, opening: DataFrame | None, hot_rows: int = 1) -> DataFrame:
    """Per key: time span, chunk count, opening state and the cost range of its BUYs.

    ``events``: ``account_id, ticker, kind (1 BUY, 2 SELL), ts, trade_id,
    qty_units, price_units``. ``opening``: ``account_id, ticker, has_holding,
    shares_units, cost_units, last_us, mark_ts, mark_id`` or None.
    """
    buy = F.col("kind") == 1
    stats = events.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("t0"), F.max("ts").alias("t1"),
        F.min(F.when(buy, F.col("price_units"))).alias("p_lo"),
        F.max(F.when(buy, F.col("price_units"))).alias("p_hi"))
    if opening is not None:
        stats = _join(stats, opening.select(*KEYS, "has_holding", "shares_units", "cost_units",
                                            "last_us", "mark_ts", "mark_id"), "left")
    else:
        stats = stats.select("*", F.lit(None).cast("boolean").alias("has_holding"),
                             F.lit(None).cast("long").alias("shares_units"),
                             F.lit(None).cast("long").alias("cost_units"),
                             F.lit(None).cast("long").alias("last_us"),
                             F.lit(None).cast("long").alias("mark_ts"),
                             F.lit(None).cast("long").alias("mark_id"))
    have0 = F.coalesce(F.col("has_holding"), F.lit(False))
    open_cost = F.when(have0, F.col("cost_units"))
    stats = stats.select(
        *KEYS, "t0", "t1", "last_us", "mark_ts", "mark_id",
        F.ceil(F.col("n") / F.lit(hot_rows)).cast("long").alias("n_chunks"),
        F.when(have0, F.coalesce(F.col("shares_units"), F.lit(0))).otherwise(F.lit(0))
        .cast(_DEC).alias("s0"),
        have0.alias("have0"), open_cost.alias("c0"),
        F.least(F.col("p_lo"), open_cost).alias("c_lo"),
        F.greatest(F.col("p_hi"), open_cost).alias("c_hi"),
    ).checkpoint(eager=True)
    return stats



def resolve_chunks(ev: DataFrame, stats: DataFrame, partitions: int | None):
    """Exact closing state of every (key, chunk) of ``ev`` (events with a ``chunk``).

    Returns ``(chunks, scan)``: per chunk the closing shares, whether it holds a
    BUY, the last holding update and the exact closing cost (``lo_end``); and
    per chunk its opening shares, holding flag and last event.
    """
    buy = F.col("kind") == 1
    # Per-chunk share sums and minimum prefixes (one window per chunk).
    d = F.when(buy, F.col("qty_units")).otherwise(-F.col("qty_units")).cast(_DEC)
    within = Window.partitionBy(*KEYS, "chunk").orderBy("ts", "trade_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = (ev.withColumn("d", d).withColumn("pre", F.sum("d").over(within))
            .groupBy(*KEYS, "chunk").agg(
                F.sum("d").alias("D"), F.least(F.lit(0).cast(_DEC), F.min("pre")).alias("m"),
                F.count_if(buy).alias("n_buys"),
                F.max(F.struct("ts", "trade_id")).alias("last_ev")))

    # Opening shares and holding flag of every chunk: scans over the key's chunks.
    before = Window.partitionBy(*KEYS).orderBy("chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scan = _join(sums, stats.select(*KEYS, "s0", "have0", "c_lo", "c_hi"), "inner")
    scan = scan.withColumn("O", F.coalesce(F.sum("D").over(before), F.lit(0).cast(_DEC)))
    scan = scan.withColumn("A", F.col("O") + F.col("m"))
    scan = scan.select(
        *KEYS, "chunk", "last_ev", "c_lo", "c_hi",
        (F.col("O") - F.least(-F.col("s0"), F.min("A").over(before))).cast("long").alias("s_in"),
        (F.col("have0") | (F.coalesce(F.sum("n_buys").over(before), F.lit(0)) > 0)).alias("have_in"),
    ).checkpoint(eager=True)

    rows = _join(ev, scan.select(*KEYS, "chunk", "s_in", "have_in"), "inner", ["chunk"]) \
        .checkpoint(eager=True)  # the trades, read by both passes from here

    # First pass: every chunk folds from the key's cost range, except the first,
    # which opens with the known opening cost.
    first = F.col("chunk") == F.min("chunk").over(Window.partitionBy(*KEYS))
    exact_open = first & F.col("have0")
    inputs = _join(scan.select(*KEYS, "chunk"), stats.select(*KEYS, "have0", "c0", "c_lo", "c_hi"),
                   "inner").select(
        *KEYS, "chunk",
        F.when(exact_open, F.col("c0")).otherwise(F.col("c_lo")).alias("lo_in"),
        F.when(exact_open, F.col("c0")).otherwise(F.col("c_hi")).alias("hi_in"))
    chunks = _with_inputs(_chunk_pass(_join(rows, inputs, "inner", ["chunk"]), partitions), inputs)
    chunks = chunks.checkpoint(eager=True)

    # Runs of consecutive open chunks (two ends still differ) fold once more in
    # order, starting from the exact closing cost of the converged chunk before
    # the run. Runs are independent of each other, so they fold in parallel too.
    by_chunk = Window.partitionBy(*KEYS).orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    closed = F.col("lo_end") == F.col("hi_end")
    chunks = chunks.withColumn("run", F.sum(closed.cast("long")).over(by_chunk))
    run_start = chunks.filter(closed).select(*KEYS, "run", F.col("lo_end").alias("run_cost"))
    open_chunks = chunks.filter(~closed).select(*KEYS, "chunk", "run", "lo_in")
    runs = _join(open_chunks, run_start, "left", ["run"]).select(
        *KEYS, "chunk", "run", F.coalesce(F.col("run_cost"), F.col("lo_in")).alias("run_cost"))
    runs = runs.checkpoint(eager=True)
    if not runs.isEmpty():
        refold = (_join(rows, runs, "inner", ["chunk"])
                  .transform(lambda d: _by_key(d, partitions, *KEYS, "run"))
                  .sortWithinPartitions(*KEYS, "run", "chunk", "ts", "trade_id")
                  .mapInArrow(_fold_runs, _RUN_SCHEMA))
        exact = refold.select(*KEYS, "chunk", F.col("cost_end").alias("__exact"))
        chunks = (_join(chunks, exact, "left", ["chunk"])
                  .withColumn("lo_end", F.coalesce(F.col("__exact"), F.col("lo_end")))
                  .withColumn("hi_end", F.coalesce(F.col("__exact"), F.col("hi_end")))
                  .drop("__exact", "run"))
    chunks = chunks.checkpoint(eager=True)

    return chunks, scan


def _in_chunks(events: DataFrame, stats: DataFrame) -> DataFrame:
    """The events with the time ``chunk`` of their key."""
    span = (F.col("t1") - F.col("t0") + 1).cast(_DEC)
    chunk = F.floor((F.col("ts") - F.col("t0")).cast(_DEC) * F.col("n_chunks") / span).cast("long")
    # One row per hot key (at most trades / hot_rows rows): broadcast, so the
    # hot trades are tagged with their chunk without shuffling on the key.
    return _join(events, F.broadcast(stats.select(*KEYS, "t0", "t1", "n_chunks")), "inner") \
        .withColumn("chunk", chunk).drop("t0", "t1", "n_chunks")


def with_opening_states(events: DataFrame, hot_rows: int, partitions: int | None) -> DataFrame:
    """The events of hot keys with their ``chunk`` and the holding just before it.

    ``s_in`` and ``c_in`` are its shares and cost in units, ``have_in`` says whether there was one.
    """
    stats = key_stats(events, None, hot_rows)
    tagged = _in_chunks(events, stats)
    chunks, scan = resolve_chunks(tagged, stats, partitions)
    before = Window.partitionBy(*KEYS).orderBy("chunk")
    costs = chunks.select(*KEYS, "chunk", F.lag("lo_end").over(before).alias("c_in"))
    opening = _join(scan.select(*KEYS, "chunk", "s_in", "have_in"), costs, "inner", ["chunk"])
    # One row per chunk, so at most two for each hot_rows trades.
    return _join(tagged, F.broadcast(opening), "inner", ["chunk"])


def fold_hot_keys(events: DataFrame, opening: DataFrame | None, hot_rows: int,
                  partitions: int | None) -> DataFrame:
    """Fold the trade events of hot keys; returns one state row per key.

    ``events`` (see :func:`key_stats`) come already without trades at or
    before a key's mark.
    """
    stats = key_stats(events, opening, hot_rows)
    chunks, scan = resolve_chunks(_in_chunks(events, stats), stats, partitions)
    last = Window.partitionBy(*KEYS)
    resolved = chunks.select(
        *KEYS, F.max_by("lo_end", "chunk").over(last).alias("final_cost")).distinct()
    last_chunk = chunks.groupBy(*KEYS).agg(
        F.max_by("s_out", "chunk").alias("s_final"), F.max("has_buy").alias("any_buy"),
        F.max("last_us").alias("chunk_last"))
    marks = scan.groupBy(*KEYS).agg(F.max("last_ev").alias("last_ev"))
    final = _join(_join(_join(last_chunk, marks, "inner"), resolved, "inner"),
                  stats.select(*KEYS, "have0", "last_us"), "inner")
    holding = F.col("have0") | F.col("any_buy")
    folded = final.select(
        *KEYS, holding.alias("has_holding"),
        F.when(holding, F.col("s_final")).alias("shares_units"),
        F.when(holding, F.col("final_cost")).alias("cost_units"),
        F.when(holding, F.coalesce(F.col("chunk_last"), F.col("last_us"))).alias("last_updated_us"),
        F.col("last_ev.ts").alias("mark_ts"), F.col("last_ev.trade_id").alias("mark_id"),
    )
    if opening is None:
        return folded
    untouched = _join(opening, folded.select(*KEYS), "left_anti").select(
        *KEYS, "has_holding",
        F.when(F.col("has_holding"), F.col("shares_units")).alias("shares_units"),
        F.when(F.col("has_holding"), F.col("cost_units")).alias("cost_units"),
        F.when(F.col("has_holding"), F.col("last_us")).alias("last_updated_us"),
        "mark_ts", "mark_id")
    return folded.unionByName(untouched)


DAY_US = 86_400_000_000


def daily_states(events: DataFrame, partitions: int | None) -> DataFrame:
    """Closing holding of every (key, UTC day) on which the key traded.

    The days are the chunks, so each day's closing cost is exact and days fold
    in parallel wherever the inventory turned over (see :func:`resolve_chunks`).
    """
    stats = key_stats(events, None)
    ev = events.withColumn("chunk", F.floor(F.col("ts") / F.lit(DAY_US)).cast("long"))
    chunks, scan = resolve_chunks(ev, stats, partitions)
    j = _join(chunks, scan.select(*KEYS, "chunk", "have_in"), "inner", ["chunk"])
    holding = F.col("have_in") | F.col("has_buy")
    return j.select(
        *KEYS, F.date_from_unix_date(F.col("chunk").cast("int")).alias("day"),
        holding.alias("has_holding"),
        F.when(holding, F.col("s_out")).alias("shares_units"),
        F.when(holding, F.col("lo_end")).alias("cost_units"),
    )
