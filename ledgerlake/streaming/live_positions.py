"""Live position keeping: update holdings as trade changes stream in.

The stream of bronze trade rows is processed per micro-batch with
``foreachBatch``:

1. the batch is cleaned like silver trades (first arrival per ``trade_id``,
   snapshot, delete and op-less rows dropped) and trades already applied in
   an earlier batch are removed with an anti-join on the applied-id table
   (it lists every cleaned trade, so that a correction never replaces a first
   arrival that changed no holding),
   which is partitioned by id range so a batch reads only the ranges it
   touches (new trades carry new ids, corrections a few old ones);
2. the stored state of the touched (account, ticker) keys is read (one
   bucket folder per key group) and the batch's trades are folded onto it in
   ``(traded_at, trade_id)`` order; a trade at or before a key's mark (its
   last applied trade) is skipped, so redeliveries change nothing;
3. the new states are upserted into the state table and the applied ids
   appended.

Every write is keyed and idempotent, and the marks make a re-run of a batch
after a failure apply nothing twice. State never expires: a position lives
until it is sold out, and a sold-out key keeps its mark. The stream's own
checkpoint records which input has been processed, so a restart continues
where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.operators.ledger import eligible_trades, fold_state
from ledgerlake.operators.upsert import read_keyed, table_exists, upsert
from ledgerlake.plans import silver as SV
from ledgerlake.session import ensure_utc, run_dir
from ledgerlake.sources.bronze import BRONZE_FILES, stream_path

KEYS = ["account_id", "ticker"]
HOLDING_COLUMNS = ["account_id", "ticker", "shares_held", "avg_buy_price", "last_updated"]


def trade_stream(spark: SparkSession, path: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze trade rows as a file stream (declared schema)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(S.BRONZE_TRADES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


ID_RANGE = 1_000_000  # trade ids per applied-id partition
MAX_PRUNED_RANGES = 10_000


def _id_range(c="trade_id"):
    return F.floor(F.col(c) / F.lit(ID_RANGE)).cast("long").alias("id_range")


def apply_trade_batch(spark: SparkSession, batch: DataFrame, state_path: str, ids_path: str,
                      buckets: int = 16) -> None:
    """Fold one batch of bronze trade rows onto the stored position state."""
    trades = SV.silver_trades(batch).withColumn("id_range", _id_range())
    if table_exists(spark, ids_path):
        # Only the id ranges this batch touches are read (partition pruning);
        # a batch touching more than MAX_PRUNED_RANGES ranges reads them all.
        touched = [r[0] for r in trades.select("id_range").distinct()
                   .limit(MAX_PRUNED_RANGES + 1).collect()]
        applied = spark.read.parquet(ids_path)
        if len(touched) <= MAX_PRUNED_RANGES:
            applied = applied.filter(F.col("id_range").isin(touched))
        trades = trades.join(applied.select("trade_id", "id_range"), ["trade_id", "id_range"],
                             "left_anti")
    trades = trades.checkpoint(eager=True)
    if trades.isEmpty():
        return
    eligible = eligible_trades(trades.drop("id_range"))
    if not eligible.isEmpty():
        opening = None
        if table_exists(spark, state_path):
            stored = read_keyed(spark, state_path)
            keys = eligible.select(*KEYS).distinct()
            opening = stored.join(keys, [stored[k].eqNullSafe(keys[k]) for k in KEYS], "left_semi")
        state = fold_state(eligible, opening)
        upsert(spark, state_path, state, KEYS, [], buckets, prefer_stored_on_tie=False)
    trades.select("trade_id", "id_range").write.mode("append").partitionBy("id_range") \
        .parquet(ids_path)


def start_live_positions(spark: SparkSession, trades: DataFrame, root: str,
                         trigger: dict | None = None, buckets: int = 16):
    """Start the position keeper over the bronze trade stream ``trades``."""
    state_path, ids_path = f"{root}/position_state", f"{root}/applied_trades"

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_trade_batch(spark, batch, state_path, ids_path, buckets)

    return (trades.writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", f"{root}/_checkpoints/live_positions")
            .queryName("live_positions")
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_holdings(spark: SparkSession, root: str) -> DataFrame:
    """The current holdings (keys that hold or held a position)."""
    state = read_keyed(spark, f"{root}/position_state")
    return state.filter(F.col("has_holding")).select(*HOLDING_COLUMNS)


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def live_positions_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = run_dir(spark, "live_positions")
    q = start_live_positions(spark, trade_stream(spark, stream_path(source_dir, BRONZE_FILES["trades"])), root,
                             trigger={"availableNow": True})
    q.awaitTermination()
    return read_holdings(spark, root)
