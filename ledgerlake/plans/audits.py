"""Audits of the raw layers: duplication, lateness, storage partitions, change
ops, decimal text, ignored corrections and the unread broker backlog.

All of them are grouped aggregates with map-side partial aggregation; those
that need per-message facts aggregate twice (first per message, then per
table), so no step shuffles more than the message key and a few counters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.functions import from_iso, money, parse_price
from ledgerlake.plans import silver as SV
from ledgerlake.sources.bronze import BRONZE_TABLES, read_bronze, read_bronze_table, read_messages


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def partition_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per storage partition: ingest day (none for accounts), and ticker for prices."""
    frames = []
    for name, df in tables.items():
        day = F.lit(None).cast("date") if name == "accounts" else F.to_date("_ingested_at")
        ticker = F.col("ticker") if name == "market_prices" else F.lit("")
        frames.append(df.select(F.lit(name).alias("table_name"), day.alias("ingested_day"),
                                ticker.alias("ticker"))
                      .groupBy("table_name", "ingested_day", "ticker")
                      .agg(F.count(F.lit(1)).alias("rows")))
    counts = _union(frames)
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return counts.select("table_name", "ingested_day", "ticker",
                         F.col("rows").cast("long").alias("rows"),
                         (F.col("rows") / total).cast("double").alias("share"))


def cdc_op_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct messages and ingest range per table and change op."""
    frames = []
    for name, df in tables.items():
        per_msg = df.groupBy("_cdc_op", *S.MESSAGE_ID).agg(
            F.count(F.lit(1)).alias("n"), F.min("_ingested_at").alias("lo"),
            F.max("_ingested_at").alias("hi"))
        frames.append(per_msg.groupBy("_cdc_op").agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("messages"),
            F.min("lo").alias("first_ingested_at"), F.max("hi").alias("last_ingested_at"),
        ).select(F.lit(name).alias("table_name"), F.col("_cdc_op").alias("cdc_op"),
                 "rows", "messages", "first_ingested_at", "last_ingested_at"))
    return _union(frames)


def redelivery_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated rows and redelivered messages per table.

    Rows equal in ``_ingested_at`` and message position are copies of one
    another, so whole-row distinctness is decided on those four columns and the
    payload never has to be shuffled.
    """
    frames = []
    for name, df in tables.items():
        per_copy = df.groupBy(*S.MESSAGE_ID, "_ingested_at").agg(F.count(F.lit(1)).alias("n"))
        per_msg = per_copy.groupBy(*S.MESSAGE_ID).agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("stamps"))
        frames.append(per_msg.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("messages"),
            F.coalesce(F.sum("stamps"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.count_if(F.col("stamps") >= 2).cast("long").alias("redelivered_messages"),
        ).select(F.lit(name).alias("table_name"), "row_count", "messages",
                 (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
                 "redelivered_messages",
                 (F.col("row_count") - F.col("messages")).alias("extra_rows")))
    return _union(frames)


EVENT_TIME = {
    "trades": ("traded_at", "micros"),
    "positions": ("last_updated", "micros"),
    "accounts": ("created_at", "micros"),
    "market_prices": ("fetched_at", "iso"),
}


def late_arrivals(tables: Mapping[str, DataFrame], late_after_seconds: int = 3600) -> DataFrame:
    """Ingest lag against event time per table and UTC event date (snapshots left out)."""
    frames = []
    for name, df in tables.items():
        col, kind = EVENT_TIME[name]
        event_us = F.col(col) if kind == "micros" else F.unix_micros(from_iso(col))
        rows = df.filter(F.col(col).isNotNull())
        if "_cdc_op" in df.columns:
            rows = rows.filter(F.col("_cdc_op").isNull() | (F.col("_cdc_op") != "r"))
        lagged = rows.select(
            F.to_date(F.timestamp_micros(event_us)).alias("event_date"),
            (F.unix_micros("_ingested_at") - event_us).alias("lag"))
        frames.append(lagged.groupBy("event_date").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.col("lag") > late_after_seconds * 1_000_000).cast("long").alias("late_rows"),
            F.floor(F.max("lag").cast(T.DecimalType(20, 0)) / F.lit(1_000_000)).cast("long")
            .alias("max_lag_seconds"),
            F.count_if(F.col("lag") < 0).cast("long").alias("negative_lag_rows"),
        ).select(F.lit(name).alias("table_name"), "event_date", "rows", "late_rows",
                 "max_lag_seconds", "negative_lag_rows"))
    return _union(frames)


# Decimal text columns and the (integer digits, fraction digits) their typed
# silver column can hold.
DECIMAL_TEXT = {
    "trades": {"price": (14, 4)},
    "positions": {"shares_held": (14, 4), "avg_buy_price": (14, 4)},
    "accounts": {"balance": (16, 2)},
    "market_prices": {"open_price": (14, 4), "high_price": (14, 4),
                      "low_price": (14, 4), "close_price": (14, 4)},
}
_VALID_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def decimal_text_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Decimal text that the typed tables could not hold, per table and column.

    One aggregate pass per table covers all of its decimal columns.
    """
    frames = []
    for name, df in tables.items():
        aggs, entries = [], []
        for col, (int_digits, frac_digits) in DECIMAL_TEXT[name].items():
            c = F.col(col)
            valid = c.rlike(_VALID_DECIMAL)
            whole_part = F.regexp_extract(c, r"^-?0*([0-9]*)", 1)
            frac_part = F.regexp_extract(c, r"\.([0-9]+)$", 1)
            aggs += [F.count(c).cast("long").alias(f"{col}__non_null"),
                     F.count_if(c.isNotNull() & ~valid).cast("long").alias(f"{col}__invalid"),
                     F.count_if(valid & (F.length(frac_part) > frac_digits)).cast("long")
                     .alias(f"{col}__too_precise"),
                     F.count_if(valid & (F.length(whole_part) > int_digits)).cast("long")
                     .alias(f"{col}__too_large")]
            entries.append(F.struct(F.lit(col).alias("column_name"),
                                    *[F.col(f"{col}__{m}").alias(m) for m in
                                      ("non_null", "invalid", "too_precise", "too_large")]))
        frames.append(df.agg(*aggs).select(F.explode(F.array(*entries)).alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", "r.non_null", "r.invalid",
            "r.too_precise", "r.too_large"))
    return _union(frames)


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def ignored_trade_corrections(bronze_trades: DataFrame) -> DataFrame:
    """Trade versions that cleaning ignores and whose values differ from the kept one.

    One shuffle on ``trade_id``: a window carries the kept (first-arrival)
    values to every version of the trade, and the aggregate after it reuses the
    same partitioning.
    """
    eligible = SV.live_trade_rows(bronze_trades)
    by_trade = Window.partitionBy("trade_id").orderBy(*SV.first_arrival())
    whole = by_trade.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    value_cols = ["account_id", "ticker", "trade_type", "quantity", "price", "traded_at"]
    kept = eligible.select("*", *[F.first(c).over(whole).alias(f"__k_{c}") for c in value_cols])
    same = None
    for c in value_cols:
        cond = _same(F.col(c), F.col(f"__k_{c}"))
        same = cond if same is None else same & cond
    differing = kept.filter(~same)
    latest = F.struct(F.col("_ingested_at"), F.col("_kafka_partition"), F.col("_kafka_offset"))
    agg = differing.groupBy("trade_id").agg(
        F.first("__k_quantity").alias("kept_quantity"),
        F.first("__k_price").alias("kept_price"),
        F.max_by(F.struct(F.col("quantity"), F.col("price")), latest).alias("__last"),
        F.count_distinct(F.col("_ingested_at"), *[F.col(c) for c in S.MESSAGE_ID])
        .alias("differing_versions"),
    )
    return agg.select(
        "trade_id", F.col("kept_quantity").cast("long"),
        parse_price("kept_price").alias("kept_price"),
        F.col("__last.quantity").cast("long").alias("last_quantity"),
        parse_price(F.col("__last.price")).alias("last_price"),
        F.col("differing_versions").cast("long"),
    )


def backlog_summary(messages: DataFrame) -> DataFrame:
    """Offset range, messages, tombstones and double reads per topic and partition."""
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("value").isNull().cast("int")).alias("tomb"),
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").cast("long").alias("min_offset"),
        F.max("offset").cast("long").alias("max_offset"),
        F.count(F.lit(1)).cast("long").alias("messages"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("read_twice"),
        F.sum("tomb").cast("long").alias("tombstones"),
        F.min("lo").alias("first_timestamp"), F.max("hi").alias("last_timestamp"),
    )


def daily_active_accounts(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC trade date: HyperLogLog++ estimate of distinct accounts, and exact trades.

    The sketch is mergeable, so each map task pre-aggregates its rows; the
    relative standard error is ``relative_error`` (1% by default, so a 5%
    bound holds with a wide margin).
    """
    rows = trades.filter(F.col("account_id").isNotNull() & F.col("traded_at").isNotNull())
    return rows.groupBy(F.to_date("traded_at").alias("trade_date")).agg(
        F.approx_count_distinct("account_id", relative_error).cast("double").alias("approx_accounts"),
        F.count(F.lit(1)).cast("long").alias("trades"),
    )


def trade_value_percentiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile trade value per ticker (rank error <= n/accuracy).

    ``percentile_approx`` keeps a mergeable quantile summary per map task, so a
    hot ticker is summarised before the shuffle; below ``accuracy`` values per
    group the summary holds every value and the answer is exact.
    """
    value = money(F.col("quantity") * F.col("price"))
    rows = trades.filter(F.col("quantity").isNotNull() & F.col("price").isNotNull())
    agg = rows.withColumn("v", value).groupBy("ticker").agg(
        F.count(F.lit(1)).cast("long").alias("trades"),
        F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select("ticker", "trades",
                      *[F.col("p")[i].cast(S.MONEY).alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def ingest_history(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each write to the bronze tables: time, operation, files and rows added.

    The ingest stamps one ``_ingested_at`` per flush, so a write is a distinct
    ingest time; its files are the distinct data files holding those rows
    (read from the scan's ``_metadata``). Bronze is append-only, so every
    write is an ``append``.
    """
    frames = []
    for name, df in tables.items():
        frames.append(df.select("_ingested_at", F.col("_metadata.file_path").alias("f"))
                      .groupBy("_ingested_at").agg(
                          F.count_distinct("f").cast("long").alias("files_added"),
                          F.count(F.lit(1)).cast("long").alias("rows_added"))
                      .select(F.lit(name).alias("table_name"),
                              F.col("_ingested_at").alias("written_at"),
                              F.lit("append").alias("operation"), "files_added", "rows_added"))
    return _union(frames)


def recent_writes(history: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recent writes of each table."""
    w = Window.partitionBy("table_name").orderBy(F.col("written_at").desc())
    return (history.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n)
            .drop("__rn"))


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def ingest_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_history(_bronze_map(spark, source_dir))


def recent_ingest_writes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return recent_writes(ingest_history(_bronze_map(spark, source_dir)))


def _bronze_map(spark: SparkSession, source_dir: str, names=BRONZE_TABLES) -> dict[str, DataFrame]:
    b = read_bronze(spark, source_dir)
    return {n: b.table(n) for n in names}


def bronze_partition_sizes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return partition_sizes(_bronze_map(spark, source_dir))


def cdc_op_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cdc_op_profile(_bronze_map(spark, source_dir, ("trades", "positions", "accounts")))


def redelivery_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return redelivery_report(_bronze_map(spark, source_dir))


def late_arrival_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals(_bronze_map(spark, source_dir))


def decimal_text_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return decimal_text_audit(_bronze_map(spark, source_dir))


def ignored_trade_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ignored_trade_corrections(read_bronze_table(spark, source_dir, "trades"))


def backlog_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return backlog_summary(read_messages(spark, source_dir))


def approx_daily_active_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_accounts(SV.silver_trades(read_bronze_table(spark, source_dir, "trades")))


def trade_value_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return trade_value_percentiles(SV.silver_trades(read_bronze_table(spark, source_dir, "trades")))
