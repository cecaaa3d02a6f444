"""Data-quality checks and bronze profiling.

Every check is one aggregate pass per table. Only the small reports (one row
per table or per rule) ever reach the driver, and only where a run has to
decide whether to fail.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.plans import silver as SV
from ledgerlake.sources.bronze import (
    BRONZE_FILES,
    BRONZE_TABLES,
    read_bronze,
    read_bronze_table,
    read_table,
    table_path,
)
from ledgerlake.session import ensure_utc

log = logging.getLogger(__name__)

CHECK_REPORT = T.StructType([
    T.StructField("table_name", S.STR), T.StructField("check_name", S.STR),
    T.StructField("column_name", S.STR), T.StructField("failures", S.LONG),
    T.StructField("status", S.STR),
])


def _status(failures: str = "failures"):
    return F.when(F.col(failures) == 0, "PASS").otherwise("FAIL")


# -- column checks (not null / unique / accepted values) --------------------

def not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column with the number of NULL rows, from one pass over ``df``."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("failures"))
        for c in columns])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
                          "r.column_name", "r.failures")


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` that occur two or more times."""
    dup = (df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("n") > 1).cast("long").alias("failures")))
    return dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
                      F.lit(column).alias("column_name"), "failures")


def values_outside(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
    """Distinct non-null values of ``column`` outside ``allowed``.

    ``allowed`` is a list of literals or a one-column DataFrame of the accepted
    values (compared as exact text, with an anti-join).
    """
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    if isinstance(allowed, DataFrame):
        ok = allowed.select(F.col(allowed.columns[0]).alias("v")).distinct()
        bad = values.join(ok, "v", "left_anti")
    else:
        bad = values.filter(~F.col("v").isin(list(allowed)))
    return bad.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit("accepted_values").alias("check_name"),
        F.lit(column).alias("column_name"), "failures")


def column_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The thirty declared column checks over the eight warehouse tables."""
    st, sp = tables["silver_trades"], tables["silver_positions"]
    sa, sm = tables["silver_accounts"], tables["silver_market_prices"]
    parts = [
        not_null_counts(st, "silver_trades",
                        ["trade_id", "account_id", "ticker", "trade_type", "price", "traded_at"]),
        duplicate_values(st, "silver_trades", "trade_id"),
        values_outside(st, "silver_trades", "ticker", sm.select("ticker")),
        values_outside(st, "silver_trades", "trade_type", ["BUY", "SELL"]),
        not_null_counts(sp, "silver_positions",
                        ["position_id", "account_id", "ticker", "shares_held", "avg_buy_price"]),
        not_null_counts(sa, "silver_accounts", ["account_id", "email"]),
        duplicate_values(sa, "silver_accounts", "account_id"),
        duplicate_values(sa, "silver_accounts", "email"),
        not_null_counts(sm, "silver_market_prices", ["ticker", "close_price", "fetched_at"]),
        not_null_counts(tables["gold_portfolio_summary"], "gold_portfolio_summary",
                        ["account_id", "ticker", "current_price"]),
        not_null_counts(tables["gold_trading_activity"], "gold_trading_activity",
                        ["account_id", "ticker"]),
        not_null_counts(tables["gold_price_analytics"], "gold_price_analytics",
                        ["ticker", "price_date"]),
        not_null_counts(tables["gold_account_performance"], "gold_account_performance",
                        ["account_id"]),
        duplicate_values(tables["gold_account_performance"], "gold_account_performance",
                         "account_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", "column_name", "failures",
                      _status().alias("status"))


# -- source constraints -----------------------------------------------------

def _rule_rows(df: DataFrame, table: str, rules: dict) -> DataFrame:
    agg = df.agg(*[F.count_if(pred).cast("long").alias(name) for name, pred in rules.items()])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in rules])).alias("r"))
    return stacked.select(F.lit(table).alias("table_name"), "r.rule", "r.failures")


def source_constraint_checks(trades: DataFrame, positions: DataFrame,
                             accounts: DataFrame) -> DataFrame:
    """Row rules of the source database, counted over the silver tables."""
    side = F.col("trade_type")

    def required(cols):
        return {f"required_{c}": F.col(c).isNull() for c in cols}

    t = _rule_rows(trades, "silver_trades", {
        "valid_side": side.isNotNull() & ~side.isin("BUY", "SELL"),
        "positive_quantity": F.col("quantity") <= 0,
        **required(["account_id", "ticker", "trade_type", "quantity", "price", "traded_at"]),
    })
    p = _rule_rows(positions, "silver_positions",
                   required(["account_id", "ticker", "last_updated"]))
    a = _rule_rows(accounts, "silver_accounts",
                   required(["owner_name", "email", "balance", "created_at"]))
    out = t.unionByName(p).unionByName(a)
    return out.select("table_name", "rule", "failures", _status().alias("status"))


def _duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    keep = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        keep = keep & F.col(k).isNotNull()
    present = df.filter(keep)
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.count_if(F.col("n") > 1).cast("long").alias("failures")))


def _orphans(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows whose non-null account_id is no account.

    Rows are counted per account first (map-side combined), so a hot account
    reaches the anti-join as one row, not as all of its rows.
    """
    ids = accounts.select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    per_account = (df.select("account_id").filter(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
    return per_account.join(ids, "account_id", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))


def key_constraint_checks(trades: DataFrame, positions: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """Primary keys, unique email, one position per account and ticker, account references."""
    specs = [
        ("trades_pk", "silver_trades", _duplicate_keys(trades, ["trade_id"])),
        ("positions_pk", "silver_positions", _duplicate_keys(positions, ["position_id"])),
        ("accounts_pk", "silver_accounts", _duplicate_keys(accounts, ["account_id"])),
        ("accounts_email_unique", "silver_accounts", _duplicate_keys(accounts, ["email"])),
        ("positions_account_ticker_unique", "silver_positions",
         _duplicate_keys(positions, ["account_id", "ticker"])),
        ("trades_account_fk", "silver_trades", _orphans(trades, accounts)),
        ("positions_account_fk", "silver_positions", _orphans(positions, accounts)),
    ]
    out = None
    for name, table, df in specs:
        row = df.select(F.lit(name).alias("constraint_name"), F.lit(table).alias("table_name"),
                        "failures")
        out = row if out is None else out.unionByName(row)
    return out.select("constraint_name", "table_name", "failures", _status().alias("status"))


# -- bronze gate and profiles -----------------------------------------------

VALIDATION = T.StructType([
    T.StructField("table_name", S.STR), T.StructField("row_count", S.LONG),
    T.StructField("last_ingested_at", S.TS), T.StructField("age_seconds", S.LONG),
    T.StructField("health", S.STR), T.StructField("freshness", S.STR),
])


class BronzeEmpty(RuntimeError):
    """A bronze table has no rows, so the run must stop before any refresh."""


def bronze_health(tables: Mapping[str, DataFrame], as_of: datetime,
                  stale_after_seconds: int = 86_400) -> DataFrame:
    """Row count, newest ingest, age and health per bronze table (one pass each)."""
    as_of_us = int(as_of.astimezone(timezone.utc).timestamp() * 1_000_000)
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count"),
                     F.max("_ingested_at").alias("last_ingested_at")).select(
            F.lit(name).alias("table_name"), "row_count", "last_ingested_at")
        out = row if out is None else out.unionByName(row)
    age_us = (F.lit(as_of_us) - F.unix_micros("last_ingested_at")).cast(T.DecimalType(20, 0))
    age = F.floor(age_us / F.lit(1_000_000)).cast("long")
    empty = F.col("row_count") == 0
    report = out.select("table_name", F.col("row_count").cast("long").alias("row_count"),
                        "last_ingested_at", age.alias("age_seconds"))
    return report.select(
        "*",
        F.when(empty, "EMPTY").otherwise("OK").alias("health"),
        F.when(empty | (F.col("age_seconds") > stale_after_seconds), "STALE")
        .otherwise("FRESH").alias("freshness"),
    )


def validate_bronze(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime,
                    stale_after_seconds: int = 86_400) -> DataFrame:
    """The daily bronze gate.

    Counts all tables first, then raises :class:`BronzeEmpty` if any is empty.
    Stale tables only log a warning. Total rows and the table count are logged as
    run metadata. Returns the (four-row) report as a DataFrame.
    """
    rows = bronze_health(tables, as_of, stale_after_seconds).collect()
    report = spark.createDataFrame(rows, VALIDATION)
    total = sum(r["row_count"] for r in rows)
    log.info("bronze gate: %d tables, %d rows", len(rows), total)
    for r in rows:
        if r["freshness"] == "STALE":
            log.warning("bronze table %s is stale (age %s s)", r["table_name"], r["age_seconds"])
    empty = [r["table_name"] for r in rows if r["health"] == "EMPTY"]
    if empty:
        raise BronzeEmpty(f"empty bronze tables: {', '.join(empty)}")
    return report


PROFILE = T.StructType([
    T.StructField("table_name", S.STR), T.StructField("row_count", S.LONG),
    T.StructField("empty_warning", S.BOOL),
    T.StructField("column_names", T.ArrayType(S.STR)),
    T.StructField("has_lineage", S.BOOL), T.StructField("error", S.STR),
])


def profile_tables(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Row count, empty warning, stored columns and lineage presence per table.

    A table that cannot be read gets its error message and NULL values; the
    others are still profiled. Counting reads no data columns.
    """
    def profile(name: str, path: str):
        try:
            df = read_table(spark, path)
            n = df.count()
            cols = list(df.columns)
            return (name, n, n == 0, cols, all(c in cols for c in S.LINEAGE_COLUMNS), None)
        except Exception as exc:  # a broken table must not stop the others
            return (name, None, None, None, None, f"{type(exc).__name__}: {exc}")

    # The tables are independent: their count jobs run side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(paths))) as pool:
        rows = list(pool.map(lambda item: profile(*item), paths.items()))
    return spark.createDataFrame(rows, PROFILE)


CRITICAL_FIELDS = {
    "trades": ["trade_id", "ticker", "price"],
    "positions": ["position_id", "ticker"],
    "accounts": ["account_id", "email"],
    "market_prices": ["ticker", "close_price"],
}


def critical_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null counts of each table's critical fields; a missing column is flagged."""
    out = None
    for name, df in tables.items():
        fields = CRITICAL_FIELDS[name]
        present = [c for c in fields if c in df.columns]
        exprs = [F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in present]
        agg = df.agg(*exprs) if exprs else df.limit(0).agg(F.count(F.lit(1)).alias("__n"))
        entries = [F.struct(F.lit(c).alias("column_name"),
                            (F.col(c) if c in present else F.lit(None).cast("long")).alias("null_count"),
                            F.lit(c not in present).alias("column_missing"))
                   for c in fields]
        rows = agg.select(F.explode(F.array(*entries)).alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", "r.null_count", "r.column_missing")
        out = rows if out is None else out.unionByName(rows)
    return out


def sample_rows(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """``n`` arbitrary rows per table as JSON, without the broker position columns."""
    out = None
    for name, df in tables.items():
        cols = [c for c in df.columns if c not in S.MESSAGE_ID]
        js = F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        rows = df.limit(n).select(F.lit(name).alias("table_name"), js.alias("row_json"))
        out = rows if out is None else out.unionByName(rows)
    return out


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

GATE_AS_OF = datetime(2026, 6, 1, tzinfo=timezone.utc)


def _bronze_map(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    b = read_bronze(spark, source_dir)
    return {n: b.table(n) for n in BRONZE_TABLES}


def _stored_map(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: read_table(spark, table_path(source_dir, BRONZE_FILES[n])) for n in BRONZE_TABLES}


def bronze_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_bronze(spark, _bronze_map(spark, source_dir), GATE_AS_OF)


def bronze_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return profile_tables(spark, {n: table_path(source_dir, BRONZE_FILES[n]) for n in BRONZE_TABLES})


def bronze_critical_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return critical_nulls(_stored_map(spark, source_dir))


def bronze_sample_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_rows(_bronze_map(spark, source_dir))


def _silver_three(spark: SparkSession, source_dir: str):
    return (SV.silver_trades(read_bronze_table(spark, source_dir, "trades")),
            SV.silver_positions(read_bronze_table(spark, source_dir, "positions")),
            SV.silver_accounts(read_bronze_table(spark, source_dir, "accounts")))


def source_constraint_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_constraint_checks(*_silver_three(spark, source_dir))


def key_constraint_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_constraint_checks(*_silver_three(spark, source_dir))
