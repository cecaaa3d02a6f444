"""Warehouse runs: the hourly full refresh and the daily run.

The refresh writes the four silver tables side by side, reads them back, builds
the four gold tables from the silver tables *as written* and writes those. All
eight then replace the tables of the last refresh together, and the thirty
column checks run over them. Writing each layer cuts the lineage: gold never
recomputes the silver deduplication, and a lost executor only repeats the current
table's stage. A refresh that fails before all are written changes nothing.

A failing check fails the run (:class:`ChecksFailed`) after every table has
been written, so the tables stay available for inspection.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake import schemas as S
from ledgerlake.plans import gold, quality
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import replacing
from ledgerlake.session import warehouse_root
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze

log = logging.getLogger(__name__)

SILVER_TABLES = ("silver_trades", "silver_positions", "silver_accounts", "silver_market_prices")
GOLD_TABLES = ("gold_portfolio_summary", "gold_trading_activity", "gold_price_analytics",
               "gold_account_performance")
WAREHOUSE_TABLES = SILVER_TABLES + GOLD_TABLES


class ChecksFailed(RuntimeError):
    """One or more column checks failed; the tables were written regardless."""

    def __init__(self, failed: list):
        super().__init__(f"{len(failed)} column checks failed: "
                         + ", ".join(f"{r['table_name']}.{r['column_name']} {r['check_name']}"
                                     for r in failed))
        self.failed = failed


@dataclass
class RefreshResult:
    tables: dict[str, DataFrame]
    counts: DataFrame
    checks: DataFrame
    failed: list


def _write(df: DataFrame, path: str) -> int:
    """Write the table; returns its row count, observed during the write."""
    seen = Observation(f"rows:{path}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"])


def build_warehouse(spark: SparkSession, bronze: Bronze, warehouse_dir: str):
    """Replace the eight tables below ``warehouse_dir``: silver, then gold from the written silver.

    Returns the stored tables (read back) and their row counts, which are
    observed while writing, so no table is read again just to count it.
    """
    silver = {
        "silver_trades": SV.silver_trades(bronze.trades),
        "silver_positions": SV.silver_positions(bronze.positions),
        "silver_accounts": SV.silver_accounts(bronze.accounts),
        "silver_market_prices": SV.silver_market_prices(bronze.market_prices),
    }
    counts: dict[str, int] = {}

    def persist_all(frames: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
        # Tables of one layer are independent: their write jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            done = {n: pool.submit(_write, df, f"{root}/{n}") for n, df in frames.items()}
            counts.update({n: job.result() for n, job in done.items()})
        return {n: spark.read.parquet(f"{root}/{n}") for n in frames}

    with replacing(spark, warehouse_dir) as root:
        new = persist_all(silver, root)
        new |= persist_all({
            "gold_portfolio_summary": gold.portfolio_summary(
                new["silver_positions"], new["silver_accounts"], new["silver_market_prices"]),
            "gold_trading_activity": gold.trading_activity(new["silver_trades"], new["silver_accounts"]),
            "gold_price_analytics": gold.price_analytics(new["silver_market_prices"]),
        }, root)
        persist_all({"gold_account_performance": gold.account_performance(
            new["gold_portfolio_summary"], new["gold_trading_activity"])}, root)
    return {n: spark.read.parquet(f"{warehouse_dir.rstrip('/')}/{n}") for n in WAREHOUSE_TABLES}, counts


COUNTS = T.StructType([T.StructField("table_name", S.STR), T.StructField("row_count", S.LONG)])


def refresh_warehouse(spark: SparkSession, bronze: Bronze, warehouse_dir: str,
                      fail_on_check: bool = True) -> RefreshResult:
    """Full refresh: eight tables, then the column checks over the stored tables."""
    tables, written = build_warehouse(spark, bronze, warehouse_dir)
    counts = spark.createDataFrame([(n, written[n]) for n in WAREHOUSE_TABLES], COUNTS)
    checks = spark.createDataFrame(quality.column_checks(tables).collect(), quality.CHECK_REPORT)
    failed = [r.asDict() for r in checks.filter(F.col("status") == "FAIL").collect()]
    for r in failed:
        log.warning("column check failed: %s", r)
    if failed and fail_on_check:
        raise ChecksFailed(failed)
    return RefreshResult(tables, counts, checks, failed)


RUN_COUNTS = T.StructType([T.StructField("layer", S.STR), T.StructField("table_name", S.STR),
                           T.StructField("row_count", S.LONG)])


def daily_run(spark: SparkSession, bronze: Bronze, warehouse_dir: str, as_of: datetime,
              stale_after_seconds: int = 86_400, fail_on_check: bool = True) -> DataFrame:
    """Bronze gate, then the full refresh; row counts per layer and table.

    Stops before the refresh when a bronze table is empty; stale bronze only warns.
    """
    tables = {n: bronze.table(n) for n in BRONZE_TABLES}
    gate = quality.validate_bronze(spark, tables, as_of, stale_after_seconds).collect()
    result = refresh_warehouse(spark, bronze, warehouse_dir, fail_on_check)
    rows = [("bronze", r["table_name"], r["row_count"]) for r in gate]
    rows += [("silver" if r["table_name"].startswith("silver") else "gold",
              r["table_name"], r["row_count"]) for r in result.counts.collect()]
    return spark.createDataFrame(rows, RUN_COUNTS)


# -- jobs: (spark, source_dir) -> DataFrame ---------------------------------

def warehouse_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the warehouse; failed checks are logged, counts returned."""
    result = refresh_warehouse(spark, read_bronze(spark, source_dir),
                               f"{warehouse_root(spark)}/current", fail_on_check=False)
    return result.counts


def daily_full_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_run(spark, read_bronze(spark, source_dir), f"{warehouse_root(spark)}/current",
                     quality.GATE_AS_OF, fail_on_check=False)


def column_check_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    result = refresh_warehouse(spark, read_bronze(spark, source_dir),
                               f"{warehouse_root(spark)}/current", fail_on_check=False)
    return result.checks
