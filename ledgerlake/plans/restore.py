"""The source database's tables, rebuilt from the change log.

The last message of each key counts, corrections and deletes included, unlike in
the cleaned tables. Rows that the source's own rules would refuse are kept apart
with the first rule they break:

* ``required``: a column that the source requires is missing;
* ``invalid``: neither BUY nor SELL, or no positive quantity;
* ``duplicate``: an earlier key has the same email, or account and ticker;
* ``no_account``: the row's account is not restored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas as S
from ledgerlake.operators.dedup import first_per_key
from ledgerlake.plans import silver as SV
from ledgerlake.plans.tables import replacing, stored_copy
from ledgerlake.session import warehouse_root
from ledgerlake.sources.bronze import Bronze, read_bronze

_COLUMNS = {"accounts": [n for n, _ in S.ACCOUNT_FIELDS], "trades": [n for n, _ in S.TRADE_FIELDS],
            "positions": [n for n, _ in S.POSITION_FIELDS]}
_TYPED = {"accounts": SV.typed_accounts, "trades": SV.typed_trades, "positions": SV.typed_positions}
_OPTIONAL = "avg_buy_price"
_GOOD = "NOT deleted AND broken_rule IS NULL"


def _last_rows(bronze: DataFrame, table: str, order: Sequence[Column], invalid: str = "false") -> DataFrame:
    """The last message of each key, with ``deleted`` and the rule that the row breaks by itself."""
    columns = _COLUMNS[table]
    rows = bronze.where(F.col("_cdc_op").isNotNull() & F.col(columns[0]).isNotNull())
    messages = first_per_key(rows, S.MESSAGE_ID, [F.col("_ingested_at")])
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in columns if c != _OPTIONAL])
    deleted = F.col("_cdc_op") == "d"
    return first_per_key(messages, columns[:1], order).select(
        "*", deleted.alias("deleted"),
        F.when(~deleted, F.when(missing, "required").when(F.expr(invalid), "invalid")).alias("broken_rule"))


def _also(rows: DataFrame, broken: Column, rule: str) -> DataFrame:
    """Marks rows that are good so far but ``broken``."""
    return rows.withColumn("broken_rule", F.when(F.expr(_GOOD) & broken, rule).otherwise(F.col("broken_rule")))


def _refuse_duplicates(rows: DataFrame, key: str, same: list[str]) -> DataFrame:
    first = rows.where(_GOOD).groupBy(*same).agg(F.min(key).alias("first_key"))
    return _also(rows.join(first, same, "left"), F.col(key) > F.col("first_key"), "duplicate").drop("first_key")


def judge_source_rows(spark: SparkSession, bronze: Bronze) -> dict[str, DataFrame]:
    """The last row of every key of accounts, trades and positions, with ``deleted`` and ``broken_rule``."""
    accounts = stored_copy(spark, _refuse_duplicates(
        _last_rows(bronze.accounts, "accounts", SV.latest_arrival()), "account_id", ["email"]), "accounts")
    trades = _last_rows(bronze.trades, "trades", SV.latest_arrival(),
                        "trade_type NOT IN ('BUY', 'SELL') OR quantity <= 0")
    positions = _refuse_duplicates(_last_rows(bronze.positions, "positions", SV.latest_position()),
                                   "position_id", ["account_id", "ticker"])
    restored = accounts.where(_GOOD).select("account_id", F.lit(True).alias("has_account"))
    checked = {name: _also(rows.join(restored, "account_id", "left"), F.col("has_account").isNull(), "no_account")
               for name, rows in (("trades", trades), ("positions", positions))}
    return {"accounts": accounts} | {n: stored_copy(spark, df.drop("has_account"), n) for n, df in checked.items()}


def restore_source_tables(spark: SparkSession, bronze: Bronze, folder: str) -> DataFrame:
    """Replace ``folder`` with the restored tables and, below ``rejected``, the refused rows and their rule.

    Restored columns have the source's types, rejected ones are as captured. Returns
    what became of every key.
    """
    tables = judge_source_rows(spark, bronze)
    with replacing(spark, folder) as aside:
        for name, rows in tables.items():
            _TYPED[name](rows.where(_GOOD)).select(*_COLUMNS[name]).write.parquet(f"{aside}/{name}")
            (rows.where("broken_rule IS NOT NULL").select(*_COLUMNS[name], "broken_rule")
             .write.parquet(f"{aside}/rejected/{name}"))
    status = (F.when(F.col("deleted"), "deleted").when(F.col("broken_rule").isNotNull(), "rejected")
              .otherwise("restored"))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table_name"), F.col(_COLUMNS[name][0]).alias("row_id"), status.alias("status"),
                    "broken_rule", F.col("_kafka_partition").alias("kafka_partition"),
                    F.col("_kafka_offset").alias("kafka_offset")) for name, rows in tables.items()])


def restore_source_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return restore_source_tables(spark, read_bronze(spark, source_dir), f"{warehouse_root(spark)}/restored")
