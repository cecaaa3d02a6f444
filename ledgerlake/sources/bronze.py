"""Readers for the bronze tables and the other raw inputs.

Every reader declares its schema, so a scan never infers types, and column
pruning and filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import schemas as S
from ledgerlake.session import ensure_utc

# Logical bronze table name -> file stem in a source folder.
BRONZE_FILES = {
    "trades": "bronze_trades",
    "positions": "bronze_positions",
    "accounts": "bronze_accounts",
    "market_prices": "bronze_prices",
}
BRONZE_TABLES = tuple(BRONZE_FILES)


def table_path(source_dir: str, stem: str) -> str:
    return f"{source_dir.rstrip('/')}/{stem}.parquet"


def stream_path(source_dir: str, stem: str) -> str:
    """Path under which a file stream finds a stored table, be it one file or a folder of files.

    It is a pattern that only this table matches: a file stream takes a path
    without one for a folder, and looks no deeper than the folder it is given.
    """
    return table_path(source_dir, f"{{{stem}}}")


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read one stored table; ``schema`` pins the types when given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


@dataclass(frozen=True)
class Bronze:
    """The four bronze tables of one warehouse."""

    trades: DataFrame
    positions: DataFrame
    accounts: DataFrame
    market_prices: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_bronze_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, table_path(source_dir, BRONZE_FILES[name]), S.BRONZE_SCHEMAS[name])


def read_bronze(spark: SparkSession, source_dir: str) -> Bronze:
    """All four bronze tables below ``source_dir``."""
    return Bronze(**{n: read_bronze_table(spark, source_dir, n) for n in BRONZE_TABLES})


def read_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored broker backlog (Kafka record layout)."""
    ensure_utc(spark)
    return read_table(spark, table_path(source_dir, "topic_messages"), S.KAFKA_MESSAGE)


def read_position_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, table_path(source_dir, "position_changes"), S.POSITION_CHANGES)


def read_raw_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, table_path(source_dir, "raw_bars"), S.RAW_BARS)
