"""Bronze table setup in the session catalog.

``create_bronze_tables`` creates the database and the four bronze tables if
they are missing, each partitioned as the ingest writes it (by ingest day,
and by ticker for quotes; accounts are unpartitioned). Dropping is a separate,
explicit call, so running the setup twice never loses data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlake import schemas as S

# table -> extra partition columns (name, SQL type) appended to the bronze schema
PARTITIONS = {
    "trades": [("ingested_day", "DATE")],
    "positions": [("ingested_day", "DATE")],
    "accounts": [],
    "market_prices": [("ingested_day", "DATE"), ("ticker_partition", "STRING")],
}


def _ddl_columns(table: str) -> str:
    cols = [f"`{f.name}` {f.dataType.simpleString().upper()}" for f in S.BRONZE_SCHEMAS[table].fields]
    cols += [f"`{n}` {t}" for n, t in PARTITIONS[table]]
    return ", ".join(cols)


def create_bronze_tables(spark: SparkSession, database: str, location: str,
                         fmt: str = "parquet") -> list[str]:
    """Create ``database`` and its bronze tables under ``location`` if missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    made = []
    for table, parts in PARTITIONS.items():
        name = f"`{database}`.`{table}`"
        partitioned = f" PARTITIONED BY ({', '.join(n for n, _ in parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl_columns(table)}) USING {fmt}"
                  f"{partitioned} LOCATION '{location.rstrip('/')}/{table}'")
        made.append(f"{database}.{table}")
    return made


def drop_bronze_tables(spark: SparkSession, database: str) -> None:
    """Drop the bronze tables of ``database`` (an explicit, separate step)."""
    for table in PARTITIONS:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
