"""Bronze table setup is repeatable and declares the ingest partitioning."""

from __future__ import annotations

from ledgerlake.sources.catalog import create_bronze_tables, drop_bronze_tables


def test_setup_twice_then_drop(spark, tmp_path):
    made = create_bronze_tables(spark, "bronze_setup_test", str(tmp_path / "bronze"))
    assert create_bronze_tables(spark, "bronze_setup_test", str(tmp_path / "bronze")) == made
    cols = spark.table("bronze_setup_test.market_prices").columns
    assert cols[-2:] == ["ingested_day", "ticker_partition"] and "_kafka_offset" in cols
    parts = [r.col_name for r in spark.sql("DESCRIBE TABLE bronze_setup_test.trades").collect()]
    assert "ingested_day" in parts
    drop_bronze_tables(spark, "bronze_setup_test")
    assert not spark.catalog.tableExists("bronze_setup_test.trades")
