"""Compacted tables hold each message once, in few files, and replace the old ones only when complete."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.compaction import compact_bronze
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze
from ledgerlake.streaming import ingest


def _stored(spark, paths) -> Bronze:
    return Bronze(**{t: spark.read.schema(ingest.stored_schema(t)).parquet(paths[t]).select(*ingest.BRONZE_COLUMNS[t])
                     for t in BRONZE_TABLES})


def test_compacts_in_place(spark, data_root, tmp_path):
    all_rows = read_bronze(spark, f"{data_root}/odd")
    # Few storage partitions, as each is a folder of its own.
    given = Bronze(**{t: all_rows.table(t).where(F.dayofmonth("_ingested_at") == 3) for t in BRONZE_TABLES[:-1]},
                   market_prices=all_rows.market_prices.where("dayofmonth(_ingested_at) = 3 AND coalesce(ticker, '') < 'B'"))
    assert all(not given.table(t).isEmpty() for t in ("trades", "market_prices"))
    paths = {t: f"{tmp_path}/{t}" for t in BRONZE_TABLES}
    for t in BRONZE_TABLES:  # many small files, repeated deliveries
        rows = given.table(t)
        late = rows.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("INTERVAL 3 DAYS"))
        (ingest.with_folders(rows.unionByName(late), t).repartition(3)
         .write.partitionBy(*ingest.STORAGE_PARTITIONS[t]).parquet(paths[t]))
    files = lambda t: glob.glob(f"{paths[t]}/**/*.parquet", recursive=True)
    many = {t: len(files(t)) for t in BRONZE_TABLES}

    broken = Bronze(**{t: _stored(spark, paths).table(t) for t in BRONZE_TABLES[:-1]},
                    market_prices=_stored(spark, paths).market_prices.withColumn(
                        "volume", F.raise_error(F.lit("unreadable")).cast("long")))
    with pytest.raises(Exception, match="unreadable"):
        compact_bronze(spark, broken, paths)
    assert {t: len(files(t)) for t in BRONZE_TABLES} == many

    first = compact_bronze(spark, _stored(spark, paths), paths).collect()
    for t in BRONZE_TABLES:
        messages = given.table(t).select("_kafka_topic", "_kafka_partition", "_kafka_offset").distinct().count()
        assert sum(r.rows_after for r in first if r.table_name == t) == messages
        assert _stored(spark, paths).table(t).exceptAll(given.table(t)).isEmpty()  # the earliest, unchanged
        assert len(files(t)) == len({f.rsplit("/", 1)[0] for f in files(t)}) < many[t]
    again = compact_bronze(spark, _stored(spark, paths), paths).collect()
    assert all(r.rows_before == r.rows_after for r in again)
