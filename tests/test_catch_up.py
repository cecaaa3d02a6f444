"""From broker to reports in one run, repeated and interrupted; tables that are replaced."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import catch_up, gold, refresh
from ledgerlake.plans import silver as SV
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze, read_messages
from ledgerlake.streaming import ingest
from tests.helpers import bag
from tests.test_streaming import _split


def _expected(spark, folder):
    """Account performance over the bronze tables and the decoded backlog, computed without streams."""
    stored, backlog = read_bronze(spark, folder), ingest.dedupe_messages(read_messages(spark, folder))
    later = F.lit("2100-01-01").cast("timestamp")
    held = ["_kafka_topic", "_kafka_partition", "_kafka_offset"]
    b = Bronze(**{t: stored.table(t).unionByName(
        ingest.bronze_rows(backlog, t, later).join(stored.table(t), held, "left_anti")
        .select(*stored.table(t).columns)) for t in BRONZE_TABLES})
    accounts = SV.silver_accounts(b.accounts)
    return bag(gold.account_performance(
        gold.portfolio_summary(SV.silver_positions(b.positions), accounts, SV.silver_market_prices(b.market_prices)),
        gold.trading_activity(SV.silver_trades(b.trades), accounts)).collect())


def test_runs_are_repeatable_and_can_be_interrupted(spark, data_root, tmp_path):
    folder, incoming, staged = f"{data_root}/sf0.001", tmp_path / "in", tmp_path / "staged"
    incoming.mkdir(), staged.mkdir()
    first, second = _split(f"{folder}/topic_messages.parquet", staged, 2, "topic_messages")
    stored, layout = read_bronze(spark, folder), ingest.IngestLayout(str(tmp_path / "lake"))
    source = lambda: ingest.message_stream(spark, str(incoming))
    warehouse = str(tmp_path / "warehouse")

    def run():
        result = catch_up.catch_up(spark, source, stored, layout, warehouse, fail_on_check=False)
        return bag(result.tables["gold_account_performance"].collect())

    def broken(batch_source=iter([source])):  # only the first table's stream gets a source
        return next(batch_source)()

    shutil.copyfile(first, incoming / first.name)
    with pytest.raises(StopIteration):
        catch_up.catch_up(spark, broken, stored, layout, warehouse)
    assert not os.path.exists(warehouse)
    shutil.copyfile(second, incoming / second.name)
    rows = run()
    assert rows == _expected(spark, folder)
    added = {t: ingest.read_ingested(spark, layout, t) for t in BRONZE_TABLES}
    counts = {t: df.count() for t, df in added.items()}
    assert len({r[0] for df in added.values() for r in df.select("_ingested_at").distinct().collect()}) == 1
    assert run() == rows
    assert {t: ingest.read_ingested(spark, layout, t).count() for t in BRONZE_TABLES} == counts
    assert sorted(os.listdir(warehouse)) == sorted(refresh.WAREHOUSE_TABLES)


def test_a_failed_refresh_leaves_the_old_tables(spark, data_root, tmp_path, monkeypatch):
    bronze, root = read_bronze(spark, f"{data_root}/sf0.001"), str(tmp_path / "warehouse")
    few = Bronze(bronze.trades.limit(50), bronze.positions, bronze.accounts, bronze.market_prices)
    _, before = refresh.build_warehouse(spark, few, root)

    def fail(*_):
        raise ValueError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(refresh.gold, "account_performance", fail)
        with pytest.raises(ValueError):
            refresh.build_warehouse(spark, bronze, root)
    count = lambda: {n: spark.read.parquet(f"{root}/{n}").count() for n in refresh.WAREHOUSE_TABLES}
    assert count() == before
    assert [f for f in os.listdir(tmp_path) if "__new_" in f] == []
    _, after = refresh.build_warehouse(spark, bronze, root)
    assert count() == after != before
