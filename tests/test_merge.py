"""Incremental merges equal full rebuilds, and repeating a merge changes nothing."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from ledgerlake.operators.upsert import read_keyed
from ledgerlake.plans import merge, silver
from ledgerlake.sources.bronze import read_bronze
from tests.helpers import bag

CUT = datetime(2026, 4, 15, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    return read_bronze(spark, f"{data_root}/odd")


def _later(df):
    from pyspark.sql import functions as F
    return df.filter(F.col("_ingested_at") >= F.lit(CUT))


def test_trades_merge_twice(spark, bronze, tmp_path):
    path = str(tmp_path / "trades")
    first = bag(merge.incremental_trades(spark, bronze.trades, path, CUT).collect())
    merge.merge_trades(spark, path, _later(bronze.trades))
    again = bag(read_keyed(spark, path).select(*silver.TRADE_COLUMNS).collect())
    assert again == first == bag(silver.silver_trades(bronze.trades).collect())


def test_accounts_merge_twice(spark, bronze, tmp_path):
    path = str(tmp_path / "accounts")
    first = bag(merge.incremental_accounts(spark, bronze.accounts, path, CUT).collect())
    merge.merge_accounts(spark, path, _later(bronze.accounts))
    again = bag(read_keyed(spark, path).select(*silver.ACCOUNT_COLUMNS).collect())
    assert again == first == bag(silver.silver_accounts(bronze.accounts).collect())


def test_positions_merge_twice(spark, bronze, tmp_path):
    from pyspark.sql import functions as F
    path = str(tmp_path / "positions")
    first = bag(merge.incremental_positions(spark, bronze.positions, path, CUT).collect())
    merge.merge_positions(spark, path, _later(bronze.positions))
    again = bag(read_keyed(spark, path).filter(F.col("shares_held") > 0)
                .select(*silver.POSITION_COLUMNS).collect())
    assert again == first == bag(silver.silver_positions(bronze.positions).collect())
