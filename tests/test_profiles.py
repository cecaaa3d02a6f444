"""Profiles, samples and write history: shapes and membership."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlake.plans import audits, quality
from ledgerlake.sources.bronze import BRONZE_FILES, read_bronze, table_path


def test_profile_reports_unreadable_tables(spark, data_root, tmp_path):
    paths = {n: table_path(f"{data_root}/sf0.001", f) for n, f in BRONZE_FILES.items()}
    paths["trades"] = str(tmp_path / "missing.parquet")
    rows = {r.table_name: r for r in quality.profile_tables(spark, paths).collect()}
    assert rows["trades"].error and rows["trades"].row_count is None
    assert rows["accounts"].error is None and rows["accounts"].has_lineage
    assert rows["accounts"].column_names[:2] == ["account_id", "owner_name"]


def test_sample_rows_come_from_their_tables(spark, data_root):
    b = read_bronze(spark, f"{data_root}/sf0.001")
    tables = {"accounts": b.accounts, "trades": b.trades}
    sample = quality.sample_rows(tables).collect()
    assert sorted(r.table_name for r in sample) == ["accounts"] * 3 + ["trades"] * 3
    for r in sample:
        row = json.loads(r.row_json)
        assert "_kafka_offset" not in row and "_ingested_at" in row
        key = "account_id" if r.table_name == "accounts" else "trade_id"
        hits = tables[r.table_name].filter(F.col(key).eqNullSafe(F.lit(row[key]))).count()
        assert hits >= 1


def test_write_history_adds_up(spark, data_root):
    b = read_bronze(spark, f"{data_root}/sf0.001")
    history = audits.ingest_history({"positions": b.positions})
    total = history.agg(F.sum("rows_added")).collect()[0][0]
    assert total == b.positions.count()
    recent = audits.recent_writes(history).collect()
    assert len(recent) == 3 and all(r.operation == "append" for r in recent)
