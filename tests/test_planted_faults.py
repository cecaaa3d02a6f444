"""Each check reports a fault planted for it, and nothing else."""

from __future__ import annotations

from datetime import datetime

from ledgerlake import schemas as S
from ledgerlake.plans import audits, quality, silver

T = datetime(2024, 1, 2)


def _trades(spark, rows):
    return spark.createDataFrame(
        [(tid, acct, tick, side, q, p, 0, T, S.TRADES_TOPIC, 0, i, "c")
         for i, (tid, acct, tick, side, q, p) in enumerate(rows)], S.BRONZE_TRADES)


def test_decimal_text_audit(spark):
    # Made-up price text: valid, too precise, not a number, too large, padded.
    df = _trades(spark, [(i, 1, "X", "BUY", 1, p) for i, p in enumerate(
        ["1.2345", "1.23456", "abc", "123456789012345.1", "-0001.5", " 1.0", None])])
    r = audits.decimal_text_audit({"trades": df}).collect()[0]
    assert (r.non_null, r.invalid, r.too_precise, r.too_large) == (6, 2, 1, 1)


def test_source_and_key_constraints(spark):
    trades = silver.silver_trades(_trades(spark, [
        (1, 1, "X", "BUY", 1, "1.0000"), (2, 1, "X", " BUY", 0, "1.0000"),
        (3, 9, None, "SELL", 1, "1.0000")]))
    accounts = silver.silver_accounts(spark.createDataFrame(
        [(1, "a", "same@x", "1.00", 0, T, S.ACCOUNTS_TOPIC, 0, 1, "c"),
         (2, "b", "same@x", "1.00", 0, T, S.ACCOUNTS_TOPIC, 0, 2, "c")], S.BRONZE_ACCOUNTS))
    positions = silver.silver_positions(spark.createDataFrame(
        [(5, 1, "X", "1", "1.0000", 0, T, S.POSITIONS_TOPIC, 0, 1, "c"),
         (5, 3, "Y", "1", "1.0000", 0, T, S.POSITIONS_TOPIC, 0, 2, "c")], S.BRONZE_POSITIONS))
    src = {(r.table_name, r.rule): r.failures
           for r in quality.source_constraint_checks(trades, positions, accounts).collect()}
    assert {k: v for k, v in src.items() if v} == {
        ("silver_trades", "valid_side"): 1, ("silver_trades", "positive_quantity"): 1,
        ("silver_trades", "required_ticker"): 1}
    keys = {r.constraint_name: r.failures
            for r in quality.key_constraint_checks(trades, positions, accounts).collect()}
    assert {k: v for k, v in keys.items() if v} == {
        "accounts_email_unique": 1, "positions_pk": 1, "trades_account_fk": 1,
        "positions_account_fk": 1}


def test_missing_critical_column_is_reported(spark):
    df = _trades(spark, [(1, 1, None, "BUY", 1, "1.0000")]).drop("price")
    rows = {r.column_name: (r.null_count, r.column_missing)
            for r in quality.critical_nulls({"trades": df}).collect()}
    assert rows == {"trade_id": (0, False), "ticker": (1, False), "price": (None, True)}


def test_redelivery_counts(spark):
    base = [(1, 1, "X", "BUY", 1, "1.0000", 0, T, S.TRADES_TOPIC, 0, 1, "c")]
    again = [(1, 1, "X", "BUY", 1, "1.0000", 0, datetime(2024, 1, 3), S.TRADES_TOPIC, 0, 1, "c")]
    df = spark.createDataFrame(base + base + again, S.BRONZE_TRADES)
    r = audits.redelivery_report({"trades": df}).collect()[0]
    assert (r.row_count, r.messages, r.repeated_rows, r.redelivered_messages, r.extra_rows) == \
        (3, 1, 1, 1, 2)
