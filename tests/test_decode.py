"""Decoding broker records into bronze rows, and the reject reasons."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerlake import schemas as S
from ledgerlake.streaming import ingest

TOPIC = S.TRADES_TOPIC


def _msg(offset, value, headers=None, topic=TOPIC):
    return (None, value, topic, 0, offset, datetime(2026, 5, 1), 0, headers)


@pytest.fixture(scope="module")
def decoded(spark):
    # Made-up broker records covering each way a value can fail to decode.
    good = b'{"trade_id":1,"account_id":2,"ticker":"AAA","trade_type":"BUY","quantity":3,' \
           b'"price":"1.5000","traded_at":10,"__deleted":"false","extra":"x"}'
    rows = [
        _msg(1, None),
        _msg(2, b"\xff\xfe"),
        _msg(3, b"{bad"),
        _msg(4, b"[1]"),
        _msg(5, b"null"),
        _msg(6, b'{"trade_id":"7"}'),
        _msg(7, b'{"quantity":1.5}'),
        _msg(8, b'{"quantity":true}'),
        _msg(9, b'{"quantity":99999999999999999999}'),
        _msg(10, b'{"ticker":{"a":1}}'),
        _msg(11, b'{"ticker":[1]}'),
        _msg(12, good, [("__op", b"c"), ("__op", b"u")]),
        _msg(13, b'{"trade_id":5,"Ticker":"lower-case name is not the field"}', []),
        _msg(14, b'{"trade_id":6,"price":null}', [("traceparent", b"00-1"), ("__op", b"d")]),
        _msg(15, good, None),
        _msg(15, good, None),
        _msg(16, b'{"x":1}', None, topic="ledgerdb.public.audit_log"),
        _msg(17, b'{"trade_id":1} garbage'),
        _msg(18, b'{"trade_id":1}{"trade_id":2}'),
        _msg(19, b'{"trade_id":1},{"trade_id":2}'),
        _msg(20, b'{"trade_id":1}],[{"trade_id":2}'),
        _msg(21, b'{"trade_id":1},"x":2'),
        _msg(22, b''),
        _msg(23, b' {"trade_id":1,"trade_id":9,"price":1.50}\n'),
    ]
    return spark.createDataFrame(rows, S.KAFKA_MESSAGE)


def test_reasons(decoded):
    got = {r.offset: r.reason for r in ingest.reject_rows(ingest.dedupe_messages(decoded)).collect()}
    assert got == {1: "null_value", 2: "invalid_utf8", 3: "invalid_json", 4: "not_object",
                   5: "not_object", 6: "type_mismatch", 7: "type_mismatch", 8: "type_mismatch",
                   9: "type_mismatch", 10: "type_mismatch", 11: "type_mismatch",
                   **dict.fromkeys(range(17, 23), "invalid_json")}


def test_bronze_rows(decoded):
    rows = {r._kafka_offset: r for r in
            ingest.bronze_rows(ingest.dedupe_messages(decoded), "trades").collect()}
    assert sorted(rows) == [12, 13, 14, 15, 23]
    r = rows[12]
    assert (r.trade_id, r.account_id, r.ticker, r.trade_type, r.quantity, r.price, r.traded_at,
            r._cdc_op) == (1, 2, "AAA", "BUY", 3, "1.5000", 10, "u")
    assert rows[13].ticker is None and rows[13]._cdc_op == ""
    assert rows[14].price is None and rows[14]._cdc_op == "d"
    assert rows[15]._cdc_op == ""
    assert (rows[23].trade_id, rows[23].price) == (9, "1.5")  # the last of repeated names; numbers as plain text


def test_every_message_lands_once(decoded):
    deduped = ingest.dedupe_messages(decoded)
    bad = {r.offset for r in ingest.reject_rows(deduped).collect()}
    good = {r._kafka_offset for r in ingest.bronze_rows(deduped, "trades").collect()}
    assert not bad & good
    assert bad | good == set(range(1, 24)) - {16}


def _python_reason(value, fields):
    import json
    if value is None:
        return "null_value"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "invalid_json"
    if not isinstance(obj, dict):
        return "not_object"
    for name, dtype in fields:
        v = obj.get(name)
        if v is None:
            continue
        if dtype == S.LONG and (isinstance(v, bool) or not isinstance(v, int)
                                or not -2**63 <= v < 2**63):
            return "type_mismatch"
        if dtype == S.STR and isinstance(v, (dict, list)):
            return "type_mismatch"
    return None


def test_backlog_rejects_match_python(spark, data_root):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_root}/sf0.01/topic_messages.parquet").to_pylist()
    topics = {topic: fields for topic, fields, _ in S.TOPIC_TABLES.values()}
    want, seen = {}, set()
    for m in table:
        key = (m["topic"], m["partition"], m["offset"])
        if m["topic"] not in topics or key in seen:
            continue
        seen.add(key)
        reason = _python_reason(m["value"], topics[m["topic"]])
        if reason:
            want[key] = reason
    got = {(r.topic, r.partition, r.offset): r.reason
           for r in ingest.backlog_rejects(spark, f"{data_root}/sf0.01").collect()}
    assert got == want
