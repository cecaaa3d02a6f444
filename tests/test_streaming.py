"""Streams equal their batch counterparts, also across stops and restarts."""

from __future__ import annotations

import random
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerlake import schemas as S
from ledgerlake.operators.ledger import replay_holdings
from ledgerlake.plans.ledger import position_ledger_job
from ledgerlake.sources.bronze import read_messages
from ledgerlake.streaming import ingest, live_positions
from tests.helpers import bag


def _split(src: str, dest, parts: int, stem: str) -> list[str]:
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = dest / f"{stem}_{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_ingest_across_restart_equals_batch(spark, data_root, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(f"{data_root}/sf0.001/topic_messages.parquet", staged, 4, "topic_messages")
    layout = ingest.IngestLayout(str(tmp_path / "lake"))

    def source():
        return ingest.message_stream(spark, str(incoming), glob="topic_messages*.parquet",
                                     max_files_per_trigger=1)

    for step in (files[:2], files[2:]):  # stop after two files, restart for the rest
        for f in step:
            shutil.copyfile(f, incoming / f.name)
        ingest.run_ingest(spark, source, layout, trigger={"availableNow": True})

    backlog = ingest.dedupe_messages(read_messages(spark, f"{data_root}/sf0.001"))
    for table in ingest.INGEST_TABLES:
        got = ingest.read_ingested(spark, layout, table).drop("_ingested_at")
        want = ingest.bronze_rows(backlog, table).drop("_ingested_at")
        assert bag(got.collect()) == bag(want.collect()), table
    rejects = ingest.read_rejects(spark, layout)
    assert bag(rejects.collect()) == bag(ingest.reject_rows(backlog).collect())
    summary = {r.table_name: r for r in ingest.ingest_summary(spark, layout).collect()}
    assert summary["trades"].rows_written == ingest.bronze_rows(backlog, "trades").count()


def test_live_positions_match_replay_across_batches(spark, tmp_path):
    rnd = random.Random(3)
    t0 = datetime(2026, 3, 2, 9, 30)
    rows = []
    for i in range(600):
        ts = t0 + timedelta(seconds=i)
        rows.append((i, rnd.randint(1, 4), rnd.choice("ABC"), rnd.choice(["BUY", "SELL"]),
                     rnd.randint(1, 30), f"{rnd.randint(10_000, 900_000) / 10_000:.4f}",
                     int(ts.timestamp() * 1_000_000), ts + timedelta(seconds=1),
                     S.TRADES_TOPIC, 0, i, "c"))
    trades = spark.createDataFrame(rows, S.BRONZE_TRADES)
    incoming = tmp_path / "trades"
    for n, (lo, hi) in enumerate([(0, 200), (200, 400), (400, 600), (0, 200)]):  # last one redelivers
        trades.filter(f"_kafka_offset >= {lo} AND _kafka_offset < {hi}").coalesce(1) \
            .write.parquet(str(incoming / f"batch={n}"))
    root = str(tmp_path / "live")
    for _ in range(2):  # the second start finds nothing new
        stream = live_positions.trade_stream(spark, f"{incoming}/*", max_files_per_trigger=1)
        live_positions.start_live_positions(spark, stream, root,
                                            trigger={"availableNow": True}).awaitTermination()
    got = live_positions.read_holdings(spark, root)
    typed = trades.selectExpr("trade_id", "account_id", "ticker", "trade_type", "quantity",
                              "CAST(price AS DECIMAL(18,4)) AS price",
                              "timestamp_micros(traded_at) AS traded_at")
    assert bag(got.collect()) == bag(replay_holdings(typed).collect())
    assert all(r.shares_held >= Decimal(0) for r in got.collect())


def _messages(spark, positions, path):
    """Made-up trade messages; every fifth value is not JSON."""
    rows = [(None, b"{bad" if o % 5 == 0 else b'{"trade_id":%d}' % (p * 1000 + o), S.TRADES_TOPIC, p, o,
             datetime(2026, 3, 1) + timedelta(days=10 * p, minutes=o), 0, None) for p, o in positions]
    spark.createDataFrame(rows, S.KAFKA_MESSAGE).coalesce(1).write.parquet(str(path))


def test_broker_partitions_read_days_apart_lose_nothing(spark, tmp_path):
    layout = ingest.IngestLayout(str(tmp_path / "lake"))
    new = [(p, o) for p in (2, 0, 1) for o in range(20)]
    batches = [new[:20], new[20:40] + new[:5], new[40:], new[10:30]]  # the newest partition first, some read again

    def source():
        return ingest.message_stream(spark, str(tmp_path / "in" / "*"), max_files_per_trigger=1)

    for step in (batches[:2], batches[2:]):
        for positions in step:
            _messages(spark, positions, tmp_path / "in" / f"b{batches.index(positions)}")
        ingest.run_ingest(spark, source, layout, ("trades",), trigger={"availableNow": True})
    stored = [(r._kafka_partition, r._kafka_offset) for r in ingest.read_ingested(spark, layout, "trades").collect()]
    rejected = [(r.partition, r.offset) for r in ingest.read_rejects(spark, layout).collect()]
    assert sorted(stored + rejected) == sorted(new)
    assert all(o % 5 == 0 for _, o in rejected)


def test_one_day_is_written_by_several_tasks(spark, tmp_path):
    _messages(spark, [(0, o) for o in range(200)], tmp_path / "in")
    layout = ingest.IngestLayout(str(tmp_path / "lake"))
    ingest.run_ingest(spark, lambda: ingest.message_stream(spark, str(tmp_path / "in")), layout, ("trades",), False,
                      {"availableNow": True}, shuffle_partitions=4)
    written = ingest.read_ingested(spark, layout, "trades")
    assert written.count() == 160 and len(written.inputFiles()) > 1


def test_a_failing_stream_stops_the_others(spark, tmp_path):
    _messages(spark, [(0, 1)], tmp_path / "in")
    source = ingest.message_stream(spark, str(tmp_path / "in"))

    def fail(batch, _):
        raise ValueError("made-up failure")

    def start(step, name, trigger):
        return (source.writeStream.foreachBatch(step).trigger(**trigger)
                .option("checkpointLocation", str(tmp_path / name)).start())

    endless = start(lambda batch, _: None, "a", {"processingTime": "1 second"})
    failing = start(fail, "b", {"availableNow": True})
    with pytest.raises(StreamingQueryException):
        ingest.await_all([endless, failing])
    assert not endless.isActive


def test_a_correction_never_replaces_a_first_arrival(spark, tmp_path):
    t0 = datetime(2026, 3, 2, 9, 30)

    def trade(i, kind, quantity, offset):
        return (i, 1, "A", kind, quantity, "2.0000", int(t0.timestamp() * 1_000_000) + offset * 1_000_000,
                t0 + timedelta(seconds=offset), S.TRADES_TOPIC, 0, offset, "c")

    state, ids = str(tmp_path / "position_state"), str(tmp_path / "ids")
    for rows in ([trade(1, "HOLD", 7, 1)], [trade(2, "BUY", 6, 2)], [trade(1, "BUY", 7, 3)]):
        live_positions.apply_trade_batch(spark, spark.createDataFrame(rows, S.BRONZE_TRADES), state, ids)
    assert [r.shares_held for r in live_positions.read_holdings(spark, str(tmp_path)).collect()] == [Decimal(6)]


def test_only_unstored_positions_are_appended(spark, tmp_path):
    path, position = f"{tmp_path}/t", ["log", "at"]
    schema = spark.createDataFrame([], "log long, at long, day string").schema
    batch = lambda *rows: spark.createDataFrame([(*r, "d") for r in rows], schema)
    batch((0, 1), (0, 2), (1, 900), (2, 5)).write.partitionBy("day").parquet(path)
    stored = lambda: bag(spark.read.schema(schema).parquet(path).select("log", "at").collect())
    elsewhere = batch((1, 903), (3, 1))
    for _ in range(2):  # log 0 is quiet and far behind log 1
        ingest.append_new(batch((0, 2), (0, 3), (1, 900), (1, 901), (1, 903), (2, 4), (3, 1)), path, schema, position,
                          ["day"], elsewhere)
        assert stored() == bag([(0, 1), (0, 2), (0, 3), (1, 900), (1, 901), (2, 4), (2, 5)])
    ingest.append_new(batch(), path, schema, position, ["day"])
    assert sum(stored().values()) == 7


@pytest.mark.parametrize("files", [0, 3])
def test_a_stored_table_streams_as_one_file_or_as_a_folder(spark, data_root, tmp_path, files):
    """Without ``files`` the tables are single files, otherwise folders of that many."""
    for stem in ("topic_messages", "bronze_trades"):
        source, to = f"{data_root}/sf0.001/{stem}.parquet", tmp_path / f"{stem}.parquet"
        if files:
            spark.read.parquet(source).repartition(files).write.parquet(str(to))
        else:
            shutil.copyfile(source, to)
    rejects = ingest.ingest_rejects_job(spark, str(tmp_path)).collect()
    assert rejects and bag(rejects) == bag(ingest.backlog_rejects(spark, str(tmp_path)).collect())
    holdings = live_positions.live_positions_stream_job(spark, str(tmp_path)).collect()
    assert holdings and bag(holdings) == bag(position_ledger_job(spark, str(tmp_path)).collect())
