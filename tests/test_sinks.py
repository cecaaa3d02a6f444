"""Writers: keyed messages in the broker layout and partitioned appends."""

from __future__ import annotations

from ledgerlake.sources import sinks


def test_publish_messages_as_files(spark, tmp_path):
    msgs = spark.createDataFrame([("market_prices", "ABC", '{"ticker": "ABC"}')],
                                 "topic string, key string, value string")
    sinks.publish_messages(msgs, path=str(tmp_path / "out"))
    row = spark.read.parquet(str(tmp_path / "out")).collect()[0]
    assert (row.topic, bytes(row.key), bytes(row.value)) == (
        "market_prices", b"ABC", b'{"ticker": "ABC"}')


def test_partitioned_append_skips_empty_batches(spark, tmp_path):
    path = str(tmp_path / "t")
    empty = spark.createDataFrame([], "d string, v long")
    sinks.append_partitioned(empty, path, ["d"])
    assert not (tmp_path / "t").exists()
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "d string, v long")
    sinks.append_partitioned(rows, path, ["d"])
    sinks.append_partitioned(rows, path, ["d"])
    assert spark.read.parquet(path).count() == 4
    assert sorted(p.name for p in (tmp_path / "t").iterdir() if p.is_dir()) == ["d=x", "d=y"]
