"""Missing offsets are found within and between blocks of any size."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans.lost_messages import lost_message_ranges

KNOWN = "topic string, partition long, offset long, ingested_at timestamp, sent_at timestamp"


@pytest.mark.parametrize("block", [1, 7, 1 << 20])
def test_equals_a_walk_over_the_offsets(spark, block):
    rnd = random.Random(2)
    t0 = datetime(2026, 3, 2)
    rows = []
    for log in (("a", 0), ("a", 1), ("b", 0)):
        for offset in rnd.sample(range(5, 90), 50):
            for _ in range(rnd.choice([1, 1, 2])):
                at = t0 + timedelta(seconds=rnd.randint(0, 99))
                rows.append((*log, offset, *((at, None) if rnd.random() < 0.5 else (None, at))))
    rows += [("c", 0, 4, t0, None), ("c", 0, 5, t0, None)]
    times = {}
    for topic, partition, offset, ingested, sent in rows:
        stored, unread = times.setdefault((topic, partition), {}).setdefault(offset, ([], []))
        (stored if ingested else unread).append(ingested or sent)
    want = []
    for log, seen in times.items():
        offsets = sorted(seen)
        first = lambda o: min(seen[o][0] or seen[o][1])
        want += [(*log, a + 1, b - 1, b - a - 1, first(a), first(b)) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    got = lost_message_ranges(spark.createDataFrame(rows, KNOWN).repartition(5), block)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_task_holds_a_bounded_number_of_messages(spark):
    """There is a gap after every message, so the ranges lie where the messages were compared."""
    known = spark.range(100_000).selectExpr(
        "CAST(id % 2 AS string) AS topic", "id % 2 AS partition", "2 * id AS offset",
        "timestamp_seconds(id) AS ingested_at", "CAST(NULL AS timestamp) AS sent_at")
    ranges = lost_message_ranges(known, block_offsets=100, task_messages=5_000)
    held = ranges.groupBy(F.spark_partition_id()).count().collect()
    assert sum(n for _, n in held) == 99_998
    assert max(n for _, n in held) < 10_000
