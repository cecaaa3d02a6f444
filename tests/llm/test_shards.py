"""Every row has one place, slots have no gaps and shards are nearly equal in bytes."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

from ledgerlake.llm.shards import shard_by_bytes


def test_equal_bytes(spark):
    rng = random.Random(2)  # made-up texts; a third of the rows are equal
    texts = [rng.choice(["hot é", "x" * rng.randrange(400), "日本" * rng.randrange(50)]) for _ in range(4000)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1), (7, texts[7], 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = shard_by_bytes(df, 7).collect()
    sized = lambda t: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode()))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter((i, *sized(t)) for i, t, _ in rows)
    slots, load = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        load[r.shard] += r["size"]
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(load.values()) - min(load.values()) <= 2 * 416
    assert shard_by_bytes(df.limit(0)).count() == 0
