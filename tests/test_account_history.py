"""Account versions equal a plain replay of the messages."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlake import schemas as S
from ledgerlake.plans.account_history import account_history


def _replay(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[5]):
        if r[0] is not None and r[9] is not None:
            first.setdefault(r[6:9], r)
    versions, current = [], {}
    for r in sorted(first.values(), key=lambda r: (r[5], r[7], r[8])):
        details = (r[1], r[2], r[3] and Decimal(r[3]))
        old = current.get(r[0])
        if old and (r[9] == "d" or old[2:5] != details):
            versions.append((*old, r[5]))
            current[r[0]] = None
        if r[9] != "d" and not current.get(r[0]):
            number = 1 + sum(v[0] == r[0] for v in versions)
            current[r[0]] = (r[0], number, *details, r[5])
    return sorted(versions + [(*v, None) for v in current.values() if v], key=lambda v: v[:2])


def test_equals_a_replay(spark):
    rnd = random.Random(9)
    t0 = datetime(2026, 3, 2)
    rows = []
    for offset in range(800):  # made-up accounts; many messages repeat the details or arrive at one time
        rows.append((rnd.choice([1, 1, 2, 3, None]), rnd.choice(["Ada", "ada", None]), rnd.choice(["a@x", None]),
                     rnd.choice(["1.00", "1.0", "2.50", None]), 0, t0 + timedelta(seconds=rnd.randint(0, 200)),
                     "accounts", rnd.randint(0, 2), offset, rnd.choice(["r", "c", "u", "u", "", "d", None])))
    again = [(*r[:5], r[5] + timedelta(seconds=rnd.randint(0, 90)), *r[6:]) for r in rnd.sample(rows, 300)]
    everything = rows + again + rnd.sample(rows, 50)
    rnd.shuffle(everything)
    df = spark.createDataFrame(everything, S.BRONZE_ACCOUNTS)
    got = account_history(df).orderBy("account_id", "version").collect()
    assert [tuple(r) for r in got] == _replay(rows)
    assert account_history(df.limit(0)).count() == 0
