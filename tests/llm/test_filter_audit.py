"""The audit equals running the filters one after the other in every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from ledgerlake.llm.filter_audit import FIGURES, audit_filters, count_bits


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in earlier}


def brute(docs, labels):
    seen = sorted((i, t or "") for i, t, _ in docs)
    failed = {i: fails(t or "", {u for j, u in seen if j < i}) for i, t, _ in docs}
    out = {}
    for part in {p or "" for *_, p in docs}:
        of_part = [i for i, _, p in docs if (p or "") == part]
        rows = []
        for order in permutations("ABCDE"):
            left = of_part
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                fail = [i for i in of_part if failed[i][f]]
                rows.append([part, "".join(order), step, len(left) - len(gone), len(gone), len(fail) - len(gone),
                             sum(sum(failed[i].values()) == 1 for i in fail),
                             sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                             sum(labels.get(i, (0, 0))[1] == 1 for i in gone)])
                left = [i for i in left if i not in gone]
        for row in rows:
            total = sum(r[4] for r in rows if r[1][r[2] - 1] == row[1][row[2] - 1])
            out[tuple(row[:3])] = (*row[3:], total)
    return out


def test_counts_bits():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 100, 1001):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert count_bits(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def test_equals_every_order(spark):
    rng = random.Random(5)  # made-up texts
    texts = [None, "", " \n", "é", "W" * 2000, "a\x0bb\x1cc " * 50]
    for _ in range(70):
        words = [f"w{rng.randrange(rng.choice([40, 4000]))}é" for _ in range(rng.choice([30, 99, 100, 160]))]
        if rng.random() < .3:
            words = [w.upper() for w in words]
        if rng.random() < .3:
            words[3] = rng.choice("#$%&*|")
        texts.append(rng.choice([" ", "\n"]).join(words))
    texts += rng.choices(texts, k=40)
    docs = [(i, t, rng.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, len(docs), 2)}
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, part string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] * 2, "doc_id long, quality int, toxic int")
    rows = audit_filters(table.repartition(4), marks).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in FIGURES) for r in rows}
    assert len(rows) == len(got) and got == brute(docs, labels)
    assert audit_filters(table.limit(0), marks).count() == 0


def test_repeated_rows_and_missing_ids_are_no_copies(spark):
    rows = [(1, "made up", "en"), (1, "made up", "en"), (None, "made up", "en"), (2, "made up", "de")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = audit_filters(table, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    removed = {r.part: r.removed for r in got.where("filter_order = 'EABCD' AND step = 1").collect()}
    assert removed == {"en": 0, "de": 1}
