"""Statistics equal a plain count, and learned rules find held-out poor texts."""

from __future__ import annotations

import random
import re

from ledgerlake.llm.quality_rules import judge, labelled_statistics, learn_rules
from ledgerlake.llm.tables import table


def brute(text):
    t = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", t)
    seen, dup = set(), 0
    for line in t.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    grams = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    many = {g for g in grams if grams.count(g) > 1}
    hit = {j for i, g in enumerate(grams) if g in many for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(hit)


def test_statistics(spark):
    rng = random.Random(1)  # made-up words
    texts = [None, "", " \n\n", "a\na\n a\na", "x " * 30, "  é🙂 | <b>#*$%&", "\r\n\x0b\x1c y"]
    for _ in range(40):
        line = " ".join(rng.choice(["é", "b#", "日本", "c"]) + str(rng.randrange(9)) for _ in range(12))
        texts.append("\n".join(rng.choice([line, line[:9], str(rng.random())]) for _ in range(rng.randrange(1, 9))))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, stats int")
    rows = judge(df, []).orderBy("doc_id").collect()
    for r, t in zip(rows, texts, strict=True):
        n = brute(t)
        assert tuple(r.verdict.stats) == n
        assert r.verdict.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert r.verdict.kept != r.verdict.base_failed
    assert judge(df.limit(0), []).count() == 0


def test_learned_rules(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    rows = labelled_statistics(docs, labels)
    rules = learn_rules([r for r in rows if r["doc_id"] % 4])
    held = [r for r in rows if r["doc_id"] % 4 == 0]
    rejected = [r for r in held if any(all(c.holds(r) for c in rule) for rule in rules)]
    assert sum(r["poor"] for r in rejected) >= 0.95 * len(rejected)
    assert sum(r["poor"] for r in rejected) >= 0.6 * sum(r["poor"] for r in held)
    assert learn_rules([]) == []
