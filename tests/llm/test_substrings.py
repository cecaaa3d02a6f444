"""Repeated sequences are removed exactly as a brute-force search over all windows says."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.substrings import KEY, remove_repeats, with_key


def brute(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1
                for j in range(i, i + length)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("length", [6, 35])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)  # made-up words
    word = lambda: rng.choice("ab é cd 日本 xyz q".split()) + str(rng.randrange(40))
    passage = [word() for _ in range(60)]
    texts = [None, "", "one", "a " * 200, "b " * length]
    for _ in range(60):
        body = [word() for _ in range(rng.randrange(120))]
        cut = rng.randrange(60)
        at = rng.randrange(len(body) + 1)
        texts.append(rng.choice([" ", "\n", "\t "]).join(body[:at] + passage[cut:cut + rng.randrange(60)] + body[at:]))
    texts += texts[10:14]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, hash string")
    got = {(r.key_a, r.key_b): (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(df, length).collect()}
    keys = [tuple(r) for r in with_key(df).select(*KEY).collect()]
    assert [got[k] for k in keys] == brute(texts, length)
    assert remove_repeats(df.where(F.lit(False)), length).count() == 0
