"""Groups equal a brute-force comparison of all pairs."""

from __future__ import annotations

import glob
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import ngram_join
from ledgerlake.llm.ngram_join import similar_groups, similar_texts
from ledgerlake.llm.tables import short_lived_shuffles, stored_rows


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    parent = list(range(len(sets)))
    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[top(i)] = top(j)
    least = {}
    for k, (i, _) in enumerate(sets):
        least[top(k)] = min(i, least.get(top(k), i))
    return sorted((i, len(s), least[top(k)]) for k, (i, s) in enumerate(sets))


def test_equals_brute_force(spark):
    rng = random.Random(3)  # made-up words
    word = lambda: rng.choice("ab É cd 日本 Xyz q".split()) + str(rng.randrange(30))
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    shared = [word() for _ in range(25)]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(5, 120))] + shared
        for _ in range(12):
            base = list(base)
            for _ in range(rng.randrange(1, 4)):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base))
    texts += texts[20:25]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_groups(df).collect())) == brute(rows)
    assert similar_groups(df.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("block_sets", [512, 7])
def test_every_link_inside_a_group(spark, monkeypatch, block_sets):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block_sets)
    rng = random.Random(4)  # made-up words
    texts = [None, "", "one two", "ONE two", "alone here"]
    for size in (40, 90):
        base = [f"w{rng.randrange(1000)}" for _ in range(size)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(size)] = f"x{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    near = lambda a, b: bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)
    found = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = found.documents.collect()
    assert {r.doc_id: r.n_links for r in rows} == {
        i: sum(near(a, b) for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    of = {r.set_id: frozenset(sets[r.doc_id]) for r in rows}
    pairs = [(frozenset((of[r.a], of[r.b])), r.n_common) for r in found.pairs.collect()]
    different = list({frozenset(s) for s in sets})
    expected = {(frozenset((a, b)), len(a & b)) for i, a in enumerate(different) for b in different[:i] if near(a, b)}
    assert len(pairs) == len(expected) and set(pairs) == expected


def test_only_blocks_in_reach_meet(spark, monkeypatch):
    met = []
    pairs = ngram_join._block_pairs
    monkeypatch.setattr(ngram_join, "_block_pairs", lambda *a: met.append(pairs(*a)) or met[-1])
    # One list: sets of 100, 110 and 1000 n-grams that begin with its n-gram, and one of 100 that has it late.
    rows = [(7, 1, 100, 99, 1), (7, 2, 110, 109, 2), (7, 3, 1000, 999, 3), (7, 4, 100, 76, 4)]
    index = spark.createDataFrame(rows, "gram long, node long, size int, rest int, component long")
    assert [tuple(r) for r in ngram_join._across(index, 75).collect()] == [(1, 2)]
    assert met[0].count() == 1


def test_one_shuffle_finds_the_lists_and_their_heads(spark):
    rows = [(1, 10, 5, 4, 2.0), (1, 11, 6, 5, 3.0), (2, 10, 5, 3, 2.0), (3, 12, 7, 6, 1.0), (3, 13, 7, 6, 1.0)]
    index = spark.createDataFrame(rows, "gram long, node long, size int, rest int, common float")
    lists = ngram_join._lists(index)
    assert lists._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.gram, r.node, r.size, r.rest, tuple(r.head)) for r in lists.collect()) == [
        (1, 10, 5, 4, (11, 6)), (1, 11, 6, 5, (11, 6)), (3, 12, 7, 6, (13, 7)), (3, 13, 7, 6, (13, 7))]


def test_shuffle_files_go_when_their_query_ends(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    files = lambda: {f for d in spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
                     for f in glob.glob(f"{d}/*/shuffle_*.data")}
    old = files()
    with short_lived_shuffles(spark):
        stored_rows(spark.range(1000).repartition(3, "id"), "rows")
    assert not files() - old
    assert spark.conf.get(key) == before


def test_the_order_does_not_depend_on_the_number_of_tasks(spark):
    rng = random.Random(7)  # made-up words, one passage in every text
    passage = " ".join(f"p{i}" for i in range(9))
    texts = [f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(200)]
    packed = ngram_join._texts(spark.createDataFrame([(t,) for t in texts], "text string"), 5)
    one, many = (ngram_join._frequencies(packed.repartition(k), 5) for k in (1, 7))
    assert (one == many).all()
    assert sorted(one)[-5:] == [round(8 * 7.651)] * 5  # the passage's five n-grams, 200 times each
