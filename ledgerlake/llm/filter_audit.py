"""What each text filter removes, and how that depends on the order of the filters.

Five filters can be applied in 120 orders. Instead of running them, every
document becomes one 32-bit word: bit ``s`` says whether the document survives
the subset ``s`` of the filters (filter ``k`` belongs to subsets with bit ``k``).
Counting each bit over all words of a language and label gives the survivors of
all subsets at once, and every figure of every order is a difference of these
counts. The bits are counted in carry-save form: full adders replace three words
by a sum word and a carry word, so one operation serves all 32 counters.

The filters: A fewer than 100 words; B distinct words below 80% of the words;
C capital letters above 10% of the characters; D one of ``#$%&*|``; E the text of
a document with a smaller ``doc_id``.

Null texts count as empty (they fail A, and E as copies of each other), a null
language is the part ``""``. Rows that repeat a ``doc_id`` are no copies of each
other, and a row without ``doc_id`` is no copy of any. Other columns are ignored.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_batches, stored_rows, table
from ledgerlake.llm.words import texts_of

FILTERS = "ABCDE"
ALL = 2 ** len(FILTERS) - 1
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 100, 80, 10
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
#: Survival word by the set of failed filters: the subsets that hold none of them.
WORDS = np.array([sum(1 << s for s in range(ALL + 1) if not s & failed) for failed in range(ALL + 1)], dtype=np.uint32)
#: Counts kept in memory by a task before it passes them on.
_GROUPS = 1000


def failed_filters(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 0
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[:n], words[n:2 * n], words[2 * n:3 * n]
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, words[3 * n:]])
        for word in words.tolist():
            counts += (word >> np.arange(32) & 1) << weight
        words, weight = np.concatenate(carries) if carries else words[:0], weight + 1
    return counts


def _judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (A to D) and a 128-bit key of every text."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text")).cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest()[:16] for t in texts], pa.binary())],
                names=["doc_id", "part", "failed", "key"])
    rows = docs.select(docs.doc_id.cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return stored_rows(map_batches(rows, step, "doc_id long, part string, failed int, key binary"), "judged_texts")


def _with_copies_and_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (A to E), ``good`` and ``toxic``; joined by ``doc_id``, so copies meet nowhere."""
    first = judged.groupBy("key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(labels.doc_id.cast("long").alias("doc_id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    false = F.lit(False)
    return (judged.join(first, ["doc_id", "key"], "left").join(marks, "doc_id", "left")
            .select("part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"),
                    F.coalesce("good", false).alias("good"), F.coalesce("toxic", false).alias("toxic")))


def subset_survivors(rows: DataFrame) -> DataFrame:
    """``part``, ``subset`` and how many documents (``n``, ``n_good``, ``n_toxic``) survive it."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report():
            parts, good, toxic = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.array(parts, object), 32), pa.string()), pa.array(np.repeat(good, 32)),
                 pa.array(np.repeat(toxic, 32)), pa.array(np.tile(np.arange(32, dtype=np.int32), len(found))),
                 pa.array(np.concatenate(list(found.values())))], names=["part", "good", "toxic", "subset", "n"])
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            words = WORDS[batch.column("failed").to_numpy()]
            groups = (pa.Table.from_batches([batch]).select(["part", "good", "toxic"])
                      .append_column("row", pa.array(range(len(words)))))
            for group in groups.group_by(["part", "good", "toxic"]).aggregate([("row", "list")]).to_pylist():
                key = (group["part"], group["good"], group["toxic"])
                found[key] = found.get(key, 0) + count_bits(words[group["row_list"]])
            if len(found) > _GROUPS:
                yield report()
                found = {}
        if found:
            yield report()
    counts = map_batches(rows, step, "part string, good boolean, toxic boolean, subset int, n long")
    return counts.groupBy("part", "subset").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))


def order_figures(n: list[int], n_good: list[int], n_toxic: list[int]) -> Iterator[tuple]:
    """The figures of every step of every order, from the survivors of the 32 subsets."""
    shapley = []
    for k in range(len(FILTERS)):
        befores = [s for s in range(ALL + 1) if not s >> k & 1]
        ways = [factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in befores]
        shapley.append(sum(w * (n[s] - n[s | 1 << k]) for s, w in zip(befores, ways)))
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            removed = n[before] - n[after]
            yield ("".join(FILTERS[i] for i in order), step, n[after], removed, n[0] - n[1 << k] - removed,
                   n[ALL ^ 1 << k] - n[ALL], n_good[before] - n_good[after], n_toxic[before] - n_toxic[after], shapley[k])
            before = after


FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``.

    ``kept`` and ``removed`` count documents after and at this step, ``redundant``
    those that fail its filter but were removed before, ``unique_fails`` those that
    fail no other filter, ``good_lost`` and ``toxic_lost`` the removed ones with
    that label, ``shapley`` the filter's removals summed over all orders.
    """
    counts = subset_survivors(_with_copies_and_labels(_judged(docs), labels))
    parts = counts.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "n", "n_good", "n_toxic"))).alias("s"))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                figures = zip(*order_figures(*([s[c] for s in row["s"]] for c in ("n", "n_good", "n_toxic"))))
                order, at, *rest = map(list, figures)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(order)), pa.array(order), pa.array(at, pa.int32()),
                     *(pa.array(c, pa.int64()) for c in rest)], names=["part", "filter_order", "step", *FIGURES])
    return map_batches(parts, step, "part string, filter_order string, step int, "
                       + ", ".join(f"{c} long" for c in FIGURES))


def audit_filters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The interaction of five text filters over the whole corpus, by language."""
    return audit_filters(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))
