"""Removing word sequences that repeat anywhere in the corpus, level by level.

A repeated window of ``length`` words contains repeated windows of half that
length. The search therefore starts with short windows and extends only those
that repeat:

1. Short level. Of all short windows inside a long one, the one with the
   smallest hash (the leftmost of equals) stands for it. Equal long windows
   choose equal short ones, so it is enough to count the chosen ones, about one
   word in ten.
2. Double length. Long windows whose short window repeats are hashed and
   counted. None is left to extend beyond ``length``.

Equal texts are read once. A text that occurs twice repeats all its windows.
Windows are compared by 64-bit hashes of their words. Null and empty texts have
no words; texts shorter than a window keep all words. Repeated rows, also with
one ``doc_id``, count as separate documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_batches, stored_rows, table
from ledgerlake.llm.words import Words, word_groups

LENGTH = 35
#: Columns that identify a text.
KEY = ["key_a", "key_b"]


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every long window that fits: (its start, its anchor's position, its anchor's hash)."""
    half = (length + 1) // 2
    span = length - half + 1
    hashes, _ = words.windows(half)
    starts = np.flatnonzero(words.windows(length)[1])
    if not len(starts):
        return starts, starts, hashes[:0]
    at = np.empty(len(hashes) - span + 1, dtype=np.int64)
    views = sliding_window_view(hashes, span)
    for k in range(0, len(at), 1 << 16):
        at[k:k + (1 << 16)] = views[k:k + (1 << 16)].argmin(axis=1)
    chosen = starts + at[starts]
    return starts, chosen, hashes[chosen]


def _windows(batch: pa.RecordBatch, rows: slice, hashes: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """Each text's different windows with its key and how often they occur in all its copies."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    take = owner[first] + rows.start
    times = np.diff(np.append(first, len(hashes))) * batch.column("copies").to_numpy()[take]
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes[first].view(np.int64)), *[batch.column(k).take(pa.array(take)) for k in KEY], pa.array(times)],
        names=["hash", *KEY, "n"])


def _short_level(length: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in word_groups(batch.column("text")):
                starts, at, hashes = _anchors(words, length)
                at, first = np.unique(at, return_index=True)
                owner = np.searchsorted(words.first, at, side="right") - 1
                yield _windows(batch, rows, hashes[first], owner)
    return step


def _long_level(length: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found").to_pylist()
            for rows, words in word_groups(batch.column("text")):
                starts, _, anchor = _anchors(words, length)
                owner = np.searchsorted(words.first, starts, side="right") - 1
                edges = np.searchsorted(owner, np.arange(rows.stop - rows.start + 1))
                live = np.zeros(len(starts), dtype=bool)
                for k, known in enumerate(found[rows]):
                    part = slice(edges[k], edges[k + 1])
                    live[part] = np.isin(anchor[part], np.array(known or [], dtype=np.int64).view(np.uint64))
                yield _windows(batch, rows, words.windows(length)[0][starts[live]], owner[live])
    return step


def _cut(length: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, copies = batch.column("found").to_pylist(), batch.column("copies").to_pylist()
            n_words, n_removed, kept = [], [], []
            for rows, words in word_groups(batch.column("text")):
                hashes, fits = words.windows(length)
                raw = words.data.tobytes()
                for k, row in enumerate(range(rows.start, rows.stop)):
                    a, b = int(words.first[k]), int(words.first[k + 1])
                    hit = fits[a:b].copy()
                    if copies[row] < 2:
                        hit &= np.isin(hashes[a:b], np.array(found[row] or [], dtype=np.int64).view(np.uint64))
                    edge = np.zeros(b - a + length + 1, dtype=np.int64)
                    at = np.flatnonzero(hit)
                    edge[at] += 1
                    edge[at + length] -= 1
                    stay = np.flatnonzero(np.cumsum(edge)[: b - a] == 0) + a
                    n_words.append(b - a)
                    n_removed.append(b - a - len(stay))
                    kept.append(b" ".join([raw[s:e] for s, e in zip(words.starts[stay].tolist(),
                                                                    words.ends[stay].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(k) for k in KEY], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())], names=[*KEY, "n_words", "n_removed", "kept_text"])
    return step


def _repeated(windows: DataFrame) -> DataFrame:
    """The key of a text and ``found``: its windows that start at two places or more, in all texts and copies.

    Counting comes first, so a window in very many texts is one row per task
    when it is shuffled; what returns to the texts is distinct per text.
    """
    windows = stored_rows(windows, "windows")
    twice = windows.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")
    return windows.join(twice, "hash").groupBy(*KEY).agg(F.collect_list("hash").alias("found"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per distinct text: its key (see ``with_key``), ``n_words``, ``n_removed`` and ``kept_text``."""
    texts = stored_rows(with_key(docs.select(F.coalesce(docs.text, F.lit("")).alias("text"))).groupBy(*KEY)
                        .agg(F.first("text").alias("text"), F.count("*").alias("copies")), "texts")
    schema = "hash long, key_a long, key_b long, n long"
    short = _repeated(map_batches(texts, _short_level(length), schema))
    candidates = texts.join(short, KEY)
    long = _repeated(map_batches(candidates, _long_level(length), schema))
    return map_batches(texts.join(long, KEY, "left"), _cut(length),
                       "key_a long, key_b long, n_words long, n_removed long, kept_text string")


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``KEY``, 128 bits that equal texts share; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"key_a": F.xxhash64(text), "key_b": F.xxhash64(F.lit("second"), text)})


def remove_repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words kept and removed per document when sequences of 35 words may occur once only."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    cut = stored_rows(remove_repeats(docs).select(*KEY, "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")),
                      "digests")
    return with_key(docs).drop("text").join(cut, KEY).select("doc_id", "n_words", "n_removed", "kept_sha256")
