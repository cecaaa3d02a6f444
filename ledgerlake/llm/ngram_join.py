"""Documents whose sets of word n-grams have a Jaccard similarity of 0.75 or more.

The join is exact. It orders each set from rare to frequent n-grams; two
similar sets then share one of their first n-grams (the prefix). Relations
between sets save most of the work:

* equal sets are one node, whatever their number of copies;
* every set of a list of the index (the sets with one n-gram in their prefix) is
  first compared with the one whose n-grams are the most frequent, which is the
  centre of a group of near copies. Sets similar to the same one are in one
  component, so only pairs across components remain to be compared to know all
  components;
* for these, each list is cut into blocks by set size and by the n-gram's
  position in the set. Only blocks that can reach the similarity are joined;
* every link lies inside a component. All links are found by comparing the sets
  of each component with each other, in blocks, so that a text is sent once for
  each block and not once for each pair.

The order of n-grams affects speed alone. It follows their frequency among all
different sets, which is counted for groups of n-grams in a table of fixed size.

Null texts and texts without words have an empty set and no links. Fewer words
than ``n`` form one n-gram. Repeated rows, also with one ``doc_id``, are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import components
from ledgerlake.llm.tables import map_batches, short_lived_shuffles, stored, stored_rows, table
from ledgerlake.llm.words import Words, _range_hash, mix, word_groups

N = 5
PERCENT = 75
#: Counters for the frequency of n-grams, which share them by their hash; every task knows one byte of each.
SLOTS = 1 << 22
_PART = 1 << 16
#: A component is compared in blocks of about this many n-grams and sets.
BLOCK_GRAMS, BLOCK_SETS = 1 << 20, 512


class SimilarTexts(NamedTuple):
    """All links of a corpus, between sets of n-grams, and the documents that have these sets."""

    #: ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` (other documents it is similar to) and ``set_id``.
    documents: DataFrame
    #: ``a`` and ``b``, the ``set_id`` of two different similar sets, each pair once, and ``n_common`` n-grams.
    pairs: DataFrame


def _sets(words: Words, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, ascending."""
    hashes, fits = words.windows(n)
    short = (words.counts > 0) & (words.counts < n)
    first, last = words.first[:-1], words.first[1:]
    whole = _range_hash(words.hashes, first[short], last[short])
    at = np.cumsum(short) - 1
    for k in range(len(first)):
        part = slice(first[k], last[k])
        yield whole[at[k]:at[k] + 1] if short[k] else np.unique(hashes[part][fits[part]])


def _node(grams: np.ndarray) -> int:
    """One number for a set; equal sets share it."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _each_set(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    for _, words in word_groups(column, fold_case=True):
        yield from _sets(words, n)


def _signed(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array((np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)).view(np.int64))


def _nodes(docs: DataFrame, n: int) -> DataFrame:
    """``doc_id``, set size and node of every document."""
    def step(batches):
        for batch in batches:
            sets = [(len(s), _node(s)) for s in _each_set(batch.column("text"), n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([s[0] for s in sets], pa.int64()),
                 pa.array([s[1] for s in sets], pa.int64())], names=["doc_id", "size", "node"])
    return map_batches(docs, step, "doc_id long, size long, node long")


def _unpack(column: pa.Array) -> pa.Array:
    open_text = zstandard.ZstdDecompressor().decompress
    return pa.array([open_text(x) for x in column.to_pylist()], pa.large_binary()).cast(pa.large_string())


def _texts(docs: DataFrame, n: int) -> DataFrame:
    """One compressed text for each different set, partitioned by ``node`` so that later joins leave texts in place."""
    def step(batches):
        for batch in batches:
            sets = [(len(s) > 0, _node(s)) for s in _each_set(batch.column("text"), n)]
            pack = zstandard.ZstdCompressor().compress
            packed = [pack((t or "").encode()) for t in batch.column("text").to_pylist()]
            rows = pa.RecordBatch.from_arrays([pa.array([s[1] for s in sets], pa.int64()), pa.array(packed, pa.binary())],
                                              names=["node", "packed"])
            yield rows.filter(pa.array([s[0] for s in sets], pa.bool_()))
    return map_batches(docs.select("text"), step, "node long, packed binary").dropDuplicates(["node"])


def _frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """A level from 0 to 255 for each slot: how often the corpus has n-grams of that slot, eight steps a doubling.

    Every task counts into a table of ``SLOTS`` counters; the tables are added up part by part.
    """
    def count(batches):
        def add():
            slots, times = np.unique(np.concatenate(seen) % SLOTS, return_counts=True)
            counts[slots] += times.astype(np.uint32)
        counts, seen, held = np.zeros(SLOTS, np.uint32), [], 0
        for batch in batches:
            for grams in _each_set(_unpack(batch.column("packed")), n):
                seen.append(grams)
                held += len(grams)
            if held > 1 << 22:
                add()
                seen, held = [], 0
        if seen:
            add()
        pack = zstandard.ZstdCompressor().compress
        for part, own in enumerate(np.split(counts, SLOTS // _PART)):
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pack(own)], pa.binary())],
                                                 names=["part", "counts"])

    def total(batches):
        def report():
            levels = np.minimum(np.round(8 * np.log2(1 + counts)), 255).astype(np.uint8)
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([levels.tobytes()], pa.binary())],
                                              names=["part", "levels"])
        now, counts, unpack = None, None, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                if part != now:
                    if now is not None:
                        yield report()
                    now, counts = part, np.zeros(_PART)
                counts += np.frombuffer(unpack(packed), np.uint32)
        if now is not None:
            yield report()

    parts = map_batches(texts, count, "part int, counts binary").repartition("part").sortWithinPartitions("part")
    levels = np.zeros(SLOTS, np.uint8)
    for row in map_batches(parts, total, "part int, levels binary").toArrow().to_pylist():  # SLOTS bytes in all
        levels[row["part"] * _PART:(row["part"] + 1) * _PART] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _prefixes(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The index: ``gram``, ``node``, ``size``, how many n-grams follow it in the set's order, and ``common``.

    ``common`` is the mean frequency level of the set's n-grams: of similar sets, the
    one that has most in common with the others has the highest.
    """
    levels = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, n))

    def step(batches):
        level = levels.value
        for batch in batches:
            out, sizes, rests, nodes, common = [], [], [], [], []
            for s in _each_set(_unpack(batch.column("packed")), n):
                if not len(s):
                    continue
                keep = len(s) - (-(-percent * len(s) // 100)) + 1
                frequency = level[s % SLOTS]
                out.append(s[np.argsort(frequency, kind="stable")[:keep]])
                common.append(np.full(keep, frequency.mean(), np.float32))
                sizes.append(np.full(keep, len(s)))
                rests.append(len(s) - 1 - np.arange(keep))
                nodes.append(np.full(keep, _node(s)))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [_signed(out), pa.array(np.concatenate(nodes)), pa.array(np.concatenate(sizes), pa.int32()),
                     pa.array(np.concatenate(rests), pa.int32()), pa.array(np.concatenate(common))],
                    names=["gram", "node", "size", "rest", "common"])
    return map_batches(texts, step, "gram long, node long, size int, rest int, common float")


def _lists(index: DataFrame) -> DataFrame:
    """The lists of two sets or more, each row with the list's ``head``: its set of the most frequent n-grams.

    Most n-grams are in one set only. One shuffle of the index both drops these and finds the heads.
    """
    of_gram = Window.partitionBy("gram")
    return (index.withColumn("n", F.count("*").over(of_gram))
            .withColumn("head", F.max(F.struct("common", "node", "size")).over(of_gram).dropFields("common"))
            .where("n > 1").drop("n", "common"))


def _across(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different components that one list holds and that can reach the similarity."""
    reach = lambda size, rest: ((F.least(f"x.{rest}", f"y.{rest}") + 1) * (100 + percent)
                                >= (F.col(f"x.{size}") + F.col(f"y.{size}")) * percent)
    index = index.withColumn("block", (F.floor(F.log("size") * 8) * 16
                                       + F.floor((F.col("size") - F.col("rest") - 1) * 16 / F.col("size"))).cast("int"))
    blocks = _block_pairs(index, reach)
    x, y = index.alias("x"), index.withColumnRenamed("block", "other").alias("y")
    return (x.join(blocks, ["gram", "block"]).alias("x")
            .join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.other") == F.col("y.other"))
                  & (F.col("x.component") < F.col("y.component")) & reach("size", "rest"))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def _block_pairs(index: DataFrame, reach: Callable[[str, str], Column]) -> DataFrame:
    """``gram``, ``block`` and ``other``: blocks of a list whose smallest sets and earliest positions can reach it."""
    bounds = index.groupBy("gram", "block").agg(
        F.min("size").alias("least"), F.max("rest").alias("most"), F.min("component").alias("lo"),
        F.max("component").alias("hi"))
    return (bounds.alias("x").join(bounds.alias("y"), (F.col("x.gram") == F.col("y.gram"))
                                   & (F.col("x.lo") < F.col("y.hi")) & reach("least", "most"))
            .select("x.gram", "x.block", F.col("y.block").alias("other")))


def _linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of nodes whose whole sets reach the similarity."""
    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(_each_set(_unpack(batch.column("x")), n), _each_set(_unpack(batch.column("y")), n)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("packed").alias("x")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("packed").alias("y")), "b"))
    return stored(map_batches(both, compare, "a long, b long"))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[gram] > 1
    owner, gram = owner[shared], (np.cumsum(counts > 1) - 1)[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    total, width = int(np.count_nonzero(counts > 1)), max(1, (1 << 22) // len(sets))
    for at in range(0, total, width):
        part = slice(*np.searchsorted(gram, [at, at + width]))
        has = np.zeros((len(sets), min(width, total - at)), np.float32)
        has[owner[part], gram[part] - at] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _blocks(group: DataFrame, texts: DataFrame, copies: DataFrame) -> DataFrame:
    """The sets to compare with each other: rows with equal ``component``, ``lo`` and ``hi``, in sequence.

    A set of block ``part`` meets its own block and every other one of its component.
    """
    sets = group.join(copies, "node")
    parts = F.ceil(F.greatest(F.sum("size") / BLOCK_GRAMS, F.count("*") / BLOCK_SETS)).cast("int")
    # At most one row for each full block of the corpus.
    large = sets.groupBy("component").agg(parts.alias("parts")).where("parts > 1")
    sets = (sets.join(F.broadcast(large), "component", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    return (sets.join(texts, "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("component", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
                    "part", "node", "copies", "packed")
            .repartition("component", "lo", "hi").sortWithinPartitions("component", "lo", "hi"))


def _compared(blocks: DataFrame, n: int, percent: int, count: bool) -> DataFrame:
    """All links inside the components: as pairs, or the number of linked documents by ``node``."""
    def links(key, rows):
        part, node, copies, sets = zip(*rows)
        part, node, copies = np.array(part), np.array(node), np.array(copies)
        common, size = _common(sets), np.array([len(s) for s in sets])
        near = 100 * common >= percent * (size[:, None] + size - common)
        near &= (part[:, None] != part) if key[1] != key[2] else ~np.eye(len(sets), dtype=bool)
        if count:
            return node, near @ copies
        a, b = np.nonzero(near & (node[:, None] < node))
        return node[a], node[b], common[a, b]

    names = ["node", "n"] if count else ["a", "b", "n_common"]

    def step(batches):
        now, rows, found = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("component", "lo", "hi")))
            values = (batch.column(c).to_pylist() for c in ("part", "node", "copies"))
            for key, *row in zip(keys, *values, _each_set(_unpack(batch.column("packed")), n)):
                if key != now:
                    if len(rows) > 1:
                        found.append(links(now, rows))
                    now, rows = key, []
                    if len(found) > 1000 or found and len(found[-1][0]) > 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)
                        found = []
                rows.append(row)
        if len(rows) > 1:
            found.append(links(now, rows))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)

    return map_batches(blocks, step, ", ".join(f"{c} long" for c in names))


def _grouped(docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with ``node`` and ``component_id``, the component of each linked node, and the texts."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    nodes = stored_rows(_nodes(docs, n), "nodes")
    texts = stored(_texts(docs, n))

    index = stored_rows(_lists(_prefixes(texts, n, percent)), "index")
    near = f"greatest(size, head.size) * {percent} <= 100 * least(size, head.size) AND node <> head.node"
    first = index.where(near).select(F.col("head.node").alias("a"), F.col("node").alias("b")).distinct()
    first = stored_rows(first, "pairs")
    links = _linked(first, texts, n, percent)

    # What the first comparisons did not settle: pairs of a list in different components.
    group = components(links)
    index = (index.join(group, "node", "left")
             .select("gram", "node", "size", "rest", F.coalesce("component", "node").alias("component")))
    open_lists = index.groupBy("gram").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    index = stored_rows(index.join(open_lists.where("lo <> hi").select("gram"), "gram"), "open_index")
    settled = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    across = _across(index, percent).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _linked(stored_rows(across.join(settled, ["a", "b"], "left_anti"), "pairs"), texts, n, percent)
    group = components(links.union(more))

    member = nodes.join(group, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = member.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    member = (member.join(least, "component", "left")
              .select("doc_id", "node", F.col("size").alias("n_shingles"),
                      F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))
    return member, group, texts


def similar_groups(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links."""
    with short_lived_shuffles(docs.sparkSession):
        member, _, _ = _grouped(docs, n, percent)
    return member.select("doc_id", "n_shingles", "component_id")


def similar_texts(docs: DataFrame, n: int = N, percent: int = PERCENT) -> SimilarTexts:
    """The groups of ``similar_groups`` with every link inside them."""
    member, group, texts = _grouped(docs, n, percent)
    copies = (member.where("n_shingles > 0").groupBy("node")
              .agg(F.count("*").alias("copies"), F.first("n_shingles").alias("size")))
    blocks = _blocks(group, texts, copies)
    others = _compared(blocks, n, percent, count=True).groupBy("node").agg(F.sum("n").alias("others"))
    known = copies.join(others, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    documents = member.join(known, "node", "left").select(
        "doc_id", "n_shingles", "component_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("node").alias("set_id"))
    return SimilarTexts(documents, _compared(blocks, n, percent, count=False))


def similar_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over five-word shingles, with each document's number of links."""
    return similar_texts(table(spark, source_dir, "documents")).documents.drop("set_id")
