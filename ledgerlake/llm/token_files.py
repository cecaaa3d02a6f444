"""Token ids in Parquet files that can be read selectively.

Documents are encoded in ``doc_id`` order and stored as list columns with a
dictionary, in row groups and pages of set size with page indexes, so a reader
can fetch single documents or only their counts. Each file part stores where
its documents begin inside the part; the parts' totals give the place in the
whole stream.

Null texts count as empty: they hold the end id alone. Rows with equal ids are
ordered by their text; a null id comes first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import split
from ledgerlake.llm.encoding import KnownPieces
from ledgerlake.llm.tables import map_batches, table
from ledgerlake.session import run_dir

END_ID = 0
_END = np.array(END_ID, "<u4").tobytes()
FORMAT = {"parquet.block.size": str(32 << 20), "parquet.page.size": str(1 << 20),
          "parquet.page.row.count.limit": "1000", "parquet.enable.dictionary": "true", "compression": "zstd"}


class _Pieces(KnownPieces):
    """Known pieces of which the new ones are encoded together: until then each is an empty buffer."""

    def __init__(self, tokenizer):
        super().__init__(tokenizer.encode)
        self.new: list[tuple[str, bytearray]] = []

    def __missing__(self, piece: str) -> bytearray:
        ids = bytearray()
        self.new.append((piece, ids))
        self.keep(piece, ids)
        return ids

    def encode_new(self) -> None:
        found = self.encode([piece for piece, _ in self.new], is_pretokenized=True, add_special_tokens=False)
        flat, first = np.array(found.ids, "<u4").tobytes(), 0
        ends = 4 * np.bincount(np.array(found.word_ids, np.int64), minlength=len(self.new)).cumsum()
        for (piece, ids), end in zip(self.new, ends.tolist()):
            ids += flat[first:end]
            if piece in self:
                self[piece] = bytes(ids)
            first = end
        self.new.clear()


@lru_cache(maxsize=2)
def _encoder(name: str):
    """Ids of each text as little-endian 32-bit integers: the library encodes the texts' new pre-tokens in one call.

    Byte-level tokenizers never merge across pre-tokens.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(SparkFiles.get(name))
    tokenizer.encode_special_tokens = True
    known = _Pieces(tokenizer)

    def encode(texts: list[str | None]) -> list[bytes]:
        pieces = [list(map(known.__getitem__, split(text or ""))) for text in texts]
        known.encode_new()
        return [b"".join(ids) for ids in pieces]

    return encode


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encodes whole texts and writes ``doc_id``, ``part``, ``first``, ``n_tokens`` and ``ids`` to ``path``."""
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, encode = TaskContext.get().partitionId(), 0, _encoder(name)
        for batch in batches:
            ids = [x + _END for x in encode(batch.column("text").to_pylist())]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)), pa.array(ends[:-1] + first),
                pa.array(np.diff(ends)), pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                names=["doc_id", "part", "first", "n_tokens", "ids"])
            first += int(ends[-1])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (map_batches(ordered, step, "doc_id long, part int, first long, n_tokens long, ids array<int>")
     .write.options(**FORMAT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` in the whole stream, ``n_tokens`` and ``ids`` from files of ``write_tokens``."""
    stored = spark.read.parquet(path)
    base, total = [], 0
    for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():  # a row per file part
        base.append((r.part, total))
        total += r.n
    bases = F.broadcast(spark.createDataFrame(base, "part int, base long"))
    return stored.join(bases, "part").select("doc_id", (F.col("base") + F.col("first")).alias("start"),
                                             "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """CRC-32 of each document's ids as little-endian 32-bit integers, instead of the ids."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start")), pa.array(np.diff(ends).astype(np.int64)),
                 pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return map_batches(tokens, step, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files and reports each document as the files hold it."""
    path = run_dir(spark, "token_files")
    write_tokens(table(spark, source_dir, "documents"),
                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return with_checksum(read_tokens(spark, path))
