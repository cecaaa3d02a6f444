"""What the tokenizers written here share: a bounded memory of pieces, and encoding a table."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from ledgerlake.llm.tables import map_batches


class KnownPieces(dict):
    """Ids of pieces by their text, as little-endian 32-bit integers; new ones are encoded when asked for.

    Holds ``entries`` pieces of up to ``length`` characters. When full, it
    forgets the half it has held longest. Longer pieces are encoded each time.
    """

    def __init__(self, encode: Callable[[str], list[int]], entries: int = 600_000, length: int = 64):
        super().__init__()
        self.encode, self.entries, self.length = encode, entries, length

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece), dtype="<u4").tobytes()
        self.keep(piece, ids)
        return ids

    def keep(self, piece: str, ids: bytes) -> None:
        if len(piece) <= self.length:
            if len(self) >= self.entries:
                for old in list(islice(self, self.entries // 2)):
                    del self[old]
            self[piece] = ids


@lru_cache(maxsize=2)
def _codec(make: Callable[[bytes], object], name: str):
    with open(SparkFiles.get(name), "rb") as fh:
        return make(fh.read())


def encode_table(docs: DataFrame, model_file: str, make: Callable[[bytes], object]) -> DataFrame:
    """``doc_id``, ``ids`` (whole text), ``n_tokens``, and SHA-256 of the ids and of the decoded text.

    ``make`` turns the file's content into a codec: its ``encode`` gives the ids of
    a text as little-endian 32-bit integers, its ``decode`` the text's bytes.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(make, name)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            flat = np.frombuffer(b"".join(ids), dtype="<i4")
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                pa.array(np.diff(ends)),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(codec.decode(flat[a:b].tolist())).hexdigest()
                          for a, b in zip(ends[:-1], ends[1:])], pa.string()),
            ], names=["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(docs.select(docs.doc_id.cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string")
