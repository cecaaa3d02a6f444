"""Word and word-window hashes of whole texts, vectorised over Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters
(0x20 and 0x09 to 0x0D). Hashes are 64-bit polynomials over word bytes (and
over word hashes for windows), taken from running sums, so a window of any
length costs the same. They depend on the text alone, never on the process,
which lets separate Spark jobs compare them. Two different words or windows
share a hash with probability about 2**-64.

Null texts count as empty; they have no words and so no windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in groups of about this many bytes; a longer text is its own group.
GROUP_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambler of 64-bit integers: near inputs get unrelated outputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_BASE = 0xD1342543DE82EF95


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The base and its inverse modulo 2**64, raised to 0, 1, ... 2**bits - 1."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(1 << bits, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _range_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, independent of the start."""
    up, down = _powers(max(int(len(values)).bit_length(), 20))
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of a group of texts.

    ``hashes``, ``starts``, ``ends`` have an entry per word (byte offsets in
    ``data``); text ``k`` owns words ``first[k]`` to ``first[k + 1] - 1``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool):
        space = _SPACE[data]
        edge = np.ones(len(data) + 1, dtype=bool)
        edge[1:-1] = space[1:] != space[:-1]
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        runs = ~space[cuts[:-1]] if len(data) else np.zeros(0, dtype=bool)
        self.data = data
        self.starts, self.ends = cuts[:-1][runs], cuts[1:][runs]
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = _range_hash(_VALUES[fold_case][data], self.starts, self.ends)
        self.counts = np.diff(self.first)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the window that starts at each word, whether it fits in its text)."""
        n = len(self.hashes)
        room = np.repeat(self.first[1:], self.counts) - np.arange(n)
        fits = room >= length
        at = np.arange(n)
        return _range_hash(self.hashes, at, np.minimum(at + length, n)), fits


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one string array with 64-bit offsets, null texts empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def word_groups(column: pa.Array, fold_case: bool = False,
                group_bytes: int = GROUP_BYTES) -> Iterator[tuple[slice, Words]]:
    """The texts of a batch in groups: (rows of the batch, their words)."""
    texts = texts_of(column)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(ends, ends[row] + group_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield slice(row, stop), Words(raw[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row], fold_case)
        row = stop
