"""Byte-level BPE encoding and decoding with a bucketed rank queue.

Every pre-token is a linked list of byte parts. Each merge rank has a bucket
with the list positions whose pair has that rank, and a two-level bitmap marks
the buckets in use, so the next merge is two find-first-set steps away. Entries
that an earlier merge made stale are skipped when they come up. A pre-token of
n bytes costs O(n log n), which keeps very long ones (one unbroken run of
letters) cheap.

Null texts count as empty and give no ids. Columns other than ``doc_id`` and
``text`` are ignored; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
import re
from heapq import heappop, heappush

import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.encoding import KnownPieces, encode_table
from ledgerlake.llm.tables import table

_WORD_BITS = 256


#: Python's white space has four control characters (0x1C to 0x1F) more than Unicode's.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters (most pre-tokens, so first), contractions, numbers and others, with a space in front if there is one; white space.
_SPLIT = " ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
_split = regex.compile(_SPLIT.format(letter=r"\p{L}", number=r"\p{N}", space=_SPACES)).findall
_split_ascii = re.compile(_SPLIT.format(letter="A-Za-z", number="0-9", space=r"\t-\r ")).findall


def _listed(kind: str) -> str:
    """The characters of a class below U+10000 as ranges, for a module that does not know the class."""
    runs = regex.findall(f"{kind}+", "".join(map(chr, (*range(0xD800), *range(0xE000, 0x10000)))))
    return "".join(f"{run[0]}-{run[-1]}" for run in runs)


_split_common = re.compile(_SPLIT.format(letter=_listed(r"\p{L}"), number=_listed(r"\p{N}"), space=_SPACES)).findall
_rare = re.compile("[\U00010000-\U0010ffff]").search


def split(text: str) -> list[str]:
    """The pre-tokens of a text; ``re`` is faster, but slow with classes that reach beyond U+FFFF."""
    if text.isascii():
        return _split_ascii(text)
    return _split(text) if _rare(text) else _split_common(text)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: always the lowest rank's leftmost pair is merged next."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))      # part at i covers piece[i:end[i]]; 0 marks a merged-away part
    before = list(range(-1, n - 1))
    pair_rank = [rank_of(piece[i:i + 2]) for i in range(n - 1)] + [None]
    buckets: dict[int, list[int]] = {}  # list positions by rank
    words: dict[int, int] = {}          # bitmap of the ranks in use, in words
    summary = 0                         # bitmap of the words in use
    fresh = range(n - 1)
    while True:
        for i in fresh:
            rank = pair_rank[i]
            if rank is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                word = rank // _WORD_BITS
                words[word] = words.get(word, 0) | 1 << rank % _WORD_BITS
                summary |= 1 << word
        if not summary:
            break
        word = (summary & -summary).bit_length() - 1
        bits = words[word]
        rank = word * _WORD_BITS + (bits & -bits).bit_length() - 1
        i = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
        if pair_rank[i] != rank:
            fresh = ()  # an earlier merge took or changed this pair
            continue
        j = end[i]
        k = end[i] = end[j]
        pair_rank[j] = None
        pair_rank[i] = rank_of(piece[i:end[k]]) if k < n else None
        if k < n:
            before[k] = i
        fresh = (i,)
        if i:
            h = before[i]
            pair_rank[h] = rank_of(piece[h:k])
            fresh = (h, i)
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


class Codec:
    """Encodes texts to 32-bit ids and back by a rank file's lines (base64 bytes, rank)."""

    def __init__(self, rank_lines: bytes):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.known = KnownPieces(lambda piece: merge(piece.encode(), self.ranks))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        return b"".join(map(self.known.__getitem__, split(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (whole text), ``n_tokens``, and SHA-256 of the ids and of the decoded bytes."""
    return encode_table(docs, rank_file, Codec)


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(table(spark, source_dir, "documents"), ranks).drop("ids")
