"""SentencePiece BPE encoding and decoding by a table of last tokens.

Every prefix of a text has one encoding, and the encoding of a longer prefix is
that of a shorter one plus one token. So it is enough to know the last token of
each prefix: an automaton finds the vocabulary's pieces that end there, and the
right one is the only piece that may follow the last token of the prefix before
it. Two tokens may stand next to each other if merging their joined characters
gives these two again. The ids are then read backwards from the end. A text of n
characters takes O(n) steps, however long its words are.

A text is cut where no piece of the vocabulary crosses, so that frequent parts are
encoded once. Characters outside the vocabulary become byte tokens.

Null texts count as empty and give the begin and end ids alone. Columns other than
``doc_id`` and ``text`` are ignored; repeated rows give repeated results.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.encoding import KnownPieces, encode_table
from ledgerlake.llm.tables import table

SPACE = "▁"
#: Tested pairs of tokens that are remembered at most.
_PAIRS = 2_000_000


class PieceCodec:
    """Encodes texts to 32-bit ids and back by the vocabulary of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        library = SentencePieceProcessor(model_proto=model)
        if library.Normalize(" ﬁ  a\t") != f"{SPACE * 2}ﬁ{SPACE * 2}a\t":
            raise ValueError("only models that keep texts as they are, with a space in front, are supported")
        every = range(len(library))
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {library.unk_id(), *self.byte_ids, *(i for i in every if library.is_control(i))}
        self.pieces = {library.id_to_piece(i): i for i in every if i not in special}
        self.scores = {piece: library.get_score(i) for piece, i in self.pieces.items()}
        self.lengths = [0] * len(library)
        self.surfaces = [b""] * len(library)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.lengths[i], self.surfaces[i] = len(piece), piece.replace(SPACE, " ").encode()
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        for value, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([value])
        self.texts = {i: piece for piece, i in self.pieces.items()}
        self.pairs: dict[int, bool] = {}
        self.split = re.compile(self._parts()).findall
        self.known = KnownPieces(self.encode_part)

    def _parts(self) -> str:
        """A pattern for parts of a text whose borders no piece crosses."""
        long = [piece for piece in self.pieces if len(piece) > 1]
        if any(SPACE in piece.lstrip(SPACE) for piece in long):
            return r"(?s).+"
        joined = "".join(map(re.escape, sorted({c for piece in long for c in piece} - {SPACE})))
        return f"{SPACE}*[{joined}]+|{SPACE}+|[^{joined}{SPACE}]+"

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the pair with the best score is joined first, the leftmost of equal ones."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, 0
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when they meet."""
        key = left << 32 | right
        known = self.pairs.get(key)
        if known is None:
            if len(self.pairs) >= _PAIRS:
                self.pairs.clear()
            pair = [self.texts[left], self.texts[right]]
            known = self.pairs[key] = self.merged("".join(pair)) == pair
        return known

    def encode_part(self, text: str) -> list[int]:
        """The ids of a part of a text, without a space in front."""
        last, lengths, may_follow = [-1] * (len(text) + 1), self.lengths, self.may_follow
        for end, token in self.automaton.iter(text):
            if last[end + 1] < 0:
                before = end + 1 - lengths[token]
                # -1 stands for the text's start or a character outside the vocabulary.
                if last[before] < 0 or may_follow(last[before], token):
                    last[end + 1] = token
        ids, at = [], len(text)
        while at:
            if last[at] < 0:
                ids.extend(self.byte_ids[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                ids.append(last[at])
                at -= lengths[last[at]]
        return ids[::-1]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers, with the begin and end ids."""
        parts = self.split(SPACE + text.replace(" ", SPACE)) if text else []
        begin, end = (np.array(i, dtype="<u4").tobytes() for i in (self.begin, self.end))
        return b"".join([begin, *map(self.known.__getitem__, parts), end])

    def decode(self, ids: list[int]) -> bytes:
        """The text in UTF-8; begin and end ids give nothing, the space in front is left out."""
        return b"".join(map(self.surfaces.__getitem__, ids)).removeprefix(b" ")


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (whole text), ``n_tokens``, and SHA-256 of the ids and of the decoded text."""
    return encode_table(docs, model_file, PieceCodec)


def encode_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(table(spark, source_dir, "documents"), model).drop("ids")
