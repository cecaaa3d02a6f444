"""Encoding and decoding equal the sentencepiece library's."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from ledgerlake.llm.encoding import KnownPieces
from ledgerlake.llm.piece_codec import PieceCodec, encode_documents


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_matches_library(spark):
    with open(_path(), "rb") as fh:
        codec = PieceCodec(fh.read())
    library = SentencePieceProcessor(model_file=_path())
    rng = random.Random(6)
    letters, pieces = "ab ▁e  th\n\té日😀1 2.,'in-\x00\x7f", sorted(codec.pieces)
    texts = ["", " ", "<s> </s> <unk> <0x41>", "a" * 3000, *(" " * n + "x" + " " * (40 - n) for n in range(40))]
    for _ in range(2000):  # made-up texts
        texts.append("".join(rng.choices(letters, k=rng.randrange(50))))
        texts.append("".join(rng.choices(pieces, k=rng.randrange(10))))
    for text in texts:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_bos=True, add_eos=True)
        assert codec.decode(ids) == library.decode(ids).encode()


def test_encodes_a_table(spark):
    library = SentencePieceProcessor(model_file=_path())
    texts = [None, "", "Made-up text\nof two lines", "日本 🙂" * 500, "Made-up text\nof two lines"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_documents(docs, _path()).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_bos=True, add_eos=True)
        assert (rows[i].ids, rows[i].n_tokens) == (ids, len(ids))
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), _path()).count() == 0


def test_remembers_a_bounded_number_of_pieces():
    asked = []
    known = KnownPieces(lambda piece: asked.append(piece) or [len(piece)], entries=4, length=3)
    for piece in ("a", "b", "c", "d", "a", "e", "d", "a", "long", "long"):
        assert np.frombuffer(known[piece], "<u4").tolist() == [len(piece)]
    assert asked == ["a", "b", "c", "d", "e", "a", "long", "long"] and len(known) == 4
