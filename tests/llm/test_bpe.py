"""Encoding equals the tiktoken library's, and decoding gives the text back."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import tiktoken

from ledgerlake.llm.bpe import _split, Codec, encode_documents, split

# The split pattern published with the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts, some deliberately odd.
TEXTS = ["", " ", "Hello world's  end\n\n x", "a" * 5000, "ab" * 3000 + "é", "\x1c\x1d a\x85b　c", "日本語テキスト 🙂🙂",
         "it'll 12345 ½²", "\t\t\r\n tail  ", None, "Hello world's  end\n\n x"]


def _path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_matches_library(spark):
    with open(_path(), "rb") as fh:
        codec = Codec(fh.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    every = "".join(f" {chr(c)}a{chr(c)}" for c in range(0x3100))
    for text in [t or "" for t in TEXTS] + [every]:
        ids = np.frombuffer(codec.encode(text), "<u4").tolist()
        assert ids == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_documents(df, _path()).collect()}
    assert len(rows) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        ids = library.encode_ordinary(t or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert encode_documents(df.limit(0), _path()).count() == 0


def test_texts_split_alike_whatever_characters_they_hold():
    letters = [chr(c) for c in (*range(0xD800), *range(0xE000, 0x10000))]
    for text in ("".join(letters), " ".join(letters), "'".join(letters), "s 1".join(letters), "it's we'll 'x '\u2003\u2003é"):
        assert split(text) == _split(text)
        assert split(text + "🙂") == _split(text + "🙂")
