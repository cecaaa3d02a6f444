"""Files hold what the tokenizer gives, in order and without gaps."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.token_files import _Pieces, read_tokens, with_checksum, write_tokens


def test_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "Made-up text", "é🙂 <|endoftext|>", "x" * 3000] * 30
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)][::-1], "doc_id long, text string, part int")
    write_tokens(docs.repartition(5), path, str(tmp_path / "t"))
    got = with_checksum(read_tokens(spark, str(tmp_path / "t"))).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start, want = 0, []
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want
    write_tokens(docs.limit(0), path, str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_new_pieces_are_encoded_together():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    asked = []

    class Counting:
        def encode(self, pieces, **options):
            asked.append(len(pieces))
            return tokenizer.encode(pieces, **options)

    known = _Pieces(Counting())
    long = "xy" * 50  # too long to be kept
    for pieces, new in ([" one", "é🙂", " one", long, long], 4), ([" one", " quizzically", long], 2):
        ids = [known[p] for p in pieces]
        known.encode_new()
        assert asked.pop() == new and not asked
        assert [np.frombuffer(x, "<u4").tolist() for x in ids] == \
            [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]
