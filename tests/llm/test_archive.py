"""Archives give back every payload, and equal payloads are stored once. Pages are made up."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from ledgerlake.llm import archive


def test_round_trip(spark, tmp_path, monkeypatch):
    pages = [None, "", "<p>é🙂\r\n\r\nx</p>", "<p>same</p>", "y" * 5000] * 8 + [f"<p>{i}</p>" for i in range(50)]
    rows = [(i, f"http://x/{i}\n", t, 1) for i, t in enumerate(pages)] + [(3, "u", "<p>same</p>", 1), (None, None, "z", 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    archive.write_archive(df, str(tmp_path / "a"))
    first = {}
    for i, _, t, _ in rows:
        first.setdefault(t or "", i)
    want = []
    for i, _, t, _ in rows:
        data = (t or "").encode()
        again = first[t or ""] != i
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", first[t or ""] if again else None))
    got = [tuple(r) for r in archive.read_archive(spark, str(tmp_path / "a")).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    archive.write_archive(df.limit(0), str(tmp_path / "none"))
    assert archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_bundle_is_plain_zstandard():
    bundle = archive.Bundle()
    parts = [bytes([65 + i]) * 700_000 for i in range(5)]
    for i, p in enumerate(parts):
        bundle.add(i, p)
    content, index = bundle.close()
    spans = archive.frame_offsets(content)
    for place, p in zip(index, parts, strict=True):
        frame = archive.read_frame(content, spans[place["frame"]])
        assert frame[place["offset"]:place["offset"] + place["length"]] == p
    assert zstandard.ZstdDecompressor().stream_reader(content, read_across_frames=True).read() == b"".join(parts)
