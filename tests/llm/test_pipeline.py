"""The pipeline's stages take effect, whatever else the documents carry."""

from __future__ import annotations

import random
import shutil

import pytest

import corpus_pipeline

OTHERS = ["stats", "verdict", "first", "key_a", "kept_text", "doc", "n_hit", "key"]


def test_stages(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder).checkpoint()
        assert 0 < kept.count() <= docs.count()
        if name != "token_ids":
            assert kept.columns == docs.columns
        docs = kept
    assert docs.where("n_tokens <> size(ids)").count() == 0


@pytest.fixture(scope="module")
def small(spark, data_root, tmp_path_factory):
    """A folder with a few made-up documents, of which some repeat, hold a passage of another or a benchmark text."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{data_root}/odd/{name}.parquet", folder / f"{name}.parquet")
    rng = random.Random(11)
    text = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}word{rng.randrange(9999)}" for _ in range(n))
    passage, alone = text(60), text(150)
    item = spark.read.parquet(str(folder / "benchmark.parquet")).where("size(split(text, ' ')) > 20").first().text
    texts = {1: alone, 2: alone + " end", 3: f"{text(200)} {passage}", 4: f"{passage} {text(200)}", 5: item, 6: None, 7: "",
             8: text(100)}
    rows = [(i, t, *[f"{c}{i}" for c in OTHERS], 0) for i, t in [*texts.items(), (8, texts[8])]]
    columns = ", ".join(f"{c} string" for c in OTHERS)
    spark.createDataFrame(rows, f"doc_id long, text string, {columns}, n_chars long").write.parquet(
        str(folder / "documents.parquet"))
    return str(folder), texts


def test_other_columns_and_missing_texts(spark, small):
    folder, texts = small
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r for r in out.collect()}
        assert all(r[c] == f"{c}{i}" for i, r in kept[name].items() for c in OTHERS)
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert not {6, 7} & set(kept["quality_rules"])
    assert set(kept["near_duplicates"]) == {1, 3, 4, 5, 6, 7, 8}
    cut = kept["repeated_passages"]
    assert len(cut[3].text.split()) == len(cut[4].text.split()) == 200 and cut[3].n_chars == len(cut[3].text)
    assert (cut[6].text, cut[7].text) == (None, "")
    assert set(kept["benchmark_passages"]) == set(texts) - {5}


def test_run(spark, small):
    folder, texts = small
    rows = corpus_pipeline.run(spark, folder).collect()
    assert all(r.n_tokens == len(r.ids) for r in rows)
    assert {r.doc_id for r in rows} <= {1, 3, 4, 8}
