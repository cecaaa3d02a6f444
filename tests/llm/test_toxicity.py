"""Held-out documents are told apart, and the offending sentence is found."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.tables import table
from ledgerlake.llm.toxicity import Model, learn, score_documents, toxicity_job


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity_job(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").toPandas()
    toxic, predicted = got["toxic"] == 1, got["predicted"] == 1
    ranks = got["score"].rank()
    auc = (ranks[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    print("auc", auc, "recall", (predicted & toxic).sum() / toxic.sum(), "precision", (predicted & toxic).sum() / max(predicted.sum(), 1))
    assert auc > 0.85
    assert (predicted & toxic).sum() >= 0.8 * predicted.sum()


def test_odd_rows(spark):
    model = Model({"nasty": 9.0}, -5.0)  # a made-up word list
    text = "All is well. You nasty thing! Good bye."
    df = spark.createDataFrame([(1, None, 1), (1, "", 1), (None, text, 1)], "doc_id long, text string, score int")
    rows = score_documents(df, model).collect()
    assert [r.score for r in rows[:2]] == [0.0, 0.0]
    assert rows[2].score > 0.9 and "nasty" in text[rows[2].worst_start:rows[2].worst_end]
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert np.isclose(learn(df, labels).score(text)[0], 0)
