"""Toxicity from sentence scores that are learned from document labels.

A document is a bag of sentences and is toxic when at least one of them is
(multiple-instance learning). Each sentence gets a logistic score from its
words; noisy-or joins them to the document's probability, through which the
labels train the word weights. The sentence scores then say where the offence
is.

``LABELLED`` documents at most (those with the least hash of their id) are used
for training, over the ``VOCABULARY`` words that tell the labels apart best.
Scoring reads whole texts. Null and empty texts have no sentences and score 0.
Without labels of both kinds every score is 0. Repeated rows each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_batches, stored, table

LABELLED = 6_000
VOCABULARY = 1_000
THRESHOLD = 0.3
_LEAST_DOCUMENTS = 4
_STEPS = 400
_RATE = 0.1
_PENALTY = 1e-4
_SENTENCE = regex.compile(r"[^.!?。！？\n]*[\w][^.!?。！？\n]*[.!?。！？]*")
_WORD = regex.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def sentences(self, text: str) -> Iterator[tuple[int, int, float]]:
        """(start, end, probability) of each sentence."""
        for found in _SENTENCE.finditer(text):
            z = self.bias + sum(self.weights.get(w, 0.0) for w in set(_WORD.findall(found[0].lower())))
            yield found.start(), found.end(), float(1 / (1 + np.exp(-min(max(z, -40.0), 40.0))))

    def score(self, text: str) -> tuple[float, int, int]:
        """(document probability, start and end of the worst sentence)."""
        clean, worst = 0.0, (0.0, 0, 0)
        for start, end, p in self.sentences(text):
            clean += float(np.log1p(-min(p, 1 - 1e-12)))
            worst = max(worst, (p, start, end))
        return float(-np.expm1(clean)), worst[1], worst[2]


def train(bags: list[list[list[int]]], labels: np.ndarray, words: list[str]) -> Model:
    """Word weights from documents (lists of sentences, each a list of word numbers) and their labels."""
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    sentences = [s for b in bags for s in b]
    sizes = np.array([len(s) for s in sentences], dtype=np.int64)
    word = np.array([w for s in sentences for w in s], dtype=np.int64)
    sentence = np.repeat(np.arange(len(sentences)), sizes)
    w, bias = np.zeros(len(words) + 1), -6.0
    w[-1] = bias
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, _STEPS + 1):
        z = w[-1] + np.bincount(sentence, weights=w[word], minlength=len(sentences))
        harm = np.bincount(owner, weights=np.logaddexp(0, z), minlength=len(bags))  # -log(P(no toxic sentence))
        slope = np.where(labels == 1, -1 / np.expm1(np.clip(harm, 1e-6, 50)), 1.0) / len(bags)
        pull = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(word, weights=pull[sentence], minlength=len(words)), pull.sum())
        gradient[:-1] += _PENALTY * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w = w - _RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Model({t: float(x) for t, x in zip(words, w[:-1])}, float(w[-1]))


def learn(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> Model:
    """Fits the model to ``labels`` (``doc_id``, ``toxic``), of which ``most`` are used."""
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                found = sorted(set(_WORD.findall(text.lower())))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())],
                                                 names=["word", "toxic"])

    kinds = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not kinds.get(1) or not kinds.get(0):
        return Model({}, -40.0)
    rate = kinds[1] / (kinds[0] + kinds[1])
    counts = (map_batches(rows.select("toxic", "text"), distinct_words, "word string, toxic int").groupBy("word")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).where(F.col("n") >= _LEAST_DOCUMENTS))
    # How far a word's toxic documents exceed or fall short of chance, in standard deviations.
    surprise = F.abs(F.col("k") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate)))
    words = [r.word for r in counts.orderBy(surprise.desc(), "word").limit(VOCABULARY).collect()]
    number = {w: i for i, w in enumerate(words)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[sorted({number[w] for w in _WORD.findall(s.lower()) if w in number}) for s in _SENTENCE.findall(t)]
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(bags, pa.list_(pa.list_(pa.int32())))],
                names=["doc_id", "toxic", "bag"])

    sample = (map_batches(rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text"),
                          numbered, "doc_id long, toxic int, bag array<array<int>>")
              .dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    return train(sample.column("bag").to_pylist(), sample.column("toxic").to_numpy(), words)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score``, and where the worst sentence starts and ends (code points)."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.float64()),
                 pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64())],
                names=["doc_id", "score", "worst_start", "worst_end"])
    return map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), step,
                       "doc_id long, score double, worst_start long, worst_end long")


def held_out():
    """A quarter of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out quarter."""
    docs = table(spark, source_dir, "documents")
    model = learn(docs, table(spark, source_dir, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "worst_start", "worst_end")
