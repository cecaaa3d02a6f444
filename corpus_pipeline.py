"""From raw documents to token ids: quality rules, near duplicates, repeated
passages, benchmark passages, encoding.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns token ids. Columns besides ``doc_id``
and ``text`` may have any name and pass through unchanged, except that ``n_chars``
follows the text. Null texts count as empty; the first stage leaves both out, the
others keep them as they are. Empty tables give empty tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, decontaminate, ngram_join, quality_rules, substrings
from ledgerlake.llm.tables import table
from ledgerlake.session import run_dir


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the whole row as ``doc``, so that no other column's name matters."""
    return docs.select("doc_id", "text", F.struct("*").alias("doc"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the base rule (under 20 words among others) or a learned rule rejects."""
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, table(spark, sf_dir, "labels")))
    return quality_rules.judge(_packed(docs), rules).where("verdict.kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group of near duplicates; repeated rows stay once."""
    first = (ngram_join.similar_groups(docs).where("doc_id <=> component_id")
             .select(F.col("doc_id").alias("first")).distinct())
    packed = _packed(docs)
    return (packed.join(first, packed.doc_id.eqNullSafe(F.col("first")), "left_semi")
            .dropDuplicates(["doc_id", "text"]).select("doc.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes word sequences that occur elsewhere; texts without any stay as they are."""
    cut = substrings.remove_repeats(docs).where("n_removed > 0").select(*substrings.KEY, "kept_text")
    text = F.coalesce("kept_text", "text")
    doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length(text).cast("long"))
    return (substrings.with_key(_packed(docs)).join(cut, substrings.KEY, "left")
            .select(doc.alias("doc")).select("doc.*"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages cover a twentieth or more."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, with digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_texts),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents; each stage's rows are written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
