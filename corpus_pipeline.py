"""Prepares a text corpus for training: from raw documents to packed sequences.

Each stage takes all that its predecessor kept. Its result is written as Parquet
and read again, so a lost executor or a later failure costs one stage at most.

``run(spark, folder)`` applies the stages to ``documents`` in that folder. The
tables of the stages stay in a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from duewatch.llm import language_id, near_dedup, packing, substring_dedup
from duewatch.llm.texts import read_corpus, tokenizer_file
from duewatch.plans.store import shared_work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in one of the corpus's languages, learned from the labelled ones."""
    return language_id.recognised(docs, language_id.fit(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, too."""
    return substring_dedup.without_passages(docs, substring_dedup.repeated_passages(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assigns every document its place in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("known_languages", known_languages),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last result."""
    docs, folder = read_corpus(spark, sf_dir, "documents"), f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
