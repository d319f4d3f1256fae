"""Helpers shared by the text operators: inputs, batches and tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Characters of text worked on at once inside a task; bounds its memory.
CHUNK_CHARS = 1_000_000


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder`` (by default TOKENIZER_DIR).

    It is read on the driver and travels to the executors with the task: its
    size is fixed by the vocabulary and does not grow with the corpus.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts (null: empty) of (id, text) batches, about CHUNK_CHARS at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for i, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(i.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts
