"""Published corpus queries: each takes a session and the folder of the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm import byte_bpe, exact_dedup, fingerprints, html_content, language_id, license_scan, near_dedup, packing, substring_dedup, token_counts, vector_search
from duewatch.llm.texts import read_corpus, tokenizer_file


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = vector_search.integer_vectors(read_corpus(spark, folder, "embeddings"))
    return vector_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they take an edit."""
    return fingerprints.edit_likeness(read_corpus(spark, folder, "documents"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    documents = read_corpus(spark, folder, "documents")
    return byte_bpe.token_digests(documents, tokenizer_file("byte_bpe_50k.tiktoken"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_content.extract_pages(read_corpus(spark, folder, "pages"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    documents = read_corpus(spark, folder, "documents")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    documents = read_corpus(spark, folder, "documents")
    return packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one kept of each."""
    return near_dedup.near_duplicates(read_corpus(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words and more that documents share with earlier ones."""
    return substring_dedup.repeated_passages(read_corpus(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.filter(~held_out))
    return language_id.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return license_scan.scan(read_corpus(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one kept of each."""
    return exact_dedup.exact_duplicates(read_corpus(spark, folder, "documents"))
