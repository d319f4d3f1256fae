"""Small corpora with odd rows, built by the tests."""

import os

import pytest

# Invented texts: nulls, empty ones, signs only, one word, repeated rows.
ODD_TEXTS = [None, "", " ", "\n\t ", "123 !!", "word", "Word", "a b c d", "é ñ ü ß", "漢字 🙂 x́", "  two  spaces  ", "tab\tand\x00zero"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with odd texts, and columns whose names the operators use themselves."""
    rows = [(i, text, None if i % 3 == 0 else "en", "src", None, "x", i) for i, text in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `first` string, bucket long"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.filter("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
