"""Encoders and counters against the libraries whose results they must equal."""

import hashlib
import random
import zlib

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from duewatch.llm import byte_bpe, packing, token_counts
from duewatch.llm.texts import tokenizer_file
from duewatch.llm.word_bpe import WordEncoder

# Invented pieces of text that tokenizers treat in special ways.
PIECES = ["a", "The", "words", " ", " ", "  ", "\n", "\t", "▁", "Σ", "é", "é", "<|endoftext|>", "<s>", "漢", "🙂", ".", "　", "\xa0", "\x00", "'s", "1", "İ"]


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(15))) for _ in range(count)]
    return [*texts, "a" * 3000, "ab" * 400 + "c" * 99, "x" * 256, "é" * 300]


def test_byte_bpe_equals_the_library():
    data = tokenizer_file("byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(data)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = random_texts(2000)
    for text, runs in zip(texts, bpe.encode(texts), strict=True):
        ids = b"".join(runs)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_byte_bpe_of_a_very_long_text(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 100)
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_50k.tiktoken"))
    text = "some words, again and again " * 50
    runs = list(next(bpe.encode([text])))
    assert bpe.decode(b"".join(runs)) == text.encode()


def test_byte_bpe_digests(documents, odd_documents, no_documents):
    data = tokenizer_file("byte_bpe_50k.tiktoken")
    for table in (odd_documents, documents):
        texts = {row.doc_id: row.text or "" for row in table.collect()}
        rows = byte_bpe.token_digests(table, data).collect()
        assert len(rows) == len(texts)
        assert all(row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest() for row in rows)
    assert byte_bpe.token_digests(no_documents, data).count() == 0


def test_byte_bpe_ids_round_trip(odd_documents):
    data = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(odd_documents.selectExpr("doc_id id", "text"), data)
    decoded = {row.id: bytes(row.bytes).decode() for row in byte_bpe.decode_ids(encoded, data).collect()}
    assert decoded == {row.doc_id: row.text or "" for row in odd_documents.collect()}


def test_token_counts_equal_the_library(odd_documents, no_documents):
    data = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = random_texts(3000)
    assert token_counts.TokenCounter(data).count(texts) == [len(ids) for ids in library.encode(texts)]
    for row in token_counts.count_tokens(odd_documents, data, limit=3).join(odd_documents, "doc_id").collect():
        text = row.text or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 3)
    assert token_counts.count_tokens(no_documents, data).count() == 0


def test_word_encoder_equals_the_library():
    data = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(data.decode())
    texts = random_texts(3000)
    for text, ids, own in zip(texts, WordEncoder(data).encode(texts), library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == own.ids, text


def test_every_token_has_its_place(documents, odd_documents, no_documents):
    data = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(data.decode())
    for table, size in ((documents, 128), (odd_documents, 4)):
        places = packing.pack_documents(table, data, tokens=size).toPandas()
        own = {r.doc_id: np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in table.collect()}
        assert set(places.doc_id) == set(own)
        for doc_id, pieces in places.sort_values("piece").groupby("doc_id"):
            assert pieces.piece.tolist() == list(range(len(pieces)))
            assert pieces.start.tolist() == [i * size for i in range(len(pieces))]
            assert pieces.length.sum() == len(own[doc_id])
            for piece in pieces.itertuples():
                assert piece.ids_crc32 == zlib.crc32(own[doc_id][piece.start : piece.start + piece.length].tobytes())
        for _, sequence in places.sort_values("offset").groupby("sequence_id"):
            assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
            assert sequence.length.sum() <= size
        assert places.sequence_id.nunique() <= 1.05 * places.length.sum() / size + 1
    assert packing.pack_documents(no_documents, data).count() == 0


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(map(sorted, packing.best_two_fit(counts))) == [[2, 2, 6], [3]]


def test_sequences_hold_their_documents(odd_documents):
    data = tokenizer_file("word_bpe_49k.json")
    pieces = packing.sequence_pieces(odd_documents, data, tokens=16, with_ids=True)
    packed = packing.pack(pieces, tokens=16)
    for row in packing.sequences(packed).collect():
        assert len(row.ids) <= 16 and row.ids[-1] == 0 and row.ids.count(0) == len(row.doc_ids)
