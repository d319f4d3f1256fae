import numpy as np
import pyarrow as pa

from duewatch.llm import shingles


def test_short_texts_are_hashed_a_few_at_a_time(monkeypatch):
    """A task's memory follows the bytes hashed at once, not those of all its texts."""
    sizes, hash_words = [], shingles._hash_words

    def measured(raw, cuts):
        sizes.append(len(raw))
        return hash_words(raw, cuts)

    monkeypatch.setattr(shingles, "_hash_words", measured)
    texts = [f"text {i} " + "some more words " * 600 for i in range(100)]
    found = [hashes for hashes, _, _ in shingles.words(pa.array(texts))]
    assert [len(hashes) for hashes in found] == [len(text.split()) for text in texts]
    assert max(sizes) <= 200_000
    alone = [next(shingles.words(pa.array([text])))[0] for text in texts]
    assert all(np.array_equal(a, b) for a, b in zip(found, alone, strict=True))


def test_long_words_stay_whole():
    """A word longer than what is hashed together is still one word."""
    texts = ["a b", "x" * 300_000 + " y", None, "c"]
    assert [len(hashes) for hashes, _, _ in shingles.words(pa.array(texts))] == [2, 2, 0, 1]
