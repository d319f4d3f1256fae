import numpy as np
import pytest
from pyspark.sql import functions as F

from duewatch.llm import language_id


def test_probabilities_add_up():
    """For every context, seen or not, those of all characters sum to one."""
    codes, counts, _ = language_id.characters(["the then there", "der die das den"])
    at = np.flatnonzero(counts)
    grams = np.stack([codes[at - i] for i in (3, 2, 1, 0)], axis=1).astype(np.int64)
    half = len(at) // 2
    model = language_id.LanguageModel.fit(grams, np.array(["en"] * half + ["de"] * (len(at) - half)), np.ones(len(at)))
    letters = sorted({*codes.tolist(), ord("z")})
    for context in ("the", "ie ", "xyz"):
        runs = np.array([[*map(ord, context), c] for c in letters], np.uint32).ravel()
        found = model.log_probabilities(runs, np.arange(len(letters)) * 4 + 3)
        assert np.allclose(np.exp(found.astype(float)).sum(axis=0), 1, atol=1e-4)


def test_held_out_accuracy(documents, odd_documents, no_documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.filter(~held_out))
    rows = language_id.identify(documents.filter(held_out), model).join(documents, "doc_id").collect()
    assert len(rows) > 30 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(r.accepted and 0 <= r.score <= 1 for r in rows)

    for row in language_id.identify(odd_documents, model).join(odd_documents, "doc_id").collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in model.languages) == lettered
        assert lettered or (row.lang_pred, row.score, row.accepted) == ("und", 0, False)
    kept = language_id.recognised(odd_documents.union(documents.select("*", F.lit("x"), F.lit(1))), model)
    assert kept.columns == odd_documents.columns and kept.count() >= documents.count()
    assert language_id.identify(no_documents, model).count() == 0


def test_nothing_to_learn_from(odd_documents, no_documents):
    model = language_id.fit(no_documents)
    assert {r.lang_pred for r in language_id.identify(odd_documents, model).collect()} == {"und"}
    # Without a language to tell texts by, none is left out.
    assert language_id.recognised(odd_documents, model).count() == odd_documents.count()


def test_too_many_labels_are_no_languages(documents, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        language_id.fit(documents)
