import random
import re

import numpy as np

from duewatch.llm import substring_dedup
from duewatch.llm.substring_dedup import compact_windows, repeated_passages, shared_stretches, without_passages


def invented(draw, count):
    return [f"v{draw.randrange(99999)}" for _ in range(count)]


def test_windows_cover_every_stretch():
    values = np.random.default_rng(1).integers(0, 1000, 200)
    places = set(compact_windows(values, 12))
    for low in range(200 - 12):
        for high in range(low + 12, min(200, low + 40)):
            assert low + int(values[low:high].argmin()) in places


def test_no_stretch_lies_in_another():
    one = np.arange(400, dtype=np.uint64)
    other = one.copy()
    for at in (60, *range(130, 240, 10), 260):
        other[at : at + 5] += np.uint64(1000)
    found = shared_stretches(one, other, [0], 46)
    assert len(found) > 1 and found[0][0] == 0 and found[-1][1] == 400
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(found, found[1:], strict=False))


def test_every_passage_is_found(documents):
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")) for row in documents.collect()}
    first = {}
    for doc_id in sorted(texts):
        for at in range(len(texts[doc_id]) - 49):
            first.setdefault(tuple(texts[doc_id][at : at + 50]), doc_id)
    found = {}
    for row in repeated_passages(documents).collect():
        assert row.first_doc_id < row.doc_id and row.end_word - row.start_word >= 50
        found.setdefault(row.doc_id, set()).update(range(row.start_word, row.end_word))
    for doc_id, own in texts.items():
        for at in range(len(own) - 49):
            if first[tuple(own[at : at + 50])] < doc_id:
                assert found[doc_id] >= set(range(at, at + 50))


def test_passages_go_and_the_rest_stays(spark):
    draw = random.Random(7)
    passage, line = invented(draw, 70), invented(draw, 12)
    changed = [*passage[:33], "other", *passage[34:]]
    rows = [
        (1, " ".join(invented(draw, 30) + passage + line), "a"),
        (2, "Début\n" + " ".join(passage) + "\nfin é", "b"),
        (3, " ".join(line + invented(draw, 80)), "c"),  # shares a short line only
        (4, " ".join(changed), None),
        (5, None, "e"),
        (6, "", "f"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, first string")
    passages = repeated_passages(table)
    assert {(r.doc_id, r.first_doc_id, r.end_word - r.start_word) for r in passages.collect()} == {(2, 1, 70), (4, 1, 70)}
    kept = {row.doc_id: row for row in without_passages(table, passages).collect()}
    assert kept.keys() == {1, 2, 3, 5, 6}
    assert kept[2].text == "Début\n\nfin é" and kept[2].first == "b"
    assert all(kept[i].text == rows[i - 1][1] for i in (1, 3, 5, 6))


def test_excerpts_in_earlier_documents_hide_no_passage(spark):
    draw = random.Random(11)
    rows, later = [], []
    for group in range(0, 400, 4):
        passage = invented(draw, 52)
        parts = [passage[:48], passage[-48:], passage, passage]
        rows += [(group + i, " ".join(invented(draw, 40) + part + invented(draw, 40))) for i, part in enumerate(parts)]
        later.append((group + 3, group + 2, 40, 92))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in found) == later


def test_a_quoted_part_before_the_passage_hides_nothing(spark):
    """The first document quotes part of each passage before the passage itself."""
    draw = random.Random(17)
    rows, later = [], []
    for pair in range(0, 200, 2):
        passage = invented(draw, 52)
        first = invented(draw, 10) + passage[pair % 8 : pair % 8 + 44] + invented(draw, 30) + passage + invented(draw, 10)
        rows += [(pair, " ".join(first)), (pair + 1, " ".join(invented(draw, 40) + passage + invented(draw, 40)))]
        later.append((pair + 1, pair, 40, 92))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in found) == later


def test_copies_with_a_word_more_or_less_are_found(spark):
    draw = random.Random(13)
    rows = []
    for pair in range(0, 400, 2):
        passage = invented(draw, 55)
        changed = [*passage[:27], *(["more"] if pair % 4 else []), *passage[27 + (pair % 4 == 0) :]]
        rows += [(pair + i, " ".join(invented(draw, 40) + part + invented(draw, 40))) for i, part in enumerate((passage, changed))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.first_doc_id == r.doc_id - 1 and r.start_word == 40 and r.end_word in (94, 96) for r in found)
    assert len(found) >= 190


def test_near_copies_are_found_behind_documents_with_the_same_ends(spark):
    """The first document has both ends of each passage around other words."""
    draw = random.Random(19)
    rows, later = [], []
    for group in range(0, 300, 3):
        passage = invented(draw, 60)
        ends = passage[:27] + invented(draw, 40) + passage[-27:]
        changed = [*passage[:30], "other", *passage[31:]]
        rows += [(group + i, " ".join(invented(draw, 40) + part + invented(draw, 40))) for i, part in enumerate((ends, passage, changed))]
        later.append((group + 2, group + 1, 40, 100))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_doc_id, r.start_word, r.end_word) for r in found) == later


def test_near_copies_are_found_beside_scattered_likeness(spark):
    """After each near copy the texts go on with few words in common."""
    draw = random.Random(23)
    rows, later = [], []
    for pair in range(0, 200, 2):
        passage, line = invented(draw, 60), invented(draw, 66)
        changed = [*passage[:30], "other", *passage[31:]]
        scattered = [word if i % 11 > 4 else f"w{i}" for i, word in enumerate(line)]
        rows += [(pair, " ".join(passage + line)), (pair + 1, " ".join(changed + scattered))]
        later.append(pair + 1)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted({r.doc_id for r in found if r.start_word == 0 and r.end_word >= 60}) == later


def test_a_common_line_does_not_pair_all_documents(spark, monkeypatch):
    draw = random.Random(29)
    line, pairs = invented(draw, 40), []
    compared = substring_dedup.compared

    def counted(documents, found, passage_words):
        pairs.append(found.count())
        return compared(documents, found, passage_words)

    monkeypatch.setattr(substring_dedup, "compared", counted)
    rows = [(i, " ".join(invented(draw, 30) + line + invented(draw, 30))) for i in range(200)]
    assert repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).count() == 0
    assert sum(pairs) <= 2 * len(rows)


def test_odd_rows(odd_documents, no_documents):
    assert repeated_passages(odd_documents).count() == 0
    kept = without_passages(odd_documents, repeated_passages(odd_documents))
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert repeated_passages(no_documents).count() == 0
