import hashlib
import random
from collections import defaultdict

from duewatch.llm.exact_dedup import exact_duplicates, without_exact_duplicates


def expected(rows):
    """Groups by a dictionary of normalised texts; rows are distinct (id, text)."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids]
    return sorted(out, key=str)


def check(table):
    rows = {(row.doc_id, row.text) for row in table.collect()}
    assert sorted(map(tuple, exact_duplicates(table).collect()), key=str) == expected(rows)


def test_groups_equal_a_dictionary_of_texts(documents, odd_documents):
    check(documents)
    check(odd_documents)
    check(odd_documents.union(odd_documents))


def test_a_large_group_over_many_tasks(spark):
    """Most rows are copies of two texts, which differ only after their first bytes."""
    draw = random.Random(5)
    texts = ["The same beginning of a text, " + end for end in ("one", "ONE", "two", "Two", "É", "é")]
    rows = [(i, draw.choice(texts) if i % 10 else f"{texts[0]} {i}") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    check(table)
    assert exact_duplicates(table).filter("kept").count() == 600 + 4


def test_very_long_texts(spark):
    text = "long " * 500_000
    rows = [(1, text), (2, text + "x"), (3, text.upper()), (4, None), (5, "")]
    assert {r.doc_id: r.keep_id for r in exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {1: 3, 2: 2, 3: 3, 4: 5, 5: 5}


def test_rows_without_an_id(spark):
    rows = [(None, "a"), (None, "A"), (None, "b"), (7, "b")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.doc_id or 0, r.keep_id or 0, r.kept) for r in got) == [(2, 0, 0, False), (2, 0, 0, True), (2, 0, 7, False), (2, 7, 7, True)]


def test_what_stays_keeps_all_columns(odd_documents, no_documents):
    kept = without_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in odd_documents.collect()} - {r.doc_id for r in kept.collect()} == {0, 5}  # null is empty, "word" is "Word"
    assert exact_duplicates(no_documents).count() == 0
