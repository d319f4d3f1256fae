import random
import re
from collections import Counter

import numpy as np

from duewatch.llm.spelling_variants import near_pairs, one_edit, spelling_variants


def edits(word, letters):
    """All words that one edit makes of a word."""
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for i in range(len(word) + 1):
        out |= {word[:i] + letter + word[i:] for letter in letters}
        out |= {word[:i] + letter + word[i + 1 :] for letter in letters if i < len(word)}
    return out - {word}


def expected(texts, least_letters=7, least_count=2, more_frequent=10):
    found = Counter(run.encode().lower().decode() for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in found.items() if len(word) >= least_letters and count >= least_count}
    letters, out = set("".join(n)), {}
    for word in n:
        near = [other for other in edits(word, letters) if other in n]
        best = min(near, key=lambda other: (-n[other], other), default=None)
        out[word] = (best if best and n[best] >= more_frequent * n[word] else None, len(near))
    rows = set()
    for word, (form, near) in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        rows.add((word, form, root, n[word], near, n.get(form)))
    return rows


def test_words_of_documents(documents, odd_documents):
    for table in (documents, odd_documents):
        assert {tuple(row) for row in spelling_variants(table).collect()} == expected([row.text for row in table.collect()])


def test_ties_chains_and_letters_beside_ascii(spark):
    """Invented words: equal counts, a form of a form, capitals that stay, very long words."""
    long = "langeswort" * 20
    counts = {"aaaaaaaa": 2, "aaaaaaab": 30, "aaaaaaac": 30, "aaaaaabb": 400, "éaaaaaaa": 3, "Éaaaaaaa": 2, "short": 50, long: 20, long[1:]: 2, long[:99] + "x" + long[99:]: 2}
    texts = [" ".join([word.upper() if word.isascii() and i % 2 else word for i in range(n)]) for word, n in counts.items()]
    table = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, None, ""])], "doc_id long, text string")
    rows = {row.word: row for row in spelling_variants(table).collect()}
    assert {tuple(row) for row in rows.values()} == expected(texts)
    assert rows["aaaaaaaa"].form == "aaaaaaab" and rows["aaaaaaaa"].root == "aaaaaabb" and rows[long[1:]].form == long
    assert spelling_variants(table.filter("doc_id < 0")).count() == 0


def test_parts_of_the_trie_find_every_pair_once(spark, monkeypatch):
    from duewatch.llm import spelling_variants as module

    monkeypatch.setattr(module, "PART_WORDS", 50)
    draw = random.Random(2)
    words = {"".join(draw.choice("entaohx") for _ in range(draw.randint(7, 9))) for _ in range(3000)}
    texts = [" ".join([word] * draw.randint(2, 40)) for word in words]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(row) for row in spelling_variants(table).collect()} == expected(texts)


def test_one_edit():
    assert one_edit(b"abc", b"abd") and one_edit(b"abc", b"ab") and one_edit(b"bc", b"abc")
    assert not one_edit(b"abc", b"abc") and not one_edit(b"abc", b"acb") and not one_edit(b"abc", b"a")
    found = {(int(x), int(y)) for a, b in near_pairs(["abcdefg", "abcdefh", "gbcdefa"], np.ones(3, bool)) for x, y in zip(a, b, strict=True)}
    assert {tuple(sorted(pair)) for pair in found} == {(0, 1)}
