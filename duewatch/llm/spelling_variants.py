"""Spelling variants: words that differ from a much more frequent one by one letter.

The words of all documents are counted, and each word is compared with those that
differ from it by one inserted, deleted or replaced letter. To find these, words
are arranged in a trie by their frequency vectors: how many letters they have of
the first group of letters, then of the second, and so on. One edit adds at most
one letter to one group and takes at most one from another. So a depth-first
search for a word follows its own counts down the trie and may spend a surplus
and a deficit of one letter each on the way; the words at the leaves it reaches
are compared letter by letter.

The trie is cut into parts of bounded size by the counts of its first groups. A
word lies in one part and visits those parts that its budget can reach.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.texts import text_chunks
from duewatch.plans.store import shared_work_dir

LEAST_LETTERS, LEAST_COUNT = 7, 2
# How many times as frequent a word's usual form must be.
MORE_FREQUENT = 10
# Letters of words, A-Z in lower case; every other character separates words.
LETTERS = bytes(i if 97 <= i <= 122 or i >= 0xC0 else i + 32 if 65 <= i <= 90 else 32 for i in range(256))
# Groups of letters, the most frequent of European languages first; the last
# group has all others.
LETTER_GROUPS = ["e", "n", "t", "a", "i", "o", "h", "r", "s", "u", "l", "c", "d"]
# Groups whose counts choose the part of the trie, and words for each part.
PART_LEVELS, PART_WORDS = 6, 200_000
# Words searched for at once, and places in the trie and pairs that they may have
# at a time; bounds a task's memory.
SEARCHED, BLOCK = 1 << 14, 1 << 16
# Words up to this length are compared as rows of a matrix.
ROW_LETTERS = 64

_GROUP = np.full(256, len(LETTER_GROUPS), np.int64)
for _place, _letters in enumerate(LETTER_GROUPS):
    _GROUP[list(_letters.encode("latin-1"))] = _place


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n, how often it occurs, of all words with enough letters."""

    def run(batches):
        for _, texts in text_chunks(batches):
            counts: Counter[bytes] = Counter()
            for text in texts:
                found = text.encode("latin-1", "replace").translate(LETTERS).split()
                counts.update(word for word in found if len(word) >= least_letters)
            words = [word.decode("latin-1") for word in counts]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    # Ids play no part; the chunks have two columns.
    texts = documents.select(F.lit(0).cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Words:
    """Words of a batch as arrays of letters."""

    def __init__(self, words: list[str]) -> None:
        self.text = [word.encode("latin-1") for word in words]
        self.size = np.array([len(word) for word in words], np.int64)
        self.letters = np.frombuffer(b"".join(self.text), np.uint8)
        self.owner = np.repeat(np.arange(len(words)), self.size)
        self.starts = np.cumsum(self.size) - self.size

    def vectors(self) -> np.ndarray:
        """Number of letters of each group, a row for each word."""
        groups = len(LETTER_GROUPS) + 1
        return np.bincount(self.owner * groups + _GROUP[self.letters], minlength=len(self.size) * groups).reshape(-1, groups)

    def pair_bits(self) -> np.ndarray:
        """A bit for each pair of neighbouring letters; one edit changes four at most."""
        codes = self.letters.astype(np.uint64)
        following = np.append(codes[1:], np.uint64(0))
        mixed = (codes * np.uint64(0x9E3779B97F4A7C15) + following * np.uint64(0xC2B2AE3D27D4EB4F)) * np.uint64(0xFF51AFD7ED558CCD)
        bits = np.uint64(1) << (mixed >> np.uint64(58))
        bits[self.starts + self.size - 1] = 0  # a word's last letter has no neighbour
        return np.bitwise_or.reduceat(bits, self.starts)

    def rows(self) -> np.ndarray:
        """The first letters of each word, filled up with zeros."""
        out = np.zeros((len(self.size), ROW_LETTERS + 1), np.uint8)
        place = np.arange(len(self.letters)) - np.repeat(self.starts, self.size)
        inside = place < ROW_LETTERS
        out[self.owner[inside], place[inside]] = self.letters[inside]
        return out


def one_edit(one: bytes, other: bytes) -> bool:
    """Whether exactly one inserted, deleted or replaced letter parts two words."""
    short, long = sorted((one, other), key=len)
    if one == other or len(long) - len(short) > 1:
        return False
    at = next((i for i, (a, b) in enumerate(zip(short, long, strict=False)) if a != b), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :]


def visited_parts(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    """The parts that each word's own counts, with a surplus of one and then a
    deficit of one, lead to; its own part first."""
    changes = [()] + [((i, 1),) for i in range(PART_LEVELS)] + [((i, 1), (j, -1)) for i, j in combinations(range(PART_LEVELS), 2)]
    out = []
    for change in changes:
        top = vectors[:, :PART_LEVELS].copy()
        for level, step in change:
            top[:, level] += step
        key = np.zeros(len(top), np.uint64)
        for column in top.T:
            key = (key + column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        part = (key % np.uint64(parts)).astype(np.int64)
        out.append(np.where((top < 0).any(axis=1), -1, part))
    return out


class VectorTrie:
    """Frequency vectors as a trie: for every level the sorted keys of its nodes."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.order = np.lexsort(vectors.T[::-1])
        placed = vectors[self.order]
        self.width = int(vectors.max()) + 3
        new = np.ones(placed.shape, bool)
        new[1:] = np.maximum.accumulate(placed[1:] != placed[:-1], axis=1)
        above = np.zeros(len(placed), np.int64)
        self.levels = []
        for level in range(placed.shape[1]):
            first = np.flatnonzero(new[:, level])
            self.levels.append(above[first] * self.width + placed[first, level])
            above = np.cumsum(new[:, level]) - 1
        self.first, self.end = first, np.append(first[1:], len(placed))

    def search(self, vectors: np.ndarray, words: np.ndarray, level: int = 0, node: np.ndarray | None = None, spent: np.ndarray | None = None):
        """Pairs of the given words and words of the trie whose vectors are within budget.

        ``spent`` is 0, 1 once a letter more was taken, and 2 once one less was
        taken after that. Every pair is thus found from one side only, except
        those with equal vectors. Yields words, found words and what was spent."""
        if node is None:
            node, spent = np.zeros(len(words), np.int64), np.zeros(len(words), np.int8)
        if len(words) > BLOCK:  # one half after the other, each down to the leaves
            half = len(words) // 2
            for part in (slice(half), slice(half, None)):
                yield from self.search(vectors, words[part], level, node[part], spent[part])
            return
        if level == len(self.levels):
            yield from self._leaves(words, node, spent)
            return
        words, node, spent = self._children(vectors, words, level, node, spent)
        if len(words):
            yield from self.search(vectors, words, level + 1, node, spent)

    def _children(self, vectors: np.ndarray, words: np.ndarray, level: int, node: np.ndarray, spent: np.ndarray):
        """Where each word can go from its node: on by its own count, one more or one less."""
        own = vectors[words, level]
        more, less = np.flatnonzero(spent == 0), np.flatnonzero((spent == 1) & (own > 0))
        from_ = np.concatenate([np.arange(len(words)), more, less])
        step = np.repeat(np.array([0, 1, -1], np.int8), [len(words), len(more), len(less)])
        wanted = node[from_] * self.width + own[from_] + step
        keys = self.levels[level]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        there = np.flatnonzero(keys[at] == wanted)
        from_ = from_[there]
        return words[from_], at[there], spent[from_] + (step[there] != 0)

    def _leaves(self, words: np.ndarray, leaf: np.ndarray, spent: np.ndarray):
        size = self.end[leaf] - self.first[leaf]
        ends = np.cumsum(size)
        for low in range(0, int(ends[-1]), 4 * BLOCK):
            place = np.arange(low, min(low + 4 * BLOCK, int(ends[-1])))
            from_ = np.searchsorted(ends, place, side="right")
            yield words[from_], self.order[self.first[leaf[from_]] + place - (ends - size)[from_]], spent[from_]


def near_pairs(words: list[str], stored: np.ndarray):
    """Pairs (places) of any word and a stored one that one edit parts, each pair once.

    All stored words are in the trie, and all words are searched for."""
    inside = np.flatnonzero(stored)
    found = Words([words[i] for i in inside])
    trie, found_bits, found_rows = VectorTrie(found.vectors()), found.pair_bits(), found.rows()
    for start in range(0, len(words), SEARCHED):
        own = Words(words[start : start + SEARCHED])
        bits, rows = own.pair_bits(), own.rows()
        for a, b, spent in trie.search(own.vectors(), np.arange(len(own.size))):
            # Words with equal vectors lie in the same part and find each other.
            once = (spent > 0) | (a + start < inside[b]) & stored[a + start]
            maybe = once & (np.bitwise_count(bits[a] ^ found_bits[b]) <= 4)
            a, b = a[maybe], b[maybe]
            near = parted_by_one_edit(rows[a], found_rows[b], own.size[a] == found.size[b])
            for i in np.flatnonzero(np.maximum(own.size[a], found.size[b]) > ROW_LETTERS):
                near[i] = one_edit(own.text[a[i]], found.text[b[i]])
            yield a[near] + start, inside[b[near]]


def parted_by_one_edit(one: np.ndarray, other: np.ndarray, same_length: np.ndarray) -> np.ndarray:
    """Which rows of letters have one letter replaced or, in ``other``, one more."""
    differ = one != other
    near = same_length & (differ.sum(axis=1) == 1)
    longer = np.flatnonzero(~same_length)
    first = differ[longer].argmax(axis=1)
    shifted = one[longer, :-1] != other[longer, 1:]
    last = np.where(shifted.any(axis=1), shifted.shape[1] - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    near[longer] = last < first
    return near


def near_words(counts: DataFrame) -> DataFrame:
    """Of every word (word, n) with near ones: n_near, how many it has, and form
    and form_n, the most frequent of them; of equals the first in code-point order."""
    parts = max(1, -(-counts.count() // PART_WORDS))

    def deal(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            visits = np.stack(visited_parts(Words(batch.column(0).to_pylist()).vectors(), parts), axis=1)
            at = visits.argsort(axis=1, kind="stable")  # each part once, the own one kept
            ranked = np.take_along_axis(visits, at, axis=1)
            once = ranked >= 0
            once[:, 1:] &= ranked[:, 1:] != ranked[:, :-1]
            row, column = np.nonzero(once)
            part = ranked[row, column]
            columns = [pa.array(part), batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(part == visits[row, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "word", "n", "stored"])

    def search(table: pa.Table) -> pa.Table:
        # In code-point order, which settles ties between equally frequent words.
        table = table.sort_by("word")
        words, n = table["word"].to_pylist(), table["n"].to_numpy()
        stored, out = table["stored"].to_numpy(), []
        for a, b in near_pairs(words, stored) if stored.any() else ():
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
            order = np.lexsort((b, -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.empty(0, np.int64)
            out.append((a[first], np.diff(np.append(first, len(a))), b[first]))
        word, near, form = (np.concatenate([part[i] for part in out]) if out else np.empty(0, np.int64) for i in range(3))
        names = table["word"].combine_chunks()
        return pa.table({"word": names.take(pa.array(word)), "n_near": pa.array(near), "form": names.take(pa.array(form)), "form_n": pa.array(n[form])})

    dealt = counts.select("word", "n").mapInArrow(deal, "part long, word string, n long, stored boolean")
    found = dealt.groupBy("part").applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last of the forms that follow from it.

    A form is many times as frequent as its word, so chains are short, and each
    round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = roots.join(onward, "root", "left")
        if longer.filter("_next is not null").isEmpty():
            return roots
        roots = longer.select("word", F.coalesce("_next", "root").alias("root")).checkpoint()


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """Every word of the documents with its usual form.

    Words are runs of letters (A-Z without regard to case, and those from U+00C0
    to U+00FF) with enough letters that occur often enough. Returns word, form
    (the most frequent word that one edit parts from it, if that is at least
    ``more_frequent`` times as frequent; else null), root (the form's form and so
    on; the word itself without a form), n, n_near and form_n. Null and empty
    texts have no words; ids play no part, so repeated rows count each time.
    """
    shared_work_dir(documents.sparkSession)  # makes sure a checkpoint folder is set
    counts = word_counts(documents, least_letters).filter(F.col("n") >= least_count).checkpoint()
    near = near_words(counts)
    usual = F.col("form_n") >= more_frequent * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = last_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
