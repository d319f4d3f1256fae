"""Passages that several documents share, by compact windows.

A near copy of at least 50 words with a similarity of 0.75 has so few differences that
22 words in a row are the same. A document is a sequence of twelve-word phrases here.
Every stretch of 22 words has a phrase with the smallest hash, and stretches with the
same one form a compact window, whose signature this phrase is. So copies share a
signature, and a document of n words has about n / 6 of them.

Around shared signatures, every stretch of the wanted length is looked up by the
hash of all its words, and the first document that has it keeps it. This finds all
exact passages without comparing documents in pairs, whatever excerpts others
hold, and takes about one short row for each word of shared text.

Shared signatures outside exact passages hint at near copies. There each document
is compared with the first one of the signature, along the offset at which it
lines both up and a few words to either side: stretches of equal five-word shingles are
joined over small differences if the joined passages still have a similarity of
0.75, and count from 50 words on. Where the first document has no such passage, the
document's words around any one place, nearly a passage of them, are looked up by their
hash, and it is compared with the first documents that have the same. These mostly share
a whole passage, so no group of documents is compared in pairs.

Null and empty texts repeat nothing; rows without an id take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.shingles import SHINGLE_WORDS, mix, shingles, words
from duewatch.operators.lookups import bounded_broadcast
from duewatch.plans.store import written

PASSAGE_WORDS = 50
SIMILARITY = 0.75
# Words in a row that near copies have in common at least, if passages have 50 or more.
COMMON_WORDS = 22
# How many words added or left out a comparison follows.
SHIFT = 2
# Most ids of documents with shared text that are sent to all tasks; more are joined
# by shuffle.
MOST_BROADCAST = 1_000_000
SPANS = "doc_id long, first_doc_id long, start_word int, end_word int, start_byte long, end_byte long"


def common_words(passage_words: int) -> tuple[int, int]:
    """Words in a row that near copies have in common at least, and those of a phrase in them."""
    common = max(1, min(COMMON_WORDS, passage_words // 2 - 1))
    return common, common // 2 + 1


def compact_windows(values: np.ndarray, shortest: int) -> np.ndarray:
    """Places of the smallest value of every compact window of ``shortest`` or more."""
    count = max(0, len(values) - shortest + 1)
    places = np.arange(count)
    at, smallest = places, values[:count]
    for i in range(1, shortest):
        smaller = values[i : i + count] < smallest
        at, smallest = np.where(smaller, places + i, at), np.where(smaller, values[i : i + count], smallest)
    return at[np.diff(at, prepend=-1) > 0]


def signatures(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """signature, doc_id and at (the phrase's first word) of all windows."""
    common, phrase = common_words(passage_words)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                keys, ids, places = [], [], []
                for doc_id, (hashed, _, _) in zip(part.column(0).to_pylist(), words(part.column(1)), strict=True):
                    own = shingles(hashed, phrase)
                    at = compact_windows(own, common - phrase + 1)
                    keys.append(own[at].view(np.int64))
                    places.append(at)
                    ids.append(np.full(len(at), doc_id))
                if keys:
                    columns = [np.concatenate(keys), np.concatenate(ids).astype(np.int64), np.concatenate(places).astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "doc_id", "at"])

    return documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(run, "signature long, doc_id long, at int")


def dense_parts(first: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """The longest parts, from one run's first place to another's end, that runs cover so
    far that both sides can be alike; runs are in order and may overlap."""
    first = np.maximum(first, np.maximum.accumulate(np.concatenate([first[:1], end[:-1]])))
    first, end = first[first < end], end[first < end]
    covered = np.concatenate([[0], np.cumsum(end - first)])
    # Of n places on each side, c are common: c / (2 n - c) is the similarity.
    share = 2 * SIMILARITY / (1 + SIMILARITY)
    at_first, at_end = covered[:-1] - share * first, covered[1:] - share * end
    best = np.maximum.accumulate(at_end[::-1])
    last = len(first) - 1 - np.searchsorted(best, at_first)
    new = np.diff(last, prepend=-1) > 0
    return list(zip(first[new].tolist(), end[last[new]].tolist(), strict=True))


def shared_stretches(one: np.ndarray, other: np.ndarray, offsets: list[int], shortest: int) -> list[tuple[int, int]]:
    """Stretches of the shingles ``one`` that ``other`` has too, compared at and
    near each offset, as (first, end) places; near copies count as a whole, and none lies
    in another."""
    firsts, ends, moved = [], [], []
    for offset in sorted({offset + shift for offset in offsets for shift in range(-SHIFT, SHIFT + 1)}):
        if min(len(one), len(other) - offset) <= max(0, -offset):
            continue
        low, high = max(0, -offset), min(len(one), len(other) - offset)
        equal = np.concatenate([[False], one[low:high] == other[low + offset : high + offset], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]) + low
        firsts.append(edges[::2])
        ends.append(edges[1::2])
        moved.append(np.full(len(edges) // 2, offset))
    first, end, offset = map(np.concatenate, (firsts, ends, moved))
    order = np.argsort(first, kind="stable")
    first, end, offset = first[order], end[order], offset[order]
    reached = np.maximum.accumulate(end)
    # One changed word parts two runs by as many shingles as have it.
    cuts = np.flatnonzero(first[1:] - reached[:-1] > 2 * SHINGLE_WORDS) + 1
    found = []
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(first)], strict=True):
        if a == b or reached[b - 1] - first[a] < shortest:
            continue

        def alike(low, high, a=a, b=b):
            """Whether all from low to high is a near copy of what lies there in ``other``."""
            within = np.flatnonzero((first[a:b] < high) & (end[a:b] > low)) + a
            if (end[within] - first[within]).max() >= high - low:
                return True
            there = np.unique(other[max(0, (first[within] + offset[within]).min()) : (end[within] + offset[within]).max()])
            here = np.unique(one[low:high])
            common = len(np.intersect1d(here, there, assume_unique=True))
            return common >= SIMILARITY * (len(here) + len(there) - common)

        low, high = int(first[a]), int(reached[b - 1])
        if alike(low, high):
            found.append((low, high))
            continue
        long = np.flatnonzero(end[a:b] - first[a:b] >= shortest) + a
        found += zip(first[long].tolist(), end[long].tolist(), strict=True)
        found += [part for part in dense_parts(first[a:b], end[a:b]) if part[1] - part[0] >= shortest and alike(*part)]
    outermost = []
    for part in sorted(found, key=lambda part: (part[0], -part[1])):
        if not outermost or part[1] > outermost[-1][1]:
            outermost.append(part)
    return outermost


def shared_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key several documents have, with ``first``, the first of them.

    Rows are made and shuffled once: a join with the keys' first documents would need
    fewer columns on one side, and Spark then makes all rows again for it. A document has
    one row for each of many places, so no key can have more than a small part of all rows."""
    same = Window.partitionBy(key)
    dealt = rows.repartition(key).withColumns({"first": F.min("doc_id").over(same), "_last": F.max("doc_id").over(same)})
    return dealt.filter("first < _last").drop("_last")


def texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents with the given ids."""
    return documents.select("doc_id", "text").join(bounded_broadcast(ids.select("doc_id").distinct(), MOST_BROADCAST), "doc_id", "left_semi")


def stretches(documents: DataFrame, places: DataFrame, passage_words: int) -> DataFrame:
    """All stretches of ``passage_words`` words around the places (doc_id, places):
    a hash of the words, and where the stretch lies in the document."""
    length = passage_words - common_words(passage_words)[1] + 1

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 100) for at in range(0, batch.num_rows, 100)):
                for doc_id, places, (hashed, first, end) in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), words(part.column(1)), strict=True):
                    count = len(hashed) - passage_words + 1
                    if count <= 0:
                        continue
                    at = np.array(places, np.int64)
                    edges = np.bincount(np.maximum(0, at - length + 1), minlength=len(hashed) + 2) - np.bincount(at + 1, minlength=len(hashed) + 2)
                    start = np.flatnonzero(np.cumsum(edges)[:count] > 0)
                    columns = [shingles(hashed, passage_words)[start].view(np.int64), np.full(len(start), doc_id, np.int64), start, first[start], end[start + passage_words - 1]]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["stretch", "doc_id", "start_word", "start_byte", "end_byte"])

    found = texts_of(documents, places).join(places, "doc_id").select("doc_id", "text", "places")
    return found.mapInArrow(run, "stretch long, doc_id long, start_word long, start_byte long, end_byte long")


def exact_passages(documents: DataFrame, places: DataFrame, passage_words: int) -> DataFrame:
    """Passages that an earlier document has word for word."""
    repeated = shared_rows(stretches(documents, places, passage_words), "stretch").filter("first < doc_id")
    in_order = Window.partitionBy("doc_id", "first").orderBy("start_word")
    runs = repeated.withColumn("_run", F.col("start_word") - F.dense_rank().over(in_order)).groupBy("doc_id", "first", "_run")
    return runs.agg(
        F.min("start_word").cast("int").alias("start_word"), (F.max("start_word") + passage_words).cast("int").alias("end_word"),
        F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte"),
    ).withColumnRenamed("first", "first_doc_id").drop("_run")


def with_inside(signed: DataFrame, passages: DataFrame, passage_words: int) -> DataFrame:
    """The signatures with ``inside``: whether they lie in one of the passages."""
    phrase = common_words(passage_words)[1]
    own = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("_own"))
    inside = F.exists("_own", lambda passage: (passage["start_word"] <= F.col("at")) & (F.col("at") + phrase <= passage["end_word"]))
    return signed.join(own, "doc_id", "left").withColumn("inside", F.coalesce(inside, F.lit(False))).drop("_own")


def compared(documents: DataFrame, pairs: DataFrame, passage_words: int) -> DataFrame:
    """Passages that doc_id has in common with ``first``, near the given ``offsets``."""
    shortest = max(1, passage_words - SHINGLE_WORDS + 1)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 100) for at in range(0, batch.num_rows, 100)):
                rows, ids = [], zip(*(part.column(c).to_pylist() for c in range(3)), strict=True)
                for (doc_id, first, offsets), own, other in zip(ids, words(part.column(3)), words(part.column(4)), strict=True):
                    for a, b in shared_stretches(shingles(own[0]), shingles(other[0]), offsets, shortest):
                        end = min(b + SHINGLE_WORDS - 1, len(own[0]))
                        rows.append((doc_id, first, a, end, int(own[1][a]), int(own[2][end - 1])))
                if rows:
                    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first_doc_id", "start_word", "end_word", "start_byte", "end_byte"])

    ids = pairs.select("doc_id").union(pairs.select(F.col("first").alias("doc_id")))
    texts = written(texts_of(documents, ids))
    # The first document may be that of many pairs, so its text is joined last.
    both = pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("first"), F.col("text").alias("first_text")), "first")
    return both.select("doc_id", "first", "offsets", "text", "first_text").mapInArrow(run, SPANS)


def parted_stretches(documents: DataFrame, places: DataFrame, passage_words: int) -> DataFrame:
    """The words on both sides of any one place around the given ones (doc_id, places):
    a hash of them as ``key``, and ``at``, where they begin.

    The place itself may have a word or none, and the two sides any lengths in steps that
    add up to nearly a passage. So near copies have a key in common, whatever else
    differs around."""
    phrase = common_words(passage_words)[1]
    step = max(1, passage_words // 7)
    both = max(2, passage_words - step - 1)

    def run(batches):
        for batch in batches:
            for part in (batch.slice(at, 100) for at in range(0, batch.num_rows, 100)):
                for doc_id, places, (hashed, _, _) in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), words(part.column(1)), strict=True):
                    count = len(hashed) - both + 1
                    if count <= 0:
                        continue
                    at = np.array(places, np.int64)
                    edges = np.bincount(np.maximum(0, at - passage_words + phrase), minlength=len(hashed) + 1) - np.bincount(np.minimum(len(hashed), at + passage_words), minlength=len(hashed) + 1)
                    near = np.cumsum(edges)[:-1] > 0
                    start = np.flatnonzero(near[:count])
                    keys, starts = [shingles(hashed, both)[start]], [start]
                    for before in range(step, both, step):
                        left, right = shingles(hashed, before), shingles(hashed, both - before)
                        for gap in (0, 1):
                            start = np.flatnonzero(near[before : before + count - gap])
                            keys.append(mix(left[start] + mix(right[start + before + gap])))
                            starts.append(start)
                    keys, own = np.unique(np.concatenate(keys), return_index=True)
                    columns = [keys.view(np.int64), np.full(len(keys), doc_id, np.int64), np.concatenate(starts)[own].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "doc_id", "at"])

    found = texts_of(documents, places).join(places, "doc_id").select("doc_id", "text", "places")
    return found.mapInArrow(run, "key long, doc_id long, at int")


def near_passages(documents: DataFrame, signed: DataFrame, passage_words: int) -> DataFrame:
    """Passages that each document has in common with earlier ones of its signatures.

    Where the first of them has none, each is compared with the first documents that have
    nearly a passage in common with it, but for one place."""
    shared = written(shared_rows(signed, "signature"))
    first_at = shared.filter("doc_id = first").groupBy("signature").agg(F.min("at").alias("first_at"))
    later = shared.filter("doc_id != first")
    pairs = later.join(first_at, "signature").groupBy("doc_id", "first").agg(F.collect_set(F.col("first_at") - F.col("at")).alias("offsets"))
    found = written(compared(documents, written(pairs), passage_words))

    rest = written(with_inside(shared_rows(later.drop("first"), "signature").drop("first"), found, passage_words))
    open_ = rest.filter("not inside").groupBy("signature").agg(F.max("doc_id").alias("_last"))
    places = rest.join(open_, "signature").filter("doc_id <= _last").groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    same = Window.partitionBy("key")
    parted = parted_stretches(documents, written(places), passage_words).repartition("key")
    parted = parted.withColumn("_first", F.min(F.struct("doc_id", "at")).over(same)).filter("_first.doc_id < doc_id")
    more = parted.groupBy("doc_id", F.col("_first.doc_id").alias("first")).agg(F.collect_set(F.col("_first.at") - F.col("at")).alias("offsets"))
    return found.union(compared(documents, written(more), passage_words))


def repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages that a document shares with one of a smaller id.

    One row per passage and such document: doc_id, first_doc_id, and where the
    passage lies in doc_id, in words and in bytes of UTF-8 (end excluded). Found
    with several first documents, a passage has a row for each.
    """
    signed = written(shared_rows(signatures(documents, passage_words), "signature").drop("first"))
    places = written(signed.groupBy("doc_id").agg(F.collect_set("at").alias("places")))
    exact = written(exact_passages(documents, places, passage_words))
    near = near_passages(documents, with_inside(signed, exact, passage_words).filter("not inside").drop("inside"), passage_words)
    return exact.select(near.columns).union(near).distinct()


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents without the given passages, with n_chars, if there, renewed.

    Documents of which nothing is left are left out; all others keep their rows."""
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start_byte", "end_byte"))).alias("_spans"))
    joined = documents.join(spans, "doc_id", "left")

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                if spans:
                    raw, parts, at = texts[i].encode(), [], 0
                    for span in spans:
                        parts.append(raw[at : max(at, span["start_byte"])])
                        at = max(at, span["end_byte"])
                    texts[i] = b"".join([*parts, raw[at:]]).decode().strip()
            place = batch.schema.get_field_index("text")
            batch = batch.set_column(place, "text", pa.array(texts, pa.string()))
            yield batch.drop_columns(["_spans"])

    kept = joined.filter("_spans is not null").mapInArrow(cut, documents.select(joined.drop("_spans").columns).schema)
    kept = kept.filter("text != ''")
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    same = joined.filter("_spans is null").drop("_spans")
    return same.unionByName(kept).select(documents.columns)
