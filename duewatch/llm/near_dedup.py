"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Its sketch holds, for
each of 72 hash functions, the exponentially spaced level of the smallest hash
in the set, cut off at both ends. Sketches of parts merge by maximum, and the
registers of similar sets tend to be equal.

1. Documents with equal sets fall into one class; its smallest id stands for it
   from then on, so thousands of copies cost no more than one.
2. Registers are banded by threes, and documents with an equal band meet in a
   bucket. Each is compared only with the bucket's most central one, which meets
   most others over all its bands: the original, where copies were edited one by
   one. So a large group is linked without listing its pairs.
3. Where a bucket still holds several components, its documents are looked up by
   their rarest shingles, of which similar sets share at least one. Only pairs
   between components are compared, and only those whose sizes and shared places
   allow for the threshold. Documents that merely have a passage or a template in
   common don't meet here, since its shingles are not among their rarest.

A comparison first estimates the similarity jointly from all registers and both
set sizes by maximum likelihood, drops the pair only if the threshold is
practically impossible, and then counts the intersection of the full sets.
Two sets of the threshold similarity of 0.75 share no band with a probability
of two in a million; the more similar, the fewer.

Documents without words, or without text, are linked with nothing. Rows that
repeat an id count as one document; rows without an id are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.llm.shingles import mix, shingles, words
from duewatch.operators.graph import connected_components
from duewatch.operators.lookups import bounded_broadcast
from duewatch.plans.store import written

REGISTERS, BAND = 72, 3
# Ratio between neighbouring levels, rate of the exponential hashes, last level.
BASE, RATE, LAST = 1.001, 20.0, 32_766
SIMILARITY_PERCENT = 75
# Natural logarithm of how much less likely than the best estimate the threshold
# must be before a pair is dropped without counting.
IMPOSSIBLE = 14.0
# Most ids of documents with a partner that are sent to all tasks, to choose their
# texts; more are joined by shuffle.
MOST_BROADCAST = 1_000_000

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(20))
_FACTORS = mix(_SEEDS) | np.uint64(1)


def registers(values: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes (not empty)."""
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    for at in range(0, len(values), 4096):
        hashed = (values[at : at + 4096] ^ _SEEDS[:, None]) * _FACTORS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64 * (1 - 1e-15)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LAST + 1).astype(np.int16)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of three registers and its place."""
    parts = sketch.reshape(-1, BAND).astype(np.uint64)
    key = np.arange(1, len(parts) + 1, dtype=np.uint64)
    for column in parts.T:
        key = mix((key << np.uint64(16)) ^ column ^ (key >> np.uint64(40)))
    return key.view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the whole set, band keys and registers."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for hashes, _, _ in words(part.column(1)):
                    own = np.unique(shingles(hashes))
                    if len(own):
                        sketch = registers(own)
                        sums = np.array([own.sum(), mix(own ^ np.uint64(0x5BD1E995)).sum()]).view(np.int64)
                        rows.append((len(own), *sums.tolist(), bands(sketch), sketch.tobytes()))
                    else:
                        rows.append((0, 0, 0, None, None))
                n, one, two, keys, sketches = zip(*rows, strict=True)
                columns = [part.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64())]
                columns += [pa.array(keys, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "one", "two", "keys", "sketch"])

    schema = "doc_id long, n long, one long, two long, keys array<long>, sketch binary"
    return documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(run, schema)


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id and its set of shingle hashes."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sets = [np.unique(shingles(hashes)).view(np.int64) for hashes, _, _ in words(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def possible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches may reach the similarity, by maximum likelihood.

    ``a`` and ``b`` have one sketch a row. Larger, smaller and equal registers
    are counted and weighed together with the sizes of both sets.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share_a, share_b = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    highest = np.minimum(share_a / share_b, share_b / share_a)  # one set within the other
    target = percent / 100

    def likelihood(similarity: np.ndarray) -> np.ndarray:
        def level(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

        p_more = level(share_a - share_b * similarity)
        p_less = level(share_b - share_a * similarity)
        equal = np.clip(1 - p_more - p_less, 1e-12, 1)
        return more * np.log(p_more) + less * np.log(p_less) + (a.shape[1] - more - less) * np.log(equal)

    best = likelihood(np.linspace(0, 1, 41) * highest).max(axis=1)
    at_target = likelihood(np.linspace(target, 1, 6) * np.ones_like(highest)).max(axis=1)
    return (highest[:, 0] >= target - 1e-9) & (best - at_target < IMPOSSIBLE)


def links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, by full count."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int16).reshape(-1, REGISTERS) for c in (4, 5))
            kept = possible(one, two, batch.column(2).to_numpy(), batch.column(3).to_numpy(), percent)
            yield batch.select([0, 1]).filter(pa.array(kept))

    def of(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    sketched = pairs.join(of(sketches, "b", "n", "sketch"), "b").join(of(sketches, "a", "n", "sketch"), "a")
    near = sketched.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long")
    # Many pairs may have one a, so its set is joined last and not sent on.
    full = near.join(of(sets, "b", "shingles"), "b").join(of(sets, "a", "shingles"), "a")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return full.filter(100 * common >= percent * union).select("a", "b")


def sharing_buckets(documents: DataFrame) -> DataFrame:
    """Of the sketched documents those that share a band with another one: doc_id,
    n, sketch, its shared buckets and weight, how many documents these have."""
    buckets = documents.select("doc_id", F.explode("keys").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    # A document has as many buckets as bands.
    own = buckets.join(sizes, "bucket").groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"), F.sum("size").alias("weight"))
    return own.join(documents.select("doc_id", "n", "sketch"), "doc_id")


def pairs_with_centre(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of the most central document of each bucket and all others."""
    rows = members.select("doc_id", "weight", F.explode("buckets").alias("bucket"))
    first = F.min(F.struct((-F.col("weight")).alias("less"), "doc_id")).alias("first")
    centres = rows.groupBy("bucket").agg(first).select("bucket", F.col("first.doc_id").alias("a"))
    return rows.join(centres, "bucket").filter("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()


def between_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """doc_id and component (own) of all documents in buckets with several components."""
    own = F.coalesce("component", "doc_id").alias("own")
    placed = members.join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select("doc_id", own, "buckets")
    rows = placed.select("doc_id", "own", F.explode("buckets").alias("bucket"))
    mixed = rows.groupBy("bucket").agg(F.min("own").alias("_low"), F.max("own").alias("_high")).filter("_low < _high")
    return rows.join(mixed.select("bucket"), "bucket").select("doc_id", "own").distinct()


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set (doc_id, own, shingles) that others have, too.

    Ordered by how many sets have them, two similar sets share one among the first
    (1 - t) n + 1 of the larger set and the first (1 - 2t / (1 + t)) n + 1 of the
    smaller one. Returns bucket, doc_id, own, n, place in that order (from 1), and
    whether the place is within the shorter list.
    """
    elements = sets.select("doc_id", "own", F.size("shingles").alias("n"), F.explode("shingles").alias("bucket"))
    known = elements.groupBy("bucket").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    one_set = Window.partitionBy("doc_id")
    # Shingles of one set only are the rarest; they can't be shared.
    rank = F.row_number().over(one_set.orderBy("sets", "bucket")) + F.col("n") - F.count(F.lit(1)).over(one_set)
    placed = elements.join(known, "bucket").select("bucket", "doc_id", "own", "n", rank.alias("place"))
    longer, shorter = (F.expr(f"place <= n - {least} + 1") for least in (at_least(percent, 100, "n"), at_least(2 * percent, 100 + percent, "n")))
    return placed.filter(longer).withColumn("short", shorter)


def at_least(part: int, whole: int, number: str) -> str:
    """SQL for ``number * part / whole``, rounded up."""
    return f"(({number}) * {part} + {whole - 1}) div {whole}"


def pairs_across(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of documents of different components that share a rare shingle
    and may be similar by their sizes and its places.

    One of each pair is outside the bucket's largest component, so the documents of
    that one are not paired with each other."""
    parts = rare.groupBy("bucket", "own").agg(F.count(F.lit(1)).alias("rows"))
    largest = F.max(F.struct("rows", "own")).alias("largest")
    mixed = parts.groupBy("bucket").agg(largest, F.count(F.lit(1)).alias("parts")).filter("parts > 1")
    rows = rare.join(mixed.select("bucket", F.col("largest.own").alias("main")), "bucket")
    outside = rows.filter("own != main").select("bucket", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "own", "n", "place", "short")))
    all_ = rows.select("bucket", "main", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "own", "n", "place", "short")))
    may_be = F.expr(f"""
        own_a != own_b and (own_b = main or doc_id_a < doc_id_b)
        and if(n_a > n_b or n_a = n_b and doc_id_a > doc_id_b, short_b, short_a)
        and 1 + least(n_a - place_a, n_b - place_b) >= {at_least(percent, 100 + percent, "n_a + n_b")}""")
    return outside.join(all_, (outside["bucket"] == all_["bucket"]) & may_be).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest id
    reachable over links, itself included) and kept (whether that is its own)."""
    sketched = written(sketch_documents(documents))
    # Equal sets have equal sketches.
    same = sketched.filter("n > 0").groupBy("n", "one", "two")
    classes = same.agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.first("sketch").alias("sketch"))
    members = written(sharing_buckets(written(classes)))
    texts = documents.select("doc_id", "text").join(bounded_broadcast(members.select("doc_id"), MOST_BROADCAST), "doc_id", "left_semi")
    sets = written(shingle_sets(texts))

    found = written(links(pairs_with_centre(members), members, sets, percent))
    apart = between_components(members, connected_components(found))
    rare = written(rare_shingles(sets.join(apart, "doc_id"), percent))
    more = links(pairs_across(rare, percent), members, sets, percent)
    components = connected_components(found.union(more))

    # Every document has the component of its class.
    classes = same.agg(F.min("doc_id").alias("vertex")).join(components, "vertex", "left")
    classes = classes.select("n", "one", "two", F.coalesce("component", "vertex").alias("component_id"))
    labelled = sketched.select("doc_id", "n", "one", "two").join(classes, ["n", "one", "two"], "left")
    result = labelled.groupBy("doc_id").agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component_id", "doc_id")).alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """The documents without those that have a near duplicate of a smaller id in
    their group. Rows without an id or without words stay."""
    repeated = near_duplicates(documents, percent).filter("not kept").select("doc_id")
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns)
