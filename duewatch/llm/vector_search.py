"""Exact top-k search by inner product, with segment statistics as bounds.

Vectors are turned into integers first, so scores are exact. A vector is cut
into segments, each described by its mean and deviation. Two vectors are at
least as far apart as these statistics say (the segment lower bound of their
distance), and with their lengths that bounds their inner product from above:

    |q - x|^2 >= sum over segments of n * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)
    q * x     <= sum over segments of n * (mean_q * mean_x + dev_q * dev_x)

A query first scores the candidates of the highest coarse bounds; the k-th best
score found is its threshold. Then it goes from coarse segments to fine ones
and keeps the candidates whose bound reaches the threshold; only for those the
full products are computed.

Queries and candidates are dealt into blocks of bounded size, each pair of
blocks is one group of rows, and the best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
# Segments per vector, from coarse to fine.
LEVELS = (4, 16)
QUERY_BLOCK, CANDIDATE_BLOCK = 2_000, 20_000
# Doubles hold whole numbers exactly up to here.
EXACT = 2**53


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and floor(1024 * x) of every component x, as doubles.

    Vectors that are null, empty or hold a null or non-finite component are left
    out, and so are rows without an id."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: _floor(x.cast("double") * SCALE))
    return embeddings.filter(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable).select("vec_id", whole.alias("v"))


def _floor(x: Column) -> Column:
    """Largest whole number up to x as a double, also beyond the range of long."""
    return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)


def segments(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means and deviations of ``count`` segments, scaled so that the inner
    product of two such rows bounds that of the vectors."""
    columns = []
    for part in np.array_split(vectors, min(count, vectors.shape[1]), axis=1):
        mean, weight = part.mean(axis=1), np.sqrt(part.shape[1])
        columns += [weight * mean, weight * np.sqrt(np.maximum((part**2).mean(axis=1) - mean**2, 0))]
    return np.stack(columns, axis=1)


def products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products as 64-bit integers, held at their range's ends."""
    if np.abs(query).max() * np.abs(vectors).max(initial=0) * len(query) < EXACT:
        return (vectors @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(query, v, strict=True)) for v in vectors]
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in whole], np.int64)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], ~scores[places]))[:k]]  # ~x falls as x grows, without overflow


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """For each query its k best candidates of a block: (query id, ids, scores)."""
    levels = [(segments(queries, n), segments(vectors, n)) for n in LEVELS]
    # Room for the rounding of the bounds themselves.
    slack = 1e-9 * (np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max() + 1)
    for i, query_id in enumerate(query_ids.tolist()):
        bound = levels[0][1] @ levels[0][0][i]
        left = np.flatnonzero(ids != query_id)
        if len(left) > k:
            ahead = left[np.argpartition(-bound[left], k)[: k + 1]]
            least = np.sort(products(queries[i], vectors[ahead]))[-k] - slack[i]
            left = left[bound[left] >= least]
            for query_side, side in levels[1:]:
                left = left[side[left] @ query_side[i] >= least]
        scores = products(queries[i], vectors[left])
        top = best(ids[left], scores, k)
        yield query_id, ids[left[top]], scores[top]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k rows of the highest inner product with each query row, itself left out.

    ``vectors`` has vec_id and v (array of whole doubles); vectors of different
    lengths are not compared. Returns query_id, rank (from 1), vec_id and score;
    equal scores rank by the smaller vec_id. Of repeated ids each row counts.
    """
    counts = vectors.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    candidate_blocks = -(-counts[0] // CANDIDATE_BLOCK) or 1
    query_blocks = -(-counts[1] // QUERY_BLOCK) or 1
    own = F.xxhash64("vec_id")

    def dealt(rows: DataFrame, blocks: int, column: str, others: int, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        every = F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))
        return rows.select(
            F.size("v").alias("width"), F.pmod(own, F.lit(blocks)).alias(column), F.explode(every).alias(other), "vec_id", "v"
        )

    keys = ["width", "query_block", "block"]
    queries = dealt(vectors.filter(is_query), query_blocks, "query_block", candidate_blocks, "block")
    candidates = dealt(vectors, candidate_blocks, "block", query_blocks, "query_block")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            (query_ids, wanted), (ids, there) = (
                (t["vec_id"].to_numpy(), t["v"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (left, right)
            )
            rows = list(search_block(query_ids, wanted, ids, there, k))
        sizes = [len(r[1]) for r in rows]
        columns = [np.repeat(np.array([r[0] for r in rows], np.int64), sizes)]
        columns += [np.concatenate([r[c] for r in rows]) if rows else np.empty(0, np.int64) for c in (1, 2)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
