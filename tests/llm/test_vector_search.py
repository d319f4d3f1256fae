import math
import random

from pyspark.sql import functions as F

from duewatch.llm import vector_search
from duewatch.llm.vector_search import integer_vectors, top_k


def brute_force(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for query, q in usable:
        if query % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=True)), i) for i, v in usable if i != query and len(v) == len(q)]
            out[query] = [(i, -score) for score, i in sorted(scores)[:k]]
    return out


def found(spark, rows, k):
    table = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, score long")
    out = {}
    for row in top_k(integer_vectors(table), F.col("vec_id") % 10 == 0, k).orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(out[row.query_id])
    return out


def test_equals_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) for _ in range(16)]) for i in range(300)]
    rows += [(300 + i, list(rows[7][1])) for i in range(30)]  # ties
    assert found(spark, rows, 10) == brute_force(rows, 10)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 9)
    assert found(spark, rows, 5) == brute_force(rows, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]), (5, []), (6, [-0.0001, 3.0]), (7, [0.0, 0.0])]
    rows += [(10, [3e6, -4e9]), (11, [5e8, 1e9])]
    expected = brute_force(rows, 10)
    assert found(spark, rows, 10) == {q: [(i, max(-(2**63), s)) for i, s in own] for q, own in expected.items()}
    assert found(spark, rows[1:5], 10) == {}
