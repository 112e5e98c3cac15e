import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.llm import vector_neighbours as V


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")


def brute_force(ids, vectors, queries, k):
    found = {}
    for q in queries:
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, apart)) if i != q][:k]
        found[int(ids[q])] = [(int(ids[i]), apart[i]) for i in order]
    return found


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_recall_against_measuring_all(spark, monkeypatch, spread):
    monkeypatch.setattr(V, "ROWS_PER_BLOCK", 900)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 32))
    vectors = (centres[rng.integers(40, size=3000)] + spread * rng.standard_normal((3000, 32))).astype(np.float32)
    ids = np.arange(3000)
    docs = table(spark, [(int(i), v.tolist(), None) for i, v in zip(ids, vectors)])
    expected = brute_force(ids, vectors.astype(float), range(0, 3000, 50), 10)
    rows = V.nearest_vectors(docs, F.col("vec_id") % 50 == 0).collect()
    assert len(rows) == 600
    hits = 0
    for r in rows:
        true = dict(expected[r["query_id"]])
        hits += r["vec_id"] in true
        assert r["vec_id"] != r["query_id"]
        assert r["score"] == pytest.approx(np.linalg.norm(vectors[r["vec_id"]].astype(float) - vectors[r["query_id"]]), abs=1e-12)
    assert hits >= 0.95 * 600


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (7, [1.0, 1.0]), (3, [1.0, 1.0]), (5, [1.0, 0.0]), (5, [1.0, 0.0]), (9, [4.0, 4.0])]
    odd = [(1, None), (2, []), (4, [0.0, 0.0]), (6, [1.0, None]), (8, [nan, 1.0]), (10, [inf, 1.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    found = V.nearest_vectors(table(spark, [(i, v, "x") for i, v in rows + odd]), F.col("vec_id").isin(0, 1, 4, 6, 8, 11))
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("query_id", "rank").collect()] == [
        (0, 1, 5, 0.0), (0, 2, 3, 1.0), (0, 3, 7, 1.0), (0, 4, 9, 5.0),
    ]


def test_many_equal_vectors_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(V, "ROWS_PER_BLOCK", 500)
    same = table(spark, [(i, [0.3, 0.1, 0.7], None) for i in range(2000)])
    found = V.nearest_vectors(same, F.col("vec_id") == 4).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(i, 0.0) for i in (0, 1, 2, 3, 5, 6, 7, 8, 9, 10)]
    assert V.nearest_vectors(same.limit(0), F.lit(True)).count() == 0
