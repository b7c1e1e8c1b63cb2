"""Nearest vectors against brute force."""

import numpy as np

from pasarlytics.llm.permutation_index import nearest


def test_recall_and_distances(spark):
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 16)).round(3)
    rows[100:160] = rows[99]
    odd = [(5000, None, 1), (5001, [0.0] * 16, 1), (5002, [float("nan")] * 16, 1), (5003, [None] + [1.0] * 15, 1), (5004, [1.0], 1)]
    vectors = spark.createDataFrame([(i, r.tolist(), 0) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 50 = 0")).collect():
        assert r.score == np.sqrt(((rows[r.query_id] - rows[r.vec_id]) ** 2).sum())
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, got in found.items():
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        hits += len(set(want) & {v for _, v in got})
        assert sorted(r for r, _ in got) == list(range(1, 11))
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v in sorted(found[100])] == [99, *range(101, 110)]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest(few, few.where("vec_id = 1")).collect()] == [(1, 2)]
    assert nearest(few.where("false"), few).count() == 0
    assert nearest(few, few.where("false")).count() == 0


def test_search_is_exact_when_all_are_reranked(spark):
    rows = np.random.default_rng(1).normal(size=(2000, 32))
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(vectors, vectors.where("vec_id % 40 = 0"), rerank=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 2000, 40):
        distance = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        assert found[q] == [i for i in np.lexsort((np.arange(2000), distance)) if i != q][:10]
