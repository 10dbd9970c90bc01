"""Nearest neighbours against a comparison of all vectors."""

import numpy as np
import pytest

from clickflow.llm import neighbours


def truth(rows, asked, k):
    """``{query: [(id, score)]}`` by comparing each query with every usable vector of the common length."""
    usable = {}
    for i, vector in rows:
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            usable.setdefault(len(vector), []).append((i, np.array(vector, "float64")))
    rows = max(usable.values(), key=len, default=[])
    found = {}
    for i, query in rows:
        if i in asked:
            scores = sorted((-float(query @ vector), j) for j, vector in rows if j != i)
            found[i] = [(j, -score) for score, j in scores[:k]]
    return found


def recall(found, rows, asked, k):
    """The share of true neighbours found; a vector as near as the last one counts, whichever it is."""
    want, got = truth(rows, asked, k), {}
    for query, rank, i, score in sorted(map(tuple, found.collect())):
        got.setdefault(query, []).append((rank, i, score))
    assert got.keys() == {query for query, near in want.items() if near}
    vectors, held, total = dict(rows), 0, 0
    for query, near in got.items():
        assert [rank for rank, _, _ in near] == list(range(1, len(want[query]) + 1))
        assert near == sorted(near, key=lambda n: (-n[2], n[1])) and query not in {i for _, i, _ in near}
        for _, i, score in near:
            assert score == pytest.approx(float(np.dot(np.array(vectors[query], "float64"), vectors[i])), abs=1e-12)
            held += score >= want[query][-1][1] - 1e-12
        total += len(near)
    return held / total


def test_every_twentieth_embedding(spark, tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = neighbours.similar_embeddings(spark, tables)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert recall(found, rows, {i for i, _ in rows if i % 20 == 0}, 20) > 0.97


def test_many_cells_and_split_tasks(spark, monkeypatch):
    for name, value in {"CELL_VECTORS": 150, "TASK_VECTORS": 60, "TASK_QUERIES": 20, "SAMPLE_QUERIES": 40}.items():
        monkeypatch.setattr(neighbours, name, value)
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(12, 24))
    vectors = middles[draw.integers(0, 12, 3000)] + 0.5 * draw.normal(size=(3000, 24))
    vectors[::3] = vectors[0]  # a third of all are copies of one
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = neighbours.nearest_neighbours(df.where("id % 15 = 0"), df, 7)
    assert recall(found, rows, set(range(0, 3000, 15)), 7) > 0.95
    copies = [r["id"] for r in found.where("query_id = 15 AND id % 3 = 0").orderBy("rank").collect()]
    assert copies == [0, 3, 6, 9, 12, 18, 21][: len(copies)] and len(copies) > 1


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
        (7, [None, 1.0]), (8, [1.0]), (9, []), (10, [-1.0, 0.0]), (11, [-0.0, 1e-300]),
    ]
    df = spark.createDataFrame(rows, "id bigint, vector array<float>").selectExpr("*", "'own' AS cell", "'own' AS query")
    found = neighbours.nearest_neighbours(df, df, 3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in found] == [
        (0, 1), (0, 2), (0, 10), (1, 0), (1, 2), (1, 10), (2, 0), (2, 1), (2, 10), (10, 2), (10, 0), (10, 1),
    ]
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0
    assert neighbours.nearest_neighbours(df.limit(0), df).count() == 0


def test_estimates_stay_within_their_error():
    draw = np.random.default_rng(1)
    vectors, queries = draw.normal(size=(2000, 64)), draw.normal(size=(50, 64))
    codebook = neighbours.Codebook(vectors[:1], np.linalg.qr(draw.normal(size=(64, 64)))[0])
    codes = codebook.codes(vectors, np.zeros(2000, int))
    value, error = neighbours.estimates(queries, codebook, 0, *codes)
    assert codes[0].shape == (2000, 8)
    assert (np.abs(value - queries @ vectors.T) <= error).mean() > 0.98
