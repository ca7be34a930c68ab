"""Vector operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopcube.llm import neighbour_graph, vector_dedup

ODD = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]


def made_vectors(spark, count):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((count, 16))
    for i in range(count // 2):  # half of them lie near one direction, some are copies
        x[i] = x[0] + rng.standard_normal(16) * 0.08 * (i % 4)
    table = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(count + i, v, 1) for i, v in enumerate(ODD)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    return spark.createDataFrame(table, "vec_id bigint, embedding array<double>, node int"), unit @ unit.T


def test_vectors_of_another_length_leave_the_others_alone(spark):
    vectors, _ = made_vectors(spark, 60)
    longer = spark.createDataFrame([(100, [1.0] * 17, 1), (101, [None] * 18, 1), (102, [2.0] * 17, 1)], vectors.schema)
    for find in (vector_dedup.near_vectors, lambda v: neighbour_graph.nearest(v, "true")):
        alone, mixed = (sorted(map(tuple, find(v).collect())) for v in (vectors, vectors.union(longer)))
        assert len(alone) >= 60 and [r for r in mixed if r[0] < 100] == alone
        added = [r for r in mixed if r[0] >= 100]
        assert [r[:3] for r in added] in ([(100, 1, 100), (101, 0, 101), (102, 1, 100)], [(100, 1, 102), (102, 1, 100)])


@pytest.mark.parametrize("block", [1000, 30])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    vectors, cosine = made_vectors(spark, 200)
    linked = cosine >= 0.95
    lowest = np.arange(200)
    for _ in range(200):
        lowest = np.where(linked, lowest, 200).min(axis=1)
    out = vector_dedup.near_vectors(vectors).orderBy("vec_id").collect()
    assert [tuple(r)[:3] for r in out[:200]] == [(i, linked[i].sum() - 1, lowest[i]) for i in range(200)]
    assert [tuple(r) for r in out[200:]] == [(200 + i, 0, 200 + i, True) for i in range(len(ODD))]


def test_nearest_finds_nine_of_ten(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "CELL", 60)
    vectors, cosine = made_vectors(spark, 400)
    np.fill_diagonal(cosine, -2)
    out = neighbour_graph.nearest(vectors, "vec_id % 10 = 0").collect()
    assert {r["query_id"] for r in out} == set(range(0, 400, 10)) and len(out) == 200
    assert all(abs(cosine[r["query_id"], r["vec_id"]] - r["score"]) < 1e-12 for r in out)
    good = sum(r["score"] >= np.sort(cosine[r["query_id"]])[-5] - 1e-12 for r in out)
    assert good >= 0.9 * len(out)
    assert neighbour_graph.nearest(vectors.limit(0), "true").count() == 0
    assert neighbour_graph.nearest(vectors.where("vec_id < 3"), "vec_id = 0").count() == 2


def test_repeated_ids_and_many_copies(spark):
    near = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (6, [1.0, 0.1]), (7, [0.0, 1.0])]
    vectors = spark.createDataFrame(near + [(100 + i, [0.0, 2.0]) for i in range(3000)], "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, vector_dedup.near_vectors(vectors).collect()))
    assert got[:4] == [(5, 2, 5, True), (5, 2, 5, True), (6, 2, 5, False), (7, 3000, 7, True)]
    assert got[4:] == [(100 + i, 3000, 7, False) for i in range(3000)]
