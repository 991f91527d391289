"""Nearest vectors against all inner products, with odd rows."""

import math

import numpy as np
import pytest

from outletlens.llm import vector_search
from outletlens.llm.vector_search import integer_vectors, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, queries, k):
    found = []
    for q, a in queries:
        scores = sorted((-sum(int(x) * int(y) for x, y in zip(a, b)), i) for i, b in rows if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def nearest(df, k=5):
    vectors = integer_vectors(df, 256)
    return sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 5 = 0"), k).collect()))


@pytest.mark.parametrize("per_part, annulus", [(200_000, 2048), (20, 3)])
def test_equals_all_inner_products(spark, monkeypatch, per_part, annulus):
    monkeypatch.setattr(vector_search, "VECTORS_PER_PART", per_part)
    monkeypatch.setattr(vector_search, "ANNULUS", annulus)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + draw.normal(scale=0.1, size=5)).tolist(), "x") for i in range(150)]
    rows += [(i, rows[0][1], "copy") for i in range(150, 200)]
    rows += [(1000, [3e6, 1.0], "long and short"), (1001, [], "empty"), (1005, [0.0] * 7, "zeros")]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = [(r["vec_id"], r["vector"]) for r in integer_vectors(df, 256).collect()]
    assert whole[0][1] == [math.floor(256 * float(np.float32(x))) for x in rows[0][1]]
    assert nearest(df) == brute_force(whole, [r for r in whole if r[0] % 5 == 0], 5)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0], None), (1, None, None), (2, [1.0, None], None), (3, [float("nan"), 1.0], None),
            (4, [float("inf"), 1.0], None), (None, [9.0, 9.0], None), (5, [1.0, 1.0], None)]
    assert nearest(spark.createDataFrame(rows, SCHEMA)) == [(0, 1, 5, 3 * 256**2), (5, 1, 0, 3 * 256**2)]
    assert nearest(spark.createDataFrame([], SCHEMA)) == []
