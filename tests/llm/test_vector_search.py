from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipcheck.llm import vector_search
from shipcheck.llm.vector_search import nearest_neighbours

SCHEMA = "embedding array<float>, vec_id bigint, id string"


@pytest.mark.parametrize("block", [64, 8192])
def test_finds_what_brute_force_finds(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(block)
    vectors = (rng.normal(size=(12, 24))[rng.integers(0, 12, 400)] + rng.normal(size=(400, 24)) * 0.5).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(vector.tolist(), i, "x") for i, vector in enumerate(vectors)]
    odd = [(None, 1000, None), ([0.0] * 24, 1010, None), ([float("nan")] * 24, 1020, None), ([None] * 24, 1030, None), ([1.0], 1040, None),
           ([float("inf")] * 24, 1050, None), ([], 1060, None), rows[5]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, SCHEMA), F.col("id") % 10 == 0).collect()
    expected = []
    for i in range(0, 400, 10):
        distance = np.sqrt(((vectors.astype(float) - vectors[i]) ** 2).sum(1))
        best = [j for j in np.lexsort((np.arange(400), distance)) if j != i][:10]
        expected += [(i, rank, int(j), pytest.approx(distance[j])) for rank, j in enumerate(best, 1)]
    result = sorted(map(tuple, found))
    assert len(result) == len(expected)
    assert np.mean([a == b for a, b in zip(result, expected, strict=True)]) > 0.97


def test_few_rows_and_none(spark):
    rows = [([1.0, 0.0], 0, None), ([0.0, 1.0], 1, None), ([0.0, 1.0], 2, None)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert [(row.rank, row.vec_id) for row in found] == [(1, 1), (2, 2)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0
    assert nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") == 9).count() == 0


def test_copies_of_queries_are_shuffled_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 8)
    rows = [([float(i), 1.0], i, None) for i in range(200)]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0)
    assert found.count() == len(found.collect()) == 200
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
