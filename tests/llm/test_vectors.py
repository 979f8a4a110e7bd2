"""Vector searches against all inner products."""

import numpy as np
import pytest

from staywise.llm import learned_partitions, pivot_search
from staywise.llm.vector_blocks import valid_vectors

ODD_VECTORS = [(9001, None), (9002, []), (9003, [1.0, None, 2.0]), (9004, [float("nan")] * 16), (None, [1.0] * 16), (9005, [1.0, 2.0]), (9006, [float("inf")] * 16)]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    points = centres[draw.integers(0, 12, 2500)] + 0.3 * draw.normal(size=(2500, 16))
    points[100:1000] = points[100]  # a third of the table is one vector
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    return rows, spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>")


def test_exact_search_finds_the_best_with_ties(vectors):
    rows, df = vectors
    quantized = pivot_search.quantized(valid_vectors(df, "vec_id", "embedding"))
    found = pivot_search.search(quantized, quantized.where("vec_id % 50 = 0"), k=5).toPandas()
    whole = np.floor(256 * np.array([x for _, x in rows])).astype(np.int64)
    assert sorted(found["query_id"].unique()) == list(range(0, 2500, 50))
    for query, best in found.groupby("query_id"):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:5]
        best = best.sort_values("rank")
        assert best["vec_id"].tolist() == order and best["score"].tolist() == scores[order].tolist()


def test_learned_partitions_reach_nine_tenths(vectors):
    rows, df = vectors
    points = np.array([x for _, x in rows])
    valid = valid_vectors(df, "vec_id", "embedding")
    found = learned_partitions.search(valid, valid.where("vec_id % 20 = 0"), k=20).toPandas()
    recalls = []
    for query, best in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        worst = np.sort(scores)[-20]
        recalls.append((scores[best["vec_id"]] >= worst - 1e-9).mean() * len(best) / 20)
        assert np.allclose(best["score"], scores[best["vec_id"]])
    assert np.mean(recalls) >= 0.9


def test_no_vectors_and_few_vectors(spark, vectors):
    empty = valid_vectors(vectors[1].where("vec_id > 9000"), "vec_id", "embedding").where("size(vector) = 16")
    assert pivot_search.search(pivot_search.quantized(empty), pivot_search.quantized(empty)).count() == 0
    assert learned_partitions.search(empty, empty).count() == 0
    few = valid_vectors(vectors[1].where("vec_id < 3"), "vec_id", "embedding")
    assert pivot_search.search(pivot_search.quantized(few), pivot_search.quantized(few)).count() == 6
    assert learned_partitions.search(few, few).count() == 6
