"""Tests for exact top-k inner product search."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from taxonloom.llm.top_k import TreeSearch, quantize, top_inner_products

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_search_matches_brute_force_across_shards_blocks_and_waves(cluttered):
    rng = np.random.default_rng(3)
    vectors = list(enumerate(rng.integers(-4, 5, (600, 6)).tolist()))
    vectors += [(600 + i, [4, 4, 4, 0, 0, 0]) for i in range(300)]
    vectors += [(990, [0] * 6), (1000, []), (1010, [9]), vectors[0]]
    df = cluttered("vec_id long, vector array<long>", vectors)
    top_k_df = top_inner_products(
        df, df.filter("vec_id % 10 = 0"), k=5, shard_rows=50, block_rows=60, leaf_rows=4
    )
    queries = {i: vector for i, vector in vectors if i % 10 == 0}.items()
    assert sorted(map(tuple, top_k_df.collect())) == sorted(
        brute_force(vectors, queries, 5)
    )


def test_drops_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(cluttered):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, None),
        (3, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(4, [math.nan, 1.0]), (5, [-math.inf, 1.0])]
    vectors_df = quantize(cluttered(EMBEDDINGS_SCHEMA, rows))
    assert dict(vectors_df.collect()) == {0: [128, -1], 1: [256, 256]}
    actual = top_inner_products(vectors_df, vectors_df).collect()
    assert sorted(actual) == [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)]


def test_large_vectors_fail_only_on_int64_overflow(cluttered):
    def search(*vectors):
        vectors_df = quantize(cluttered(EMBEDDINGS_SCHEMA, list(enumerate(vectors))))
        return sorted(top_inner_products(vectors_df, vectors_df, k=1).collect())

    score = 256 * 256 * 20_000_000
    actual = search([1.0, 0.0], [2e7, 0.0], [0.5] * 100_000)
    assert actual == [(0, 1, 1, score), (1, 1, 0, score), (2, 1, 1, score // 2)]
    for vectors in ([[2e7], [2e7]], [[1e30]]):
        with pytest.raises(PySparkException, match="64 bits"):
            search(*vectors)


def test_empty_vectors_or_queries_return_no_rows(cluttered):
    df, empty_df = (
        quantize(cluttered(EMBEDDINGS_SCHEMA, rows)) for rows in ([(1, [1.0])], [])
    )
    assert (
        top_inner_products(df, empty_df).count()
        == top_inner_products(empty_df, df).count()
        == 0
    )


def test_bounds_prune_most_points_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(5)
    points = rng.integers(-99, 100, (4000, 3))
    queries = rng.integers(-99, 100, (20, 3))

    def count_scored(min_scores):
        search = TreeSearch(queries, np.full(20, -1), min_scores, k=5)
        search.run(points, np.arange(4000), leaf_rows=16)
        return search.n_scored

    baseline = count_scored(np.full(20, -(2**63)))
    assert count_scored((queries @ points.T).max(axis=1)) < baseline < 0.1 * 4000 * 20


@pytest.mark.parametrize("magnitude", [2**10, 2**25, 2**27, 2**30])
def test_distinguishes_adjacent_scores_at_large_magnitudes(magnitude):
    rng = np.random.default_rng(6)
    ids = np.arange(200)
    points = rng.integers(-3, 4, (200, 3)) + [magnitude, 0, 0]
    points[::2, 0] -= magnitude
    search = TreeSearch(points[:10], ids[:10], np.full(10, -(2**63)), k=5)
    search.run(points, ids, leaf_rows=8)
    vectors = list(enumerate(points.tolist()))
    expected = [hit[2:] for hit in brute_force(vectors, vectors[:10], 5)]
    assert (
        list(zip(search.ids.ravel().tolist(), search.scores.ravel().tolist()))
        == expected
    )
