"""Tests that top-k search matches brute force and terminates early when the sorted lists allow it."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from mainstreet.llm.top_k import find_top_k_candidates, quantize_embeddings, top_k
from tests.support import row_multiset, make_df


def search(spark, rows, **options):
    vectors = quantize_embeddings(
        make_df(spark, "vec_id long, embedding array<double>, vector string", rows)
    )
    return row_multiset(top_k(vectors.filter("vec_id % 10 = 0"), vectors, **options))


def brute_force_top_k(rows, k=10):
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    results = []
    for query_id, query in {
        (vec_id, tuple(vector)) for vec_id, vector in vectors if vec_id % 10 == 0
    }:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return row_multiset(results)


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_matches_brute_force_with_many_ties(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.normal(size=(100, 6)), rng.integers(-1, 2, (100, 6))])
    vectors[150:180] = vectors[150]
    rows = [(n - 50, vector.tolist(), "") for n, vector in enumerate(vectors)]
    assert search(spark, rows, block_rows=block_rows) == brute_force_top_k(rows)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.0001], ""),
        (0, [1.0, -0.0001], ""),
        (10, [], ""),
        (20, [1e6 + 0.001, 3.0], ""),
        (1, [1e6 + 0.003], None),
        (2, [0.0, 0.0, 5.0], ""),
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    invalid_rows = [
        (30 + 10 * n, vector, "") for n, vector in enumerate(invalid_vectors)
    ] + [(None, [1.0], "")]
    assert search(spark, valid_rows + invalid_rows) == brute_force_top_k(valid_rows)
    assert not search(spark, valid_rows[:1])
    assert not search(spark, [])


@pytest.mark.parametrize(
    ("value", "message"),
    [(1e30, "vector 7 is too large"), (1e15, "vectors 0 and 7 is beyond")],
)
def test_bigint_overflow_raises_error_with_vector_ids(spark, value, message):
    with pytest.raises(PySparkException, match=message):
        search(spark, [(0, [1.0], ""), (7, [value], "")])


def test_queries_pruned_at_different_depths_return_exact_top_k():
    rng = np.random.default_rng(3)
    vectors = np.floor(100 * rng.normal(size=(3000, 8)))
    queries = np.vstack([vectors[:30], np.eye(8), np.zeros((1, 8))])
    results = list(
        find_top_k_candidates(
            queries, np.full(len(queries), -1), vectors, np.arange(3000), 5
        )
    )
    assert sorted(query_index for query_index, *_ in results) == list(
        range(len(queries))
    )
    for query_index, row_indices, _ in results:
        scores = vectors @ queries[query_index]
        assert (
            row_indices.tolist()
            == np.flatnonzero(scores >= np.sort(scores)[-5]).tolist()
        )


def test_terminates_early_on_correlated_dimensions():
    rng = np.random.default_rng(2)
    vectors = np.floor(np.arange(5000)[:, None] * 10 + rng.uniform(0, 5, (5000, 4)))
    queries = np.array([[1.0, 2, 3, 4], [-1, -1, -2, -1]])
    results = list(
        find_top_k_candidates(queries, np.array([-1, -1]), vectors, np.arange(5000), 3)
    )
    assert [row_indices.tolist() for _, row_indices, _ in results] == [
        [4997, 4998, 4999],
        [0, 1, 2],
    ]
    assert all(scanned_fraction < 0.02 for *_, scanned_fraction in results)
