"""Tests for graph algorithms on worst-case topologies: long paths, stars and cliques."""

import random
from itertools import pairwise

import numpy as np
import pytest

from mainstreet.operators import graph
from tests.support import row_multiset, make_df, sql_rows


def name(index):
    return f"u{index:04d}"


def friend_graph(spark, size, edges):
    users_df = make_df(
        spark, "user_id string", [(name(index),) for index in range(size)]
    )
    invalid_rows = [
        (name(0), name(0)),
        (name(0), "None"),
        (name(size - 1), "None"),
        (None, name(1)),
    ]
    edge_rows = [(name(src), name(dst)) for src, dst in edges]
    return graph.FriendGraph(
        users_df,
        make_df(spark, "user_friend", edge_rows + edge_rows[:2] + invalid_rows),
    )


def test_long_path_is_one_connected_component(spark):
    path = random.Random(1).sample(range(1, 400), 399)
    result_df = graph.components(
        friend_graph(spark, 402, [*pairwise(path), (401, 400)])
    )
    expected = {node: (1, 399) for node in path} | {
        0: (0, 1),
        400: (400, 2),
        401: (400, 2),
    }
    assert row_multiset(result_df) == row_multiset(
        (name(n), name(root), size) for n, (root, size) in expected.items()
    )


@pytest.mark.parametrize("length", [21, 24])
def test_nearest_source_has_no_hop_limit_and_breaks_ties_by_smallest_id(spark, length):
    last = length - 1
    sources_df = make_df(
        spark, "user_id string", [(name(last),), (name(0),), (name(0),), ("gone",)]
    )
    result_df = graph.find_nearest_source(
        friend_graph(spark, length + 1, pairwise(range(length))), sources_df
    )
    expected = [
        (name(n), *min((n, name(0)), (last - n, name(last)))) for n in range(length)
    ]
    assert row_multiset(result_df) == row_multiset(
        [*expected, (name(length), None, None)]
    )


def test_counts_all_triangles_at_wheel_graph_hub(spark, hot_key_paths):
    rim = range(1, 201)
    wheel = friend_graph(
        spark, 202, [(0, n) for n in rim] + [(n, n % 200 + 1) for n in rim]
    )
    expected = [(name(0), 200, 200, 2 / 199), (name(201), 0, 0, None)]
    assert row_multiset(graph.count_triangles(wheel)) == row_multiset(
        expected + [(name(n), 3, 2, 2 / 3) for n in rim]
    )


def solve_page_rank(size, edges):
    adjacency = np.zeros((size, size))
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = 1
    degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        degrees > 0, adjacency / np.maximum(degrees, 1), 1 / size
    )
    return np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )


def assert_scores(scores_df, size, edges):
    scores = [user.score for user in sorted(scores_df.collect())]
    assert scores == pytest.approx(solve_page_rank(size, edges), rel=0.004)
    assert sum(scores) == pytest.approx(1, abs=1e-9)


def test_influence_matches_exact_page_rank_on_star_with_tail(spark, hot_key_paths):
    edges = (
        [(0, n) for n in range(1, 300)] + list(pairwise(range(299, 330))) + [(340, 341)]
    )
    assert_scores(graph.influence(friend_graph(spark, 350, edges)), 350, edges)


def load_indexed_edges(data_dir):
    users = sorted(
        user for (user,) in sql_rows(data_dir, "SELECT user_id FROM user_table")
    )
    index_by_user = {user: index for index, user in enumerate(users)}
    edge_rows = sql_rows(data_dir, "FROM user_friend WHERE user_id != friend")
    valid_edges = [edge for edge in edge_rows if index_by_user.keys() >= set(edge)]
    return len(users), {
        tuple(sorted(map(index_by_user.get, edge))) for edge in valid_edges
    }
