"""Test that the metric-space similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from mainstreet.llm import voronoi
from mainstreet.llm.corpus import stored
from mainstreet.llm.jaccard_join import jaccard_join, partition_into_regions
from mainstreet.llm.shingles import SimilarityConfig, shingle_sets
from tests.llm.support import (
    brute_force_similar_pairs,
    documents,
    apply_random_edits,
    brute_force_jaccard_join,
    edge_case_rows,
    prose,
    collect_records,
    make_document_rows,
)
from tests.support import row_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def sliding_sets(count):
    rng = random.Random(3)
    starts = (rng.randrange(3 * count) for _ in range(count))
    return [np.arange(start, start + rng.randint(10, 40)) for start in starts]


@pytest.mark.parametrize("threshold", ["3/4", "9/10", "3/5", "1/3", "1"])
def test_recursive_partitioning_finds_each_similar_pair_once(threshold):
    sets = sliding_sets(400) + sliding_sets(400)[:30]
    threshold = Fraction(threshold)
    matches = voronoi.find_similar_pairs(sets, np.zeros(len(sets), np.int64), threshold)
    pairs = Counter(
        (min(i, j), max(i, j)) for i, neighbors in matches for j in neighbors
    )
    assert pairs == Counter(
        brute_force_similar_pairs([set(members) for members in sets], threshold)
    )


def test_pivots_prune_candidate_pairs_in_sparse_region(monkeypatch):
    leaf_sizes = []
    monkeypatch.setattr(
        voronoi, "_exact_links", lambda sets, *_: leaf_sizes.append(len(sets)) or ()
    )
    half_overlapping = [np.arange(start, start + 40) for start in range(0, 40_000, 20)]
    list(
        voronoi.find_similar_pairs(
            half_overlapping, np.zeros(2_000, np.int64), Fraction(3, 4)
        )
    )
    assert sum(size * size for size in leaf_sizes) < 2_000


def test_sparse_component_has_low_replication_factor(spark):
    words = prose("story", 12_020).split()
    chunks = [" ".join(words[start : start + 40]) for start in range(0, 12_000, 20)]
    texts_df = documents(spark, make_document_rows(chunks))
    texts_df = texts_df.selectExpr(
        "binary(text) AS bytes", "binary(md5(text)) AS digest", "1L AS copies"
    )
    sets_df = stored(
        shingle_sets(texts_df, SimilarityConfig(5, Fraction(1, 2)), blocks=2), "sets"
    )
    members_df = partition_into_regions(sets_df, Fraction(3, 4), task_sets=40)
    assert len(chunks) < members_df.count() <= 3 * len(chunks)


def test_only_boundary_sets_are_replicated_to_other_regions():
    pivots = [np.arange(0, 100), np.arange(40, 140)]
    sets = [
        np.arange(41, 141),
        np.arange(22, 122),
        np.arange(500, 600),
        np.arange(1, 101),
    ]
    home_regions, membership = voronoi.regions(sets, pivots, Fraction(3, 4))
    assert home_regions.tolist() == [2, 2, 0, 1]
    assert [np.flatnonzero(row).tolist() for row in membership] == [
        [2],
        [0, 1, 2],
        [0],
        [1],
    ]


def test_chains_and_dense_clusters_over_task_limit_match_brute_force(
    spark, hot_key_paths
):
    words = prose("story", 700).split()
    chain = [
        " ".join(words[start : start + 60])
        for start in range(0, 600, 5)
        if start % 200 > 5
    ]
    near_duplicates = [
        apply_random_edits(prose("crowd", 120), n % 4, n) for n in range(90)
    ]
    rows = make_document_rows(chain + near_duplicates + [prose(n) for n in range(20)])
    joined_df = jaccard_join(documents(spark, rows), task_sets=48, block_bytes=10_000)
    assert row_multiset(joined_df.select(*RESULT_COLUMNS)) == row_multiset(
        brute_force_jaccard_join(rows)
    )


def test_threshold_is_inclusive_and_lowercasing_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A\tb  C\nd e f g h",
        "a b c d e f",
        "é b",
        "É b",
        "é B",
        "é b",
    ]
    joined_df = jaccard_join(documents(spark, make_document_rows(texts))).orderBy(
        "doc_id"
    )
    assert [tuple(row) for row in joined_df.select(*RESULT_COLUMNS[1:]).collect()] == [
        (3, 1, 0),
        (4, 1, 0),
        (2, 0, 2),
        (1, 1, 3),
        (1, 0, 4),
        (1, 1, 3),
        (1, 0, 6),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_records(jaccard_join(odd_docs))
    actual = row_multiset([row[name] for name in RESULT_COLUMNS] for row in rows)
    assert actual == row_multiset(brute_force_jaccard_join(edge_case_rows()))
    assert sorted(row["doc_id"] for row in rows if not row["is_first"]) == [
        -7,
        2**63 - 1,
    ]
    assert jaccard_join(no_docs).isEmpty()


def test_null_and_blank_texts_have_no_matches(spark):
    joined_df = jaccard_join(
        documents(spark, make_document_rows([None, None, "", " "]))
    )
    assert row_multiset(joined_df.select(*RESULT_COLUMNS, "is_first")) == row_multiset(
        (n, 0, 0, n, True) for n in range(4)
    )
