"""Check itemsets, pairs and association rules against brute force, and the mining job's persisted output."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest

from mainstreet.jobs import mining
from mainstreet.operators import itemsets, rules
from mainstreet.operators.cohort import CohortConfig
from mainstreet.operators.constraints import ConstraintError
from mainstreet.operators.pairs import count_frequent_pairs
from mainstreet.sources.store import Store
from tests.support import row_multiset, get_file_mtimes, make_df, row, write_tables

BASKETS = ["RBN"] * 3 + ["RBNP", "RN"] + ["RPI"] * 3 + ["RP", "R"]


def make_basket_items_df(spark, segments):
    rows = [
        (segment, min_support, basket_id, item)
        for (segment, min_support), baskets in segments.items()
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return make_df(
        spark, "segment string, min_support int, basket int, item string", rows
    )


def subsets(basket):
    return (
        s for size in range(len(basket)) for s in combinations(sorted(basket), size + 1)
    )


def random_baskets(seed, count):
    rng = random.Random(seed)
    items = ["", " ", "a", "B", "a|B", "é", "😀", "￮"]
    return [rng.sample(items, rng.randint(1, 7)) for _ in range(count)]


@pytest.mark.parametrize("short_tail", [0, 3, 14])
def test_itemsets_match_brute_force_for_any_final_pass_threshold(
    spark, monkeypatch, short_tail
):
    monkeypatch.setattr(itemsets, "SHORT_TAIL", short_tail)
    segments = {
        ("x", 3): random_baskets(1, 30),
        ("", 9): random_baskets(2, 40),
        ("z", 9): ["a"],
    }
    basket_ids_by_itemset = {}
    for segment, baskets in segments.items():
        for basket_id, basket in enumerate(baskets):
            for items in subsets(basket):
                basket_ids_by_itemset.setdefault((*segment, items), []).append(
                    basket_id
                )
    expected = [
        (segment, items, len(items), len(basket_ids), sum(basket_ids))
        for (segment, min_support, items), basket_ids in basket_ids_by_itemset.items()
        if len(basket_ids) >= min_support
    ]
    items_df = make_basket_items_df(spark, segments).selectExpr("*", "basket AS number")
    assert row_multiset(
        itemsets.mine_frequent_itemsets(items_df, totals=["number"])
    ) == row_multiset(expected)


def test_min_support_is_inclusive(spark):
    items_df = make_basket_items_df(
        spark, {("x", 5): ["a"] * 5 + ["b"] * 4 + ["c"] * 138}
    )
    assert row_multiset(
        itemsets.mine_frequent_itemsets(items_df).select("items")
    ) == row_multiset([(["a"],), (["c"],)])


def test_basket_with_all_frequent_items_avoids_combinatorial_explosion(spark):
    items = [f"{number:03d}" for number in range(300)]
    baskets = [items] + [items[start : start + 2] for start in range(0, 300, 2)]
    itemsets_df = itemsets.mine_frequent_itemsets(
        make_basket_items_df(spark, {("x", 2): baskets})
    )
    assert row_multiset(itemsets.count_itemsets_per_level(itemsets_df)) == row_multiset(
        [("x", 1, 300, False), ("x", 2, 150, True)]
    )


def test_strong_rule_thresholds_are_exclusive(spark):
    items_df = make_basket_items_df(spark, {("x", 3): BASKETS})
    scored_df = rules.score_rules(
        itemsets.mine_frequent_itemsets(items_df), itemsets.count_baskets(items_df)
    )
    assert scored_df.count() == 18
    strong_df = rules.strong_rules(scored_df).select(
        "antecedent", "consequent", "confidence", "lift"
    )
    base_rules = [("B", "N", 1.0), ("N", "B", 0.8), ("I", "P", 1.0)]
    expected = [
        ([x, *extra_items], y, confidence, 2.0)
        for x, y, confidence in base_rules
        for extra_items in ("", "R")
    ]
    assert row_multiset(strong_df) == row_multiset(expected)
    assert rules.strong_rules(scored_df, rules.Thresholds(lift=Fraction(2))).isEmpty()


def test_contained_sets_match_brute_force(spark):
    baskets = {tuple(sorted(basket)) for basket in random_baskets(3, 25)}
    candidates = {tuple(sorted(basket[:4])) for basket in random_baskets(4, 25)}
    schema = "segment int, items array<string>"
    matches_df = itemsets.contained_sets(
        make_df(
            spark, schema, [(segment, items) for items in baskets for segment in (1, 2)]
        ),
        make_df(spark, schema, [(1, items) for items in candidates]),
    )
    assert row_multiset(matches_df) == row_multiset(
        (1, b, s) for b in baskets for s in candidates if set(s) <= set(b)
    )


@pytest.mark.parametrize(
    ("min_support", "block_items"), [(1, 4), (2, 1), (4, 6), (4, 500)]
)
def test_pair_counts_are_exact_with_blocks_and_deferred_baskets(
    spark, min_support, block_items
):
    rng = random.Random(5)
    basket_sizes = [30, 30, 25, 20, 12, 9] + [1, 2, 3, 5] * 10
    baskets = [sorted(rng.sample(range(30), size)) for size in basket_sizes]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = count_frequent_pairs(
        make_df(spark, "basket int, item int", rows), min_support, block_items
    )
    assert row_multiset(pairs_df) == row_multiset(
        (*pair, n) for pair, n in counts.items() if n >= min_support
    )


def test_large_baskets_add_support_without_enumerating_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "int(id % 2) AS basket", "int(id / 2) AS item"
    )
    small_df = make_df(spark, "basket int, item int", [(2, 7), (2, 8), (3, 8), (3, -1)])
    assert count_frequent_pairs(large_df.union(small_df), min_support=3).collect() == [
        (7, 8, 3)
    ]


def test_restart_reuses_persisted_itemset_levels(spark, store):
    items_df = make_basket_items_df(spark, {("x", 3): BASKETS})
    assert mining.materialize_itemsets(items_df, store, max_size=2).count() == 11
    partial_mtimes = get_file_mtimes(store.root)
    assert mining.materialize_itemsets(items_df, store).count() == 13
    assert partial_mtimes.items() < get_file_mtimes(store.root).items()
    partitions = [
        path.name for path in Path(store.root).glob("itemsets/*/segment=x/size=*")
    ]
    assert sorted(partitions) == ["size=1", "size=2", "size=3"]


def make_cafe_store(spark, data_dir, *business_ids):
    businesses = [
        row("business", business_id=key, city=" Old Town ") for key in business_ids
    ]
    categories = [
        (key, category) for key in business_ids for category in ("Cafes", *key[1:])
    ]
    return Store(
        spark, write_tables(data_dir, business=businesses, business_category=categories)
    )


CAFE_STUDY = CohortConfig(
    "Cafes", ("Town",), {"Old": 2, "Town": 3}, spellings=("Town",)
)


def test_cohort_is_reused_until_rebuild_and_enforces_foreign_key(
    spark, store, tmp_path
):
    initial_store = make_cafe_store(spark, tmp_path / "a", "1")
    updated_store = make_cafe_store(spark, tmp_path / "b", "1", "2")
    assert mining.get_or_build_cohort(initial_store, store, CAFE_STUDY).collect() == [
        ("1", "Cafes", "Old Town")
    ]
    assert mining.get_or_build_cohort(updated_store, store, CAFE_STUDY).count() == 1
    assert (
        mining.get_or_build_cohort(
            updated_store, store, CAFE_STUDY, rebuild=True
        ).count()
        == 2
    )
    with pytest.raises(ConstraintError, match="'2'"):
        mining.get_or_build_cohort(initial_store, store, CAFE_STUDY)


def test_mining_job_reports_data_quality_issues_without_dropping_rows(
    spark, store, tmp_path
):
    source_store = make_cafe_store(spark, tmp_path / "tables", "1xy", "2xy", "3z")
    rules_df = mining.mine(source_store, store.root, CAFE_STUDY)
    assert row_multiset(
        rules_df.select("segment", "consequent", "lift").distinct()
    ) == row_multiset([("Old", "x", 1.5), ("Old", "y", 1.5)])
    assert (
        store.read("wrong_id_lengths").count()
        == store.read("unknown_spellings").count()
        == 8
    )
    with pytest.raises(ValueError, match="other settings"):
        mining.mine(source_store, store.root)
