"""Check that skew handling preserves results and distributes hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import asc_nulls_last, desc, spark_partition_id

from mainstreet.operators import ranking
from mainstreet.operators.skew import HotKeys, SkewedSide, grid_join, skew_join
from tests.sql_check import assert_matches_sql
from tests.support import row_multiset, make_df, get_executed_plan, session_settings


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 900, numPartitions=30).selectExpr(key_expr, "id % 2 AS value")


@pytest.fixture
def lookup(spark):
    return make_df(
        spark, "key bigint, label string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )


def test_split_isolates_hot_keys_including_nulls(skewed):
    regular_df, hot_df = HotKeys(skewed, ["key"], shard_rows=10).split(skewed)
    assert row_multiset(hot_df.select("key")) == {(0,): 300, (None,): 300}
    assert row_multiset(regular_df) + row_multiset(hot_df) == row_multiset(skewed)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(hot_key_paths, skewed, lookup, how):
    salted_df = skew_join(skewed, lookup, ["key"], how)
    assert "_shard" in get_executed_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(skewed.join(lookup, "key", how))


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, hot_key_paths, skewed, lookup
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(skewed, lookup.filter("label != 'b'"), ["key"], "left")
        partition_sizes = Counter(
            partition
            for (partition,) in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 900 / 4


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        small_df, large_df = (spark.range(size).toDF("key") for size in (10, 1_000))
        assert "BroadcastHashJoin" in get_executed_plan(
            skew_join(skewed, small_df, ["key"])
        )
        assert "BroadcastHashJoin" not in get_executed_plan(
            skew_join(skewed, large_df, ["key"])
        )


def test_skewed_side_is_cached_across_joins(hot_key_paths, skewed, lookup):
    with SkewedSide(skewed, ["key"]) as skewed_side:
        for right_df in (lookup, lookup.filter("key = 2")):
            assert "InMemoryTableScan" in get_executed_plan(skewed_side.join(right_df))
            assert row_multiset(skewed_side.join(right_df)) == row_multiset(
                skewed.join(right_df, "key")
            )


def test_grid_join_handles_skew_on_either_side(spark, hot_key_paths, skewed):
    right_df = spark.range(100).selectExpr("IF(id < 90, id % 2 * 2, id) AS key", "id")
    assert row_multiset(grid_join(skewed, right_df, ["key"])) == row_multiset(
        skewed.join(right_df, "key")
    )


@pytest.mark.parametrize(
    "name",
    [
        "append_checkins_checked",
        "category_state_rating",
        "co_reviewed_business_rules",
        "duplicate_business_listings",
        "friend_reviewed_first",
        "suggest_missing_categories",
        "upsert_users",
    ],
)
def test_queries_match_reference_sql_when_hot_keys_are_split(
    spark, hot_key_paths, awkward_dir, name
):
    assert_matches_sql(spark, name, awkward_dir)


def test_skew_join_rejects_unsupported_join_type(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, lookup, ["key"], "full")


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = ranking.top_per_group(skewed, ["key"], [desc("value")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert row_multiset(top_df.filter("key = 0")) == row_multiset(
        [(0, 1, 1), (0, 1, 2)]
    )


@pytest.mark.parametrize("count", [0, 200, 450, 899, 5_000])
def test_take_ordered_matches_order_by_limit(spark, skewed, count):
    sort_cols = [asc_nulls_last("key"), desc("value")]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_df = ranking.take_ordered(skewed, sort_cols, count)
    assert row_multiset(top_df) == row_multiset(skewed.orderBy(*sort_cols).limit(count))


def test_replicated_rows_are_numbered_consecutively_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "NUMBERS_PER_BLOCK", 4)
    counts_df = make_df(spark, "n bigint", [(0,), (-1,), (4,), (9,), (None,)])
    expected = [(n, copy) for n in (4, 9) for copy in range(1, n + 1)]
    assert row_multiset(ranking.replicate_rows(counts_df, "n", "copy")) == row_multiset(
        expected
    )
