"""Small-batch lookups scan only a fraction of the stored keys and avoid shuffling unmatched keys."""

from pathlib import Path

import numpy as np
import pytest

from mainstreet.jobs import compaction
from mainstreet.jobs.key_index import KeyIndex, find_missing_parent_keys
from mainstreet.operators import bloom, skew
from mainstreet.schema import ForeignKey
from mainstreet.sources import layout
from mainstreet.sources.scratch import materialize
from tests.support import (
    at,
    row_multiset,
    make_df,
    metric_totals,
    get_executed_plan,
    row,
    session_settings,
)

STORED_ROW_COUNT = 200_000
# Synthetic data: 100 check-ins per day and 10 friends per user.
GENERATED_COLUMN_EXPRS = {
    "checkin": (
        "string(id % 50) AS business_id",
        "timestamp_ntz'2010-01-01 00:00:00' + id * INTERVAL 864 SECONDS AS checkin_date",
    ),
    "user_friend": ("string(id DIV 10) AS user_id", "string(id) AS friend"),
}


@pytest.mark.parametrize("plans", ["spark", "hot_key_paths"])
@pytest.mark.parametrize(
    ("name", "ids"),
    [
        (
            "checkin",
            [7, 90_000, *range(STORED_ROW_COUNT - 20, STORED_ROW_COUNT + 3_000)],
        ),
        ("user_friend", [7, 90_000, STORED_ROW_COUNT, STORED_ROW_COUNT + 10]),
    ],
    ids=["many recent times and a few late ones", "a few ids"],
)
def test_lookup_limits_scanned_and_shuffled_rows(
    spark, store, request, plans, name, ids
):
    def generate_rows(ids_df):
        return ids_df.selectExpr(*GENERATED_COLUMN_EXPRS[name])

    store.table(name).append(generate_rows(spark.range(STORED_ROW_COUNT)), "stored")
    incoming_df = make_df(spark, "id long", [(n,) for n in ids])
    request.getfixturevalue(plans)
    existing_df = KeyIndex(store, name).existing(
        materialize(generate_rows(incoming_df), "offered")
    )
    assert row_multiset(existing_df) == row_multiset(
        generate_rows(incoming_df.filter(f"id < {STORED_ROW_COUNT}"))
    )
    metrics = metric_totals(existing_df)
    assert metrics["scanned"] < STORED_ROW_COUNT / 10
    assert metrics["shuffled"] < 2 * len(ids) + STORED_ROW_COUNT / 500


def test_index_stays_in_sync_after_append_compaction_and_replace(spark, store):
    table = store.table("user_elite")
    index = KeyIndex(store, "user_elite")

    def make_elite_df(*years):
        return make_df(spark, "user_elite", [("u", year) for year in years])

    def get_unseen_years():
        return sorted(
            key.elite
            for key in index.unseen(make_elite_df(1, 2, 3, 4, 4, None)).collect()
        )

    assert get_unseen_years() == [1, 2, 3, 4]
    table.append(make_elite_df(1, 1, None), "first")
    assert get_unseen_years() == [2, 3, 4]
    table.append(make_elite_df(2), "second")
    compaction.compact_table(table)
    for folder in table.superseded():
        for file in Path(folder).iterdir():
            file.unlink()
    assert get_unseen_years() == [3, 4]
    compaction.compact_table(table, rows_per_file=2)
    table.append(make_elite_df(3), "third")
    assert get_unseen_years() == [4]
    assert index.entries.read_batch(index.entries.batches()[-1]).count() == 1
    table.replace(make_elite_df(4), "cleanup")
    assert get_unseen_years() == [1, 2, 3]


def test_key_comparison_is_exact_and_type_aware(spark, store):
    stored_keys = [
        ("a", at("0001-01-01")),
        ("A", at("2019-04-01 10:00:00.5")),
        ("", at("9999-12-31")),
    ]
    new_keys = [("a ", at("0001-01-01")), ("A", at("2019-04-01 10:00:00"))]

    def make_tips_df(keys):
        return make_df(
            spark,
            "tip",
            [row("tip", tip_text=text, tip_date=date) for text, date in keys],
        )

    store.table("tip").append(make_tips_df(stored_keys), "stored")
    unseen_df = KeyIndex(store, "tip").unseen(make_tips_df(stored_keys + new_keys))
    assert row_multiset(
        unseen_df.selectExpr("tip_text", "string(tip_date)")
    ) == row_multiset([("a ", "0001-01-01 00:00:00"), ("A", "2019-04-01 10:00:00")])


@pytest.mark.parametrize("count", [0, 1, 200, 300, 3_000])
def test_range_prefilter_retains_all_lookup_values(spark, count):
    values = np.random.default_rng(count).integers(-5_000, 5_000, count)
    filtered_df = layout.prefilter_by_values(spark.range(-6_000, 6_000), "id", values)
    actual_ids = set(filtered_df.toArrow()["id"].to_pylist())
    assert (
        actual_ids == set(values)
        if count <= layout.MAX_PUSHED_RANGES
        else actual_ids >= set(values)
    )


@pytest.mark.parametrize("max_blocks", [bloom.MAX_BLOCKS, 50, 1])
def test_semi_join_is_exact_for_any_bloom_filter_size(
    spark, hot_key_paths, monkeypatch, max_blocks
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(6_000).selectExpr("id", "nullif(IF(id % 3 = 0, 0, id), 5) AS key")
    keys_df = make_df(
        spark, "key long", [(None,), (0,), *((n,) for n in range(0, 6_000, 10))]
    )
    expected = [(n,) for n in range(6_000) if n % 3 == 0 or n % 10 == 0]
    assert row_multiset(
        bloom.semi_join(df, keys_df, ["key"]).select("id")
    ) == row_multiset(expected)
    with pytest.raises(TypeError, match="hash differently"):
        bloom.semi_join(df, keys_df.selectExpr("int(key) AS key"), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bloom_join_shuffles_few_unmatched_rows(spark, how):
    df = spark.range(20_000).selectExpr("nullif(id, 5) AS key", "id")
    lookup_df = make_df(
        spark, "key long, found long", [(None, 0), *((n, -n) for n in range(0, 500, 5))]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = bloom.bloom_join(df, lookup_df, ["key"], how)
        assert metric_totals(joined_df)["shuffled"] < 1_000
    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "max_blocks, copies", [(bloom.MAX_BLOCKS, 1), (50, 200), (1, 200)]
)
def test_anti_join_with_precomputed_stats_is_exact_and_salts_hot_keys(
    spark, hot_key_paths, monkeypatch, max_blocks, copies
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    df = spark.range(1_000).selectExpr(
        f"nullif(IF(id < {copies}, 0, id), 999) AS key", "id"
    )
    keys_df = make_df(
        spark, "key long", [(None,), (0,), *((n,) for n in range(0, 2_000, 10))]
    )
    key_filter = bloom.Screen(keys_df, shared=True)
    stats = key_filter.census(df, counted="id % 2 = 0")
    assert stats == (key_filter, 500, True, copies)
    assert not key_filter.census(df.filter("key IS NULL OR key % 10 > 0")).has_match
    unmatched_df = bloom.anti_join(df, keys_df, ["key"], stats)
    assert row_multiset(unmatched_df) == row_multiset(
        df.join(keys_df, "key", "left_anti")
    )
    assert (skew.SHARD_COLUMN in get_executed_plan(unmatched_df)) == (copies > 1)


def test_foreign_key_check_uses_index_and_tracks_parent_changes(spark, store):
    foreign_key = ForeignKey("user_friend", "friend", "user_table", "user_id")
    parent_table = "user_table"
    friends_df = make_df(
        spark,
        "user_friend",
        [("u", friend_id) for friend_id in ("a", "b", "b", "c", None)],
    )

    def make_user_df(user_id):
        return make_df(spark, parent_table, [row(parent_table, user_id=user_id)])

    def get_missing_keys():
        return sorted(
            key.friend
            for key in find_missing_parent_keys(
                friends_df, foreign_key, store
            ).collect()
        )

    store.table(parent_table).append(make_user_df("a"), "first")
    assert get_missing_keys() == ["b", "c"]
    # Deliberately corrupt the batch: it is already indexed, so it must not be read again.
    for path in Path(store.table(parent_table).current()[0].path).glob("part-*"):
        path.write_bytes(b"unreadable")
    store.table(parent_table).append(make_user_df("b"), "second")
    assert get_missing_keys() == ["c"]
    store.table(parent_table).replace(make_user_df("c"), "third")
    assert get_missing_keys() == ["a", "b"]
