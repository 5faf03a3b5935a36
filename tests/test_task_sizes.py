"""Tests that task sizes stay bounded as tables grow, regardless of compression. All data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mainstreet.jobs import analysis, key_index, keyed_load, merge
from mainstreet.jobs.key_index import KeyIndex
from mainstreet.operators import profiling, skew, word_index
from mainstreet.sources.store import Store
from mainstreet.streaming import runner, tables
from tests.support import (
    at,
    row_multiset,
    lines,
    metric_totals,
    get_executed_plan,
    row,
    session_settings,
    write_tables,
)

CHECKIN_COUNT = 12_000
DELIVERED_CHECKIN = {
    "business_id": "0",
    "date": "2010-01-01 00:00:00, 2019-04-01 12:00:00",
}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {"spark.mainstreet.bytesPerTask": "200000"}):
        yield


@pytest.fixture
def visited(spark, tmp_path):
    checkins = [(str(n // 10), at(f"201{n % 10}-01-01")) for n in range(CHECKIN_COUNT)]
    base = Store(spark, write_tables(tmp_path / "base", checkin=checkins))
    return Store(spark, tmp_path / "store", base)


def assert_index_sort_is_distributed(store):
    """Assert that index files have bounded row counts, since each is sorted by a single task."""
    paths = Path(KeyIndex(store, "checkin").entries.path).rglob("part-*")
    rows_per_file = [pq.read_metadata(path).num_rows for path in paths]
    assert sum(rows_per_file) >= CHECKIN_COUNT
    assert max(rows_per_file) < 3_300


def test_keyed_load_sorts_existing_keys_in_bounded_partitions(spark, visited):
    report = keyed_load.append_keyed(
        lines(spark, "checkin", DELIVERED_CHECKIN), visited, "april"
    )
    assert row_multiset(report) == row_multiset(
        [("checkin", "checkin.json", 2, 0, 1, 0, False)]
    )
    assert_index_sort_is_distributed(visited)


def make_reviews(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS review_id",
        "string(id DIV 2) AS business_id",
        "'we love it' AS review_text",
    )


def test_word_index_directory_is_sorted_in_bounded_partitions(spark, tmp_path):
    index_df = analysis.build_word_index(
        make_reviews(spark, 8_000), f"{tmp_path}/index"
    )
    assert (
        max(
            row_multiset(
                index_df.filter("word = ''").select("_metadata.file_name")
            ).values()
        )
        < 3_000
    )
    hits_df = word_index.search(index_df, word_index.get_distinct_words(index_df))
    assert row_multiset(hits_df) == row_multiset(
        ("love", str(n), str(n // 2)) for n in range(8_000)
    )


@pytest.mark.parametrize("count", [2_000, 8_000])
def test_build_posting_lists_bounds_reviews_per_task(spark, count):
    postings_df = word_index.build_posting_lists(make_reviews(spark, count))
    reviews_per_task = row_multiset(
        postings_df.filter("word = ''").selectExpr("spark_partition_id()")
    )
    assert reviews_per_task.total() == count
    assert max(reviews_per_task.values()) < 400


def test_merge_checkins_sorts_existing_keys_in_bounded_partitions(spark, visited):
    inserted_df = merge.merge_checkins(
        lines(spark, "checkin", DELIVERED_CHECKIN), visited, "april"
    )
    assert row_multiset(inserted_df) == row_multiset([("0", at("2019-04-01 12:00:00"))])
    assert_index_sort_is_distributed(visited)


def assert_write_is_distributed(batch, expected_count, file_row_limit=1_500):
    """Check a batch's total and per-file row counts. Each file is written by a single task."""
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in Path(batch.path).glob("part-*")
    ]
    assert sum(rows_per_file) == expected_count
    assert max(rows_per_file) < file_row_limit


def test_merge_checkins_deduplicates_existing_rows_in_bounded_partitions(
    spark, visited
):
    existing_df = visited.read("checkin")
    visited.copy_from_base("checkin").append(existing_df, "again")
    merge.merge_checkins(lines(spark, "checkin"), visited, "april")
    assert row_multiset(visited.read("checkin")) == row_multiset(existing_df)
    assert_write_is_distributed(visited.table("checkin").current()[0], CHECKIN_COUNT)


def test_large_checkin_delivery_is_merged_in_bounded_partitions(
    spark, visited, hot_key_paths
):
    documents = [DELIVERED_CHECKIN | {"business_id": str(n)} for n in range(4_000)]
    inserted_df = merge.merge_checkins(
        lines(spark, "checkin", *documents), visited, "april"
    )
    expected = [(str(n), at("2019-04-01 12:00:00")) for n in range(4_000)]
    expected += [(str(n), at("2010-01-01")) for n in range(CHECKIN_COUNT // 10, 4_000)]
    assert row_multiset(inserted_df) == row_multiset(expected)
    assert_write_is_distributed(visited.table("checkin").current()[-1], len(expected))


@pytest.mark.parametrize("common", ["7", "NULL"])
def test_hot_key_duplicates_are_dropped_before_shuffle(spark, common):
    skewed_df = spark.range(30_000).selectExpr(
        f"IF(id % 3 = 0, id DIV 6, {common}) AS key"
    )
    distinct_df = skew.distinct_in_bounded_partitions(skewed_df)
    assert row_multiset(distinct_df) == row_multiset(skewed_df.distinct())
    assert metric_totals(distinct_df)["shuffled"] < 11_000


def test_merge_delivery_sorts_existing_keys_in_bounded_partitions(spark, visited):
    merge.merge_delivery(lines(spark, "checkin", DELIVERED_CHECKIN), visited, "april")
    assert visited.read("checkin").count() == CHECKIN_COUNT + 1
    assert_index_sort_is_distributed(visited)


def test_merge_delivery_selects_latest_reviews_in_bounded_partitions(spark, tmp_path):
    existing_rows = [row("review", review_id=str(n), useful=0) for n in range(4_000)]
    existing_rows += [row("review", review_id="0", useful=n) for n in range(2_000)]
    base = Store(spark, write_tables(tmp_path / "base", review=existing_rows))
    store = Store(spark, tmp_path / "store", base)
    upserts = [{"review_id": "1", "useful": 5}, {"review_id": "new", "useful": 6}]
    merge.merge_delivery(lines(spark, "review", *upserts), store, "april")
    expected_votes = {str(n): 0 for n in range(4_000)} | {"0": 1_999, "1": 5, "new": 6}
    assert row_multiset(
        store.read("review").select("review_id", "useful")
    ) == row_multiset(expected_votes.items())
    assert_write_is_distributed(store.table("review").current()[0], len(expected_votes))


def test_merge_delivery_upserts_users_in_bounded_partitions(spark, tmp_path):
    existing_rows = [
        row("user_table", user_id=str(n), name="old") for n in range(6_000)
    ]
    base = Store(spark, write_tables(tmp_path / "base", user_table=existing_rows))
    store = Store(spark, tmp_path / "store", base)
    upserts = [{"user_id": str(n), "name": "new"} for n in range(4_000, 8_000)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        merge.merge_delivery(lines(spark, "user", *upserts), store, "april")
    expected = [(str(n), "old" if n < 4_000 else "new") for n in range(8_000)]
    assert row_multiset(
        store.read("user_table").select("user_id", "name")
    ) == row_multiset(expected)
    assert_write_is_distributed(store.table("user_table").current()[0], len(expected))


def test_stream_sorts_large_batch_keys_in_bounded_partitions(visited, store):
    runner.backfill(
        tables.append_unique_checkins, visited.read("checkin"), store, batches=2
    )
    assert store.read("checkin").count() == CHECKIN_COUNT
    assert_index_sort_is_distributed(store)


def test_stream_deduplicates_large_batch_in_bounded_partitions(
    spark, visited, store, monkeypatch
):
    original_materialize = key_index.materialize
    rows_per_file = []

    def materialize_and_record_counts(keys_df, label):
        materialized_df = original_materialize(keys_df, label)
        rows_per_file.extend(
            row_multiset(materialized_df.select("_metadata.file_name")).values()
        )
        return materialized_df

    monkeypatch.setattr(key_index, "materialize", materialize_and_record_counts)
    checkins_df = visited.read("checkin")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        runner.backfill(
            tables.append_unique_checkins,
            checkins_df.union(checkins_df),
            store,
            batches=2,
        )
    assert row_multiset(store.read("checkin")) == row_multiset(checkins_df)
    assert sum(rows_per_file) >= CHECKIN_COUNT
    assert max(rows_per_file) < 1_500


def test_value_pair_aggregation_scales_partitions_with_table_size(spark):
    def get_shuffle_partition_counts(row_count):
        df = spark.range(row_count).selectExpr("id", "id DIV 2 AS half", "0 AS same")
        errors_df = profiling.compute_dependency_errors(df)
        partition_counts = re.findall(
            r"Exchange shufflepartitionidpassthrough.*?, (\d+)\)",
            get_executed_plan(errors_df),
        )
        violation_counts = {
            (lhs, rhs): n for lhs, rhs, n, _ in errors_df.collect() if n
        }
        assert violation_counts == {
            ("half", "id"): row_count // 2,
            ("same", "id"): row_count - 1,
            ("same", "half"): row_count - 2,
        }
        return list(map(int, partition_counts))

    row_count = 500 * spark.sparkContext.defaultParallelism
    small_counts = get_shuffle_partition_counts(row_count)
    large_counts = get_shuffle_partition_counts(4 * row_count)
    assert len(large_counts) == 2
    assert min(large_counts) > 2 * max(small_counts)
