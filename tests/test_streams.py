"""Tests that streams write exactly once across crashes and ignore stale record versions."""

import pytest
from pyspark.errors import StreamingQueryException

from mainstreet.plans import streams, streams_sql
from mainstreet.schema import BIGINT, FEED_LINES, TABLES, TEXT, columns
from mainstreet.sources import files
from mainstreet.sources.store import Store
from mainstreet.streaming import reports, runner, tables
from mainstreet.streaming.keyed import KeyedTable
from tests.support import (
    assert_same_rows,
    at,
    row_multiset,
    get_file_mtimes,
    make_df,
    make_feed_line_rows,
    row,
    session_settings,
    sql_rows,
    write_parquet,
    write_tables,
)

STREAM_QUERY_NAMES = [name for name in vars(streams) if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAM_QUERY_NAMES)
def test_stream_recovers_from_crash_after_first_write_of_batch(
    spark, awkward_dir, monkeypatch, name
):
    original_rename = files.rename
    original_catch_up = runner.catch_up
    crashes = []

    def rename_then_crash(session, source, target):
        original_rename(session, source, target)
        in_second_batch = (
            target.removesuffix(".user").endswith("-1") and "build" not in target
        )
        if in_second_batch and not crashes:
            crashes.append(target)
            raise OSError("lost the cluster")

    def catch_up_with_retry(*args):
        try:
            original_catch_up(*args)
        except StreamingQueryException as error:
            assert "lost the cluster" in str(error)
            original_catch_up(*args)

    monkeypatch.setattr(files, "rename", rename_then_crash)
    monkeypatch.setattr(runner, "catch_up", catch_up_with_retry)
    result = getattr(streams, name)(spark, awkward_dir)
    assert crashes
    assert_same_rows(result, sql_rows(awkward_dir, getattr(streams_sql, name.upper())))


def test_checkin_stream_drops_arbitrarily_late_duplicates(store, tmp_path):
    old, new, older = (("b", at(f"{year}-01-01")) for year in (2010, 2019, 2001))
    for batch_id, rows in enumerate(
        [[old, old], [new], [old, older, (None, None)], [old]]
    ):
        write_parquet(tmp_path / "inbox" / f"{batch_id}.parquet", "checkin", rows)
    # A one-byte batch limit puts each file in its own micro-batch within a single run.
    stream_df = runner.read_inbox(
        store.spark, str(tmp_path / "inbox"), TABLES["checkin"], 1
    )
    writer = tables.append_unique_checkins(stream_df, store).trigger(availableNow=True)
    runner.start(store.spark, writer).awaitTermination()
    assert len(store.table("checkin").batches()) == 4
    assert row_multiset(store.read("checkin")) == row_multiset([old, new, older])
    assert all(
        store.spark.conf.get(name, None) is None for name in runner.STATE_SETTINGS
    )


def test_category_counts_reflect_latest_version_after_each_batch(store, tmp_path):
    def ingest_and_get_counts(day, city, categories):
        document = {"business_id": "b", "city": city, "categories": categories}
        rows = make_feed_line_rows("business", document, received=f"2019-04-0{day}")
        write_parquet(tmp_path / "inbox" / f"{day}.parquet", "feed_lines", rows)
        runner.catch_up(
            reports.track_category_support, str(tmp_path / "inbox"), FEED_LINES, store
        )
        nonzero_df = reports.CATEGORY_SUPPORT.read(store).filter("support_count != 0")
        return sorted(
            nonzero_df.select("segment", "category", "support_count").collect()
        )

    dallas_counts = [("Dallas", "Pizza", 1), ("Dallas", "Restaurants", 1)]
    assert (
        ingest_and_get_counts(2, "Dallas", "Restaurants, Pizza, Pizza") == dallas_counts
    )
    assert ingest_and_get_counts(1, "Phoenix", "Restaurants, Bars") == dallas_counts
    assert ingest_and_get_counts(3, "Denver", "Restaurants") == [
        ("Denver", "Restaurants", 1)
    ]
    assert ingest_and_get_counts(4, "Denver", "Bars") == []


def test_compaction_drops_only_superseded_rows(spark, store):
    schema = columns(key=TEXT, edition=BIGINT)
    keyed_table = KeyedTable(
        "editions", schema, keys=["key"], version=["edition"], compact_after=2
    )
    for batch_id, rows in enumerate(
        [[("a", 5), (None, 1)], [("a", 2), (None, 3)], [("b", 1)]]
    ):
        keyed_table.merge(
            store,
            make_df(spark, "key string, edition bigint", rows),
            f"batch-{batch_id}",
        )
    assert not keyed_table.merge(
        store, make_df(spark, "key string, edition bigint", [("c", 1)]), "batch-0"
    )
    expected = row_multiset([("a", 5), (None, 3), ("b", 1)])
    assert (
        row_multiset(keyed_table.read(store))
        == row_multiset(keyed_table.table(store).read())
        == expected
    )


@pytest.mark.parametrize("from_base", [True, False])
def test_checkin_stream_preserves_existing_rows_and_skips_duplicates(
    spark, tmp_path, from_base
):
    old, new = (("b", at(f"{year}-01-01")) for year in (2010, 2019))
    existing_rows = [old, ("b", None)]
    base = Store(spark, write_tables(tmp_path / "base", checkin=existing_rows))
    store = Store(spark, f"{tmp_path}/store", base if from_base else None)
    if not from_base:
        store.table("checkin").append(base.read("checkin"), "loaded")
    write_parquet(tmp_path / "inbox" / "0.parquet", "checkin", [old, new])
    runner.catch_up(
        tables.append_unique_checkins, f"{tmp_path}/inbox", TABLES["checkin"], store
    )
    assert row_multiset(store.read("checkin")) == row_multiset([*existing_rows, new])


def test_feed_stream_preserves_base_store_rows(spark, tmp_path):
    base_rows = {"tip": [row("tip", tip_text="old")], "checkin": [("b", None)]}
    base = Store(spark, write_tables(tmp_path / "base", **base_rows))
    store = Store(spark, f"{tmp_path}/store", base)
    write_parquet(
        tmp_path / "inbox" / "0.parquet",
        "feed_lines",
        make_feed_line_rows("tip", {"text": "new"}),
    )
    runner.catch_up(tables.load_feeds, f"{tmp_path}/inbox", FEED_LINES, store)
    assert row_multiset(store.read("tip")) == row_multiset(
        [*base_rows["tip"], row("tip", tip_text="new")]
    )
    assert row_multiset(store.read("checkin")) == row_multiset(base_rows["checkin"])


def test_tip_batch_cleans_up_scratch_tables(
    spark, awkward_dir, tmp_path, hot_key_paths
):
    store = Store(spark, f"{tmp_path}/store", Store(spark, awkward_dir))
    write_parquet(
        tmp_path / "inbox" / "0.parquet", "tip", [row("tip", business_id="gone")] * 50
    )
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": f"{tmp_path}/shared"}):
            runner.catch_up(
                tables.publish_checked_tips, f"{tmp_path}/inbox", TABLES["tip"], store
            )
    assert tables.refused_tips(store).read().count() == 50
    assert (tmp_path / "shared").exists() and not get_file_mtimes(tmp_path / "shared")
