"""Test that compaction preserves rows, survives interruption and bounds a table's batch count."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mainstreet.jobs import compaction, load
from mainstreet.operators import feeds
from mainstreet.operators.comparing import MismatchError
from mainstreet.plans import upkeep, upkeep_sql
from mainstreet.schema import FEED_LINES
from mainstreet.sources import files
from mainstreet.sources.store import GRACE_BATCHES
from mainstreet.streaming import runner, tables
from tests.support import (
    row_multiset,
    get_file_mtimes,
    make_feed_line_rows,
    lines,
    row,
    measure_rows_read,
    sql_rows,
    write_parquet,
    write_tables,
)


def append_years(table, batch_name, *years):
    """Append a batch without a Spark job, so tests can add hundreds of batches cheaply."""
    rows = [("u", year) for year in years]
    return table.write_batch(
        "append",
        batch_name,
        lambda path: write_parquet(f"{path}/part-0.parquet", "user_elite", rows),
    )


def file_row_counts(table):
    paths = (
        path for batch in table.current() for path in Path(batch.path).glob("part-*")
    )
    return [pq.read_metadata(path).num_rows for path in paths]


@pytest.fixture
def grown(store):
    table = store.table("user_elite")
    for day in range(12):
        append_years(table, f"day-{day}", day, day, None)
    return table


def test_compaction_respects_rows_per_file_and_replay_is_idempotent(grown):
    original_rows = row_multiset(grown.read())
    snapshot_df = grown.read()
    assert compaction.compact_table(grown, rows_per_file=10)
    assert (
        max(file_row_counts(grown)) <= 10 and len(file_row_counts(grown)) <= 1 + 36 / 5
    )
    assert not append_years(grown, "day-3", 3)
    assert row_multiset(grown.read()) == row_multiset(snapshot_df) == original_rows
    mtimes = get_file_mtimes(grown.path)
    assert not compaction.compact_table(grown, rows_per_file=10)
    assert get_file_mtimes(grown.path) == mtimes


def test_incremental_compaction_rewrites_only_new_batches(grown):
    compaction.compact_table(grown, rows_per_file=10)
    (compacted_batch,), row_counts = grown.current(), file_row_counts(grown)
    for day in (12, 13):
        append_years(grown, f"day-{day}", day)
    compaction.compact_table(grown, rows_per_file=10)
    assert grown.current()[:-1] == [compacted_batch]
    assert file_row_counts(grown) == [*row_counts, 2]


def test_interrupted_or_faulty_compaction_leaves_table_unchanged(grown, monkeypatch):
    original_rows = row_multiset(grown.read())
    original_batches = grown.current()

    def interrupt(*_args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "rename", interrupt)
        compaction.compact_table(grown)
    monkeypatch.setattr(compaction, "MAX_BATCHES", 4)
    with pytest.raises(MismatchError):
        compaction.limit_batches(
            grown, lambda df, path: df.distinct().write.parquet(path)
        )
    assert grown.current() == original_batches
    assert compaction.compact_table(grown)
    assert row_multiset(grown.read()) == original_rows


def test_directory_count_stays_bounded_after_200_small_batches(store):
    table = store.table("user_elite")
    rewritten_rows = 0
    for i in range(200):
        append_years(table, f"stream-{i}", *range(500 * i, 500 * i + 500))
        if compaction.limit_batches(table):
            rewritten_rows += file_row_counts(table)[-1]
        assert len(table.current()) <= compaction.MAX_BATCHES
    assert len(os.listdir(table.path)) <= 2 * compaction.MAX_BATCHES + GRACE_BATCHES + 2
    assert rewritten_rows < 8 * 100_000
    assert not any(append_years(table, f"stream-{i}", 0) for i in range(200))
    assert (
        table.read().selectExpr("count(*)", "count(DISTINCT elite)").first()
        == (100_000,) * 2
    )
    assert table.read_batch("stream-0").count() == 500


def test_compaction_preserves_columns_outside_declared_schema(spark, store):
    load.load_feed(lines(spark, "tip", {"text": "plain"}), feeds.TIP, store, "march")
    load.load_feed(
        lines(spark, "tip", {"text": "traced"}), feeds.TIP, store, "april", trace=True
    )
    report_df = compaction.compact_store(store).filter("rewritten")
    assert row_multiset(report_df) == row_multiset(
        [("tip", True, 2, 1), ("quarantine", True, 2, 1)]
    )
    stored_df = load.traced(store, "tip").read().select("tip_text", "file_name")
    assert row_multiset(stored_df) == row_multiset(
        [("plain", None), ("traced", "tip.json")]
    )


def test_feed_stream_compacts_automatically(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_BATCHES", 2)
    for i in range(3):
        rows = make_feed_line_rows("tip", {"text": str(i)}, "{", file_name=str(i))
        write_parquet(tmp_path / "inbox" / f"{i}.parquet", "feed_lines", rows)
    stream_df = runner.read_inbox(spark, f"{tmp_path}/inbox", FEED_LINES, batch_bytes=1)
    writer = tables.load_feeds(stream_df, store).trigger(availableNow=True)
    runner.start(spark, writer).awaitTermination()
    assert (
        max(len(store.table(name).current()) for name in compaction.LOADED_TABLES) <= 2
    )
    for table in (load.traced(store, "tip"), load.quarantine(store)):
        assert row_multiset(table.read().select("file_name")) == row_multiset(
            [("0",), ("1",), ("2",)]
        )


@pytest.mark.parametrize("given", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_preserves_rows_across_compaction_stages(spark, request, given):
    data_dir = request.getfixturevalue(given)
    actual = upkeep.compact_appended_tables(spark, data_dir).collect()
    expected = sql_rows(data_dir, upkeep_sql.ROWS_BY_COMPACTION_STAGE)
    assert row_multiset(row[:4] for row in actual) == row_multiset(expected)
    compacted = [row for row in actual if row.stage == "compacted"]
    assert all(
        row.file_count <= 1 and row.largest_file_rows == row.row_count
        for row in compacted
    )


def test_query_does_not_rescan_batches_shared_across_stages(spark, tmp_path):
    # Synthetic tips with duplicates and nulls. The last day resends a stored tip and an empty one.
    stored_rows = [
        *(row("tip", tip_text=str(n)) for n in range(1_998)),
        *[row("tip")] * 2,
    ]
    first_day = make_feed_line_rows(
        "tip", {"text": "0"}, {"text": "early"}, "{", received="2019-04-01"
    )
    last_day = make_feed_line_rows(
        "tip", {"text": "1"}, {}, *[{"text": "late"}] * 2, "{", received="2019-04-02"
    )
    data_dir = write_tables(tmp_path, tip=stored_rows, feed_lines=first_day + last_day)
    result_df, rows_read = measure_rows_read(
        spark, lambda: upkeep.compact_appended_tables(spark, data_dir)
    )
    assert [
        (stats[0], *stats[2:]) for stats in result_df.collect() if stats.row_count
    ] == [
        ("appended", 2_002, 2_000, 2, 2_000),
        ("compacted", 2_002, 2_000, 1, 2_002),
        ("replayed", 2_006, 2_001, 2, 2_002),
    ]
    # Expected scans: one to copy, two for each of two layouts, one to rewrite and two to verify.
    assert rows_read < 9 * len(stored_rows)
