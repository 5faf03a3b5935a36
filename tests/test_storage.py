"""Tests for tables, scratch storage, feed files and clustered layouts."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from mainstreet.frames import parallel_map
from mainstreet.jobs import analysis
from mainstreet.operators import holidays, questions
from mainstreet.operators.comparing import MismatchError, verify_copy
from mainstreet.sources import scratch
from mainstreet.sources.feed_files import read_feed_files, write_feed_files
from mainstreet.sources.layout import write_clustered
from mainstreet.sources.store import Store
from tests.support import (
    at,
    row_multiset,
    get_file_mtimes,
    make_df,
    get_executed_plan,
    session_settings,
    write_tables,
)


def years(spark, *values):
    return make_df(spark, "user_elite", [("u", value) for value in values])


def stored_years(store):
    return sorted(row.elite for row in store.read("user_elite").collect())


def test_append_creates_table_and_is_idempotent_per_batch(spark, store):
    table = store.table("user_elite")
    assert table.read_or_empty().isEmpty()
    assert table.append(years(spark, 1, 1), "first")
    mtimes_before = get_file_mtimes(table.path)
    assert table.append(years(spark, 2), "second")
    assert not table.append(years(spark, 3), "first")
    assert stored_years(store) == [1, 1, 2]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()


def test_append_conforms_rows_to_declared_schema(spark, store):
    nonconforming_df = make_df(
        spark, "extra string, elite bigint, user_id string", [("x", 2018, "u")]
    )
    store.table("user_elite").append(nonconforming_df, "loose")
    assert store.discover("user_elite").dtypes == [
        ("user_id", "string"),
        ("elite", "int"),
    ]


def test_replace_can_read_target_table_and_preserves_reader_snapshots(spark, store):
    table = store.table("user_elite")
    table.append(years(spark, 1, 2), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("elite > 1"), "cleanup")
    table.append(years(spark, 3), "third")
    assert not table.append(years(spark, 1, 2), "first")
    assert stored_years(store) == [2, 3]
    assert snapshot_df.count() == 2


def test_create_keeps_existing_table_unless_rebuild_is_set(spark, store):
    table = store.table("user_elite")
    assert table.create(years(spark, 1))
    assert not table.create(years(spark, 2))
    assert stored_years(store) == [1]
    assert table.create(years(spark, 3), rebuild=True)
    assert stored_years(store) == [3]


def test_failed_write_leaves_no_files_and_can_be_retried(spark, store):
    table = store.table("user_elite")
    failing_df = spark.range(1).selectExpr(
        "'u' AS user_id", "int(raise_error('lost')) AS elite"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(failing_df, "only")
    assert os.listdir(table.path) == []
    assert table.append(years(spark, 1), "only")


def test_orphaned_staging_files_are_ignored(spark, store):
    table = store.table("user_elite")
    years(spark, 9).write.parquet(f"{table.path}/_staging-killed")
    table.append(years(spark, 1), "only")
    assert stored_years(store) == [1]


def test_append_rejects_plain_parquet_and_invalid_batch_names(spark, store, tmp_path):
    parquet_store = Store(spark, write_tables(tmp_path / "plain"))
    with pytest.raises(ValueError, match="plain Parquet"):
        parquet_store.table("user_elite").append(years(spark, 1), "first")
    with pytest.raises(ValueError, match="batch name"):
        store.table("user_elite").append(years(spark, 1), "../up")


def test_working_copy_does_not_modify_base_store(spark, tmp_path):
    base = Store(spark, write_tables(tmp_path / "base", user_elite=[("u", 1)]))
    mtimes_before = get_file_mtimes(base.root)
    working_copy = Store(spark, str(tmp_path / "copy"), base)
    assert stored_years(working_copy) == [1]
    working_copy.copy_from_base("user_elite").append(years(spark, 2), "second")
    working_copy.copy_from_base("user_elite").append(years(spark, 3), "third")
    assert stored_years(working_copy) == [1, 2, 3]
    assert get_file_mtimes(base.root) == mtimes_before


def test_loop_state_keeps_only_latest_version_in_shared_folder(spark):
    state = scratch.LoopState("counter")
    df = spark.range(3)
    folders = []
    for _ in range(3):
        df = state.save(df.selectExpr("id + 1 AS id"))
        folders.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert row_multiset(df) == row_multiset([(3,), (4,), (5,)])
    assert [folder.exists() for folder in folders] == [False, False, True]
    assert folders[-1].is_relative_to(urlparse(scratch.get_shared_folder(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "k8s://https://cluster.example"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_shared_folder(session) == "hdfs:///shared"


def test_read_feed_files_preserves_file_names_and_line_order(spark, tmp_path):
    raw_lines = [f'{{"n": {n}}}' for n in range(500)]
    (tmp_path / "review 1+2%.json").write_text("\n".join(raw_lines))
    (tmp_path / "tip.json").write_text("first\n\nthird\n")
    os.utime(tmp_path / "tip.json", (0, 86_400))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_feed_files(spark, str(tmp_path)).orderBy("line_id")
        reviews, tips = (
            lines_df.filter(f"feed = '{feed}'").collect() for feed in ("review", "tip")
        )
    assert [line.raw_line for line in reviews] == raw_lines
    assert len({line.line_id for line in reviews}) == len(raw_lines)
    assert {line.file_name for line in reviews} == {"review 1+2%.json"}
    assert [(line.line_id, line.raw_line) for line in tips] == [
        (1, "first"),
        (2, ""),
        (3, "third"),
    ]
    assert tips[0].received_at == at("1970-01-02")


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("unpacked", [False, True])
def test_feed_filter_prunes_other_feeds_from_scan(spark, tmp_path, unpacked):
    for feed, line_count in (("business", 50), ("tip", 2), ("tips", 7)):
        (tmp_path / f"{feed}.json").write_text("{}\n" * line_count)
    lines_df = read_feed_files(spark, str(tmp_path), skip_unmatched=True)
    if unpacked:
        write_feed_files(lines_df, f"{tmp_path}/unpacked")
        lines_df = read_feed_files(spark, f"{tmp_path}/unpacked")
    tips_df = lines_df.filter("feed = 'tip'")
    assert get_executed_plan(tips_df).count("FileScan") == 1
    assert rows_scanned(tips_df) == 2


def test_clustered_layout_enables_data_skipping(spark, sample_dir, tmp_path):
    checkins_df, businesses_df = (
        Store(spark, sample_dir).read(name) for name in ("checkin", "business")
    )
    by_date_df = analysis.lay_out_checkins(checkins_df, str(tmp_path / "checkin"))
    one_day_calendar = holidays.HolidayCalendar({"4th July": (7, 4)}, 2016, 2016)
    assert (
        rows_scanned(holidays.filter_holiday_checkins(by_date_df, one_day_calendar))
        < checkins_df.count() / 3
    )
    assert (
        rows_scanned(holidays.filter_holiday_checkins(by_date_df)) < checkins_df.count()
    )
    by_reviews_df = analysis.lay_out_businesses(
        businesses_df, str(tmp_path / "business")
    )
    assert (
        rows_scanned(questions.filter_popular_businesses(by_reviews_df))
        < businesses_df.count() / 3
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "outside")
    with scratch.scratch_scope():
        scoped_dfs = parallel_map(
            spark, lambda name: scratch.materialize(outer_df, name), ["inside"]
        )
        path = Path(urlparse(scoped_dfs["inside"].inputFiles()[0]).path)
        assert path.exists()
    assert not path.parent.exists()
    assert outer_df.count() == 3


def test_write_clustered_splits_hot_key_across_files(spark, tmp_path):
    skewed_df = spark.range(0, 9_000, numPartitions=30).selectExpr(
        "IF(id % 2 = 0, -1, id) AS value"
    )
    verify_copy(
        skewed_df, write_clustered(skewed_df, str(tmp_path / "copy"), ["value"])
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in Path(tmp_path).rglob("part-*")
    ]
    assert max(rows_per_file) < 9_000 / 4


@pytest.mark.parametrize(
    "changed",
    [[(1, None)], [(1, None), (None, 1)], [(1, None), (2, None)], [(1, None)] * 3, []],
)
def test_verify_copy_raises_on_mismatch(spark, changed):
    original_df = make_df(spark, "a int, b int", [(1, None)] * 2)
    with pytest.raises(MismatchError):
        verify_copy(original_df, make_df(spark, "a int, b int", changed))
