"""Test that collection appends are idempotent and batch counts stay bounded, even after failures."""

import json
from itertools import count
from pathlib import Path

import pytest

from mainstreet.jobs import compaction, publish
from mainstreet.schema import TABLES
from mainstreet.sources import files
from mainstreet.streaming import runner, tables
from tests.support import (
    at,
    row_multiset,
    read_json_documents,
    make_df,
    row,
    write_parquet,
)


@pytest.fixture
def tips(spark, tmp_path):
    return publish.TIP.folder(spark, str(tmp_path))


def tip_rows(spark, *texts):
    return make_df(spark, "tip", [row("tip", tip_text=text) for text in texts])


def add_batch(collection, batch_id):
    """Simulate an append without a Spark job, so tests can add hundreds of batches cheaply."""
    batch_dir = Path(collection.path, f"batch-{batch_id}")
    batch_dir.mkdir(parents=True)
    (batch_dir / "part-0.json").write_text(
        json.dumps({"tip_text": str(batch_id)}) + "\n"
    )


def read_tip_numbers(collection):
    return sorted(int(tip.tip_text) for tip in collection.read().collect())


def test_200_batches_stay_compacted_and_replay_is_idempotent(spark, tips, monkeypatch):
    monkeypatch.setattr(compaction, "PARTITION_BYTES", 1_000)
    finalized_paths = set()
    for batch_id in range(200):
        add_batch(tips, batch_id)
        compaction.limit_collection_batches(tips)
        assert len(tips.batches()) <= compaction.MAX_BATCHES
        finalized_paths.update(Path(tips.path).glob("part-*"))
    assert 0 < len(finalized_paths) <= 4 and all(
        path.exists() for path in finalized_paths
    )
    replay_df = tip_rows(spark, "-1")
    assert not any(
        tips.append(replay_df, f"batch-{batch_id}") for batch_id in range(200)
    )
    assert read_tip_numbers(tips) == list(range(200))
    assert (
        sorted(map(str, Path(tips.path).glob("_revisions/*/old"))) == tips.superseded()
    )


@pytest.mark.parametrize("renames", range(5))
def test_compaction_interrupted_at_any_rename_causes_no_loss_or_duplicates(
    tips, monkeypatch, renames
):
    monkeypatch.setattr(compaction, "MAX_BATCHES", 2)
    for batch_id in range(3):
        add_batch(tips, batch_id)
    original_rename = files.rename
    call_counter = count()

    def rename_or_interrupt(*args):
        if next(call_counter) == renames:
            raise KeyboardInterrupt
        original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        compaction.limit_collection_batches(tips)
    assert not tips.append(tip_rows(tips.spark, "2"), "batch-2")
    compaction.limit_collection_batches(tips)
    assert (tips.batches(), read_tip_numbers(tips)) == (["merged-1"], [0, 1, 2])


def test_replayed_batch_does_not_restore_erased_documents(spark, tips):
    assert tips.append(tip_rows(spark, "1", "2"), "march")
    tips.revise(["march"], tips.read().filter("tip_text = '2'"))
    assert not tips.append(tip_rows(spark, "1", "2"), "march")
    assert read_tip_numbers(tips) == [2]


def test_append_rejects_invalid_batch_names_and_partitioned_collections(
    spark, tips, tmp_path
):
    for batch_name in ("_hidden", "part-1", "a=b", "../up", ""):
        with pytest.raises(ValueError, match="cannot name"):
            tips.append(tip_rows(spark), batch_name)
    with pytest.raises(ValueError, match="partitioned by id"):
        publish.USERS.folder(spark, str(tmp_path)).append(tip_rows(spark), "march")


def test_tip_stream_compacts_automatically(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "MAX_BATCHES", 1)
    for name, key_values in {
        "business": {"business_id": "b"},
        "user_table": {"user_id": "u"},
    }.items():
        store.table(name).create(make_df(spark, name, [row(name, **key_values)]))
    timestamps = ["2019-03-10T02:30:00", "2019-04-01T00:00:00.25"]
    for i, ts in enumerate(timestamps):
        rows = [
            row("tip", business_id="b", user_id=user_id, tip_date=at(ts))
            for user_id in "ux"
        ]
        write_parquet(tmp_path / "inbox" / f"{i}.parquet", "tip", rows)
    stream_df = runner.read_inbox(
        spark, f"{tmp_path}/inbox", TABLES["tip"], batch_bytes=1
    )
    writer = tables.publish_checked_tips(stream_df, store).trigger(availableNow=True)
    runner.start(spark, writer).awaitTermination()
    collection = publish.TIP.folder(spark, tables.collections_folder(store))
    assert collection.batches() == ["merged-1"]
    documents = sorted(
        read_json_documents(collection.path), key=lambda tip: tip["tip_date"]
    )
    assert documents == [
        {"business_id": "b", "user_id": "u", "tip_date": ts} for ts in timestamps
    ]
    assert row_multiset(tables.refused_tips(store).read().select("status")) == {
        ("unknown_user",): 2
    }
