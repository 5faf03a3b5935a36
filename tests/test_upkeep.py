"""Tests for collection updates, consolidation, erasure and recovery. All data is synthetic."""

import pytest

from mainstreet.jobs import consolidation, erasure, load, publish, recovery, refresh
from mainstreet.jobs.key_index import KeyIndex
from mainstreet.operators import bloom, feeds
from mainstreet.operators.comparing import MismatchError
from mainstreet.operators.pruning import prune_columns
from mainstreet.plans.upkeep import erase_inactive_users
from mainstreet.sources import files
from mainstreet.sources.collection_folder import UnfinishedRevisionError
from mainstreet.sources.store import Store
from tests.support import (
    at,
    row_multiset,
    read_json_documents,
    get_file_mtimes,
    make_df,
    lines,
    row,
    measure_rows_read,
    session_settings,
    write_tables,
)

NOON = "2019-03-01 12:00:00"


def publish_store(store, folder, collections, per_file=500_000):
    publish.export(store, f"{folder}/export", collections)
    publish.publish(
        store.spark, f"{folder}/export", f"{folder}/published", per_file, collections
    )
    return f"{folder}/published"


def inject_rename_failure(monkeypatch, should_fail):
    """Fail the first rename matching ``should_fail`` and return a context expecting the error."""
    original_rename = files.rename

    def rename_or_fail(session, source, target):
        if should_fail(source, target):
            monkeypatch.setattr(files, "rename", original_rename)
            raise OSError("lost the cluster")
        original_rename(session, source, target)

    monkeypatch.setattr(files, "rename", rename_or_fail)
    return pytest.raises(OSError, match="lost the cluster")


@pytest.mark.parametrize("stopped", [False, True])
def test_one_changed_document_rewrites_one_partition(
    spark, tmp_path, monkeypatch, stopped
):
    existing_rows = [
        row("business", business_id=str(n), name="old") for n in range(100)
    ]
    base = Store(spark, write_tables(tmp_path / "base", business=existing_rows))
    store = Store(spark, f"{tmp_path}/store", base)
    published_dir = publish_store(store, tmp_path, refresh.KEYED_COLLECTIONS)
    mtimes_before = get_file_mtimes(published_dir)
    lines_df = lines(
        spark, "business", *({"business_id": "7", "name": n} for n in ("a", "new"))
    )
    refresh.publish_changes(
        lines_df, store, "april", published_dir, f"{tmp_path}/changes"
    )
    if stopped:
        with inject_rename_failure(
            monkeypatch, lambda source, _target: "/new/" in source
        ):
            refresh.apply_changes(spark, published_dir, f"{tmp_path}/changes")
        with pytest.raises(UnfinishedRevisionError):
            publish.BUSINESS.read(spark, published_dir)
    rewritten = refresh.apply_changes(spark, published_dir, f"{tmp_path}/changes")

    changed_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() - get_file_mtimes(published_dir).items()
    }
    assert (
        rewritten == {"Business": [*changed_partitions], "Users": []}
        and len(changed_partitions) == 1
    )
    assert (
        len({path.parent.name for path in mtimes_before if "partition=" in str(path)})
        == 8
    )
    names = row_multiset(
        (doc["business_id"], doc["name"]) for doc in read_json_documents(published_dir)
    )
    assert names == row_multiset(
        (str(n), "new" if n == 7 else "old") for n in range(100)
    )


def test_consolidation_merges_duplicate_listings_and_preserves_other_rows(
    spark, tmp_path, hot_key_paths
):
    location = {"latitude": 1.0, "longitude": 2.0}
    names = {"a": "The Cafe", "b": "thecafe", "c": "THE CAFE", "other": "Bar"}
    unchanged_rows = [
        ("other", " Tea"),
        ("other", " Tea"),
        (None, "Tea"),
        ("unknown", "Tea"),
    ]
    tables = {
        "business": [
            row("business", business_id=key, name=names[key], **location)
            for key in names
        ],
        "business_category": [
            ("a", "Tea"),
            ("b", "Tea "),
            ("b", "tea"),
            ("b", None),
            ("c", None),
        ],
        "checkin": [
            ("b", at(NOON)),
            ("c", at(NOON)),
            ("c", None),
            *[("other", None)] * 2,
        ],
        "tip": [row("tip", business_id="c")] * 30,
    }
    tables["business_category"] += unchanged_rows
    first_store = Store(spark, f"{tmp_path}/once")
    second_store = Store(spark, f"{tmp_path}/twice")
    report = consolidation.consolidate(
        Store(spark, write_tables(tmp_path, **tables)), first_store
    )
    assert row_multiset(report) == row_multiset(
        [("a", 3, 3, 0, 30, 2, 3), ("other", 1, 2, 0, 0, 2, 0)]
    )
    merged_rows = [("a", "Tea"), ("a", "tea"), ("a", None)]
    assert row_multiset(first_store.read("business_category")) == row_multiset(
        merged_rows + unchanged_rows
    )
    assert row_multiset(consolidation.retired_ids(first_store).read()) == row_multiset(
        [("b", "a"), ("c", "a")]
    )
    consolidation.consolidate(first_store, second_store)
    assert all(
        row_multiset(second_store.read(name)) == row_multiset(first_store.read(name))
        for name in tables
    )


def test_consolidation_raises_if_retired_id_is_still_referenced(
    spark, awkward_dir, store, monkeypatch
):
    monkeypatch.setattr(consolidation, "_moved", lambda df, *_: df)
    with pytest.raises(MismatchError, match="still names"):
        consolidation.consolidate(Store(spark, awkward_dir), store)


@pytest.mark.parametrize("plans", ["spark", "hot_key_paths"])
def test_retried_erasure_leaves_collections_consistent_with_tables(
    spark, awkward_dir, tmp_path, monkeypatch, request, plans
):
    store = Store(spark, f"{tmp_path}/store", Store(spark, awkward_dir))
    published_dir = publish_store(
        store, tmp_path, erasure.USER_COLLECTIONS, per_file=20
    )
    index = KeyIndex(store, "user_friend")
    erased_ids = {"u1", "u7", "u8", "", "never seen"}
    index.refresh()
    friends = row_multiset(store.read("user_friend"))
    tip_mtimes = get_file_mtimes(f"{published_dir}/Tip")
    ids_df = make_df(
        spark, "user_id string", [(user,) for user in (*erased_ids, "u1", None)]
    )
    request.getfixturevalue(plans)
    with inject_rename_failure(
        monkeypatch, lambda source, _target: "/Users/" in source and "/new/" in source
    ):
        erasure.erase_users(ids_df, store, published_dir)
    erasure.erase_users(ids_df, store, published_dir)

    assert row_multiset(store.read("user_friend")) == row_multiset(
        filter(erased_ids.isdisjoint, friends.elements())
    )
    assert all(erased_ids.isdisjoint(key) for key in index.entries.read().collect())
    for collection in erasure.USER_COLLECTIONS:
        assert row_multiset(collection.read(spark, published_dir)) == row_multiset(
            prune_columns(collection.build(store))
        )
    unchanged_files = (
        tip_mtimes.items() & get_file_mtimes(f"{published_dir}/Tip").items()
    )
    assert any(path.name.startswith("part-") for path, _ in unchanged_files) and len(
        unchanged_files
    ) < len(tip_mtimes)
    superseded_folders = erasure.list_superseded_folders(store, published_dir)
    assert f"{published_dir}/Users/_revisions/000001/old" in superseded_folders

    mtimes_before_rerun = get_file_mtimes(tmp_path)
    rerun_report = erasure.erase_users(ids_df, store, published_dir).collect()
    assert {(entry.removed_count, entry.changed_count) for entry in rerun_report} == {
        (0, 0)
    }
    assert get_file_mtimes(tmp_path) == mtimes_before_rerun


def make_erasure_args(spark, folder, user_ids, **tables):
    """Publish a store of ``tables`` and return the ``erase_users`` arguments for ``user_ids``."""
    store = Store(
        spark, f"{folder}/store", Store(spark, write_tables(folder / "base", **tables))
    )
    for name in erasure.USER_COLUMNS:
        store.copy_from_base(name)
    published_dir = publish_store(store, folder, erasure.USER_COLLECTIONS)
    return (
        make_df(spark, "user_id string", [(user,) for user in user_ids]),
        store,
        published_dir,
    )


def test_erasure_scans_table_and_collection_four_times_each(spark, tmp_path):
    reviews = [row("review", user_id=str(n)) for n in range(2_000)]
    args = make_erasure_args(spark, tmp_path, ["7"], review=reviews)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report, rows_read = measure_rows_read(spark, lambda: erasure.erase_users(*args))
    assert [entry[2:] for entry in report.collect() if entry.removed_count] == [
        (1, 0, 1_999)
    ] * 2
    assert rows_read < 9 * len(reviews)


@pytest.mark.parametrize("plans", ["spark", "hot_key_paths"])
def test_erasure_counts_duplicates_and_preserves_nulls(spark, tmp_path, request, plans):
    users = ["gone", "gone", "twice", "twice", "lone", None]
    retained_friendships = [
        ("twice", "lone"),
        ("twice", "lone"),
        ("twice", None),
        (None, None),
    ]
    erased_friendships = [
        ("gone", "gone"),
        (None, "gone"),
        ("gone", None),
        *[("twice", "gone")] * 40,
    ]
    ids_df, store, published_dir = make_erasure_args(
        spark,
        tmp_path,
        ["gone", "gone", None, "unknown"],
        user_table=[row("user_table", user_id=user) for user in users],
        user_friend=retained_friendships + erased_friendships,
        review=[row("review", user_id=user) for user in ["gone", None] * 40],
        tip=[row("tip")] * 2,
    )
    request.getfixturevalue(plans)
    report = erasure.erase_users(ids_df, store, published_dir).collect()
    assert {entry.name: entry[2:] for entry in report} == {
        "user_table": (2, 0, 4),
        "user_elite": (0, 0, 0),
        "user_friend": (43, 0, 4),
        "review": (40, 0, 40),
        "tip": (0, 0, 2),
        "Users": (2, 2, 4),
        "Review": (40, 0, 40),
        "Tip": (0, 0, 2),
    }
    assert row_multiset(store.read("user_friend")) == row_multiset(retained_friendships)
    remaining_df = publish.USERS.read(spark, published_dir).select("user_id", "friends")
    assert row_multiset(remaining_df) == row_multiset(
        [*[("twice", ["lone", "lone"])] * 2, ("lone", None), (None, None)]
    )


def test_erasure_raises_if_erased_id_is_still_referenced(spark, tmp_path, monkeypatch):
    args = make_erasure_args(spark, tmp_path, ["gone"], user_friend=[("other", "gone")])
    monkeypatch.setattr(bloom, "anti_join", lambda df, *_: df)
    with pytest.raises(MismatchError, match="user_friend still names.*gone"):
        erasure.erase_users(*args)


def test_recovery_nulls_invalid_values_and_drops_invalid_tokens(spark, store):
    documents = [
        {
            "user_id": "u",
            "fans": "1,204",
            "cool": 3,
            "elite": "2017, x,,x",
            "friends": "v",
        },
        {"user_id": "w", "name": {"first": "W"}, "elite": [2018]},
        {"user_id": "good"},
        '{"user_id": "cut',
    ]
    load.load_feed(lines(spark, "user", *documents), feeds.USER, store, "april")
    counts_df = recovery.recover(store).drop("delivery", "feed", "file_name")
    assert row_multiset(counts_df) == row_multiset([(1, 1, 3, 3), (2, 2, 0, 1)])
    assert row_multiset(
        store.read("user_table").select("user_id", "name", "fans", "cool")
    ) == row_multiset(
        [("u", None, None, 3), ("w", None, None, None), ("good", None, None, None)]
    )
    assert store.read("user_elite").collect() == [("u", 2017)]
    assert row_multiset(
        recovery.repairs(store).read().drop("delivery", "feed", "file_name")
    ) == row_multiset(
        [
            (1, "fans", "cleared", "1,204"),
            *((1, "elite", "dropped", token) for token in (" x", "", "x")),
            (2, "name", "cleared", '{"first":"W"}'),
            (2, "elite", "cleared", "[2018]"),
        ]
    )
    assert load.quarantine(store).read().select("raw_line").collect() == [
        (documents[-1],)
    ]
    mtimes_before_rerun = get_file_mtimes(store.root)
    assert recovery.recover(store).isEmpty()
    assert get_file_mtimes(store.root) == mtimes_before_rerun


def test_load_between_failed_recovery_and_retry_adds_no_duplicates(
    spark, store, monkeypatch
):
    def load_invalid_tips(delivery):
        invalid_tip = {"text": delivery, "date": "2019-04-01T10:00:00"}
        load.load_feed(
            lines(spark, "tip", invalid_tip, invalid_tip), feeds.TIP, store, delivery
        )

    load_invalid_tips("april")
    with inject_rename_failure(
        monkeypatch, lambda _source, target: "quarantine" in target
    ):
        recovery.recover(store)
    load_invalid_tips("may")
    assert recovery.recover(store, iso_times=True).count() == 4
    assert row_multiset(
        store.read("tip").select("tip_text", "tip_date")
    ) == row_multiset([("april", None), ("may", at("2019-04-01 10:00"))] * 2)
    assert load.quarantine(store).read().isEmpty()


def test_erasing_inactive_users_keeps_all_documents_compressed(
    spark, tmp_path, monkeypatch
):
    signup_dates = {"gone": at("2012-01-01"), "active": at(NOON)}
    data_dir = write_tables(
        tmp_path / "tables",
        user_table=[
            row("user_table", user_id=user, member_since=signup_dates[user])
            for user in signup_dates
        ],
        review=[row("review", user_id=user) for user in signup_dates],
    )
    patch_target = "mainstreet.plans.upkeep.scratch_path"
    monkeypatch.setattr(patch_target, lambda _spark, label: f"{tmp_path}/{label}")
    erase_inactive_users(spark, data_dir)
    for collection in (publish.USERS, publish.REVIEW):
        remaining_df = collection.read(spark, f"{tmp_path}/collections")
        assert row_multiset(remaining_df.select("user_id")) == row_multiset(
            [("active",)]
        )
    assert {path.suffix for path in tmp_path.rglob("part-*.json*")} == {".gz"}
