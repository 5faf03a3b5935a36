"""Tests for the output and rerun behaviour of the load and merge jobs. All input lines are synthetic."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import udf

from mainstreet.jobs import audit, cleaning, keyed_load, load, manifest_load, merge
from mainstreet.jobs.ingest import ingest
from mainstreet.operators import feeds
from mainstreet.plans import loading, loading_sql
from mainstreet.schema import CHECKIN_BUSINESS, PRIMARY_KEYS, TABLES
from mainstreet.sources import files
from mainstreet.sources.feed_files import DeliveryError
from mainstreet.sources.store import Store
from tests.support import (
    at,
    row_multiset,
    read_json_documents,
    get_file_mtimes,
    make_df,
    make_feed_line_rows,
    lines,
    row,
    session_settings,
    sql_rows,
    write_tables,
)

NOON = "2019-03-01 12:00:00"
ONE = "2019-03-01 13:00:00"
DOCUMENTS = {
    "business": {"business_id": "b", "review_count": 0, "categories": "Pizza, Bars"},
    "user": {"user_id": "u", "elite": "2017,2018", "friends": "v"},
    "tip": {"business_id": "b", "user_id": "u", "text": "", "date": NOON},
    "checkin": {"business_id": "gone", "date": f"{NOON}, {NOON}"},
    "review": {"review_id": "r", "stars": 5},
}


@pytest.fixture
def delivery(spark):
    rows = [
        line
        for feed, document in DOCUMENTS.items()
        for line in make_feed_line_rows(feed, document, "{ cut")
    ]
    return make_df(spark, "feed_lines", rows)


def contents(store, table_names=TABLES):
    return {name: row_multiset(store.read(name)) for name in table_names}


def test_invalid_line_is_quarantined_unchanged(spark, store):
    raw_line = ' {"compliment_count": "é\\t" } '
    load.load_feed(lines(spark, "tip", {}, raw_line), feeds.TIP, store, "april")
    expected = (
        2,
        "tip",
        "tip.json",
        at("2019-04-01"),
        raw_line,
        "unfit_value",
        "compliment_count",
    )
    assert load.quarantine(store).read().collect() == [(*expected, "april")]
    assert store.read("tip").count() == 1


def test_interrupted_load_resumes_without_repeating_steps(
    spark, delivery, store, tmp_path
):
    steps = load.load_in_steps(delivery, store, "april")
    assert [next(steps) for _ in range(3)] == [
        "business",
        "business_category",
        "user_table",
    ]
    steps.close()
    assert load.list_completed_feeds(store, "april") == ["business"]
    partial_mtimes = get_file_mtimes(store.root)

    remaining_tables = ["user_elite", "user_friend", "tip", "checkin", "review"]
    assert list(load.load_in_steps(delivery, store, "april")) == remaining_tables
    final_mtimes = get_file_mtimes(store.root)
    assert partial_mtimes.items() <= final_mtimes.items()
    assert list(load.load_in_steps(delivery, store, "april")) == []
    assert get_file_mtimes(store.root) == final_mtimes

    uninterrupted_store = Store(spark, str(tmp_path / "other"))
    load.load_delivery(delivery, uninterrupted_store, "april")
    assert contents(store) == contents(uninterrupted_store)


def test_rejected_file_loads_no_rows(spark, store):
    valid_rows = make_feed_line_rows(
        "business", DOCUMENTS["business"], file_name="clean"
    )
    corrupt_rows = make_feed_line_rows(
        "business", {"categories": "X"}, "{", "{", file_name="spoiled", first_id=5
    )
    log_df = load.load_whole_files(
        make_df(spark, "feed_lines", valid_rows + corrupt_rows), store, "april"
    )
    assert row_multiset(log_df.drop("feed")) == row_multiset(
        [("clean", 1, 0, None, "loaded", 3), ("spoiled", 3, 2, 6, "refused", 0)]
    )
    assert row_multiset(store.read("business_category")) == row_multiset(
        [("b", "Pizza"), ("b", "Bars")]
    )
    assert sum(store.read(name).count() for name in TABLES) == 3


def test_ingest_runs_end_to_end_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for feed, document in DOCUMENTS.items():
        (input_dir / f"{feed}.json").write_text(f"{json.dumps(document)}\nnot json\n")
    summary = row_multiset(ingest(spark, str(input_dir), str(output_dir), "april"))
    assert {
        ("rejected", "tip", 1),
        ("bad_keys", "checkin", 1),
        ("bad_keys", "tip", 0),
    } < {*summary}
    assert {("orphans", "checkin", 2), ("orphans", "user_friend", 1)} < {*summary}
    assert read_json_documents(output_dir / "collections/april/Business") == [
        {"business_id": "b", "review_count": 0, "categories": ["Bars", "Pizza"]}
    ]
    assert read_json_documents(output_dir / "exports/april/Business")[0]["name"] is None
    mtimes = get_file_mtimes(output_dir)
    assert (
        row_multiset(ingest(spark, str(input_dir), str(output_dir), "april")) == summary
    )
    assert get_file_mtimes(output_dir) == mtimes


def test_merge_delivery_is_idempotent(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path), base=Store(spark, awkward_dir))
    keyed_tables = [name for name in TABLES if name != "tip"]
    merge.merge_delivery(store.read("feed_lines"), store, "april")
    merged = contents(store, keyed_tables)
    mtimes = get_file_mtimes(tmp_path)
    merge.merge_delivery(store.read("feed_lines"), store, "april")
    assert get_file_mtimes(tmp_path) == mtimes
    merge.merge_delivery(store.read("feed_lines"), store, "april-resent")
    assert contents(store, keyed_tables) == merged


def test_upsert_replaces_child_rows_only_for_incoming_ids(spark, tmp_path):
    existing_rows = [("a", "Old"), ("b", "Old"), ("kept", "Old"), (None, "Old")]
    base_store = Store(
        spark, write_tables(tmp_path / "base", business_category=existing_rows)
    )
    store = Store(spark, str(tmp_path / "copy"), base_store)
    newer_rows = make_feed_line_rows(
        "business", {"business_id": "a", "categories": "New"}, received="2019-04-02"
    )
    older_docs = [{"business_id": "a", "categories": "Stale"}, {"business_id": "b"}]
    older_docs.append({"categories": "No id"})
    delivery_df = make_df(
        spark,
        "feed_lines",
        newer_rows + make_feed_line_rows("business", *older_docs, first_id=2),
    )
    merge.upsert(delivery_df, feeds.BUSINESS, store, "april")
    assert row_multiset(store.read("business_category")) == row_multiset(
        [("a", "New"), *existing_rows[2:]]
    )


def test_checkin_merge_is_append_only_after_initial_deduplication(spark, store):
    table = store.table("checkin")
    table.append(
        make_df(spark, "checkin", [("b", at(NOON))] * 2 + [("b", None)]), "loaded"
    )
    april_df = lines(spark, "checkin", {"business_id": "b", "date": NOON})
    assert merge.merge_checkins(april_df, store, "april").isEmpty()
    may_df = lines(
        spark, "checkin", {"business_id": "b", "date": f"{NOON},{ONE},{ONE}"}
    )
    assert merge.merge_checkins(may_df, store, "may").collect() == [("b", at(ONE))]
    assert table.batches() == ["merge.april.keyed", "merge.april", "merge.may"]
    assert row_multiset(table.read()) == row_multiset([("b", at(NOON)), ("b", at(ONE))])


def test_foreign_key_violation_rejects_file_but_keeps_existing_orphans(spark, tmp_path):
    tables = {
        "business": [row("business", business_id="b")],
        "checkin": [("old", None)],
    }
    store = Store(
        spark, str(tmp_path / "copy"), Store(spark, write_tables(tmp_path, **tables))
    )
    valid_doc = {"business_id": "b", "date": ONE}
    orphan_doc = DOCUMENTS["checkin"]
    rows = make_feed_line_rows("checkin", {"date": NOON}, "{", file_name="fine")
    rows += make_feed_line_rows("checkin", valid_doc, orphan_doc, file_name="orphan")
    delivery_df = make_df(spark, "feed_lines", rows)
    results_df = merge.append_checked(
        delivery_df, feeds.CHECKIN, CHECKIN_BUSINESS, store, "april"
    )
    assert row_multiset(results_df) == row_multiset(
        [("fine", 1, 0, True), ("orphan", 3, 2, False)]
    )
    assert row_multiset(store.read("checkin")) == row_multiset(
        [("old", None), (None, at(NOON))]
    )


def test_retained_and_rejected_tips_reconcile_with_input(spark, awkward_dir, tmp_path):
    store = Store(spark, str(tmp_path), base=Store(spark, awkward_dir))
    input_rows = row_multiset(store.read("tip"))
    rejected_df = audit.enforce_tip_key(store, "first")
    assert row_multiset(store.read("tip")) + row_multiset(rejected_df) == input_rows
    assert audit.key_report(store).filter("table_name = 'tip'").isEmpty()


def test_unpacked_lines_preserve_ids_and_raw_text(spark, tmp_path):
    rows = make_feed_line_rows(
        "tip", {}, "{\ncut", "{", file_name="broken", first_id=10
    )
    rows += make_feed_line_rows("tip", "\ufeff{}", file_name="marked")
    rows += make_feed_line_rows("tip", "{\n}", file_name="a/b=c")
    log_df = loading.load_files_strict(spark, write_tables(tmp_path, feed_lines=rows))
    assert row_multiset(
        log_df.select("file_name", "first_bad_line_id", "status")
    ) == row_multiset(
        [("broken", 11, "refused"), ("marked", 1, "refused"), ("a/b=c", None, "loaded")]
    )


def test_misnamed_file_raises_without_writing_output(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    for name in ("tips.json", "review.json"):
        (input_dir / name).write_text("{}\n")
        with pytest.raises(DeliveryError, match="tips.json"):
            ingest(spark, str(input_dir), str(output_dir), "april")
    assert not output_dir.exists()


def test_interrupted_manifest_load_resumes_and_loads_each_file_once(
    store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    original_rename = files.rename
    input_dir.mkdir()
    for name, feed in (("a[1].txt", "user"), ("b", "tip"), ("notes", "tip")):
        (input_dir / name).write_text(f"{json.dumps(DOCUMENTS[feed])}\n{{\n")
    with pytest.raises(DeliveryError, match="gone"):
        manifest_load.load_stated(str(input_dir), {"tip": ["b", "gone"]}, store)
    assert not files.exists(store.spark, store.root)

    def fail_user_friend_rename(session, source, target):
        if "user_friend" in target:
            raise OSError("lost the cluster")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(files, "rename", fail_user_friend_rename)
        manifest_load.load_stated(str(input_dir), {"user": ["a[1].txt"]}, store)
    manifest = {"user": ["a[1].txt"], "tip": ["b"]}
    assert row_multiset(
        manifest_load.load_stated(str(input_dir), manifest, store).drop("feed")
    ) == row_multiset(
        [
            ("a[1].txt", "loaded", 4, 1),
            ("b", "loaded", 1, 1),
            ("notes", "unstated", 0, 0),
        ]
    )
    mtimes = get_file_mtimes(store.root)
    rerun_df = manifest_load.load_stated(str(input_dir), manifest, store)
    assert rerun_df.filter("status = 'already_loaded' AND rows_added = 0").count() == 2
    assert get_file_mtimes(store.root) == mtimes
    assert sum(store.read(name).count() for name in TABLES) == 5


def reference_keyed_load(data_dir):
    """Yield the expected key validation result for each file when files are loaded sequentially."""

    def run_query(sql):
        return sql_rows(data_dir, f"WITH {loading_sql.DELIVERY_CTE} {sql}")

    def build_keys_sql(table_prefix, extra_column):
        return " UNION ALL ".join(
            f"SELECT {extra_column}, '{table}', {key[0]}::VARCHAR, {key[-1]}::VARCHAR FROM {table_prefix}{table}"
            for table, key in PRIMARY_KEYS.items()
        )

    file_by_line_id = {
        line[0]: line[1:]
        for line in run_query("SELECT line_id, feed, file_name FROM lines")
    }
    row_counts = Counter(
        file_by_line_id[line_id] for line_id, _ in run_query(loading_sql.NEW_ROWS)
    )
    existing_keys = {key[1:] for key in run_query(build_keys_sql("", "0"))}
    incoming_keys = defaultdict(Counter)
    for line_id, *key in run_query(build_keys_sql("new_", "line_id")):
        incoming_keys[file_by_line_id[line_id]][tuple(key)] += 1
    file_order_sql = "SELECT feed, file_name FROM lines GROUP BY ALL ORDER BY min(received_at), min(line_id)"
    for file in run_query(file_order_sql):
        violation_counts = [0, 0, 0]
        for key, count in incoming_keys[file].items():
            if any(violations := [None in key, key in existing_keys, count > 1]):
                violation_counts[violations.index(True)] += count
        if not any(violation_counts):
            existing_keys.update(incoming_keys[file])
        yield *file, row_counts[file], *violation_counts, not any(violation_counts)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_keyed_load_results_match_sequential_reference(
    spark, tmp_path, request, tables
):
    data_dir = request.getfixturevalue(tables)
    store = Store(spark, str(tmp_path), base=Store(spark, data_dir))
    results_df = keyed_load.append_keyed(store.read("feed_lines"), store, "april")
    assert row_multiset(results_df) == row_multiset(reference_keyed_load(data_dir))


def test_rejected_file_does_not_block_later_files(spark, tmp_path, hot_key_paths):
    base_dir = write_tables(
        tmp_path / "base", business=[row("business", business_id="old")]
    )
    store = Store(spark, f"{tmp_path}/store", Store(spark, base_dir))
    ids_per_file = ["a", "ab", "bc", "cd", ["d", "old"], [None, "e", "e", "a"], "de"]
    rows = [
        line
        for file_index, ids in enumerate(ids_per_file)
        for line in make_feed_line_rows(
            "business",
            *({"business_id": key, "categories": f"from {file_index}"} for key in ids),
            file_name=str(file_index),
            first_id=10 * file_index,
        )
    ]
    delivery_df = make_df(spark, "feed_lines", rows)
    results = (
        keyed_load.append_keyed(delivery_df, store, "april")
        .orderBy("file_name")
        .collect()
    )
    assert [result.file_name for result in results if result.accepted] == [
        "0",
        "2",
        "6",
    ]
    assert results[5][2:6] == (8, 1, 1, 2)
    children = [("a", 0), ("b", 2), ("c", 2), ("d", 6), ("e", 6)]
    assert row_multiset(store.read("business_category")) == row_multiset(
        (key, f"from {n}") for key, n in children
    )
    rejected_keys_df = keyed_load.refused_keys(store).read().filter("file_name = '4'")
    assert rejected_keys_df.select("table_name", "key_1", "problem").collect() == [
        ("business", "old", "existing_key")
    ]
    mtimes = get_file_mtimes(store.root)
    assert row_multiset(
        keyed_load.append_keyed(delivery_df, store, "april")
    ) == row_multiset(results)
    assert get_file_mtimes(store.root) == mtimes


def test_cleaning_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, store, tmp_path
):
    source_store = Store(spark, awkward_dir)
    cleaning.clean_store(source_store, store)
    for name in cleaning.KEYED_TABLES:
        rejected_df = (
            cleaning.get_rejected_table(store, name).read().select(*TABLES[name].names)
        )
        assert row_multiset(store.read(name)) + row_multiset(
            rejected_df
        ) == row_multiset(source_store.read(name))
    rerun_df = cleaning.clean_store(store, Store(spark, f"{tmp_path}/again"))
    assert {result.outcome for result in rerun_df.collect() if result.row_count} == {
        "kept"
    }


def test_large_delivery_loads_without_caching(
    spark, store, delivery, tmp_path, monkeypatch
):
    uncached_store = Store(spark, str(tmp_path / "uncached"))
    with feeds.materialize_parsed_feed(delivery, feeds.CHECKIN) as parsed_df:
        assert parsed_df.is_cached
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1"}):
        assert not feeds.fits_cache(delivery)
    with monkeypatch.context() as patch:
        patch.setattr(feeds, "fits_cache", lambda _lines: False)
        with feeds.materialize_parsed_feed(delivery, feeds.CHECKIN) as parsed_df:
            assert not parsed_df.is_cached
        load.load_delivery(delivery, uncached_store, "april")
    load.load_delivery(delivery, store, "april")
    assert contents(uncached_store) == contents(store)
    assert row_multiset(load.quarantine(uncached_store).read()) == row_multiset(
        load.quarantine(store).read()
    )


@pytest.mark.parametrize(
    "job",
    [
        load.load_delivery,
        load.load_whole_files,
        keyed_load.append_keyed,
        merge.merge_delivery,
    ],
)
def test_each_line_is_parsed_once_without_caching(spark, tmp_path, job):
    rows = make_feed_line_rows("user", DOCUMENTS["user"]) + make_feed_line_rows(
        "user", "{", file_name="cut"
    )
    store = Store(
        spark,
        f"{tmp_path}/store",
        Store(spark, write_tables(tmp_path, feed_lines=rows)),
    )
    parse_count = spark.sparkContext.accumulator(0)

    def count_line(text):
        parse_count.add(1)
        return text

    instrumented_df = store.read("feed_lines").withColumn(
        "raw_line", udf(count_line)("raw_line")
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(feeds, "fits_cache", lambda _lines: False)
        job(instrumented_df, store, "april")
        if job is not merge.merge_delivery:
            job(instrumented_df, store, "april")
    assert parse_count.value == len(rows)
    assert [store.read(name).count() for name in feeds.USER.tables] == [1, 2, 1]
    assert load.quarantine(store).read().count() == 1
