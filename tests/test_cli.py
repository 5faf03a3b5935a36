"""End-to-end CLI tests, from feed ingestion to rule mining, using synthetic feed data."""

import json

import pytest

from mainstreet.cli import main
from mainstreet.plans.catalog import discover_queries
from mainstreet.sources.store import Store
from mainstreet.streaming import reports
from tests.support import row_multiset, read_json_documents, row, write_parquet


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def write_delivery(folder, *categories):
    folder.mkdir()
    documents = (
        {"business_id": f"b{i}", "city": "Mesa", "categories": business_categories}
        for i, business_categories in enumerate(categories)
    )
    (folder / "business.json").write_text("\n".join(map(json.dumps, documents)))
    return folder


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(
        discover_queries()
    )


def test_commands_chain_end_to_end(spark, run, tmp_path):
    tables_dir = tmp_path / "tables"
    april_dir = write_delivery(tmp_path / "april", "Shoes", "Cafes, Tea, Cake", "Cafes")
    assert "loaded" in run(
        "load", april_dir, tables_dir, "--delivery", "april", "--whole-files"
    )
    run(
        "merge",
        write_delivery(tmp_path / "may", "Cafes, Tea, Cake"),
        tables_dir,
        "--delivery",
        "may",
    )

    mining_options = (
        "--anchor",
        "Cafes",
        "--cities",
        "Mesa",
        "--supports",
        "Mesa=2",
        "--lift",
        "1.4",
    )
    assert "[Cafes, Tea]" in run(
        "mine", tables_dir, tmp_path / "rules", *mining_options
    )
    assert "[business_id]" in run(
        "dependencies", tables_dir, tmp_path / "fd", "--names", "business"
    )
    run("publish", tables_dir, tmp_path / "documents")
    assert len(read_json_documents(tmp_path / "documents/collections/Business")) == 3
    run(
        "query", "keyword_businesses_by_city", tables_dir, "--save", tmp_path / "answer"
    )
    assert spark.read.parquet(str(tmp_path / "answer")).collect() == [("Mesa", 0)]


def test_non_empty_output_dir_requires_resume(run, awkward_dir, tmp_path):
    first_output = run("audit", awkward_dir, tmp_path)
    with pytest.raises(SystemExit, match="not empty"):
        run("audit", awkward_dir, tmp_path)
    assert sorted(run("audit", awkward_dir, tmp_path, "--resume").split()) == sorted(
        first_output.split()
    )


def test_stream_resumes_from_previous_run(spark, run, tmp_path):
    for i in range(2):
        review = row("review", review_id="r", funny=i)
        write_parquet(tmp_path / "inbox" / f"{i}.parquet", "review", [review])
        run("stream", "votes", tmp_path / "inbox", tmp_path / "store")
    totals_df = reports.VOTES_BY_STARS.read(Store(spark, str(tmp_path / "store")))
    assert row_multiset(
        totals_df.select("stars", "avg_funny", "review_count")
    ) == row_multiset([(None, 0.5, 2)])


def test_validated_load_refresh_and_clean_commands(run, tmp_path):
    tables_dir = tmp_path / "tables"
    april_dir = write_delivery(tmp_path / "april", "Tea")
    assert "loaded" in run(
        "load-stated", april_dir, tables_dir, "--business", "business.json"
    )
    may_dir = write_delivery(tmp_path / "may", "Tea", "Cake")
    assert "false" in run("load-keyed", may_dir, tables_dir, "--delivery", "may")
    run("publish", tables_dir, tmp_path / "old")
    options = ("--delivery", "may", "--published", tmp_path / "old/collections")
    assert "inserted" in run("refresh", may_dir, tables_dir, tmp_path / "new", *options)
    assert [
        doc["business_id"] for doc in read_json_documents(tmp_path / "new/changes")
    ] == ["b1"]
    assert "kept" in run("clean", tables_dir, tmp_path / "clean")


def test_incremental_load_and_store_maintenance_commands(spark, run, tmp_path):
    store_dir = tmp_path / "store"
    published_dir = tmp_path / "documents/collections"
    for month, member_since in (("april", "2012-01-01 00:00:00"), ("may", "unknown")):
        user = {"user_id": month, "member_since": member_since, "friends": "april, may"}
        (write_delivery(tmp_path / month) / "user.json").write_text(json.dumps(user))
    deliveries = (f"{month}={tmp_path / month}" for month in ("april", "may"))
    assert run("load-deliveries", store_dir, *deliveries).count("loaded") == 4
    assert "user" in run("recover", store_dir)
    assert "true" in run("compact", store_dir, "--rows-per-file", "1000")
    assert "listing_size" in run("consolidate", store_dir, tmp_path / "folded")
    run("publish", store_dir, tmp_path / "documents")
    options = ("--published", published_dir, "--inactive-since", "2016-01-01")
    assert "may still hold erased rows" in run(
        "erase", store_dir, tmp_path / "erasure", *options
    )
    assert read_json_documents(published_dir / "Users") == [
        {"user_id": "may", "friends": ["may"]}
    ]
