"""Tests for document nesting, pruning and JSON Lines I/O."""

import gzip
import json
import math
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from mainstreet.jobs import publish, refresh
from mainstreet.jobs.publish import BUSINESS, USERS
from mainstreet.operators import json_pruning, nesting
from mainstreet.operators.nesting import nest_children
from mainstreet.operators.pruning import prune_columns, prune_json
from mainstreet.plans.documents import restore_from_collections
from mainstreet.sources.json_lines import read_documents, write_documents
from mainstreet.sources.store import Store
from tests.support import (
    at,
    row_multiset,
    read_json_documents,
    make_df,
    lines,
    get_executed_plan,
    row,
    write_tables,
)


def test_nesting_preserves_duplicates_and_nulls_without_fan_out(spark):
    parent_df = make_df(spark, "id string", [("a",), ("b",), ("c",), (None,)])
    friends_df = make_df(
        spark, "id string, f string", [("a", "y"), ("a", "x"), ("a", "x"), (None, "z")]
    )
    years_df = make_df(
        spark, "id string, y int", [("a", 2), ("a", 1), ("b", None), ("gone", 3)]
    )
    assert row_multiset(
        nest_children(parent_df, "id", {"friends": friends_df, "years": years_df})
    ) == row_multiset(
        [
            ("a", ["x", "x", "y"], [1, 2]),
            ("b", None, [None]),
            ("c", None, None),
            (None, None, None),
        ]
    )


def test_sharded_children_are_merged_into_one_document(spark, tmp_path, hot_key_paths):
    friends = [("hot", f"f{n:04d}") for n in range(1_000)] + [("cold", "a")]
    tables = {
        "user_table": [row("user_table", user_id=user) for user in ("cold", "hot")],
        "user_friend": friends + [("unknown", "a")] * 500,
        "user_elite": [("hot", 2018)],
    }
    documents_df = USERS.build(Store(spark, write_tables(tmp_path, **tables)))
    assert row_multiset(
        documents_df.select("user_id", "friends", "elite")
    ) == row_multiset(
        [("cold", ["a"], None), ("hot", [friend for _, friend in friends[:-1]], [2018])]
    )
    assert "_shard" in get_executed_plan(documents_df)
    assert row_multiset(USERS.tables(documents_df)["user_table"]) == row_multiset(
        tables["user_table"]
    )


def test_oversized_document_error_includes_its_key(spark, monkeypatch):
    monkeypatch.setattr(nesting, "MAX_ROW_BYTES", 1_000)
    children = {
        "numbers": make_df(spark, "id string, n int", [("hot", n) for n in range(200)])
    }
    assert nest_children(
        make_df(spark, "id string", [("cold",)]), "id", children
    ).first() == ("cold", None)
    with pytest.raises(SparkRuntimeException, match="id hot do not fit"):
        nest_children(make_df(spark, "id string", [("hot",)]), "id", children).collect()


def test_only_changed_documents_are_published_and_applying_them_is_idempotent(
    spark, tmp_path
):
    names = {"same": "A", "renamed": "B", "untouched": "C"}
    base_dir = write_tables(
        tmp_path / "base",
        business=[
            row("business", business_id=key, name=name) for key, name in names.items()
        ],
        business_category=[
            ("same", "x"),
            ("same", None),
            ("same", "y"),
            ("renamed", "x"),
        ],
    )
    store = Store(spark, f"{tmp_path}/store", Store(spark, base_dir))
    incoming = [
        {"business_id": "same", "name": "A", "categories": "y, x"},
        {"business_id": "renamed", "name": "b", "categories": "x, x"},
        {"business_id": "new", "stars": 4},
    ]
    publish.export(store, f"{tmp_path}/export")
    publish.publish(spark, f"{tmp_path}/export", f"{tmp_path}/0")
    report_df = refresh.publish_changes(
        lines(spark, "business", *incoming),
        store,
        "april",
        f"{tmp_path}/0",
        f"{tmp_path}/changes",
    )
    assert row_multiset(report_df.drop("collection")) == row_multiset(
        [
            ("renamed", "replaced", ["categories", "name"]),
            ("new", "inserted", ["business_id", "stars"]),
        ]
    )
    assert len(read_json_documents(tmp_path / "changes")) == 2
    for _ in range(2):
        refresh.apply_changes(spark, f"{tmp_path}/0", f"{tmp_path}/changes")
        current_df = BUSINESS.read(spark, f"{tmp_path}/0")
        assert row_multiset(current_df) == row_multiset(
            prune_columns(BUSINESS.build(store))
        )


def test_typed_pruning_applies_at_every_nesting_level(spark, tmp_path):
    schema = """a int, b array<int>, c array<int>, d struct<x: int, y: struct<z: array<int>>>,
        `e.e` struct<x: int, y: int>, f boolean, g map<string, array<int>>, h string"""
    values = (
        None,
        [1, None],
        [None],
        (None, ([],)),
        (0, None),
        False,
        {"k": [], "l": [2]},
        "",
    )
    pruned_df = prune_columns(make_df(spark, schema, [values, (None,) * 8]))
    write_documents(pruned_df, str(tmp_path / "out"), explicit_nulls=False)
    expected = {"b": [1], "e.e": {"x": 0}, "f": False, "g": {"l": [2]}, "h": ""}
    assert read_json_documents(tmp_path / "out") == [expected, {}]
    assert prune_columns(pruned_df).collect() == pruned_df.collect()


def without_nulls(value):
    if isinstance(value, list):
        return [element for element in value if element is not None]
    if isinstance(value, dict):
        fields = ((key, without_nulls(child)) for key, child in value.items())
        return {key: child for key, child in fields if child not in (None, [], {})}
    return value


def prune_json_texts(spark, texts):
    pruned_df = prune_json(
        make_df(spark, "n int, text string", list(enumerate(texts))), "text"
    )
    return [record.document for record in sorted(pruned_df.collect())]


KEYS = st.text('ab."{}\\é\n', max_size=2)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(10**30), 10**30)
    | KEYS
    | st.floats(-1e9, 1e9)
)
VALUES = st.recursive(
    SCALARS, lambda v: st.lists(v, max_size=3) | st.dictionaries(KEYS, v)
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(KEYS, VALUES, max_size=4), min_size=8, max_size=20))
def test_schemaless_pruning_matches_recursive_reference(spark, documents):
    pruned = prune_json_texts(spark, map(json.dumps, documents))
    assert [json.loads(text) for text in pruned] == [
        without_nulls(d) for d in documents
    ]


def test_schemaless_pruning_handles_deep_nesting_and_is_idempotent(spark):
    nested = {"kept": 0}
    for _ in range(60):
        nested = {
            "before": {"x": ""},
            "in": nested,
            "gone": {"a": {"b": [None]}},
            "z": [{"n": None}],
        }
    pruned = prune_json_texts(
        spark, [json.dumps(nested), '{"a": {}}', "[1]", '{"a": 1} junk']
    )
    assert [json.loads(text) for text in pruned] == [without_nulls(nested), {}]
    assert prune_json_texts(spark, pruned) == pruned


@pytest.mark.parametrize("depth", [990, 20_000])
def test_pruning_has_no_depth_limit(spark, depth):
    def build_nested_json(leaf):
        return '{"a":' * depth + leaf + "}" * depth

    assert prune_json_texts(
        spark, [build_nested_json("[1,null]"), build_nested_json("null")]
    ) == [build_nested_json("[1]"), "{}"]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*'{}[]:, 0-.e"\\', '"k"', '"k":', "1", "null"]), max_size=7
    )
)
def test_pruner_accepts_same_inputs_as_json_parser(tokens):
    text = '{"a":' + "".join(tokens) + "}"
    result = json_pruning.pruned_document(text)
    try:
        expected = without_nulls(json.loads(text))
    except ValueError:
        expected = None
    assert (result and json.loads(result[0])) == expected


def test_pruning_preserves_key_order_and_literal_formatting(spark):
    expected = '{"z":4.0,"y":{"b":1e400,"a":-0.10},"\\ud83d":["\\udc00",[null]]}'
    assert prune_json_texts(
        spark, [expected[:-1] + ',"gone":null}', '{"a":NaN}', None]
    ) == [expected]


def test_documents_round_trip_exactly(spark, tmp_path):
    schema = "text string, time timestamp_ntz, stars decimal(3,2), x double"
    rows = [
        (
            'say "é"\r\n\\n\u2028\x00😀',
            at("2018-03-11 02:30:00"),
            Decimal("4.50"),
            0.1 + 0.2,
        ),
        ("", at("1582-10-10 00:00:00.000123"), Decimal("0.00"), math.inf),
        (None, None, None, None),
    ]
    documents_df = make_df(spark, schema, rows)
    path = str(tmp_path / "out")
    assert write_documents(documents_df, path, explicit_nulls=True)
    assert row_multiset(
        read_documents(spark, path, documents_df.schema)
    ) == row_multiset(rows)
    assert read_json_documents(path)[0]["time"] == "2018-03-11T02:30:00"
    assert read_json_documents(path)[-1] == dict.fromkeys(documents_df.columns)


def test_write_limits_documents_per_file(spark, tmp_path):
    df = spark.range(0, 25, numPartitions=1)
    write_documents(
        df, str(tmp_path / "out"), explicit_nulls=False, documents_per_file=10
    )
    line_counts = [
        len(path.read_text().splitlines()) for path in tmp_path.rglob("part-*")
    ]
    assert sorted(line_counts) == [5, 10, 10]


def test_read_fails_on_malformed_document(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "part-0.json").write_text('{"id": 1}\n{"id":\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_documents(spark, str(tmp_path), spark.range(0).schema).collect()


def test_restore_uses_compressed_documents(spark, tmp_path, monkeypatch):
    checkins = [(f"b{n % 50}", at(f"2018-01-{n % 28 + 1:02d}")) for n in range(3_000)]
    data_dir = write_tables(
        tmp_path / "tables", checkin=checkins, user_friend=[("unknown", "x")]
    )
    patch_target = "mainstreet.plans.documents.scratch_path"
    monkeypatch.setattr(patch_target, lambda _spark, label: f"{tmp_path}/{label}")
    mismatches_df = restore_from_collections(spark, data_dir).filter(
        "lost_rows + invented_rows > 0"
    )
    assert row_multiset(mismatches_df) == row_multiset([("user_friend", 1, 0)])
    compressed = b"".join(
        path.read_bytes() for path in tmp_path.glob("*/Checkin/part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert decompressed.count(b"\n") == 2 * len(checkins)
    assert len(compressed) < len(decompressed) / 3
