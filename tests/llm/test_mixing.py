"""Tests for weighted source targets and the systematic sampling that meets them."""

from collections import defaultdict

import numpy as np
import pytest

from mainstreet.llm.mixing import cyclic_weights, explode_copies, plan_mix
from mainstreet.llm.queries import plan_standard_mix
from tests.llm.support import (
    documents,
    reference_row_key,
    edge_case_rows,
    prose,
    collect_records,
    make_document_rows,
    spark_hash,
)
from tests.support import row_multiset, make_df, session_settings


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    return groups


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = [None, "a", "B", "é", "", "a"]
    docs = documents(spark, [(1, "", "en", source, 0) for source in sources])
    weights = dict(cyclic_weights(docs, (5, 2, 1)).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "é": 5, None: 2}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    word_counts = {"a": 10, "b": 150, "c": 400, None: 405}
    rows = [
        (n, prose(n, size), "en", source, 0)
        for n, (source, size) in enumerate(word_counts.items())
    ]
    targets = dict(
        plan_standard_mix(documents(spark, rows)).select("source", "target").collect()
    )
    # With a budget of 1447.5 words, a is capped first; b and the null source only reach their caps with its excess.
    assert targets == pytest.approx({"a": 20, "b": 300, "c": 317.5, None: 810})


def test_each_source_meets_its_target_within_one_document(spark, hot_key_paths):
    texts = [prose(n, 1 + n * 37 % 200) for n in range(600)]
    rows = make_document_rows(texts, source="hot") + make_document_rows(
        texts[:150], source="rare", first_id=1000
    )
    docs = documents(
        spark, rows + make_document_rows(texts[:5], source="unlisted", first_id=2000)
    )
    weights = make_df(spark, "source string, weight int", [("hot", 1), ("rare", 1)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_df = plan_mix(docs, weights, share=0.6)
    groups = group_by_source(collect_records(plan_df))
    assert {name: {row["copies"] for row in rows} for name, rows in groups.items()} == {
        "hot": {0, 1},
        "rare": {1, 2},
        "unlisted": {0},
    }
    for rows in groups.values():
        target = rows[0]["target"]
        size = rows[0]["source_size"]
        assert abs(sum(row["size"] * row["copies"] for row in rows) - target) <= 200
        assert abs(sum(row["copies"] for row in rows) - target / size * len(rows)) < 1
    assert row_multiset(plan_df) == row_multiset(
        plan_mix(docs.repartition(5), weights, share=0.6)
    )
    exploded = row_multiset(explode_copies(plan_df).select("doc_id", "copy"))
    assert exploded == row_multiset(
        (row.doc_id, n) for row in plan_df.collect() for n in range(row.copies)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_records(plan_standard_mix(odd_docs), "size", "copies", "target")
    assert len(rows) == len(edge_case_rows())
    for group in group_by_source(rows).values():
        for row in group:
            assert row["size"] == len((row["text"] or "").encode().split())
            assert row["source_size"] == sum(other["size"] for other in group)
            assert 0 <= row["copies"] <= (2 if row["size"] else 0)
    null_text_plan_df = plan_standard_mix(odd_docs.filter("text IS NULL"))
    assert row_multiset(null_text_plan_df.select("target", "copies")) == {(0.0, 0): 2}
    assert explode_copies(plan_standard_mix(no_docs)).isEmpty()


def test_copy_counts_match_reference_systematic_sampling(spark):
    texts = [prose(n, 1 + n % 5) for n in range(30)]
    rows = make_document_rows(texts, source="a") + make_document_rows(
        texts, source="b", first_id=100
    )
    weights = make_df(spark, "source string, weight double", [("a", 11.0), ("b", 5.0)])

    def sort_key(row):
        return len(row[1].split()), spark_hash(
            *reference_row_key(row[0], row[1], row[3]), np.int32(0)
        )

    expected = []
    for source, sampling_rate in (("a", 11 / 8), ("b", 5 / 8)):
        offset = spark_hash(source, np.int32(0)) % 2**24 / 2**24
        for row in sorted((row for row in rows if row[3] == source), key=sort_key):
            expected.append((row[0], int(offset + sampling_rate) - int(offset)))
            offset += sampling_rate
    plan_df = plan_mix(documents(spark, rows), weights)
    assert row_multiset(plan_df.select("doc_id", "copies")) == row_multiset(expected)
