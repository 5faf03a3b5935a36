"""Tests that posting lists match a plain inverted index while using bounded blocks and fewer bytes."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, length

from mainstreet.jobs import analysis
from mainstreet.operators import word_index
from mainstreet.plans import analysis_sql
from mainstreet.sources.layout import PAGE_ROWS
from mainstreet.sources.store import Store
from tests.support import row_multiset, metric_totals, sql_rows


def reference_index_entries(reviews_df):
    return [
        (word, row.review_id, row.business_id)
        for row in reviews_df.collect()
        for word in set(re.findall(r"[^\W\d_]+", row.review_text or ""))
    ]


@pytest.mark.parametrize("plans", ["spark", "hot_key_paths"])
def test_index_matches_reference_when_businesses_span_blocks(
    spark, awkward_dir, tmp_path, monkeypatch, request, plans
):
    request.getfixturevalue(plans)
    monkeypatch.setattr(word_index, "BLOCK_REVIEWS", 40)
    reviews_df = Store(spark, awkward_dir).read("review")
    index_df = analysis.build_word_index(reviews_df, f"{tmp_path}/index")
    assert index_df.agg(F.max(array_max("numbers"))).first() == (39,)
    expected_entries = reference_index_entries(reviews_df)
    assert row_multiset(word_index.entries(index_df)) == row_multiset(expected_entries)
    expected_counts = sql_rows(awkward_dir, analysis_sql.REVIEW_WORD_INDEX)
    assert row_multiset(word_index.summarize_vocabulary(index_df)) == row_multiset(
        expected_counts
    )
    hits_df = word_index.search(
        index_df, word_index.get_distinct_words(index_df), ["ove"]
    )
    assert row_multiset(hits_df) == row_multiset(
        entry for entry in expected_entries if "ove" in entry[0]
    )


def test_build_posting_lists_shuffles_each_review_once(spark, sample_dir):
    reviews_df = Store(spark, sample_dir).read("review")
    metrics = metric_totals(word_index.build_posting_lists(reviews_df))
    assert metrics["shuffled"] == reviews_df.count()
    assert (
        metrics["shuffled_bytes"]
        < 1.5 * reviews_df.agg(F.sum(length("review_text"))).first()[0]
    )


def test_keyword_search_scans_only_pages_with_matching_words(spark, tmp_path):
    # Generate synthetic reviews that each contain a unique word.
    text_expr = "translate(string(id), '0123456789', 'abcdefghij') || IF(id % 900 = 0, ' glove', '')"
    reviews_df = spark.range(200_000).selectExpr(
        "string(id) AS review_id",
        "string(id % 900) AS business_id",
        f"{text_expr} AS review_text",
    )
    index_df = analysis.build_word_index(reviews_df, f"{tmp_path}/index")
    hits_df = word_index.search(
        index_df, analysis.build_word_list(index_df, f"{tmp_path}/words")
    )
    assert row_multiset(hits_df) == row_multiset(
        ("glove", str(n), "0") for n in range(0, 200_000, 900)
    )
    block_scan_limit = word_index.BLOCK_REVIEWS + 4 * PAGE_ROWS
    assert (
        metric_totals(hits_df)["scanned"] <= 2 * block_scan_limit < index_df.count() / 8
    )
