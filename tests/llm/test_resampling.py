"""Tests that importance resampling follows its weights and separates high- from low-quality text."""

import math
from collections import Counter
from itertools import chain, pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from mainstreet.llm import resampling
from mainstreet.llm.queries import read_table
from tests.llm.support import (
    documents,
    reference_row_key,
    edge_case_rows,
    collect_records,
    make_document_rows,
    spark_hash,
)
from tests.support import row_multiset


def test_resampling_favors_high_quality_held_out_documents(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", table)
        for table in ("documents", "labels")
    )
    target_df = resampling.sample_examples(
        docs, labels.filter("quality = 1 AND doc_id % 4 != 0")
    )
    resampled_df = resampling.resample(
        docs, resampling.fit_log_ratios(target_df, docs), 8_650
    )
    held_out_df = resampled_df.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.95
    assert keep_rates[0] < 0.25


def test_weights_are_the_log_ratio_of_target_and_raw_models(spark):
    rows = make_document_rows(["a b a", "c c", "a b"])
    docs, num_buckets = documents(spark, rows), 64
    log_ratios = resampling.fit_log_ratios(
        docs.filter("doc_id = 0"), docs, num_buckets, smoothing=0.5
    )
    counts = [
        np.bincount(
            resampling.features(row[1].encode(), num_buckets), None, num_buckets
        )
        for row in rows
    ]
    assert [count.sum() for count in counts] == [5, 3, 3]
    raw_probs = (sum(counts) + 1) / (11 + num_buckets)
    target_probs = (counts[0] + 32 * raw_probs) / (5 + 32)
    weights = dict(
        resampling.resample(docs, log_ratios, 1)
        .select("doc_id", "log_weight")
        .collect()
    )
    assert weights == pytest.approx(
        {n: c @ np.log(target_probs / raw_probs) for n, c in enumerate(counts)}
    )


def test_small_sample_is_proportional_to_weights(spark):
    log_ratios = np.zeros(1024)
    log_ratios[resampling.features(b"heavy", 1024)] = math.log(3)
    docs = documents(spark, make_document_rows(["heavy", "light"] * 10_000))
    sampled_df = resampling.resample(docs, log_ratios, 1_000).filter("kept")
    assert 700 < sampled_df.filter("text = 'heavy'").count() < 790
    assert row_multiset(sampled_df) == row_multiset(
        resampling.resample(docs.repartition(3), log_ratios, 1_000).filter("kept")
    )


def test_sample_examples_respects_max_examples(spark):
    docs = documents(spark, make_document_rows(["a"] * 20))
    assert (
        resampling.sample_examples(docs, docs.union(docs), max_examples=7).count() == 7
    )


def test_edge_case_rows_are_sampled_without_replacement(odd_docs, no_docs):
    log_ratios = resampling.fit_log_ratios(no_docs, odd_docs)
    rows = collect_records(resampling.resample(odd_docs, log_ratios, 5), "draw", "kept")
    assert sorted(row["draw"] for row in rows) == list(
        range(1, len(edge_case_rows()) + 1)
    )
    assert sum(row["kept"] for row in rows) == 5
    assert [row["log_weight"] for row in rows] == pytest.approx(
        [0] * len(rows), abs=1e-6
    )
    assert resampling.resample(
        no_docs, resampling.fit_log_ratios(no_docs, no_docs), 5
    ).isEmpty()


def test_sample_order_matches_reference_gumbel_top_k(spark):
    texts = [" ".join(words) for words in product("abc", repeat=3)]
    num_buckets = resampling.BUCKETS
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    raw_counts = Counter(chain(*ngrams))
    target_counts = Counter(chain(*ngrams[:4]))

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] / raw_prob + num_buckets)
            / (target_counts.total() + num_buckets)
        )

    def gumbel_score(doc_id):
        bits = (
            spark_hash(*reference_row_key(doc_id, texts[doc_id]), np.int32(0)) % 2**64
            >> 12
        )
        return sum(map(log_ratio, ngrams[doc_id])) - math.log(
            -math.log((bits + 0.5) / 2**52)
        )

    docs = documents(spark, make_document_rows(texts))
    log_ratios = resampling.fit_log_ratios(
        docs.filter("doc_id < 4"), docs, smoothing=1.0
    )
    ranked_rows = resampling.resample(docs, log_ratios, 5).orderBy("draw").collect()
    assert [row.doc_id for row in ranked_rows] == sorted(
        range(len(texts)), key=gumbel_score, reverse=True
    )
