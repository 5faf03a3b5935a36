"""Tests for exact text statistics and quality thresholds per language and source."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from mainstreet.llm import quality_rules
from mainstreet.llm.quality_rules import COUNT_COLUMNS, apply_rules
from mainstreet.llm.queries import document_quality
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    collect_records,
    make_document_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, get_executed_plan


def reference_text_stats(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(5)}
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_base_rules_on_edge_case_and_random_texts(spark, no_docs):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé#  \n\r", k=rng.randrange(150))) for _ in range(200)
    ]
    unique_words = [f"w{n}" for n in range(41)]
    texts += [" ".join([*"abcde", *unique_words[:size], *"abcde"]) for size in (39, 40)]
    texts += [" ".join(unique_words[:size]) for size in (9, 10)]
    input_rows = make_document_rows(texts) + edge_case_rows()
    rows = collect_records(
        apply_rules(with_clashing_columns(documents(spark, input_rows))), "kept"
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        counts = reference_text_stats(row["text"] or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0]
        )
        assert row["kept"] == (not row["base_failed"] and not row["broken_rules"])
    assert apply_rules(no_docs).isEmpty()
    assert "Python" not in get_executed_plan(quality_rules.measure(no_docs))


def test_same_text_passes_in_one_source_and_fails_in_another(spark, hot_key_paths):
    def make_code_text(seed):
        return prose(seed).replace(" ", "& ", 40)

    rows = make_document_rows(map(prose, range(300)), source="books", first_id=100)
    rows += make_document_rows(
        map(make_code_text, range(60)), source="code", first_id=1000
    )
    groups = [("en", "code"), ("en", "books"), ("en", "too small"), (None, None)]
    rows += [(n, make_code_text("same"), *group, 0) for n, group in enumerate(groups)]
    result_df = apply_rules(documents(spark, rows))
    violations = dict(
        result_df.filter("NOT kept").select("doc_id", "broken_rules").collect()
    )
    assert violations == dict.fromkeys([1, 2, 3], ["symbols", "non_letters"])


def test_sketches_merge_exactly_and_give_quantiles_within_a_bin(spark):
    texts = [prose(n, 20) for n in range(401)]
    metrics_df = quality_rules.measure(documents(spark, make_document_rows(texts)))
    partial_sketches = [
        quality_rules.build_sketch(metrics_df.filter(f"key.id % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged = quality_rules.merge_sketches(*partial_sketches)
    assert row_multiset(merged) == row_multiset(quality_rules.build_sketch(metrics_df))
    bounds = (
        quality_rules.compute_quantile_ranges(merged)
        .filter("rule = 'word_length'")
        .first()
    )
    exact = np.quantile(
        [(len(text) - 18) / 20 for text in texts], quality_rules.BASELINE_QUANTILES
    )
    bin_midpoints = [bounds.lower * 1.01, bounds.upper / 1.01]
    assert bin_midpoints == pytest.approx(exact, rel=0.01)


def reference_symbol_limits(rows):
    """Compute the maximum allowed symbol ratio per language and source without Spark."""

    def get_bins(keys):
        counts = [
            reference_text_stats(row[1])
            for row in rows
            if row[2 : 2 + len(keys)] == keys
        ]
        return [
            math.ceil(math.log((stats[2] + 1) / stats[0], 1.02)) for stats in counts
        ]

    def get_smoothed_bins(keys):
        prior = (
            np.quantile(get_smoothed_bins(keys[:-1]), (np.arange(50) + 0.5) / 50)
            if keys
            else []
        )
        return [*get_bins(keys), *prior]

    groups = {row[2:4] for row in rows}
    edges = {
        keys: np.quantile(get_smoothed_bins(keys), [0.2, 0.8]) - [1, 0]
        for keys in groups
    }
    return {keys: 5 * 1.02**high - 4 * 1.02**low for keys, (low, high) in edges.items()}


def test_results_match_reference_and_limits_vary_smoothly_with_group_size(spark):
    def make_text_with_symbols(count):
        return prose(count, 100).replace(" ", "& ", count)

    rows = make_document_rows([prose(n, 60 + n) for n in range(300)], source="books")
    for size in (3, 20, 49, 50):
        texts = [make_text_with_symbols(n % 7) for n in range(size - 3)] + [
            *map(make_text_with_symbols, (9, 17, 60))
        ]
        rows += make_document_rows(texts, source=str(size), first_id=1_000 * size)
    rows += make_document_rows(
        map(make_text_with_symbols, range(40)), lang="fr", first_id=-100
    )
    limits = reference_symbol_limits(rows)
    assert limits["en", "3"] < limits["en", "20"] < limits["en", "49"]
    assert limits["en", "49"] == pytest.approx(limits["en", "50"], rel=0.05)
    counts = [reference_text_stats(row[1]) for row in rows]
    expected = [
        (row[0], (stats[2] - 1) / stats[0] <= limits[row[2:4]])
        for row, stats in zip(rows, counts)
    ]
    result_df = apply_rules(documents(spark, rows), quality_rules.RULES[1:2])
    assert row_multiset(result_df.select("doc_id", "kept")) == row_multiset(expected)


def test_rejects_low_quality_and_keeps_high_quality_documents(
    spark, sample_dir, sample_quality
):
    rows = document_quality(spark, sample_dir).collect()
    high_quality_kept = [
        row.kept
        for row in rows
        if sample_quality.get(row.doc_id) and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if sample_quality.get(row.doc_id) == 0]
    assert np.mean(high_quality_kept) > 0.98
    assert np.mean(low_quality_kept) < 0.1
