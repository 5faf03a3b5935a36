"""Tests for spelling variants against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mainstreet.llm import edit_filter, queries, spelling
from tests.llm.support import documents, edge_case_rows, make_document_rows
from tests.support import row_multiset, make_df

VOCABULARY_SCHEMA = "word string, n long"


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    first_mismatch = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return longer[:first_mismatch] + longer[first_mismatch + 1 :] == shorter


def brute_force_spelling_groups(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts.get(form, 0) >= 10 * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, count, len(neighbors[word]), counts.get(
            forms.get(word)
        )


def reference_word_counts(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    return {
        word: count for word, count in counts.items() if len(word) >= 7 and count >= 2
    }


def make_dense_vocabulary():
    rng = random.Random(0)
    words = {"".join(rng.choices("abé😀", k=rng.randint(0, 6))) for _ in range(900)}
    words |= {"a" * length for length in range(62, 68)}
    return {
        word: rng.choice([1, 1, 9, 10, 100, 1000, 10**18]) for word in sorted(words)
    }


@pytest.mark.parametrize(
    "settings",
    [{}, {"bits_per_word": 1}, {"filter_bytes": 2_000}],
    ids=["one broadcast", "filters that pass everything", "several broadcasts"],
)
def test_groups_match_brute_force(spark, settings):
    counts = make_dense_vocabulary()
    result_df = spelling.group_variants(
        make_df(spark, VOCABULARY_SCHEMA, counts.items()), **settings
    )
    assert row_multiset(result_df) == row_multiset(brute_force_spelling_groups(counts))


def test_variant_chains_resolve_to_root_and_ties_break_by_code_point(
    spark, hot_key_paths
):
    chain = {"x" * 7 + "y" * step: 10**step for step in range(7)}
    tied = {"tie_": 2, "tie￮": 20, "tie😀": 20, "almost": 2, "almosts": 19}
    rows = spelling.group_variants(
        make_df(spark, VOCABULARY_SCHEMA, (chain | tied).items())
    ).collect()
    assert {row.root for row in rows if row.word in chain} == {"xxxxxxxyyyyyy"}
    assert [row[:2] for row in rows if row.word in tied and row.form] == [
        ("tie_", "tie￮")
    ]


def test_hash_collisions_do_not_merge_distinct_words(spark):
    # Two complementary Thue-Morse words have the same polynomial hash modulo 2^64, in any odd base.
    word, complement = (
        "".join(pair[n.bit_count() % 2] for n in range(2048)) for pair in ("ab", "ba")
    )
    assert (
        len(set(edit_filter.WordBatch(pa.array([word, complement])).keys().hashes)) == 1
    )
    counts = {word: 2, complement: 2, f"{word}c": 50, f"{complement}d": 70}
    result_df = spelling.group_variants(
        make_df(spark, VOCABULARY_SCHEMA, counts.items())
    )
    assert row_multiset(result_df) == row_multiset(brute_force_spelling_groups(counts))


def test_bloom_filters_have_few_false_positives():
    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(alphabet, k=rng.randint(9, 12))) for _ in range(5_000)]
    batch = edit_filter.WordBatch(pa.array(words))
    layout = edit_filter.Layout.of(Counter(map(len, words)), spelling.BITS_PER_WORD)
    (blocks,) = layout.slices(spelling.FILTER_BYTES)
    lanes = np.zeros((len(blocks), edit_filter.LANES), np.int64)
    masks = np.column_stack(edit_filter.lane_masks(batch.keys()))
    np.bitwise_or.at(lanes, layout.blocks_of(batch.keys()), masks)
    bloom_filter = edit_filter.FilterSlice(layout, blocks, lanes.view(np.uint64))
    assert len(bloom_filter.positives(batch.keys())) == len(words)
    edits = batch.likely_edits(np.array([*map(ord, alphabet)], np.uint64), bloom_filter)
    assert sum(len(candidates.rows) for candidates in edits) < len(words) / 20


def test_edge_case_documents_are_not_truncated(odd_docs):
    long_word_rows = make_document_rows(
        ["A" * 70_000, *["a" * 69_999] * 20, "ÉCLAIRES×2 Éclaires× éclaires×"]
    )
    docs = odd_docs.unionByName(documents(odd_docs.sparkSession, long_word_rows), True)
    counts = reference_word_counts(row[1] for row in edge_case_rows() + long_word_rows)
    vocabulary = spelling.count_words(spelling.extract_words(docs))
    assert row_multiset(vocabulary) == row_multiset(counts.items())
    assert counts["Éclaires×"] == 2
    assert row_multiset(spelling.group_variants(vocabulary)) == row_multiset(
        brute_force_spelling_groups(counts)
    )


def test_handles_edge_case_vocabulary_rows(spark):
    rows = [
        ("colour", 1),
        ("colour", 1),
        ("color", 20),
        (None, 5),
        ("colours", None),
        ("olor", 0),
    ]
    vocabulary = make_df(spark, VOCABULARY_SCHEMA, rows).selectExpr(
        "*", "1 AS hash", "2 AS root"
    )
    assert row_multiset(spelling.group_variants(vocabulary)) == row_multiset(
        [("colour", "color", "color", 2, 1, 20), ("color", None, "color", 20, 1, None)]
    )
    with pytest.raises(ValueError, match="circle"):
        spelling.group_variants(vocabulary, dominance=1)


def test_empty_input_returns_no_words(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.spelling_variants(spark, str(tmp_path)).collect() == []
