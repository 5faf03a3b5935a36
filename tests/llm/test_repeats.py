"""Tests for the disk queue, suffix sorting and repeated substring removal against brute force."""

import hashlib
import heapq
import os
import random
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstreet.llm import corpus
from mainstreet.llm.queries import repeated_passages
from mainstreet.llm.repeats import ShardingConfig, remove_repeats
from mainstreet.llm.spill import KEY, POSITION, DiskQueue, MemoryBudget
from mainstreet.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    make_document_rows,
    brute_force_remove_repeats,
)
from tests.support import row_multiset


def assert_equals_brute_force(docs, length, sharding=ShardingConfig()):
    rows = collect_records(remove_repeats(docs, length, sharding), "removed")
    assert len(rows) == docs.count()
    actual = [
        (tuple(tuple(span.values()) for span in row["removed"]), row["kept_bytes"])
        for row in rows
    ]
    assert actual == brute_force_remove_repeats([row["text"] for row in rows], length)


def test_disk_queue_is_a_stable_priority_queue():
    rng, queue, heap, num_pushed = (
        random.Random(0),
        DiskQueue(5_000, MemoryBudget(16, 8)),
        [],
        0,
    )
    while num_pushed < 4_000 or heap:
        keys = [
            rng.randint(-20, 20)
            for _ in range(rng.randrange(12) * (num_pushed < 4_000))
        ]
        queue.push(
            np.array(keys, int), np.arange(num_pushed, num_pushed + len(keys)), 0
        )
        for key in keys:
            heapq.heappush(heap, [key, num_pushed])
            num_pushed += 1
        front = queue.peek(rng.randint(1, 6))
        assert len(front) or not heap
        assert front[:, [KEY, POSITION]].tolist() == [
            heapq.heappop(heap) for _ in front
        ]
        queue.drop(len(front))


@settings(max_examples=80, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 4),
    st.sampled_from([1, 2, 7, 300]),
    st.builds(MemoryBudget, st.sampled_from([1, 5, 40]), st.sampled_from([1, 4, 64])),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats, depth, memory):
    text = [*symbols * repeats, 0]
    suffix_array, lcp = sort_suffixes(np.array(text, np.uint16), depth, memory)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def test_suffix_sort_peak_memory_is_under_half_the_output_size():
    half = np.random.default_rng(0).integers(1, 5, 100_000)
    text = np.concatenate([half, half, [0]]).astype(np.uint16)
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(text, 50, MemoryBudget(rows=1024, block=512))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp.nbytes) / 2
    assert (lcp == 50).sum() == len(half) - 49


@pytest.mark.parametrize("length", [1, 13])
def test_short_repeats_in_a_small_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("abé", k=rng.randrange(90))) for _ in range(80)]
    assert_equals_brute_force(
        documents(spark, make_document_rows([*texts, "xyz"])), length
    )


def test_min_length_is_exact_and_repeats_do_not_span_documents(spark):
    first, second, third = (prose(seed, 200) for seed in "abc")
    texts = [
        f"<{first[:200]}>",
        f"[{first[:200]}]",
        f"<{second[:199]}>",
        f"[{second[:199]}]",
    ]
    texts += [
        third[:150],
        third[150:300],
        third[:300],
        "z" * 200,
        "y" * 201,
        "short",
        "short",
    ]
    cleaned_df = remove_repeats(
        documents(spark, make_document_rows(texts)).coalesce(1)
    ).orderBy("doc_id")
    expected = ["<>", "[]", *texts[2:8], "", "short", "short"]
    assert [row.kept_bytes.decode() for row in cleaned_df.collect()] == expected


def test_skewed_shard_key_is_split(spark, hot_key_paths):
    texts = [
        f"{prose(n % 40, 12)} {prose('stock', 6)} {prose(-n, 12)}" for n in range(60)
    ]
    sharding = ShardingConfig(
        shard_bytes=5_000, max_home_bytes=500, memory=MemoryBudget(64, 32)
    )
    assert_equals_brute_force(documents(spark, make_document_rows(texts)), 40, sharding)


def test_longer_anchor_redistributes_boilerplate_without_a_row_per_window(
    spark, monkeypatch
):
    rng = random.Random(0)
    boilerplate = prose("stock", 100)[:120]
    tables = []
    texts = [
        f"{rng.randbytes(75).hex()}{boilerplate}{rng.randbytes(75).hex()}"
        for _ in range(400)
    ]

    def stored_spy(df, name):
        tables.append((name, corpus.stored(df, name)))
        return tables[-1][1]

    monkeypatch.setattr("mainstreet.llm.repeats.stored", stored_spy)
    docs = documents(spark, make_document_rows([*texts, texts[0], texts[1][100:330]]))
    assert_equals_brute_force(
        docs, 200, ShardingConfig(shard_bytes=10_000, max_home_bytes=20_000)
    )
    first_pass_df, second_pass_df = (
        df for name, df in tables if name == "distinct-passages"
    )
    assert max(row_multiset(first_pass_df.select("home")).values()) > 100
    assert second_pass_df.count() < 50


def test_periodic_text_does_not_emit_a_row_per_window(spark, monkeypatch):
    # Synthetic low-quality text: one phrase with varying repeat counts and surrounding context.
    texts = [f"{n}: {'So it is. ' * (60 + n)}({n % 7})" for n in range(60)]
    passage_counts = []

    def stored_spy(df, name):
        table = corpus.stored(df, name)
        passage_counts.extend([table.count()] if name == "passages" else [])
        return table

    monkeypatch.setattr("mainstreet.llm.repeats.stored", stored_spy)
    assert_equals_brute_force(
        documents(spark, make_document_rows(texts)),
        200,
        ShardingConfig(max_home_bytes=5_000),
    )
    assert len(passage_counts) == 3
    assert sum(passage_counts) < sum(map(len, texts)) / 50


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_equals_brute_force(odd_docs, 200)
    assert remove_repeats(no_docs).isEmpty()


def test_sample_digests_match_brute_force(spark, sample_dir, sample_texts):
    results = brute_force_remove_repeats(sample_texts.values(), 200)
    sizes = [len(text.encode()) for text in sample_texts.values()]
    assert row_multiset(repeated_passages(spark, sample_dir)) == row_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (spans, kept_bytes) in zip(sample_texts, sizes, results)
    )
