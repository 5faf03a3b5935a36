"""Tests for token counts against the tokenizer libraries, and for reuse of cached counts."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from mainstreet.llm import queries, token_counts
from mainstreet.llm.token_counts import TokenCache, Tokenizer, count_tokens
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    collect_records,
    make_document_rows,
)
from tests.support import row_multiset, get_file_mtimes, get_executed_plan

MODELS = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
SPELLINGS = [
    "a b",
    "a▁b",
    "a  b",
    " a b ",
    "▁▁",
    "  ",
    "A B",
    "<s>a</s>",
    "a<|endoftext|>b",
]
# Protobuf fields that override a model's normaliser settings when appended to the model file.
NORMALISERS = {
    "as given": b"",
    "no leading space": b"\x1a\x02\x18\x00",
    "single spaces": b"\x1a\x02\x20\x01",
}


def model_path(name=MODELS[0]):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_counter(name=MODELS[0]):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=model_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(model_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCache(spark, f"{tmp_path}/cache", Tokenizer.load())


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_counts_match_tokenizer_library(spark, odd_docs, tmp_path, name):
    docs = odd_docs.selectExpr("*", "'old' AS n_tokens", "'kept' AS content")
    cache = TokenCache(spark, str(tmp_path), Tokenizer.load(model_path(name)))
    reference_count = reference_token_counter(name)
    rows = collect_records(count_tokens(docs, cache))
    assert row_multiset(
        (row["doc_id"], row["n_tokens"], row["content"]) for row in rows
    ) == row_multiset(
        (row[0], reference_count(row[1]), "kept") for row in edge_case_rows()
    )
    variant_counts_df = count_tokens(
        documents(spark, make_document_rows(SPELLINGS)), cache
    ).select("text", "n_tokens")
    assert row_multiset(variant_counts_df) == row_multiset(
        (text, reference_count(text)) for text in SPELLINGS
    )


@pytest.mark.parametrize("plans", ["spark", "hot_key_paths"])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, cache, request, plans
):
    request.getfixturevalue(plans)
    first_batch = [*map(prose, range(40)), *["copied"] * 300, None, ""]
    reference_count = reference_token_counter()
    assert (
        count_tokens(documents(spark, make_document_rows(first_batch)), cache)
        .filter("was_cached")
        .isEmpty()
    )
    assert cache.table.read().count() == 42

    second_batch = [*first_batch, "new text", "new▁text", "newer"]
    counts_df = count_tokens(documents(spark, make_document_rows(second_batch)), cache)
    assert row_multiset(
        counts_df.select("text", "n_tokens", "was_cached")
    ) == row_multiset(
        (text, reference_count(text), text in first_batch) for text in second_batch
    )
    assert cache.table.read_batch(cache.table.batches()[-1]).count() == 2

    mtimes_before = get_file_mtimes(cache.table.path)
    rerun_df = count_tokens(documents(spark, make_document_rows(second_batch)), cache)
    assert rerun_df.filter("was_cached").count() == len(second_batch)
    assert "Arrow" not in get_executed_plan(rerun_df)
    assert get_file_mtimes(cache.table.path) == mtimes_before


def test_cache_hit_returns_one_row_despite_duplicate_entries(spark, cache):
    docs = documents(spark, make_document_rows(["known"]))
    digests_df = docs.select(cache.tokenizer.content_digest().alias("content"))
    for _ in range(2):
        cache.add(digests_df.selectExpr("content", "999L AS n_tokens"))
    assert count_tokens(docs, cache).select("n_tokens").collect() == [(999,)]


def test_modified_tokenizer_misses_cache_and_never_truncates(spark, tmp_path):
    modified_tokenizer = tokenizers.Tokenizer.from_file(model_path(MODELS[1]))
    modified_tokenizer.enable_truncation(3)
    modified_tokenizer.enable_padding(length=5_000)
    modified_tokenizer.save(f"{tmp_path}/changed.json")
    docs = documents(spark, make_document_rows([prose(1)]))
    for path in (model_path(MODELS[1]), f"{tmp_path}/changed.json"):
        counts_df = count_tokens(
            docs, TokenCache(spark, f"{tmp_path}/cache", Tokenizer.load(path))
        )
        expected = (reference_token_counter(MODELS[1])(prose(1)), False)
        assert counts_df.select("n_tokens", "was_cached").collect() == [expected]


def test_text_normalisation_follows_each_tokenizer():
    rewrites = [dict(Tokenizer.load(model_path(name)).rewrites) for name in MODELS]
    assert rewrites == [{"▁": " "}, {}, {" {2,}": " "}]
    with pytest.raises(ValueError, match="none of"):
        Tokenizer.load(model_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("normaliser", NORMALISERS)
def test_chunking_long_texts_preserves_token_counts(monkeypatch, normaliser):
    rng, encoded_chunks = random.Random(0), []
    fragments = [*"   ▁\t\n\xa0\x00é漢🙂.1", "the", "ing", "<s>", "\u0301"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    model = Path(model_path()).read_bytes() + NORMALISERS[normaliser]
    encoder = token_counts._SentencePieceEncoder(model)
    encode = encoder._processor.encode
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 3)
    assert encoder.count(texts) == [len(encode(text)) for text in texts]

    def encode_spy(text):
        encoded_chunks.append(text)
        return encode(text)

    long_text = prose("long", 5_000)
    monkeypatch.setattr(encoder._processor, "encode", encode_spy)
    assert encoder.count([long_text]) == [len(encode(long_text))]
    assert (max(map(len, encoded_chunks)) < 100) == (normaliser != "no leading space")


def test_empty_input_does_not_write_to_cache(no_docs, cache):
    assert count_tokens(no_docs, cache).collect() == []
    assert cache.table.batches() == []


def test_query_counts_tokens_for_every_document(spark, sample_dir, sample_texts):
    reference_count = reference_token_counter()
    counts = {
        doc_id: (len(text.encode()), reference_count(text))
        for doc_id, text in sample_texts.items()
    }
    expected = [
        (doc_id, size, num_tokens, num_tokens > 4096)
        for doc_id, (size, num_tokens) in counts.items()
    ]
    assert row_multiset(
        queries.document_token_counts(spark, sample_dir)
    ) == row_multiset(expected)
    assert {row[3] for row in expected} == {False, True}
