"""Test that the recursive BPE query matches tiktoken's token ids and round-trips on decode."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstreet.llm import bpe
from mainstreet.llm.queries import token_digests
from tests.llm.support import edge_case_rows, collect_records
from tests.support import row_multiset, make_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_encoders(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Codec(ranks, bpe.Vocabulary(ranks).merges()), reference


def assert_round_trip(codec, reference, texts):
    text_bytes = pa.array([text.encode() for text in texts], pa.binary())
    ids = codec.encode(text_bytes)
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids) == text_bytes


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def both(vocabulary):
    return build_encoders(vocabulary.ranks)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab e'stl \n\t\r \x1c\x85.!12é漢🙂\x00", max_size=40), max_size=20)
)
def test_round_trips_arbitrary_texts(both, texts):
    assert_round_trip(*both, texts)


def test_splits_recent_unicode_letters_and_digits_like_tiktoken(both):
    characters = "\u088f\U00011de0\U000323b0\U00010d4a\U0002ebf0"
    assert_round_trip(
        *both, [f"{char}'s é{char}'t 1{char}'d {char}!" for char in characters]
    )


def test_round_trips_long_words_and_special_tokens(both):
    letters = "".join(random.Random(0).choices("abcdefgh", k=5_000))
    runs = [
        " " + "a" * 20_001,
        "-" * 3_000 + "=" * 777,
        " " * 999 + "x",
        "漢字" * 500,
        "1" * 257,
    ]
    assert_round_trip(*both, [letters, *runs, "<|endoftext|>"])


@pytest.mark.parametrize("seed", range(4))
def test_supports_arbitrary_merge_rank_order(seed, monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW_BYTES", 8)
    rng = random.Random(seed)
    words = ["".join(rng.choices("ab", k=rng.randint(2, 60))) for _ in range(30)]
    tokens = dict.fromkeys(word[: rng.randint(2, 5)].encode() for word in words)
    assert_round_trip(
        *build_encoders(
            BYTE_RANKS | {token: 256 + n for n, token in enumerate(tokens)}
        ),
        words,
    )


def test_vocabulary_requires_all_256_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, vocabulary, both):
    rows = collect_records(
        bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary), "ids"
    )
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert row["ids"] == both[1].encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert bpe.encode_and_decode(no_docs, vocabulary).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    rows = [(1, [195]), (2, None), (3, [97, 999]), (4, [None]), (5, [-1]), (6, [])]
    decoded_df = bpe.decode(
        make_df(spark, "n int, ids array<long>", rows), bpe.Vocabulary(BYTE_RANKS)
    )
    expected = {1: b"\xc3", 2: b"", 3: None, 4: None, 5: None, 6: b""}
    assert dict(decoded_df.select("n", "decoded").collect()) == expected


def test_sample_token_digests_match_tiktoken(spark, sample_dir, sample_texts, both):
    def compute_digests(text):
        ids = both[1].encode_ordinary(text)
        hash_inputs = (" ".join(map(str, ids)), text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert row_multiset(token_digests(spark, sample_dir)) == row_multiset(expected)
