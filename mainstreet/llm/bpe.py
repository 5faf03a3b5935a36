"""Byte-level BPE encoding and decoding as DuckDB queries inside each Spark partition.

A word is a table of token-position rows. A recursive query joins adjacent tokens to the merge table
and merges each word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an
ordered aggregation. Each distinct word in a partition is encoded once, and nothing is shuffled.
"""

import base64
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from mainstreet.frames import repartition_if_small
from mainstreet.llm.batches import compute_offsets, split_batches
from mainstreet.llm.corpus import private_name, text_bytes

# Pre-tokenization regex that splits text into words for the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
REMEMBERED_WORDS = 500_000
TEXT_BYTES_AT_ONCE = 2 << 20
# Each merge takes one recursion step, so longer words use overlapping windows of this size.
WINDOW_BYTES = 256
ROWS_PER_QUERY = 1 << 18
_ID_BYTES = 4
_WORDS = regex.compile(SPLIT_PATTERN)

# Each row is a token spanning bytes [start, stop) of its word. The right-hand row of a merged pair
# holds the merged token, because it already has the correct next_token.
CONTRACT_PAIRS = """
WITH RECURSIVE state(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM single_bytes
    UNION ALL
    SELECT s.word,
           if(s.start = best.middle, best.start, s.start),
           s.stop,
           if(s.start = best.middle, best.merged, s.token),
           if(s.stop = best.start, best.merged, s.next_token),
           best.word IS NULL
    FROM state AS s
    LEFT JOIN (
        SELECT word,
               min(merged) AS merged,
               arg_min(start, priority + start) AS start,
               arg_min(stop, priority + start) AS middle
        FROM state JOIN merges USING (token, next_token)
        GROUP BY word
    ) AS best ON s.word = best.word
    WHERE NOT s.settled AND s.start IS DISTINCT FROM best.start
)
SELECT word, token FROM state WHERE settled ORDER BY word, start
"""

# Bytes are hex-encoded because string_agg does not support blobs.
JOIN_TOKENS = """
SELECT place // 2048 AS part, unhex(string_agg(hex, '' ORDER BY place)) AS bytes
FROM token_rows JOIN tokens USING (token)
GROUP BY part
ORDER BY part
"""


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of tokens to ranks, which are also their ids. Every single byte must be a token."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        content = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        ).read_bytes()
        entries = map(bytes.split, filter(None, content.splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merges(self) -> np.ndarray:
        """Return the merge table as rows of (left id, right id, merged id)."""
        ranks = self.ranks
        merge_rules = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return np.array(merge_rules, np.int32).reshape(-1, 3)


@cache
def _get_unicode_substitutes() -> dict[str, str]:
    """Map each letter or digit missing from tiktoken's Unicode tables to a placeholder symbol."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    pattern = r"[\p{L}\p{N}]"
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matched = "".join(regex.findall(f"{pattern}+", all_chars))
    return dict.fromkeys(
        set(matched).difference(probe.decode(probe.encode_ordinary(matched))), "#"
    )


def _pretokenize(text: str) -> list[str]:
    """Split ``text`` into words as tiktoken does, even if ``regex`` has newer Unicode tables."""
    if text.isascii() or (substitutes := _get_unicode_substitutes()).keys().isdisjoint(
        text
    ):
        return _WORDS.findall(text)
    masked = "".join(map(substitutes.get, text, text))
    return [text[match.start() : match.end()] for match in _WORDS.finditer(masked)]


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where a space follows visible ASCII. No word crosses these."""
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (values[:-1] > 32) & (values[:-1] < 127) & (values[1:] == 32)
    return is_boundary


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _split_and_dictionary_encode(
    data: bytes, is_boundary: np.ndarray, offsets: np.ndarray, item_bytes: int = 1
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at boundaries and ``offsets``; return the runs and the run index of each offset."""
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return _to_binary_array(
        data, item_bytes * splits
    ).dictionary_encode(), splits.searchsorted(offsets)


class Codec:
    """Per-task BPE codec with an in-process vocabulary database and a cache of encoded words."""

    def __init__(self, ranks: dict[bytes, int], merges: np.ndarray):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Unknown ids have length 0. The last entry is a sentinel for all ids above the maximum.
        self._lengths = np.zeros(max(ranks.values()) + 2, np.int64)
        self._lengths[list(ranks.values())] = list(map(len, ranks))
        self._starts_word = np.zeros(len(self._lengths), bool)
        self._starts_word[list(ranks.values())] = [token[:1] < b"0" for token in ranks]
        self._known: dict[bytes, bytes] = {}
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        tables = {
            "merges": {
                **dict(zip(("token", "next_token", "merged"), merges.T)),
                "priority": merges[:, 2].astype(np.int64) << 32,
            },
            "tokens": {
                "token": pa.array(ranks.values(), pa.int32()),
                "hex": [token.hex() for token in ranks],
            },
        }
        for name, columns in tables.items():
            self._database.from_arrow(pa.table(columns)).create(name)

    def close(self) -> None:
        """Close the DuckDB connection."""
        self._database.close()

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self._database.register(name, pa.table(columns))
        return self._database.sql(sql).to_arrow_table()

    def _contract(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Apply BPE merges to each non-empty word and yield its packed token ids."""
        word_batch = pa.record_batch({"word": pa.array(words, pa.large_binary())})
        for chunk in split_batches([word_batch], "word", ROWS_PER_QUERY):
            chunk_words = chunk["word"].to_numpy(zero_copy_only=False)
            offsets = compute_offsets(chunk_words)
            word_idx = np.repeat(
                np.arange(len(chunk_words), dtype=np.int32), np.diff(offsets)
            )
            token = self._byte_tokens[np.frombuffer(b"".join(chunk_words), np.uint8)]
            next_token = np.roll(token, -1)
            next_token[offsets[1:] - 1] = -1
            start = (np.arange(len(word_idx)) - offsets[word_idx]).astype(np.int32)
            columns = {
                "word": word_idx,
                "start": start,
                "token": token,
                "next_token": next_token,
            }
            merged = self._query(CONTRACT_PAIRS, "single_bytes", **columns)
            tokens = merged["token"].to_numpy().tobytes()
            splits = np.searchsorted(
                merged["word"].to_numpy(), np.arange(len(chunk_words) + 1)
            )
            yield from (
                tokens[low:high]
                for low, high in pairwise((_ID_BYTES * splits).tolist())
            )

    def _contract_long(self, word: bytes) -> bytes:
        """Apply BPE merges to a word of any length in linear time, using overlapping windows.

        A token sequence is a text's encoding if and only if each adjacent pair is the encoding of
        its own bytes. Overlapping windows can therefore be spliced at any token they share at the
        same offset. If they share none, the later window is re-encoded from an earlier token.
        """
        stride = WINDOW_BYTES // 2
        starts = range(0, len(word) - stride, stride)
        windows = list({word[start : start + WINDOW_BYTES] for start in starts})
        window_cache = dict(zip(windows, self._contract(windows)))
        by_offset: dict[int, int] = {}
        for start in starts:
            stop, backoff = start + WINDOW_BYTES, 1
            while True:
                if (window := word[start:stop]) not in window_cache:
                    (window_cache[window],) = self._contract([window])
                tokens = np.frombuffer(window_cache[window], np.int32)
                offsets = (
                    start + np.cumsum(self._lengths[tokens]) - self._lengths[tokens]
                )
                entries = list(zip(offsets.tolist(), tokens.tolist()))
                shared = (
                    offset
                    for offset, token in entries
                    if by_offset.get(offset) == token
                )
                if (splice_offset := next(shared, None) if start else 0) is not None:
                    break
                start, backoff = max(start - backoff, 0), 2 * backoff
                while start not in by_offset:
                    start -= 1
            while by_offset and next(reversed(by_offset)) >= splice_offset:
                by_offset.popitem()
            by_offset.update(entry for entry in entries if entry[0] >= splice_offset)
        return np.fromiter(by_offset.values(), np.int32).tobytes()

    def _learn_words(self, words: set[bytes]) -> None:
        short_words = []
        for word in words:
            if word in self._ranks:
                self._known[word] = np.int32(self._ranks[word]).tobytes()
            elif len(word) > WINDOW_BYTES:
                self._known[word] = self._contract_long(word)
            else:
                short_words.append(word)
        self._known.update(zip(short_words, self._contract(short_words)))

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        parts = runs.to_numpy(zero_copy_only=False)
        data = b"".join(parts)
        offsets = compute_offsets(parts)
        # Pre-tokenize adjacent runs in one call when a word boundary separates them.
        spans = pairwise(offsets[~_find_word_boundaries(data)[offsets]].tolist())
        matches = chain.from_iterable(
            _pretokenize(data[low:high].decode()) for low, high in spans
        )
        words = list(map(str.encode, matches))
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        self._learn_words(set(words).difference(self._known))
        packed = list(map(self._known.__getitem__, words))
        starts = (
            compute_offsets(packed)[compute_offsets(words).searchsorted(offsets)]
            // _ID_BYTES
        )
        ids = np.frombuffer(b"".join(packed), np.int32)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text to token ids, deduplicating runs between word boundaries first."""
        parts = [text.decode(errors="replace").encode() for text in texts.to_pylist()]
        data = b"".join(parts)
        offsets = compute_offsets(parts)
        runs, run_offsets = _split_and_dictionary_encode(
            data, _find_word_boundaries(data), offsets
        )
        ids = self._encode_runs(runs.dictionary).take(runs.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(run_offsets), ids.values)

    def _decode_runs(self, runs: pa.Array) -> pa.Array:
        parts = runs.to_numpy(zero_copy_only=False)
        tokens = np.frombuffer(b"".join(parts), np.int32)
        offsets = compute_offsets(parts) // _ID_BYTES
        positions = np.arange(len(tokens), dtype=np.int32)
        joined = self._query(JOIN_TOKENS, "token_rows", place=positions, token=tokens)
        lengths = np.where(tokens < 0, 0, self._lengths.take(tokens, mode="clip"))
        splits = np.append(0, lengths.cumsum())[offsets]
        decoded = _to_binary_array(b"".join(joined["bytes"].to_pylist()), splits).cast(
            pa.binary()
        )
        return pc.if_else(np.minimum.reduceat(lengths, offsets[:-1]) > 0, decoded, None)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id.

        The ids are split into runs before each word-initial token; duplicate runs are decoded once.
        """
        tokens = ids.flatten().fill_null(-1).to_numpy()
        is_boundary = np.append(self._starts_word.take(tokens, mode="clip"), True)
        is_boundary[::WINDOW_BYTES] = True
        offsets = ids.offsets.to_numpy()
        runs, run_offsets = _split_and_dictionary_encode(
            tokens.tobytes(), is_boundary, offsets - offsets[0], _ID_BYTES
        )
        decoded = self._decode_runs(runs.dictionary).take(runs.indices)
        by_text = pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), decoded)
        return pc.binary_join(by_text, b"")

    def encode_and_decode(self, texts: pa.Array) -> pa.Array:
        """Return a struct of each text's token ``ids`` and round-tripped ``decoded`` bytes."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _make_codec_udf(
    rows: DataFrame, vocabulary: Vocabulary, method: Callable, return_type: str
):
    """Build an Arrow UDF that applies ``method``. The broadcast size scales with the vocabulary."""
    sc = rows.sparkSession.sparkContext
    broadcast_tables = sc.broadcast((vocabulary.ranks, vocabulary.merges()))

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Codec(*broadcast_tables.value)) as codec:
            batches = (pa.record_batch({"given": column}) for column in columns)
            for chunk in split_batches(batches, "given", TEXT_BYTES_AT_ONCE):
                yield method(codec, chunk["given"])

    return arrow_udf(apply, return_type)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column matching tiktoken without special tokens. Empty texts have no ids."""
    ids = _make_codec_udf(docs, vocabulary, Codec.encode, "array<int>")(text_bytes())
    return repartition_if_small(docs).withColumn("ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may contain partial characters.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ids = coalesce(col("ids").try_cast("array<int>"), array())
    decoded = _make_codec_udf(encoded, vocabulary, Codec.decode, "binary")(ids)
    return repartition_if_small(encoded).withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass, for round-trip validation of the ids."""
    return_type = "ids array<int>, decoded binary"
    temp_col = private_name("both")
    result = _make_codec_udf(docs, vocabulary, Codec.encode_and_decode, return_type)(
        text_bytes()
    )
    cols = {name: col(temp_col)[name] for name in ("ids", "decoded")}
    return (
        repartition_if_small(docs)
        .withColumn(temp_col, result)
        .withColumns(cols)
        .drop(temp_col)
    )
