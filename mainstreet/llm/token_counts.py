"""Cached token counting, so each text is encoded only once per tokenizer across corpora.

The cache is a table of ``(tokenizer, content, n_tokens)``. ``tokenizer`` is a digest of the model
file and library version, and ``content`` is the SHA-256 of the normalised text. Each run joins its
digests to the cache, encodes one text per missing digest, and appends the counts. Cached texts are
never sent to Python workers.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, replace, sha2, unhex
from pyspark.sql.types import BinaryType

from mainstreet.jobs.compaction import limit_batches
from mainstreet.llm.batches import split_batches
from mainstreet.llm.corpus import private_name, stored, text_or_empty
from mainstreet.operators import bloom
from mainstreet.operators.skew import SkewedSide, avg_rows_per_partition
from mainstreet.schema import BIGINT, TEXT, columns
from mainstreet.sources.store import Table

DEFAULT_MODEL = "piece_bpe_32k.model"
CACHE_ENTRIES = columns(tokenizer=TEXT, content=BinaryType(), n_tokens=BIGINT)
TEXT_BYTES_AT_ONCE = 1 << 18
# SentencePiece uses tens of bytes of memory per character, so longer texts are encoded in chunks.
CHUNK_CHARS = 1 << 13

# Normalisation rules that some tokenizers apply: collapse spaces and replace the space marker.
_REWRITES = ((" {2,}", " "), ("▁", " "))
# A rewrite is enabled only if it preserves the tokenizer's normalised text and counts for these.
_PROBES = ("  a  b   c \t  d\n  e  ", "▁a▁▁b ▁ c▁", "  ", "▁")
_GAP = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def _split_at_spaces(text: str) -> Iterator[str]:
    """Split at the first single space after every ``CHUNK_CHARS`` characters, dropping the space."""
    start = 0
    while separator := _GAP.search(text, start + CHUNK_CHARS):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


class _SentencePieceEncoder:
    """Encoder for ``.model`` files. Long texts are split only where tokenization is unaffected."""

    def __init__(self, model: bytes):
        self.library = f"sentencepiece {sentencepiece.__version__}"
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)

    @cached_property
    def _parts_words(self) -> bool:
        """Whether neither tokens nor score rounding errors can cross word boundaries."""
        model = self._processor
        ids = list(range(self._processor.vocab_size()))
        return (
            not model.is_unknown(model.piece_to_id("▁"))
            and not any("▁" in piece.lstrip("▁") for piece in model.id_to_piece(ids))
            and all(score.is_integer() for score in model.get_score(ids))
        )

    def _chunks(self, text: str) -> list[str]:
        """Return chunks that normalise to whole words of the normalised text, or else ``[text]``."""
        chunks = list(_split_at_spaces(text))
        if len(chunks) == 1 or not self._parts_words:
            return [text]
        normalised = list(map(self.normalize, chunks))
        is_word_aligned = all(
            part.startswith("▁") and not part.endswith("▁") for part in normalised[:-1]
        )
        matches_full_text = normalised[-1].startswith("▁") and "".join(
            normalised
        ) == self.normalize(text)
        return chunks if is_word_aligned and matches_full_text else [text]

    def count(self, texts: list[str]) -> list[int]:
        encode = self._processor.encode
        return [
            sum(len(encode(chunk)) for chunk in self._chunks(text)) for text in texts
        ]


class _TokenizersEncoder:
    """Encoder for ``.json`` files. Any configured truncation or padding is disabled."""

    def __init__(self, model: bytes):
        self.library = f"tokenizers {tokenizers.__version__}"
        self._tokenizer = tokenizers.Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def normalize(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer is not None else text

    def count(self, texts: list[str]) -> list[int]:
        # Avoid the batch API, which would start one thread per executor core in every task.
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]


_ENCODERS = {".model": _SentencePieceEncoder, ".json": _TokenizersEncoder}


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer model with its token-preserving text ``rewrites`` and ``version`` digest."""

    suffix: str
    model: bytes
    rewrites: tuple[tuple[str, str], ...]
    version: str

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a ``.model`` or ``.json`` file, defaulting to ``DEFAULT_MODEL`` in TOKENIZER_DIR."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if file.suffix not in _ENCODERS:
            raise ValueError(f"{file} is none of {list(_ENCODERS)}")
        model = file.read_bytes()
        encoder = _ENCODERS[file.suffix](model)

        def preserves_tokenization(rewrite: tuple[str, str]) -> bool:
            probe_sets = [list(_PROBES), [re.sub(*rewrite, probe) for probe in _PROBES]]
            before, after = (
                [*map(encoder.normalize, probes), encoder.count(probes)]
                for probes in probe_sets
            )
            return before == after

        rewrites = tuple(filter(preserves_tokenization, _REWRITES))
        version = hashlib.sha256(f"{encoder.library}\n".encode() + model).hexdigest()
        return cls(file.suffix, model, rewrites, version)

    def normalised_text(self) -> Column:
        """Return the text in canonical form, which has the same tokens as the original."""
        text = text_or_empty()
        for pattern, replacement in self.rewrites:
            is_literal = re.escape(pattern) == pattern
            replace_fn = replace if is_literal else regexp_replace
            text = replace_fn(text, lit(pattern), lit(replacement))
        return text

    def content_digest(self) -> Column:
        """Return the cache key: the 32-byte SHA-256 digest of the normalised text."""
        return unhex(sha2(self.normalised_text(), 256))


class TokenCache:
    """A persistent cache of token counts for one tokenizer.

    ``folder`` must be accessible to all executors and may be shared between tokenizers. Each run's
    counts are committed atomically, so an interrupted run leaves the cache unchanged. Like any
    table, it supports one writer at a time, and small batches are compacted as they accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.table = Table(
            spark, f"{folder}/{tokenizer.version[:16]}.parquet", CACHE_ENTRIES
        )

    def look_up(self, cache_keys: DataFrame) -> DataFrame:
        """Return ``(content, n_tokens)`` for hits. ``cache_keys`` must be materialized and distinct."""
        entries = self.table.read_or_empty().filter(
            col("tokenizer") == self.tokenizer.version
        )
        if self.table.batches():
            entries = bloom.prefilter(entries, cache_keys, ["content"])
        hits = entries.join(cache_keys, "content", "left_semi")
        return hits.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    def add(self, counts: DataFrame) -> DataFrame:
        """Append ``(content, n_tokens)`` rows and return them as read back from the table."""
        batch_id = uuid.uuid4().hex
        self.table.append(
            counts.withColumn("tokenizer", lit(self.tokenizer.version)), batch_id
        )
        limit_batches(self.table)
        return self.table.read_batch(batch_id).drop("tokenizer")


def _tokenize_and_count(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``(content, n_tokens)`` for each ``(content, text)``, broadcasting the model file."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (tokenizer.suffix, tokenizer.model)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        suffix, model = model_broadcast.value
        encoder = _ENCODERS[suffix](model)
        for batch in split_batches(batches, "text", TEXT_BYTES_AT_ONCE):
            counts = pa.array(encoder.count(batch["text"].to_pylist()), pa.int64())
            yield pa.record_batch({"content": batch["content"], "n_tokens": counts})

    return texts.mapInArrow(count_batch_tokens, "content binary, n_tokens long")


def _get_or_compute_counts(
    docs: DataFrame, cache_keys: DataFrame, cache: TokenCache
) -> DataFrame:
    """Return ``(content, n_tokens, was_cached)`` for all keys, computing and caching any misses.

    Cache hits are filtered out during the scan. Deduplication runs both before and after the
    shuffle, so even a text making up a third of the corpus is shuffled once per task and encoded
    once.
    """
    tokenizer = cache.tokenizer
    hits = stored(cache.look_up(cache_keys), "hits")
    cached_counts = hits.withColumn("was_cached", lit(True))
    hit_count = hits.count()
    if hit_count == cache_keys.count():
        return cached_counts
    texts = docs.select(
        tokenizer.content_digest().alias("content"),
        tokenizer.normalised_text().alias("text"),
    )
    if hit_count:
        misses = stored(cache_keys.join(hits, "content", "left_anti"), "misses")
        candidate_texts = bloom.prefilter(texts, misses, ["content"])
        uncached_texts = candidate_texts.dropDuplicates(["content"]).join(
            misses, "content", "left_semi"
        )
    else:
        uncached_texts = texts.dropDuplicates(["content"])
    new_counts = cache.add(_tokenize_and_count(uncached_texts, tokenizer))
    return cached_counts.unionByName(new_counts.withColumn("was_cached", lit(False)))


def count_tokens(docs: DataFrame, cache: TokenCache) -> DataFrame:
    """Add ``n_tokens`` and ``was_cached`` (whether the count was cached before this run).

    Counts match the tokenizer library's output for the full text, regardless of length, without
    added special tokens, truncation or padding. Null text is treated as empty and has no tokens.
    Duplicate rows and other columns are preserved, and empty input leaves the cache unchanged.
    """
    join_key = private_name("content")
    digest = cache.tokenizer.content_digest()
    digests = stored(docs.select(digest.alias(join_key)), "digests")
    cache_keys = stored(digests.distinct().toDF("content"), "contents")
    counts = _get_or_compute_counts(docs, cache_keys, cache).withColumnRenamed(
        "content", join_key
    )
    keyed = docs.withColumn(join_key, digest).drop("n_tokens", "was_cached")
    return (
        SkewedSide(keyed, [join_key], digests, avg_rows_per_partition(digests))
        .join(counts, "left")
        .drop(join_key)
    )
