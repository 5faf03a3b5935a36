"""Shingle sets and prefix filtering to split a corpus into independent candidate components.

Unrelated texts are all at Jaccard distance 1 from one another, so pivots cannot prune them and a
metric join over the whole corpus would compare every pair. However, two sets that meet the
threshold share one of their rarest shingles (Chaudhuri, Ganti and Kaushik, 2006). Linking such sets
gives connected components. No similar pair spans two components, so each can be joined separately.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, pmod, xxhash64

from mainstreet.llm.batches import (
    to_list_array,
    ngram_hashes,
    compute_offsets,
    find_run_starts,
    word_hashes,
)
from mainstreet.llm.corpus import skew_join, stored
from mainstreet.operators.graph import find_connected_components, symmetrize_edges


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``words``) and minimum Jaccard similarity (``threshold``) for a match."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text."""
        words = word_hashes(text.lower())
        hashes = np.sort(
            ngram_hashes(words, min(self.words, len(words))).view(np.int64)
        )
        return hashes[find_run_starts(hashes)]


def _pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:stop].tobytes() for start, stop in pairwise(offsets)], pa.binary()
    )


def _unpack_slices(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _build_frequency_requests(
    block: pa.Table, similarity: SimilarityConfig, buckets: int
) -> pa.Table:
    """Pack a block's distinct shingles and their counts into one row per aggregation bucket.

    The high 32 bits of a hash select the bucket, and only the low 32 bits are shuffled. Shingles
    that collide on both are counted together, which can inflate frequencies but never loses a match.
    """
    sets = map(similarity.shingles, block["bytes"].to_pylist())
    hashes, counts = np.unique(np.concatenate(list(sets)), return_counts=True)
    bucket_ids = (hashes >> 32) * buckets >> 32
    offsets = np.append(find_run_starts(bucket_ids), len(bucket_ids))
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "bucket": bucket_ids[offsets[:-1]],
            "hashes": _pack_slices(hashes.astype(np.uint32), offsets),
            "counts": _pack_slices(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _compute_frequency_responses(asked: pa.Table) -> pa.Table:
    """Return the log-scaled document frequency of each requested shingle (0 if it is unique)."""
    _, shingle_ids = np.unique(
        _unpack_slices(asked["hashes"], np.uint32), return_inverse=True
    )
    doc_freqs = np.bincount(shingle_ids, _unpack_slices(asked["counts"], np.uint8))
    log_freqs = np.ceil(4 * np.log2(doc_freqs)).astype(np.uint8)[shingle_ids]
    responses = _pack_slices(log_freqs, compute_offsets(asked["counts"].to_pylist()))
    return asked.select(["block", "bucket"]).append_column("commonness", responses)


def _build_block_shingle_sets(
    block: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    block = block.sort_by("digest")
    sets = [similarity.shingles(text) for text in block["bytes"].to_pylist()]
    _, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    log_freqs = _unpack_slices(responses.sort_by("bucket")["commonness"], np.uint8)[
        shingle_ids
    ]
    prefixes = []
    for shingles, freqs in zip(sets, np.split(log_freqs, compute_offsets(sets)[1:-1])):
        max_unmatched = len(shingles) - math.ceil(similarity.threshold * len(shingles))
        prefix_indices = np.argsort(freqs, kind="stable")[: max_unmatched + 1]
        prefixes.append(shingles[prefix_indices[freqs[prefix_indices] > 0]])
    candidate_sets = [
        shingles if len(prefix) else prefix for shingles, prefix in zip(sets, prefixes)
    ]
    return pa.table(
        {
            "digest": block["digest"],
            "vertex": (block["block"].to_numpy() << 32) + np.arange(len(block)),
            "copies": block["copies"],
            "n_shingles": np.diff(compute_offsets(sets)),
            "rarest": to_list_array(prefixes, np.int64),
            "shingles": to_list_array(candidate_sets, np.int64),
        }
    )


def shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, blocks: int
) -> DataFrame:
    """Shingle distinct ``(digest, bytes, copies)`` rows, partitioned into ``blocks`` by digest.

    Each text gets a ``vertex`` id and an ``n_shingles`` count. ``rarest`` holds the shingles in its
    rarest-first prefix that also occur elsewhere, and ``shingles`` holds its full set; both are
    empty for a text that cannot match another. Each block requests a shingle's frequency once,
    however many of its texts contain it.
    """
    with_block = texts.withColumn("block", pmod(xxhash64("digest"), blocks))
    by_block = with_block.repartition(blocks, "block").groupBy("block")
    requests = by_block.applyInArrow(
        lambda block: _build_frequency_requests(block, similarity, blocks),
        "block long, bucket long, hashes binary, counts binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _compute_frequency_responses, "block long, bucket long, commonness binary"
    )
    responses = responses.repartition(blocks, "block").groupBy("block")
    return by_block.cogroup(responses).applyInArrow(
        lambda block, block_responses: _build_block_shingle_sets(
            block, block_responses, similarity
        ),
        "digest binary, vertex long, copies long, n_shingles long,"
        " rarest array<long>, shingles array<long>",
    )


def find_candidate_components(sets: DataFrame) -> DataFrame:
    """Return ``(vertex, island)`` components of stored ``shingle_sets`` with overlapping prefixes."""
    postings = sets.select("vertex", explode("rarest").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("vertex").alias("dst"), count("*").alias("n")
    )
    representatives = stored(shingle_stats.filter("n > 1").drop("n"), "shared-shingles")
    edges = skew_join(postings, representatives, ["shingle"]).selectExpr(
        "vertex AS src", "dst"
    )
    return find_connected_components(
        stored(symmetrize_edges(edges), "island-arcs")
    ).toDF("vertex", "island")
