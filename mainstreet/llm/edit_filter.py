"""Blocked Bloom filters for testing single-character edits against a vocabulary.

There is one filter per word length, stored contiguously in one array of 512-bit blocks (Putze,
Sanders and Singler, 2007). A word sets one bit in each of the eight lanes of one block. Words use a
polynomial hash, so an edit's hash is derived from the original word's in constant time without
building the edited string. This module runs on executors and is called from ``spelling``.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mainstreet.llm.batches import combine_hashes, compute_offsets

LANES = 8
BLOCK_BYTES = 8 * LANES
# Words of this length and longer share one filter, which bounds the number of filters.
MAX_SHARD_WORD_LENGTH = 64
# Sentinel letter that marks an edit as a deletion.
NO_LETTER = -1

_HASH_BASE = 0xD6E8FEB86659FD93
_HASH_BASE_INVERSE = np.uint64(pow(_HASH_BASE, -1, 1 << 64))


class Keys(NamedTuple):
    """Bloom filter keys for original or edited words."""

    lengths: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, polynomial_hashes: np.ndarray) -> "Keys":
        """Build keys from word lengths and polynomial hashes."""
        return cls(lengths, combine_hashes(polynomial_hashes, lengths.view(np.uint64)))


def _lane_bits(hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (hashes >> np.uint64(58 - 6 * lane) & np.uint64(63))


@dataclass(frozen=True)
class Layout:
    """Block offsets of the per-length filters, followed by the end offset of the last one."""

    starts: np.ndarray

    @classmethod
    def of(cls, words_by_shard: Mapping[int, int], bits_per_word: int) -> "Layout":
        """Allocate blocks to each filter by word count. An empty filter gets one block."""
        counts = np.array(
            [words_by_shard.get(shard, 0) for shard in range(MAX_SHARD_WORD_LENGTH + 1)]
        )
        return cls(
            np.append(0, np.cumsum(counts * bits_per_word // (8 * BLOCK_BYTES) + 1))
        )

    def slices(self, max_bytes: int) -> list[range]:
        """Split all blocks into contiguous ranges of at most ``max_bytes``."""
        end = int(self.starts[-1])
        step = max(max_bytes // BLOCK_BYTES, 1)
        return [range(start, min(start + step, end)) for start in range(0, end, step)]

    def shards_in(self, blocks: range) -> tuple[int, int]:
        """Return the first and last word lengths whose filters overlap ``blocks``."""
        first, last = (
            np.searchsorted(self.starts, [blocks[0], blocks[-1]], side="right") - 1
        )
        return int(first), int(last)

    def blocks_of(self, keys: Keys) -> np.ndarray:
        """Return the block index of each key."""
        shards = np.minimum(keys.lengths, MAX_SHARD_WORD_LENGTH)
        rehashed = (combine_hashes(keys.hashes, keys.hashes) >> np.uint64(8)).view(
            np.int64
        )
        return self.starts[shards] + rehashed % np.diff(self.starts)[shards]


def lane_masks(keys: Keys) -> list[np.ndarray]:
    """Return each key's single-bit mask for every lane, as signed integers."""
    return [_lane_bits(keys.hashes, lane).view(np.int64) for lane in range(LANES)]


@dataclass(frozen=True)
class FilterSlice:
    """The ``lanes`` of a run of ``blocks``: what one broadcast holds."""

    layout: Layout
    blocks: range
    lanes: np.ndarray

    def positives(self, keys: Keys) -> np.ndarray:
        """Return the indices of keys that map to this slice and may be in the vocabulary."""
        blocks = self.layout.blocks_of(keys) - self.blocks.start
        matches = np.flatnonzero((blocks >= 0) & (blocks < len(self.blocks)))
        for lane in range(LANES):
            is_set = self.lanes[blocks[matches], lane] & _lane_bits(
                keys.hashes[matches], lane
            )
            matches = matches[is_set != 0]
        return matches


class EditBatch(NamedTuple):
    """Edits that write ``letter`` at positions ``places`` of words ``rows``, giving ``hashes``."""

    rows: np.ndarray
    places: np.ndarray
    letter: int
    hashes: np.ndarray


class WordBatch:
    """A batch of words as a flat array of code points, weighted by position within each word."""

    def __init__(self, words: pa.Array):
        strings = words.to_pylist()
        offsets = compute_offsets(strings)
        self._lengths = np.diff(offsets)
        self._letters = np.frombuffer(
            "".join(strings).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self._rows = np.repeat(np.arange(len(strings)), self._lengths)
        self._places = np.arange(offsets[-1]) - offsets[self._rows]
        powers = np.cumprod(
            np.full(self._lengths.max(initial=0), _HASH_BASE, np.uint64)
        )
        self._weights = powers[self._places]
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._letters * self._weights))
        self._polynomials = prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]]
        self._before = prefix_sums[:-1] - prefix_sums[offsets[self._rows]]

    def keys(self) -> Keys:
        """Return the filter keys of the unedited words."""
        return Keys.of(self._lengths, self._polynomials)

    def _edits(self, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, int, Keys]]:
        lengths = self._lengths[self._rows]
        letters = self._letters
        partial_hashes = self._polynomials[self._rows] - letters * self._weights
        # Deleting any letter in a run of repeats gives the same word, so only try the first.
        idx = np.flatnonzero((self._places == 0) | (letters != np.roll(letters, 1)))
        deletion_hashes = (
            self._before[idx]
            + (partial_hashes[idx] - self._before[idx]) * _HASH_BASE_INVERSE
        )
        yield idx, NO_LETTER, Keys.of(lengths[idx] - 1, deletion_hashes)
        for letter in alphabet:
            idx = np.flatnonzero(letters < letter)
            yield idx, int(letter), Keys.of(
                lengths[idx], partial_hashes[idx] + letter * self._weights[idx]
            )

    def likely_edits(
        self, alphabet: np.ndarray, filter_slice: FilterSlice
    ) -> Iterator[EditBatch]:
        """Yield the deletions and substitutions by a higher code point that pass ``filter_slice``.

        Every other edit is the inverse of one of these, so each pair of words at edit distance 1
        is generated exactly once.
        """
        for idx, letter, keys in self._edits(alphabet):
            matches = filter_slice.positives(keys)
            idx = idx[matches]
            yield EditBatch(
                self._rows[idx], self._places[idx], letter, keys.hashes[matches]
            )
