"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

A leftmost S-type (LMS) position is one where the symbols have just decreased and next increase.
Once the LMS suffixes are sorted, one ascending and one descending scan induce the order of all
others, with each suffix enqueuing the one that starts a symbol earlier. The LMS suffixes are sorted
by recursing on a reduced text of at most half the length (Nong, Zhang and Chan, 2009). The queues
are disk-backed, and each entry carries its LCP with the previous entry (Bingmann, Fischer and
Osipov, 2013).

Texts and result arrays are memory-mapped, so a task's allocations stay within its ``MemoryBudget``.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from mainstreet.llm.batches import find_run_starts
from mainstreet.llm.spill import (
    COMMON,
    KEY,
    POSITION,
    DiskList,
    DiskQueue,
    MemoryBudget,
    create_disk_array,
)

MAX_SYMBOLS = 2**31 - 1

# Blocks of suffix positions, paired with each suffix's LCP with the previous one.
Suffixes = Iterable[tuple[np.ndarray, np.ndarray | int]]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit
) -> np.ndarray:
    """Compute LCPs up to ``limit`` by direct comparison. Used only where most LCPs are short."""
    limit = np.broadcast_to(limit, left.shape)
    lcp, active, width = np.zeros(len(left), np.int64), np.flatnonzero(limit > 0), 4
    while len(active):
        offsets = lcp[active] + np.arange(width)[:, None]
        left_symbols, right_symbols = (
            text.take(side[active] + offsets, mode="clip") for side in (left, right)
        )
        match_lengths = np.logical_and.accumulate(left_symbols == right_symbols).sum(
            axis=0
        )
        lcp[active] += match_lengths
        active, width = (
            active[(match_lengths == width) & (lcp[active] < limit[active])],
            16,
        )
    return np.minimum(lcp, limit)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    size = len(values)
    sparse_table = np.empty((size.bit_length(), size), values.dtype)
    sparse_table[0] = values
    for level in range(1, len(sparse_table)):
        half = 1 << (level - 1)
        prev_row = sparse_table[level - 1]
        np.minimum(prev_row[:-half], prev_row[half:], out=sparse_table[level, :-half])
    level = np.frexp(last - first + 1)[1] - 1
    offset = level * size
    return np.minimum(
        sparse_table.take(offset + first),
        sparse_table.take(offset + last + 1 - (1 << level)),
    )


class _LcpTracker:
    """Tracks LCP values during an induction scan.

    The LCP of two suffixes enqueued consecutively in the same bucket is one plus the minimum LCP
    scanned between their source suffixes. A monotonic stack retains only the scanned values that
    are smaller than all later ones, so it holds at most one entry per LCP length.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._text, self._depth = text, depth
        self._last_source = create_disk_array(int(text.max()) + 1, np.int32)
        self._times = np.empty(0, np.int64)
        self._minima = np.empty(0, np.min_scalar_type(depth + 1))
        self._clock, self._previous = 0, None

    def open_keys(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Set ``lcp`` for the first entry of each key and return a mask of those entries."""
        prev_key, prev_position = self._previous or (keys[0] - 2, 0)
        is_first = keys != (prev_keys := np.append(prev_key, keys[:-1]))
        key_starts = np.flatnonzero(is_first)
        lcp[key_starts] = 0
        if len(
            type_boundaries := key_starts[
                keys[key_starts] >> 1 == prev_keys[key_starts] >> 1
            ]
        ):
            predecessors = np.where(
                type_boundaries > 0, positions[type_boundaries - 1], prev_position
            )
            lcp[type_boundaries] = _common_prefix_lengths(
                self._text, predecessors, positions[type_boundaries], self._depth
            )
        self._previous = keys[-1], positions[-1]
        return is_first

    def induce(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        slots: np.ndarray,
    ) -> np.ndarray:
        """Scan a block and return the LCPs of the suffixes induced by ``sources``, in symbol order.

        The leading sources induce entries within the current block. Their LCPs are written to
        ``lcp`` at ``slots``, skipping slots of -1, and are reduced until they reach a fixed point.
        """
        stack_size = len(self._minima)
        values = np.concatenate([self._minima, lcp.astype(self._minima.dtype)])
        last = sources + stack_size
        first = np.append(0, last + 1)[:-1]
        run_starts = find_run_starts(symbols)
        first[run_starts] = np.searchsorted(
            self._times, self._last_source[symbols[run_starts]], "right"
        )
        run_ends = np.append(run_starts, len(symbols))[1:] - 1
        self._last_source[symbols[run_ends]] = self._clock + sources[run_ends]

        def compute_induced_lcp(indices: np.ndarray | slice) -> np.ndarray:
            return np.minimum(
                _range_minima(values, first[indices], last[indices]) + 1, self._depth
            )

        in_block = np.flatnonzero(slots >= 0)
        while (
            len(in_block)
            and (
                (new_lcp := compute_induced_lcp(in_block)) < lcp[slots[in_block]]
            ).any()
        ):
            lcp[slots[in_block]] = values[stack_size + slots[in_block]] = new_lcp

        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        stack_indices = np.flatnonzero(
            np.append(suffix_minima[:-1] < suffix_minima[1:], True)
        )
        times = np.concatenate(
            [self._times, np.arange(self._clock, self._clock + len(lcp))]
        )
        self._times, self._minima = times[stack_indices], values[stack_indices]
        self._clock += len(lcp)
        return compute_induced_lcp(slice(None))


def _induce_within_block(
    text: np.ndarray, entries: np.ndarray, scale: np.int32, limit: int
) -> np.ndarray | None:
    """Return the sorted suffixes induced by ``entries`` whose keys precede the block's last key.

    This allows a whole block to be dequeued at once. Suffixes are ordered by key and then by source
    order, so chains are ranked by pointer doubling. Return None if there are more than ``limit``.
    """
    keys = entries[:, KEY]
    positions = entries[:, POSITION]
    nodes = np.arange(len(entries))
    last_key = keys[-1]
    levels = []
    count = len(entries)
    while len(nodes):
        induced_keys = scale * text.take(positions - 1)
        in_block = np.flatnonzero(
            (keys <= induced_keys) & (induced_keys < last_key) & (positions > 0)
        )
        keys = induced_keys[in_block]
        positions = positions[in_block] - 1
        levels.append((keys, positions, nodes[in_block]))
        nodes = np.arange(count, count + len(in_block))
        count = count + len(in_block)
        if count > len(entries) + limit:
            return None
    keys, positions, sources = map(np.concatenate, zip(*levels))
    roots = levels[0][2]
    # For equal keys, queued entries sort before all induced entries.
    arrivals = np.append(roots, np.full(len(keys), len(entries)))
    ranks = np.append(entries[roots, KEY], keys).astype(np.int64) << 32 | arrivals
    root_indices = np.arange(len(roots))
    ancestors = np.concatenate(
        [root_indices, root_indices, sources[len(roots) :] - len(entries) + len(roots)]
    )
    while True:
        unique_ranks, ranks = np.unique(ranks, return_inverse=True)
        if len(unique_ranks) == len(ranks):
            return positions[np.argsort(ranks[len(roots) :])]
        ranks = ranks << 32 | ranks[ancestors]
        ancestors = ancestors[ancestors]


def _scan(
    text: np.ndarray, seeds: Suffixes, direction: int, depth: int, memory: MemoryBudget
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sorted ``(is_seed, positions, lcp)`` blocks for the seeds and all induced suffixes.

    ``direction`` is 1 for ascending and -1 for descending. Within a symbol's bucket, induced
    suffixes come before seeds. A ``depth`` of 0 disables LCP computation.
    """
    queue = DiskQueue(len(text), memory)
    lcp_tracker = _LcpTracker(text, depth)
    scale = np.int32(2 * direction)
    for positions, lcp in seeds:
        queue.push(scale * text.take(positions) + 1, positions, lcp)
    while len(entries := queue.peek(2 * memory.block)):
        while (
            in_block := _induce_within_block(text, entries, scale, 2 * memory.block)
        ) is None:
            entries = entries[: len(entries) // 2]
        queue.drop(len(entries))
        in_block_keys = scale * text.take(in_block)
        insert_indices = np.searchsorted(entries[:, KEY], in_block_keys, "right")
        keys, positions, lcp = (
            np.insert(entries[:, column], insert_indices, values)
            for column, values in (
                (KEY, in_block_keys),
                (POSITION, in_block),
                (COMMON, depth),
            )
        )
        induced_keys = scale * text.take(positions - 1)
        sources = np.flatnonzero((induced_keys >= keys) & (positions > 0))
        sources = (
            np.sort(induced_keys[sources].astype(np.int64) << 32 | sources)
            & MAX_SYMBOLS
        )
        deferred_sources = sources[len(in_block) :]
        induced_lcp = 0
        if depth:
            slots = insert_indices + np.arange(len(in_block))
            slots[lcp_tracker.open_keys(keys, positions, lcp)[slots]] = -1
            symbols = abs(induced_keys[sources]) >> 1
            induced_lcp = lcp_tracker.induce(lcp, sources, symbols, slots)[
                len(in_block) :
            ]
        queue.push(
            induced_keys[deferred_sources], positions[deferred_sources] - 1, induced_lcp
        )
        yield keys & 1 == 1, positions, lcp


def _induce_l_type_suffixes(
    text: np.ndarray, lms_suffixes: Suffixes, depth: int, memory: MemoryBudget
) -> Suffixes:
    """Yield L-type suffixes (those greater than the next suffix in the text) in descending order."""
    l_positions = DiskList(np.int32)
    l_lcp = DiskList(np.min_scalar_type(depth))
    for is_seed, positions, lcp in _scan(text, lms_suffixes, 1, depth, memory):
        l_positions.extend(positions[~is_seed])
        l_lcp.extend(lcp[~is_seed])
    l_lcp.extend([0])
    l_positions = l_positions.finish()[::-1]
    l_lcp = l_lcp.finish()[::-1]
    for block in memory.blocks(len(l_positions)):
        yield l_positions[block].copy(), l_lcp[block].copy()


def _induced_sort(
    text: np.ndarray, lms_suffixes: Suffixes, depth: int, memory: MemoryBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the suffix and LCP arrays from the order of ``lms_suffixes``."""
    suffix_array = create_disk_array(len(text), np.int32)
    lcp_array = create_disk_array(len(text) + 1, np.min_scalar_type(depth))
    suffix_array[0], high = len(text) - 1, len(text)
    seeds = _induce_l_type_suffixes(text, lms_suffixes, depth, memory)
    for _, positions, lcp in _scan(text, seeds, -1, depth, memory):
        low = high - len(positions)
        suffix_array[low:high], lcp_array[low + 1 : high + 1] = (
            positions[::-1],
            lcp[::-1],
        )
        high = low
    return suffix_array, lcp_array[:-1]


def _find_lms_positions(text: np.ndarray, memory: MemoryBudget) -> np.ndarray:
    lms_positions = DiskList(np.int32)
    run_starts = np.empty(0, np.int64)
    for block in memory.blocks(len(text), 1):
        run_offsets = np.flatnonzero(
            text[block] != text[block.start - 1 : block.stop - 1]
        )
        run_starts = np.concatenate([run_starts[-1:], block.start + run_offsets])
        is_decrease = text[run_starts] < text[run_starts - 1]
        lms_positions.extend(run_starts[:-1][is_decrease[:-1] & ~is_decrease[1:]])
    lms_positions.extend([len(text) - 1])
    return lms_positions.finish()


def _build_reduced_text(
    text: np.ndarray, lms_positions: np.ndarray, memory: MemoryBudget
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its dense rank."""
    unsorted_lms = (
        (lms_positions[block], 0) for block in memory.blocks(len(lms_positions))
    )
    order, _ = _induced_sort(text, unsorted_lms, 0, memory)
    lms_lookup = create_disk_array(len(text), np.int32)
    for block in memory.blocks(len(lms_positions) - 1):
        lms_lookup[lms_positions[block]] = np.arange(block.start, block.stop) + 1

    reduced_text = create_disk_array(len(lms_positions), np.int32)
    rank = 0
    starts = [0]
    lengths = [0]
    for block in memory.blocks(len(order)):
        lms_indices = lms_lookup.take(order[block])
        lms_indices = lms_indices[lms_indices > 0] - 1
        starts = np.append(starts[-1], lms_positions[lms_indices])
        lengths = np.append(
            lengths[-1], lms_positions[lms_indices + 1] - starts[1:] + 1
        )
        limit = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        differs = (
            _common_prefix_lengths(text, starts[:-1], starts[1:], limit) < lengths[1:]
        )
        reduced_text[lms_indices] = rank + np.cumsum(differs)
        rank += differs.sum()
    return reduced_text


def _sort_in_memory(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays by prefix doubling. This is the recursion's base case."""
    ranks = [text]
    while (span := 1 << (len(ranks) - 1)) < depth:
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-span] |= ranks[-1][span:]
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.argsort(ranks[-1])
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.minimum(np.append(0, lcp), depth)


def _sort_lms_suffixes(text: np.ndarray, depth: int, memory: MemoryBudget) -> Suffixes:
    lms_positions = _find_lms_positions(text, memory)
    reduced_text = _build_reduced_text(text, lms_positions, memory)
    # Each reduced symbol represents at least two original symbols, so the depth can be halved.
    if len(reduced_text) <= memory.rows:
        suffix_array, lcp = _sort_in_memory(reduced_text, depth // 2 + 1)
    else:
        suffix_array, lcp = sort_suffixes(reduced_text, depth // 2 + 1, memory)
    yield lms_positions[-1:], 0
    for block in memory.blocks(len(suffix_array), 1):
        lms_indices = suffix_array[block]
        prev_indices = suffix_array[block.start - 1 : block.stop - 1]
        starts = lms_positions[lms_indices]
        tail_starts = lms_positions[lms_indices + lcp[block]]
        base_lcp = np.minimum(tail_starts - starts, depth)
        tail_lcp = _common_prefix_lengths(
            text,
            lms_positions[prev_indices + lcp[block]],
            tail_starts,
            depth - base_lcp,
        )
        yield starts, base_lcp + tail_lcp


def sort_suffixes(
    text: np.ndarray, depth: int, memory: MemoryBudget
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and each suffix's LCP with the previous one.

    ``text`` must contain non-negative integers and end with a unique 0 sentinel. Suffixes are
    compared on their first ``depth`` symbols: LCPs are capped at ``depth``, and tied suffixes are
    adjacent in arbitrary order.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a shard takes {MAX_SYMBOLS} symbols, not {len(text)}")
    return _induced_sort(text, _sort_lms_suffixes(text, depth, memory), depth, memory)
