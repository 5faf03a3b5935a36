"""Disk-backed arrays and a priority queue for tasks whose working set exceeds memory.

Like Spark's own spill files, these are private to one task attempt and live in the executor's
spill directory. The files are anonymous, so they are removed when the task ends, and a retried
task creates its own.
"""

import heapq
import os
import tempfile
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

# Column indices of a queue entry. The first two, read as one int64, form its priority.
ARRIVAL, KEY, POSITION, COMMON = range(4)
_FIELD_DTYPE = np.dtype("<i4")


def _create_spill_file():
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


def create_disk_array(
    shape: int | tuple[int, ...], dtype: np.dtype | type
) -> np.ndarray:
    """Create a zero-filled, memory-mapped array. Only the pages in use consume memory."""
    with _create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=shape))


class DiskList:
    """An append-only array on disk that is memory-mapped once writing is finished."""

    def __init__(self, dtype: np.dtype | type):
        self._dtype = dtype
        self._file = _create_spill_file()
        self.length = 0

    def extend(self, values: np.ndarray) -> None:
        """Append ``values``."""
        self._file.write(np.asarray(values, self._dtype).tobytes())
        self.length += len(values)

    def finish(self) -> np.ndarray:
        """Close the file and return all values. Nothing can be appended afterwards."""
        with self._file as file:
            file.flush()
            if not self.length:
                return np.empty(0, self._dtype)
            return np.asarray(np.memmap(file, self._dtype, "r"))


@dataclass(frozen=True)
class MemoryBudget:
    """Per-task limits: ``rows`` entries or suffixes in memory, processed ``block`` at a time."""

    rows: int = 1 << 19
    block: int = 1 << 15

    def blocks(self, stop: int, start: int = 0) -> Iterator[slice]:
        """Split the range from ``start`` to ``stop`` into slices of at most one block."""
        return (
            slice(offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        )


def _priorities(entries: np.ndarray) -> np.ndarray:
    return entries.view("<i8")[:, 0]


def _sort_by_priority(parts: list[np.ndarray], kind: str = "quicksort") -> np.ndarray:
    entries = np.concatenate(parts)
    return entries.take(np.argsort(_priorities(entries), kind=kind), axis=0)


class DiskQueue:
    """An external priority queue for up to ``capacity`` total ``(key, position, lcp)`` entries.

    Entries are dequeued in key order, FIFO within a key. Only the front of the queue, about one
    block, is kept sorted in memory. Later entries are buffered and spilled as sorted runs, whose
    heads are merged whenever the front is exhausted. All disk access is sequential, and the space
    of dequeued entries is reused.
    """

    def __init__(self, capacity: int, memory: MemoryBudget):
        self._memory = memory
        self._file = create_disk_array((capacity, 4), _FIELD_DTYPE)
        self._written = self._room = 0
        self._runs: list[np.ndarray] = []
        self._buffer: list[np.ndarray] = []
        self._front = np.empty((0, 4), _FIELD_DTYPE)
        self._arrived = self._buffered = 0

    def push(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        """Enqueue a batch of entries with their longest common prefix (LCP) lengths."""
        entries = np.empty((len(keys), 4), _FIELD_DTYPE)
        entries[:, ARRIVAL] = np.arange(self._arrived, self._arrived + len(keys))
        entries[:, KEY], entries[:, POSITION], entries[:, COMMON] = keys, positions, lcp
        self._arrived += len(keys)
        if len(self._front) and (front_mask := keys < self._front[-1, KEY]).any():
            self._front = _sort_by_priority(
                [self._front, entries.compress(front_mask, axis=0)], "stable"
            )
            entries = entries.compress(~front_mask, axis=0)
        if len(entries):
            self._buffer.append(entries)
            self._buffered += len(entries)
        if self._buffered >= self._memory.rows:
            self._write_run()

    def peek(self, count: int) -> np.ndarray:
        """Return up to ``count`` entries without dequeuing them; empty only if the queue is."""
        if not len(self._front):
            self._refill()
        return self._front[:count]

    def drop(self, count: int) -> None:
        """Remove the first ``count`` entries returned by ``peek``."""
        self._front = self._front[count:]

    def _append(self, run: np.ndarray) -> np.ndarray:
        destination = self._file[self._written : self._written + len(run)]
        destination[:] = run
        self._written += len(run)
        return destination

    def _write_run(self) -> None:
        if self._written + self._buffered > self._room:
            pending_count = sum(map(len, self._runs))
            if 5 * pending_count <= 4 * self._written:
                self._room, self._written = max(self._room, self._written), 0
                self._runs = [self._append(run) for run in self._runs]
        self._runs.append(self._append(_sort_by_priority(self._buffer)))
        self._buffer, self._buffered = [], 0

    def _refill(self) -> None:
        if self._buffer:
            self._write_run()
        if not self._runs:
            return
        # Sample each run at a fixed stride to find a cutoff priority covering one to two blocks.
        block_size = self._memory.block
        heads = [_priorities(run)[:block_size] for run in self._runs]
        stride = max(block_size // (2 * len(heads)), 1)
        samples = heapq.merge(*(head[stride - 1 :: stride] for head in heads))
        cutoff = next(
            islice(samples, block_size // stride - 1, None), np.iinfo(np.int64).max
        )
        splits = [bisect_right(head, cutoff) for head in heads]
        self._front = _sort_by_priority(
            [run[:split] for run, split in zip(self._runs, splits) if split], "stable"
        )
        self._runs = [
            run[split:] for run, split in zip(self._runs, splits) if split < len(run)
        ]
