"""Voronoi partitioning for a Jaccard similarity join (Jacox and Samet, 2008; Das Sarma et al., 2014).

Jaccard distance satisfies the triangle inequality. A set's home region is that of its nearest
pivot. If two sets within ``radius`` have different home regions, each is at most twice the radius
farther from the other's pivot than from its own. It is therefore enough to replicate these boundary
sets to regions with a lower index than their home region.

Each replica has one bit set in its ``marks`` bitmask. Two sets that share a bit are compared in
another region and skipped here, so every pair is found exactly once, at any recursion depth.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

PIVOTS = 8
# If most sets are far from the initial pivots, retry with one pivot per this many sets.
SETS_PER_PIVOT = 4
# Comparing two sets directly is cheaper than comparing both with a pivot.
LEAF_SETS = 2
# Accept a split only if at most this fraction of the pairs remains, so the recursion terminates.
MAX_PAIRS_LEFT = 0.9
MARK_BITS = 62
SHINGLES_AT_ONCE = 1024

ShingleSets = Sequence[np.ndarray]


def _get_set_sizes(sets: ShingleSets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _iter_incidence_matrices(
    sets: ShingleSets, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column chunks. ``shingles`` must be sorted."""
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), _get_set_sizes(sets))
    order = np.argsort(elements)
    elements, rows = elements[order], rows[order]
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        chunk = shingles[start : start + SHINGLES_AT_ONCE]
        in_range = slice(
            elements.searchsorted(chunk[0]), elements.searchsorted(chunk[-1], "right")
        )
        columns = chunk.searchsorted(elements[in_range])
        is_match = chunk[columns] == elements[in_range]
        matrix = np.zeros((len(sets), len(chunk)), np.float32)
        matrix[rows[in_range][is_match], columns[is_match]] = 1
        yield matrix


def compute_jaccard_distances(sets: ShingleSets, pivots: ShingleSets) -> np.ndarray:
    """Return the Jaccard distance from each non-empty set (rows) to each pivot (columns).

    Intersections use an inverted index of the pivots' shingles, so disjoint pairs add no lookups.
    """
    pivot_shingles = np.concatenate(pivots)
    pivot_ids = np.repeat(np.arange(len(pivots)), _get_set_sizes(pivots))
    order = np.argsort(pivot_shingles)
    elements = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), _get_set_sizes(sets))
    offsets, ends = (
        pivot_shingles[order].searchsorted(elements, side) for side in ("left", "right")
    )
    intersections = np.zeros((len(sets), len(pivots)))
    while (active := offsets < ends).any():
        rows = rows[active]
        offsets = offsets[active]
        ends = ends[active]
        np.add.at(
            intersections.ravel(), rows * len(pivots) + pivot_ids[order[offsets]], 1.0
        )
        offsets += 1
    return 1 - intersections / (
        _get_set_sizes(sets)[:, None] + _get_set_sizes(pivots) - intersections
    )


def regions(
    sets: ShingleSets, pivots: ShingleSets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a set-by-region membership mask that includes replicas.

    Region 0 holds outliers that are far from all pivots and would otherwise be replicated to every
    region. It acts as a pivot at a fixed distance, so its boundary window is half as wide.
    """
    radius = float(1 - threshold) + 1e-9
    outlier_distance = np.full((len(sets), 1), 1 - 2 * radius - 1e-9)
    distances = np.hstack([outlier_distance, compute_jaccard_distances(sets, pivots)])
    region_ids = np.arange(distances.shape[1])
    home_region = distances.argmin(axis=1)
    excess = distances - distances.min(axis=1, keepdims=True)
    return home_region, (region_ids <= home_region[:, None]) & (
        excess <= np.where(region_ids, 2, 1) * radius
    )


def _exact_links(
    sets: ShingleSets, marks: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    sizes = _get_set_sizes(sets)
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for matrix in _iter_incidence_matrices(sets, shingles[frequencies > 1]):
        intersections += (matrix @ matrix.T).astype(np.int32)
    for row in range(1, len(sets)):
        intersection = intersections[row, :row].astype(np.int64)
        union = sizes[row] + sizes[:row] - intersection
        is_similar = threshold.denominator * intersection >= threshold.numerator * union
        yield row, np.flatnonzero(is_similar & (marks[row] & marks[:row] == 0))


def _partition_by_pivots(
    sets: ShingleSets, threshold: Fraction, rng: np.random.Generator
) -> tuple | None:
    """Return ``regions`` for random pivots, or None if no attempted split prunes enough pairs."""
    max_pivots = len(sets) // SETS_PER_PIVOT + 1
    for num_pivots in sorted({min(PIVOTS, max_pivots), max_pivots}):
        pivots = [
            sets[index] for index in rng.choice(len(sets), num_pivots, replace=False)
        ]
        home_region, membership = regions(sets, pivots, threshold)
        if (membership.sum(axis=0) ** 2).sum() <= MAX_PAIRS_LEFT * len(sets) ** 2:
            return home_region, membership
        if np.median(home_region) > 0:
            break
    return None


def find_similar_pairs(
    sets: ShingleSets, marks: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Self-join one region, yielding (set index, batch of matching indices) with each pair once."""
    pending = [(np.arange(len(sets)), marks)]
    rng = np.random.default_rng(0)
    while pending:
        indices, marks = pending.pop()
        region_sets, bit = [sets[index] for index in indices], int(
            marks.max()
        ).bit_length()
        if (
            len(region_sets) > LEAF_SETS
            and bit < MARK_BITS
            and (split := _partition_by_pivots(region_sets, threshold, rng))
        ):
            home_region, membership = split
            pending += [
                (
                    indices[in_region],
                    (marks | (home_region != region_id) * (1 << bit))[in_region],
                )
                for region_id, in_region in enumerate(membership.T)
                if in_region.sum() > 1
            ]
            continue
        for row, matches in _exact_links(region_sets, marks, threshold):
            if len(matches):
                yield indices[row], indices[matches]
