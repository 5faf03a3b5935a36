"""Exact integer matrix products at floating-point BLAS speed, based on Ozaki et al. (2012).

A float64 represents every integer below 2^53 exactly. Both matrices are split into limbs narrow
enough that any dot product of two limbs stays below that bound, regardless of BLAS summation order.
The limb products are then shifted and summed as integers. Small values need only one limb.
"""

import numpy as np

EXACT_BITS = 53


def max_abs_value(matrix: np.ndarray) -> int:
    """Return the largest absolute value in an integer matrix, or 0 if it is empty."""
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def select_dtype(bound: int) -> type:
    """Return int64 if it can hold ``bound``, otherwise object for arbitrary-precision integers."""
    return np.int64 if bound < 1 << 63 else object


def limb_bits(num_terms: int) -> int:
    """Return the maximum bits per limb that keep a sum of ``num_terms`` limb products exact."""
    return (EXACT_BITS - num_terms.bit_length()) // 2


def split_into_limbs(matrix: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split an int64 matrix into base ``2**bits`` limbs, lowest first. The last limb is signed."""
    low_limbs = []
    while max_abs_value(matrix) > 1 << bits:
        low_limbs.append(matrix & ((1 << bits) - 1))
        matrix = matrix >> bits
    return [limb.astype(np.float64) for limb in (*low_limbs, matrix)]


def dot_products(
    left: np.ndarray, right: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Compute ``left @ right.T`` for int64 matrices, exact wherever the result fits ``dtype``."""
    bits = limb_bits(left.shape[1])
    total = np.zeros((len(left), len(right)), dtype)
    right_limbs = split_into_limbs(right, bits)
    for left_idx, left_limb in enumerate(split_into_limbs(left, bits)):
        for right_idx, right_limb in enumerate(right_limbs):
            product = (
                (left_limb @ right_limb.T).astype(np.int64).astype(dtype, copy=False)
            )
            product <<= bits * (left_idx + right_idx)
            total += product
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index and squared distance. Ties use the lowest index."""
    dtype = select_dtype(
        points.shape[1] * (max_abs_value(points) + max_abs_value(entries)) ** 2
    )

    def squared_norms(matrix: np.ndarray) -> np.ndarray:
        return np.square(matrix.astype(dtype)).sum(axis=1)

    # A point's own norm is constant across entries, so add it only after the argmin.
    scores = dot_products(points, entries, dtype)
    scores *= -2
    scores += squared_norms(entries)
    nearest_idx = scores.argmin(axis=1)
    return nearest_idx, scores[np.arange(len(points)), nearest_idx] + squared_norms(
        points
    )
