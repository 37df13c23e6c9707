"""Exact matrix multiplication using seven half-size products instead of eight (Strassen, 1969).

All arithmetic is on integers, so there is no rounding. Intermediate sums may overflow, but
arithmetic modulo 2**64 is still exact for every result that fits in 64 bits.
"""

import numpy as np

# Recursion stops once any dimension is smaller than twice this value.
LEAF_SIDE = 16


def strassen_product(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, zero-padding to split evenly."""
    levels = (min(*left.shape, right.shape[1]) // (2 * leaf_side)).bit_length()
    padded = (
        np.pad(m, [(0, -dim % 2**levels) for dim in m.shape]) for m in (left, right)
    )
    return _multiply_recursive(*padded, levels)[: left.shape[0], : right.shape[1]]


def _multiply_recursive(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.ascontiguousarray(left) @ np.asfortranarray(right)
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = [
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    ]
    p1, p2, p3, p4, p5, p6, p7 = (
        _multiply_recursive(x, y, levels - 1) for x, y in factors
    )
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
