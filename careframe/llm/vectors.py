"""Integer-quantized embeddings and their exact inner products."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores saturate at this magnitude. A saturated score can still be ranked but is not exact.
SCORE_LIMIT = 2**63 - 1

# If both norms are below this, neither the inner product nor its partial sums reach SCORE_LIMIT.
_LONG_NORM = 2.0**31

# Multiplies two int64 matrices, given an upper bound on the magnitude of the results.
Multiplier = Callable[[np.ndarray, np.ndarray, float], np.ndarray]


def is_finite_vector(vector_col: str) -> Column:
    """Return true if the vector is non-null and has no null, NaN or infinite components."""
    return ~F.arrays_overlap(
        F.col(vector_col).cast("array<double>"), F.lit([math.nan, math.inf, -math.inf])
    )


def check_score_overflow(score_col: str) -> Column:
    """Return the score unchanged, failing the job if it overflows a long."""
    error = F.raise_error(
        "An inner product is too large for a long; choose a smaller scale"
    )
    return F.when(F.abs(score_col) == SCORE_LIMIT, error).otherwise(F.col(score_col))


@dataclass(frozen=True)
class WholeVectors:
    """Vectors quantized elementwise to floor(scale * x) and zero-padded to a common dimension.

    Large-norm vectors, whose inner products could overflow, are zeroed in ``matrix``. They are
    multiplied separately with arbitrary-precision integers, using the raw components in ``given``.
    """

    given: np.ndarray
    scale: int
    matrix: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array, scale: int) -> "WholeVectors":
        """Quantize an Arrow column of finite vectors."""
        sizes = pc.list_value_length(vectors).to_numpy()
        values = vectors.flatten().to_numpy()
        is_integer = values.dtype.kind == "i"
        padded = np.zeros(
            (len(sizes), sizes.max(initial=1)), np.int64 if is_integer else float
        )
        padded[np.arange(padded.shape[1]) < sizes[:, None]] = values
        with np.errstate(over="ignore"):
            quantized = np.floor(padded * float(scale))
            norms = np.sqrt(np.square(quantized).sum(axis=1))
        quantized[norms >= _LONG_NORM] = 0
        return cls(padded, scale, quantized.astype(np.int64), norms)

    def take(self, rows: np.ndarray | slice) -> "WholeVectors":
        """Return the vectors selected by ``rows``."""
        return WholeVectors(
            self.given[rows], self.scale, self.matrix[rows], self.norms[rows]
        )

    def scores(self, other: "WholeVectors", matmul: Multiplier) -> np.ndarray:
        """Return the pairwise inner products with ``other``, saturating at ``SCORE_LIMIT``."""
        dim = min(self.matrix.shape[1], other.matrix.shape[1])
        is_large = self.norms >= _LONG_NORM
        other_is_large = other.norms >= _LONG_NORM
        bound = self.norms[~is_large].max(initial=0) * other.norms[~other_is_large].max(
            initial=0
        )
        scores = matmul(self.matrix[:, :dim], other.matrix[:, :dim].T, bound)
        if is_large.any():
            scores[is_large] = _compute_wide_scores(self.take(is_large), other, dim)
        if other_is_large.any():
            scores[:, other_is_large] = _compute_wide_scores(
                self, other.take(other_is_large), dim
            )
        return scores


def _compute_wide_scores(
    left: WholeVectors, right: WholeVectors, dim: int
) -> np.ndarray:
    quantize = np.frompyfunc(_quantize_component, 2, 1)
    left_ints, right_ints = (
        quantize(side.given[:, :dim], side.scale) for side in (left, right)
    )
    return np.clip(left_ints @ right_ints.T, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)


def _quantize_component(component: float, scale: int) -> int:
    scaled = component * scale
    return int(component) * scale if abs(scaled) == math.inf else math.floor(scaled)
