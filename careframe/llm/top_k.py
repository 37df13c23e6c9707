"""Exact top-k inner product search using histogram-based selection instead of sorting scores.

In each pass, every task scores its cell of the query-candidate grid and emits one histogram per
query. The merged histograms locate the bin containing the kth score, and the next pass subdivides
that bin. The initial bins grow geometrically, so the score range need not be known in advance. If
many candidates tie on the kth score, their ids are binned in the same way. A final pass emits the
few rows that meet the cutoff. Cutoffs stay in a DataFrame, and each pass is one job for all queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.llm.vector_grid import VectorGrid
from careframe.llm.vectors import WholeVectors, check_score_overflow, is_finite_vector
from careframe.operators.groups import first_per_group
from careframe.sources.storage import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

_BIN_BITS = 9
_BINS = 1 << _BIN_BITS

# Lower edges of the initial bins: four per power of two, on both sides of zero.
_STEPS = sorted({int(2 ** (i / 4)) for i in range(4 * 63)})
_INITIAL_BIN_EDGES = np.array(
    [_LOWEST, *(-step for step in reversed(_STEPS)), 0, *_STEPS]
)

# A bin with at most this multiple of k candidates is not subdivided.
_TOLERATED_SURPLUS = 8

# Below this limit, double precision is exact and much faster than integer arithmetic.
_EXACT_DOUBLE_LIMIT = 2**52

_HISTOGRAM_SCHEMA = pa.schema(
    dict.fromkeys(["vec_id", "bin", "count", "least", "greatest"], pa.int64())
)
_MATCH_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    scale: int = 1,
    block_rows: int = 2048
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's ``k`` highest inner products.

    Both inputs need vec_id and ``vector`` columns; other columns are ignored. Each component x is
    quantized to floor(scale * x). A query never matches its own id, and ties are broken by the
    smaller vec_id. If there are fewer than ``k`` candidates, all are returned.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. All others
    are searched regardless of magnitude; overflow is an error only if a returned score does not fit
    in a long. Shorter and empty vectors are zero-padded. Duplicate candidates are ranked separately,
    while queries are deduplicated by id, keeping the smallest vector. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    initial_cutoff = {"wanted": k, "tie": None, "low": _LOWEST, "high": _HIGHEST}
    deduped_df = first_per_group(_filter_valid_vectors(queries), ["vec_id"], ["vector"])
    cutoffs = materialize(
        deduped_df.withColumns(
            {n: F.lit(v).cast("long") for n, v in initial_cutoff.items()}
        )
    )
    grid = VectorGrid.store(cutoffs, _filter_valid_vectors(candidates), block_rows)
    task = _SearchTask(scale)

    converged_dfs = []
    while not (converged_dfs and cutoffs.isEmpty()):
        cutoffs = materialize(
            _refine_cutoffs(
                cutoffs, grid.scan(cutoffs, task.histograms, _HISTOGRAM_SCHEMA), k
            )
        )
        converged_dfs.append(cutoffs.where("is_settled"))
        cutoffs = cutoffs.where("NOT is_settled")
    matches_df = grid.scan(
        reduce(DataFrame.union, converged_dfs), task.matches, _MATCH_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = matches_df.withColumn("rank", rank).where(F.col("rank") <= k)
    return top_k_df.select(
        "query_id", "rank", "vec_id", check_score_overflow("score").alias("score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(F.col("vec_id").cast("long"), "vector")
    return typed_df.where(filled("vec_id") & is_finite_vector("vector"))


def _refine_cutoffs(cutoffs: DataFrame, histograms: DataFrame, k: int) -> DataFrame:
    """Narrow each cutoff to the bin containing the kth candidate, and add is_settled.

    ``wanted`` is the number of candidates still needed from the *key* range ``low`` to ``high``.
    The key is the score or, among candidates whose score equals ``tie``, the bitwise NOT of the id.
    """
    desc_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    count = F.col("count")
    min_key = F.col("least")
    max_key = F.col("greatest")
    bins_df = (
        histograms.groupBy("vec_id", "bin")
        .agg(F.sum(count), F.min(min_key), F.max(max_key))
        .toDF(*_HISTOGRAM_SCHEMA.names)
        .withColumn("above", F.sum(count).over(desc_window) - count)
        .withColumnRenamed("vec_id", "owner")
    )
    is_kth_bin = F.col("wanted").between(F.col("above") + 1, F.col("above") + count)
    is_oversized = (count > _TOLERATED_SURPLUS * k).eqNullSafe(True)
    needs_tiebreak = is_oversized & (min_key == max_key) & ~filled("tie")
    return cutoffs.join(
        bins_df, (F.col("vec_id") == F.col("owner")) & is_kth_bin, "left"
    ).select(
        "vec_id",
        "vector",
        (F.col("wanted") - F.zeroifnull("above")).alias("wanted"),
        F.when(needs_tiebreak, min_key).otherwise(F.col("tie")).alias("tie"),
        F.when(needs_tiebreak, _LOWEST)
        .otherwise(F.coalesce(min_key, "low"))
        .alias("low"),
        F.when(needs_tiebreak, _HIGHEST)
        .otherwise(F.coalesce(max_key, "high"))
        .alias("high"),
        (~is_oversized | ((min_key == max_key) & filled("tie"))).alias("is_settled"),
    )


@dataclass(frozen=True)
class _SearchTask:
    """Executor-side search over one block of query cutoffs and one stripe of candidate tiles."""

    scale: int

    def histograms(
        self, cutoffs: pa.RecordBatch, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build a histogram of the keys in each cutoff range, with each bin's min and max key.

        The global kth key is at least as high as any task's local kth, so lower bins are pruned.
        """
        low, high, remaining = (
            cutoffs[name].to_numpy() for name in ("low", "high", "wanted")
        )
        bins = _Bins.between(low, high)
        thresholds = low.copy()
        counts, mins, maxes = (
            np.full((len(cutoffs), _BINS), n) for n in (0, _HIGHEST, _LOWEST)
        )
        for rows, _, _, keys, above_tie in self._reaching(cutoffs, thresholds, tiles):
            in_range = ~above_tie & (keys <= high[rows])
            rows, keys = rows[in_range], keys[in_range]
            flat_indices = rows * _BINS + bins.number(rows, keys)
            np.add.at(counts.reshape(-1), flat_indices, 1)
            np.minimum.at(mins.reshape(-1), flat_indices, keys)
            np.maximum.at(maxes.reshape(-1), flat_indices, keys)
            updated_rows = np.flatnonzero(np.bincount(rows))
            cumulative_counts = np.cumsum(counts[updated_rows, :0:-1], axis=1)
            kth_bin = (cumulative_counts >= remaining[updated_rows, None]).sum(axis=1)
            counts[updated_rows] *= np.arange(_BINS) >= kth_bin[:, None]
            thresholds[updated_rows] = bins.lower_edge(updated_rows, kth_bin)
        nonzero = np.nonzero(counts)
        query_ids = cutoffs["vec_id"].to_numpy()[nonzero[0]]
        yield pa.record_batch(
            [
                query_ids,
                nonzero[1].copy(),
                counts[nonzero],
                mins[nonzero],
                maxes[nonzero],
            ],
            _HISTOGRAM_SCHEMA,
        )

    def matches(
        self, cutoffs: pa.RecordBatch, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidates within or above each query's cutoff range."""
        for rows, ids, scores, _, _ in self._reaching(
            cutoffs, cutoffs["low"].to_numpy(), tiles
        ):
            yield pa.record_batch(
                [cutoffs["vec_id"].to_numpy()[rows], ids, scores], _MATCH_SCHEMA
            )

    def _reaching(
        self,
        cutoffs: pa.RecordBatch,
        thresholds: np.ndarray,
        tiles: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Score each tile and yield the query-candidate pairs that meet the current thresholds.

        The caller may update ``thresholds`` in place between tiles. Yields parallel arrays of cutoff
        row index, candidate id, score, key, and whether the score exceeds the tie score.
        """
        queries = WholeVectors.of(cutoffs["vector"], self.scale)
        query_ids = cutoffs["vec_id"].to_numpy()
        has_tie = cutoffs["tie"].is_valid().to_numpy(zero_copy_only=False)
        tie_scores = cutoffs["tie"].fill_null(_HIGHEST).to_numpy()
        for tile in tiles:
            products = queries.scores(
                WholeVectors.of(tile["vector"], self.scale), _matmul
            )
            rows, cols = np.nonzero(
                products >= np.where(has_tie, tie_scores, thresholds)[:, None]
            )
            ids, scores = tile["vec_id"].to_numpy()[cols], products[rows, cols]
            keys, above_tie = (
                np.where(has_tie[rows], ~ids, scores),
                scores > tie_scores[rows],
            )
            mask = (above_tie | (keys >= thresholds[rows])) & (ids != query_ids[rows])
            yield tuple(values[mask] for values in (rows, ids, scores, keys, above_tie))


@dataclass(frozen=True)
class _Bins:
    """Per-cutoff bins: geometric for the full key range, else ``2**shift`` wide from ``low``."""

    low: np.ndarray
    shift: np.ndarray
    is_geometric: np.ndarray

    @classmethod
    def between(cls, low: np.ndarray, high: np.ndarray) -> "_Bins":
        """Create bins that cover the given ranges."""
        bits = [span.bit_length() for span in (high - low).view(np.uint64).tolist()]
        shift = np.maximum(np.array(bits) - _BIN_BITS, 0)
        return cls(low, shift, (low == _LOWEST) & (high == _HIGHEST))

    def number(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the bin index of each key in its row's histogram."""
        indices = (keys - self.low[rows]) >> self.shift[rows]
        geometric = self.is_geometric[rows]
        indices[geometric] = (
            np.searchsorted(_INITIAL_BIN_EDGES, keys[geometric], side="right") - 1
        )
        return indices

    def lower_edge(self, rows: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the inclusive lower edge of each given bin in its row's histogram."""
        linear_edges = self.low[rows] + (indices << self.shift[rows])
        return np.where(
            self.is_geometric[rows],
            _INITIAL_BIN_EDGES.take(indices, mode="clip"),
            linear_edges,
        )


def _matmul(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    if bound < _EXACT_DOUBLE_LIMIT:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right
