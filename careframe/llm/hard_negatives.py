"""Hard negative mining: find rows with a different label that score below an anchor's positives.

Anchors are scored against all candidates in two passes, using tiled Strassen matrix multiplication.
The first pass keeps a top-k heap of positives per anchor. Their scores define a score window for
each (anchor, positive) pair, and the second pass keeps a top-k heap of negatives per window. Spark
merges the per-task heaps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.llm.score_heaps import ScoreHeaps, merge_heaps
from careframe.llm.strassen import strassen_product
from careframe.llm.vector_grid import VectorGrid
from careframe.llm.vectors import (
    SCORE_LIMIT,
    WholeVectors,
    check_score_overflow,
    is_finite_vector,
)
from careframe.operators.groups import first_per_group
from careframe.sources.storage import materialize

_ANCHORS_PER_TILE = 128

_POSITIVE_SCHEMA = pa.schema(
    dict.fromkeys(["anchor_id", "positive_id", "score"], pa.int64())
)
_NEGATIVE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["anchor_id", "positive_id", "positive_score", "negative_id", "score"],
        pa.int64(),
    )
)


@dataclass(frozen=True)
class MiningRules:
    """Mining settings, including the number of positives per anchor and negatives per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. Lower
    scores provide little training signal, and higher scores are likely to be mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError(
                "The percents must lie from 0 to 100, the smaller one first"
            )


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    rules: MiningRules = MiningRules(),
    *,
    block_rows: int = 2048,
) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both inputs need a vec_id, an integer label and a ``vector``; other columns are ignored. Each
    component x is quantized to floor(scale * x), and a score is the exact inner product with the
    anchor. Positives are the top-scoring candidates with the anchor's label and a different id.
    Negatives are the top-scoring candidates with a different label within the positive's score
    window. Ties are broken by the smaller vec_id.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped.
    Shorter and empty vectors are zero-padded. Duplicate candidates each occupy a top-k slot, but
    exact duplicate positives are listed once. Anchors are deduplicated by id, keeping the smallest
    label and vector. A positive with a negative score has no window, and one whose score overflows
    a long raises an error. Anchors without positives or negatives produce no rows, and empty input
    produces an empty result.
    """
    anchors = materialize(
        first_per_group(_filter_valid_vectors(anchors), ["vec_id"], ["label", "vector"])
    )
    # Sorting leaves few labels per tile, so the first pass scores each tile against fewer anchors.
    sorted_candidates = _filter_valid_vectors(candidates).sortWithinPartitions("label")
    grid = VectorGrid.store(anchors, sorted_candidates, block_rows)

    task_heaps = grid.scan(
        anchors, partial(_find_top_positives, rules), _POSITIVE_SCHEMA
    )
    positives = merge_heaps(task_heaps, ["anchor_id"], "positive_id", rules.positives)
    anchors_with_windows = materialize(
        anchors.join(_compute_score_windows(positives, rules), "vec_id")
    )

    task_heaps = grid.scan(
        anchors_with_windows, partial(_find_top_negatives, rules), _NEGATIVE_SCHEMA
    )
    pair_keys = ["anchor_id", "positive_id"]
    return merge_heaps(
        task_heaps, [*pair_keys, "positive_score"], "negative_id", rules.negatives
    ).select(
        *pair_keys,
        "rank",
        "negative_id",
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector"
    )
    return typed_df.where(filled("vec_id", "label") & is_finite_vector("vector"))


def _compute_score_windows(positives: DataFrame, rules: MiningRules) -> DataFrame:
    """Collect each anchor's positives with the lower and upper score bounds for their negatives."""

    def percent_of_score(percent: int, rounding: int) -> Column:
        numerator = F.col("score").cast("decimal(20,0)") * percent + rounding
        return F.call_function("div", numerator, F.lit(100))

    score_window = F.struct(
        "positive_id",
        check_score_overflow("score").alias("positive_score"),
        percent_of_score(rules.min_percent, rounding=99).alias("low"),
        percent_of_score(rules.max_percent, rounding=0).alias("high"),
    )
    return (
        positives.where(F.col("score") >= 0)
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.collect_set(score_window).alias("windows"))
    )


@dataclass(frozen=True)
class _Rows:
    """An in-memory batch of anchors or candidates within a task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: WholeVectors

    @classmethod
    def of(cls, batch: pa.RecordBatch, scale: int) -> "_Rows":
        """Build from a record batch with vec_id, label and vector columns."""
        vectors = WholeVectors.of(batch["vector"], scale)
        return cls(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), vectors)

    def scores(self, rows: np.ndarray | slice, candidates: "_Rows") -> np.ndarray:
        """Compute one tile of inner products between the selected rows and all candidates."""
        selected = self.vectors.take(rows)
        return selected.scores(
            candidates.vectors, lambda left, right, _: strassen_product(left, right)
        )


def _find_top_positives(
    rules: MiningRules, block: pa.RecordBatch, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors = _Rows.of(block, rules.scale)
    heaps = ScoreHeaps(np.full(len(block), -SCORE_LIMIT), rules.positives)
    for tile in tiles:
        candidates = _Rows.of(tile.sort_by("vec_id"), rules.scale)
        matching_rows = np.flatnonzero(np.isin(anchors.labels, candidates.labels))
        for start in range(0, len(matching_rows), _ANCHORS_PER_TILE):
            rows = matching_rows[start : start + _ANCHORS_PER_TILE]
            eligible = anchors.labels[rows, None] == candidates.labels
            eligible &= anchors.ids[rows, None] != candidates.ids
            heaps.offer(
                rows, anchors.scores(rows, candidates), candidates.ids, eligible
            )
    rows, ids, scores = heaps.entries()
    yield pa.record_batch([anchors.ids[rows], ids, scores], _POSITIVE_SCHEMA)


def _find_top_negatives(
    rules: MiningRules, block: pa.RecordBatch, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchors = _Rows.of(block, rules.scale)
    windows = block["windows"]
    anchor_indices = pc.list_parent_indices(windows).to_numpy()
    positive_ids, positive_scores, lows, highs = (
        c.to_numpy() for c in windows.flatten().flatten()
    )
    heaps = ScoreHeaps(lows, rules.negatives)
    for tile in tiles:
        candidates = _Rows.of(tile.sort_by("vec_id"), rules.scale)
        for start in range(0, len(block), _ANCHORS_PER_TILE):
            stop = start + _ANCHORS_PER_TILE
            heap_indices = np.arange(*np.searchsorted(anchor_indices, [start, stop]))
            scores = anchors.scores(slice(start, stop), candidates)
            rows = anchor_indices[heap_indices] - start
            columns = _find_candidate_columns(
                scores, rows, heaps.floors[heap_indices], highs[heap_indices]
            )
            scores = scores[:, columns][rows]
            eligible = (
                anchors.labels[anchor_indices[heap_indices], None]
                != candidates.labels[columns]
            )
            eligible &= scores <= highs[heap_indices, None]
            heaps.offer(heap_indices, scores, candidates.ids[columns], eligible)
    heap_indices, ids, scores = heaps.entries()
    pairs = [
        anchors.ids[anchor_indices[heap_indices]],
        positive_ids[heap_indices],
        positive_scores[heap_indices],
    ]
    yield pa.record_batch([*pairs, ids, scores], _NEGATIVE_SCHEMA)


def _find_candidate_columns(
    scores: np.ndarray, rows: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the indices of columns with a score inside the overall bounds of its row's windows.

    ``rows`` must be sorted in ascending order. Fewer columns pass this prefilter as the heaps fill,
    and only those are checked against the individual windows.
    """
    offsets = np.searchsorted(rows, np.arange(len(scores)))
    row_min = np.minimum.reduceat(lows, offsets)
    row_max = np.maximum.reduceat(highs, offsets)
    return np.flatnonzero(
        ((scores >= row_min[:, None]) & (scores <= row_max[:, None])).any(axis=0)
    )
