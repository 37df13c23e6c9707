"""Bounded top-k heaps of scored candidates, built per task and merged by Spark."""

import heapq
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ScoreHeaps:
    """One heap per slot, holding the top ``size`` entries by descending score, then ascending id.

    ``floors`` holds the minimum score that each slot accepts, and rises once its heap is full.
    """

    def __init__(self, min_scores: np.ndarray, size: int) -> None:
        self.floors = min_scores.copy()
        self._size = size
        self._last_ids = np.full(len(min_scores), np.iinfo(np.int64).max)
        # Ids are stored bitwise-inverted so that the root of a heap is its lowest-ranked entry.
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in min_scores]

    def offer(
        self,
        slots: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        """Push the eligible ``scores``, a matrix of distinct slots by ascending candidate ids."""
        min_scores = self.floors[slots, None]
        wins_tie = (scores == min_scores) & (ids <= self._last_ids[slots, None])
        rows, columns = np.nonzero(eligible & ((scores > min_scores) | wins_tie))
        # Only the batch's top k per slot can be retained, so prune before pushing one by one.
        columns = columns[np.lexsort((~scores[rows, columns], rows))]
        is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < self._size
        rows, columns = rows[is_top_k], columns[is_top_k]
        entries = zip(
            scores[rows, columns].tolist(), (~ids[columns]).tolist(), strict=True
        )
        for slot, entry in zip(slots[rows].tolist(), entries, strict=True):
            heap = self._heaps[slot]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, entry
            )
            if len(heap) == self._size:
                self.floors[slot], self._last_ids[slot] = heap[0][0], ~heap[0][1]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slots, ids and scores of all heap entries."""
        rows = [
            (slot, ~key, score)
            for slot, heap in enumerate(self._heaps)
            for score, key in heap
        ]
        return tuple(np.array(rows, np.int64).reshape(-1, 3).T.copy())


def merge_heaps(
    entries: DataFrame, slot_cols: Sequence[str], candidate_col: str, size: int
) -> DataFrame:
    """Merge per-task heap entries into the top ``size`` per slot, adding a rank column."""
    rank_window = Window.partitionBy(*slot_cols).orderBy(F.desc("score"), candidate_col)
    return entries.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= size
    )
