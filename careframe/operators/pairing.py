"""Greedy one-to-one matching of overlapping date ranges from two tables, closest first.

Rows of one side with the same key and dates form an equivalence *class*, ordered by id. Identical
classes on the two sides are matched by row number in a plain join, which handles most rows and any
heavily duplicated ranges. The remaining rows need sequential matching, as each match depends on
earlier ones. They are split at gaps in date coverage (gaps and islands), and each *island* is
matched in order within one task, class by class, so that duplicates never cause fan-out.
"""

import heapq
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, product, takewhile
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.ordering import OrderedGroups, Position
from careframe.operators.overlap import Ranges
from careframe.operators.skew import lookup
from careframe.sources.shipping import ship_library
from careframe.sources.storage import materialize

_RANGE_KEYS = ["key", "start", "end"]
_CLASS_KEYS = [*_RANGE_KEYS, "is_left"]
_ISLAND_KEYS = ["key", "island"]

_PAIRS_PER_BATCH = 10_000

# One side's unmatched ids in ascending order, keyed by (start, end).
_IdsByRange = dict[tuple[int, int], deque[int]]


def pair_closest(
    left: Ranges, right: Ranges, *, key: str, ids: tuple[str, str]
) -> DataFrame:
    """Return the left and right ``ids`` of each matched pair. Ids must be unique integers.

    Two rows are a candidate pair if they share the key and their ranges overlap; nulls never match.
    Candidates are ordered by the days between their starts, then between their ends, then by the
    left and the right id. Each is accepted unless one of its rows is already matched.
    """
    members_df = _members(left, key, ids[0], True).union(
        _members(right, key, ids[1], False)
    )
    numbered_df = OrderedGroups.of(members_df, _CLASS_KEYS, ["id"]).annotate(
        members_df, place=Position()
    )
    is_left = F.col("is_left")
    aligned_df = materialize(
        numbered_df.groupBy(*_RANGE_KEYS, "place").agg(
            F.max(F.when(is_left, F.col("id"))).alias("left"),
            F.max(F.when(~is_left, F.col("id"))).alias("right"),
        )
    )
    # A reversed range does not overlap itself.
    is_exact_match = filled("left", "right") & (F.col("start") <= F.col("end"))
    unmatched_df = (
        aligned_df.where(~is_exact_match)
        .select(
            *_RANGE_KEYS,
            "place",
            F.posexplode(F.array("left", "right")).alias("side", "id"),
        )
        .where(filled("id"))
        .withColumn("is_left", F.col("side") == 0)
    )
    islands_df = (
        _prune_candidates(unmatched_df)
        .repartition(*_ISLAND_KEYS)
        .sortWithinPartitions(*_ISLAND_KEYS, "id")
    )
    ship_library(aligned_df.sparkSession)
    greedy_pairs_df = islands_df.select(
        *_ISLAND_KEYS, "is_left", "start", "end", "id"
    ).mapInArrow(_match_batches, "left long, right long")
    return (
        aligned_df.where(is_exact_match)
        .select("left", "right")
        .union(greedy_pairs_df)
        .toDF(*ids)
    )


def _members(side: Ranges, key: str, id_col: str, is_left: bool) -> DataFrame:
    return side.rows.select(
        F.col(key).alias("key"),
        F.unix_date(side.span.first_day).alias("start"),
        F.unix_date(side.span.last_day).alias("end"),
        F.lit(is_left).alias("is_left"),
        F.col(id_col).cast("long").alias("id"),
    ).where(filled(*_RANGE_KEYS))


def _prune_candidates(unmatched_df: DataFrame) -> DataFrame:
    """Add the island id and cap each class at the island's row count on the opposite side."""
    classes_df = unmatched_df.groupBy(_CLASS_KEYS).agg(
        F.count("*").alias("size"), F.min("place").alias("first")
    )
    earliest = F.least("start", "end")
    latest = F.greatest("start", "end")
    key_window = Window.partitionBy("key").orderBy(earliest, *_CLASS_KEYS[1:])
    prev_max_end = F.max(latest).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_left = F.col("is_left")
    island_window = Window.partitionBy(_ISLAND_KEYS)
    left_count, right_count = (
        F.sum(F.when(s, F.col("size"))).over(island_window) for s in (is_left, ~is_left)
    )
    limits_df = (
        classes_df.withColumn("follows_gap", earliest > prev_max_end)
        .withColumn("island", F.count_if("follows_gap").over(key_window))
        .withColumn(
            "limit", F.col("first") + F.when(is_left, right_count).otherwise(left_count)
        )
        .where(filled("limit"))
    )
    return lookup(unmatched_df, limits_df, _CLASS_KEYS, "inner").where(
        F.col("place") < F.col("limit")
    )


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    pairs = (
        pair
        for _, island in groupby(rows, itemgetter(0, 1))
        for pair in _match_island(island)
    )
    while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(ids, pa.int64()) for ids in zip(*chunk)], ["left", "right"]
        )


def _match_island(island: Iterable[tuple]) -> Iterator[tuple[int, int]]:
    left_ids = defaultdict(deque)
    right_ids = defaultdict(deque)
    for *_, is_left, start, end, row_id in island:
        (left_ids if is_left else right_ids)[start, end].append(row_id)
    for candidates in _candidates_by_distance(left_ids, right_ids):
        heap = sorted(
            (left_ids[left_range][0], left_range)
            for left_range in candidates
            if left_ids[left_range]
        )
        while heap:
            _, left_range = heapq.heappop(heap)
            if available := [
                right_ids[r] for r in candidates[left_range] if right_ids[r]
            ]:
                yield left_ids[left_range].popleft(), min(
                    available, key=itemgetter(0)
                ).popleft()
                if left_ids[left_range]:
                    heapq.heappush(heap, (left_ids[left_range][0], left_range))


def _candidates_by_distance(
    left_ids: _IdsByRange, right_ids: _IdsByRange
) -> Iterator[dict[tuple, list[tuple]]]:
    """Yield a mapping of left classes to overlapping right classes per distance, closest first.

    Only one start distance is held in memory at a time, for classes that still have unmatched ids.
    """
    left_ends = _group_ends_by_start(left_ids)
    right_ends = _group_ends_by_start(right_ids)
    right_starts = list(right_ends)

    def iter_start_pairs(left_start: int) -> Iterator[tuple[int, int, int]]:
        nearest = takewhile(
            lambda _: left_ends[left_start],
            _iter_days_by_distance(right_starts, left_start),
        )
        return (
            (abs(left_start - right_start), left_start, right_start)
            for right_start in nearest
        )

    for _, equidistant in groupby(
        heapq.merge(*map(iter_start_pairs, left_ends)), itemgetter(0)
    ):
        by_end_distance = defaultdict(lambda: defaultdict(list))
        for _, left_start, right_start in equidistant:
            left_ends[left_start] = [
                end for end in left_ends[left_start] if left_ids[left_start, end]
            ]
            right_ends[right_start] = [
                end for end in right_ends[right_start] if right_ids[right_start, end]
            ]
            valid_left_ends = (
                end for end in left_ends[left_start] if right_start <= end
            )
            valid_right_ends = (
                end for end in right_ends[right_start] if left_start <= end
            )
            for left_end, right_end in product(valid_left_ends, valid_right_ends):
                by_end_distance[abs(left_end - right_end)][left_start, left_end].append(
                    (right_start, right_end)
                )
        yield from (by_end_distance[distance] for distance in sorted(by_end_distance))


def _group_ends_by_start(ids_by_range: _IdsByRange) -> dict[int, list[int]]:
    """Map each start day to its end days, both in ascending order."""
    by_start = groupby(sorted(ids_by_range), itemgetter(0))
    return {start: [end for _, end in ranges] for start, ranges in by_start}


def _iter_days_by_distance(days: list[int], origin: int) -> Iterator[int]:
    """Iterate over ``days``, which must be sorted ascending, by distance from ``origin``."""
    index = bisect_left(days, origin)
    sides = (
        map(days.__getitem__, r)
        for r in (reversed(range(index)), range(index, len(days)))
    )
    return heapq.merge(*sides, key=lambda day: abs(day - origin))
