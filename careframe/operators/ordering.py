"""Window calculations over ordered groups of any size.

A Spark window processes each group in one task. Here an oversized group is range-partitioned into
consecutive slices. The window runs within each slice, and a small table of per-slice aggregates
supplies the carry-over state from the rest of the group. The choice of split points affects only
load balancing, never the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from careframe.functions.columns import ColumnOrName, alias_columns, as_column, filled
from careframe.operators.skew import HotKeys, find_hot_keys, lookup
from careframe.settings import SLICE_ROWS, shuffle_partitions

MAX_SPLIT_POINTS = 16_384
_SLICES_PER_PARTITION = 8

# Splitting at every sampled row would leave some slices ten times the average size.
_SAMPLED_ROWS_PER_SPLIT_POINT = 8

_SLICE = "_slice"


class Measure(ABC):
    """A window calculation over an ordered group that can be evaluated slice by slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate one slice, whose rows are ordered by ``sort_key``."""

    @abstractmethod
    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Return a slice's carry-over value from the summaries of the other slices in its group."""

    @abstractmethod
    def compute(self, window: WindowSpec, carry: Column) -> Column:
        """Compute a row's value from its slice's window and the carry-over value (null if none)."""


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


class Position(Measure):
    """The 1-based row number within the group."""

    def summary(self, sort_key: Column) -> Column:
        return F.count("*")

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_window(summary_window, -1))

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.row_number().over(window).cast("long") + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class RunningSum(Measure):
    """The cumulative sum through the current row, ignoring nulls; null until the first value."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(_cumulative_window(summary_window, -1))

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        slice_sum = F.sum(self.value).over(
            _cumulative_window(window, Window.currentRow)
        )
        return F.coalesce(slice_sum + carry, slice_sum, carry)


@dataclass(frozen=True)
class RunningMax(Measure):
    """The cumulative maximum through the current row; null until the first non-null value."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(_cumulative_window(summary_window, -1))

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.greatest(
            F.max(self.value).over(_cumulative_window(window, Window.currentRow)), carry
        )


@dataclass(frozen=True)
class GroupMax(Measure):
    """The maximum over the whole group; null if all values are null."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.max(summary).over(
            _cumulative_window(summary_window, Window.unboundedFollowing)
        )

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.greatest(
            F.max(self.value).over(
                _cumulative_window(window, Window.unboundedFollowing)
            ),
            carry,
        )


@dataclass(frozen=True)
class Previous(Measure):
    """The previous row's value (``lag``); null in the first row."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lag(summary).over(summary_window)

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.call_function("lag", as_column(self.value), F.lit(1), carry).over(
            window
        )


@dataclass(frozen=True)
class Next(Measure):
    """The next row's value (``lead``); null in the last row."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, sort_key)

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.lead(summary).over(summary_window)

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.call_function("lead", as_column(self.value), F.lit(1), carry).over(
            window
        )


@dataclass(frozen=True)
class ForwardFill(Measure):
    """The last non-null value at or before the current row; null if there is none."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(filled(self.value), sort_key))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            _cumulative_window(summary_window, -1)
        )

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        last_value = F.last(self.value, ignorenulls=True).over(
            _cumulative_window(window, Window.currentRow)
        )
        return F.coalesce(last_value, carry)


@dataclass(frozen=True)
class BackwardFill(Measure):
    """The first non-null value at or after the current row; null if there is none."""

    value: ColumnOrName

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self.value, F.when(filled(self.value), sort_key))

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        return _next_non_null(summary).over(summary_window)

    def compute(self, window: WindowSpec, carry: Column) -> Column:
        return F.coalesce(self.value, _next_non_null(self.value).over(window), carry)


def _next_non_null(value: ColumnOrName) -> Column:
    """Return ``lead`` ignoring nulls: O(n), versus O(n^2) for an unbounded following frame."""
    return F.call_function("lead", as_column(value), F.lit(1), F.lit(None), F.lit(True))


@dataclass(frozen=True)
class OrderedGroups:
    """Groups of rows sorted ascending, nulls first, with split points for the oversized groups.

    ``order`` must be unique within a group. Null is treated as a regular key, and without keys
    the whole table is one group. ``cuts`` holds the split points, each a row's key and order
    columns as JSON.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys | None = None
    cuts: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Choose split points from a sample of ``df``, which is scanned up to twice.

        Any DataFrame with a similar key distribution works, so pass the one that is cheapest to
        read: the source extract rather than a DataFrame derived from it.
        """
        spark = df.sparkSession
        sort_keys_df = df.select(*keys, *order)
        hot = find_hot_keys(keys, sort_keys_df) if keys else None
        hot_row_count = hot.estimated_rows if keys else sort_keys_df.count()
        target_splits = min(
            hot_row_count // SLICE_ROWS.value(spark),
            _SLICES_PER_PARTITION * shuffle_partitions(spark),
            MAX_SPLIT_POINTS // 2,
        )
        if not target_splits:
            return cls(tuple(keys), tuple(order), hot)
        fraction = min(
            1.0, target_splits * _SAMPLED_ROWS_PER_SPLIT_POINT / hot_row_count
        )
        sample = (
            (sort_keys_df.where(hot.matches) if keys else sort_keys_df)
            .sample(fraction, seed=0)
            .orderBy(*keys, *order)
            .select(F.to_json(F.struct("*")))
            .take(MAX_SPLIT_POINTS * _SAMPLED_ROWS_PER_SPLIT_POINT)
        )
        split_points = tuple(
            point for (point,) in sample[::_SAMPLED_ROWS_PER_SPLIT_POINT]
        )
        return cls(tuple(keys), tuple(order), hot, split_points)

    def annotate(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure."""
        if not self.cuts:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {
                    name: measure.compute(window, F.lit(None))
                    for name, measure in measures.items()
                }
            )
        sliced_df = self._with_slice(df)
        slice_keys = [*self.keys, _SLICE]
        # The broadcast is bounded: at most one carry-over row per hot key and per split point,
        # so MAX_HOT_KEYS + MAX_SPLIT_POINTS rows.
        joined_df = lookup(
            sliced_df, F.broadcast(self._carries(sliced_df, measures)), slice_keys
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        measure_columns = {
            name: measure.compute(slice_window, F.col(f"_carry_{name}"))
            for name, measure in measures.items()
        }
        return joined_df.withColumns(measure_columns).drop(
            _SLICE, *(f"_carry_{name}" for name in measures)
        )

    def run_steps(
        self, df: DataFrame, steps: Callable[[DataFrame, "OrderedGroups"], DataFrame]
    ) -> DataFrame:
        """Apply several per-key transformations, such as deduplication and window calculations.

        Small groups are repartitioned by key once, so no step shuffles them again. Hot keys are
        processed separately without repartitioning, so that each step can distribute them.
        """
        if not self.hot:
            return steps(df.repartition(*self.keys), self)
        regular_df = df.where(~self.hot.matches).repartition(*self.keys)
        hot_df = df.where(self.hot.matches)
        return steps(regular_df, replace(self, cuts=())).unionByName(
            steps(hot_df, self)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add the slice id: the count of split points at or before a row; null in small groups."""
        columns = [*self.keys, *self.order]
        split_points_type = ArrayType(df.select(*columns).schema)
        split_points = F.from_json(F.lit(f"[{','.join(self.cuts)}]"), split_points_type)
        is_hot = self.hot.matches if self.hot else F.lit(True)
        df = df.withColumn(_SLICE, F.when(is_hot, 0))
        # Binary search with one projection per step, which stays within whole-stage codegen.
        for bit in reversed(range(len(self.cuts).bit_length())):
            candidate = F.col(_SLICE) + (1 << bit)
            is_at_or_after = F.get(split_points, candidate - 1) <= F.struct(*columns)
            df = df.withColumn(
                _SLICE, F.when(is_at_or_after, candidate).otherwise(F.col(_SLICE))
            )
        return df

    def _carries(self, sliced_df: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        sort_key = F.struct(*self.order)
        by_column = {f"_carry_{name}": measure for name, measure in measures.items()}
        summaries_df = (
            sliced_df.where(self.hot.matches if self.hot else F.lit(True))
            .groupBy(*self.keys, _SLICE)
            .agg(
                *alias_columns(
                    {
                        name: measure.summary(sort_key)
                        for name, measure in by_column.items()
                    }
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        return summaries_df.withColumns(
            {
                name: measure.carry(F.col(name), summary_window)
                for name, measure in by_column.items()
            }
        )
