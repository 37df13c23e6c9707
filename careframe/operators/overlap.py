"""Range joins on an equal key and overlapping date ranges.

For a regular key, the fastest plan is an equi-join with a date predicate on its few pairs. For a
hot key that would be a Cartesian product in a single task, so those rows use a different plan:
they are pre-aggregated to distinct date ranges, whose count is bounded by the calendar, and
ranges are joined only within the short date bins they share. Both plans return the same rows.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns, filled
from careframe.functions.dates import Span
from careframe.operators.skew import HotKeys, find_hot_keys, join_exploded, lookup
from careframe.settings import fanout_partitions

# Bin numbers are taken modulo _BIN_COUNT, so a range of any length maps to at most that many bins.
_BIN_DAYS = 8
_BIN_COUNT = 128

_BIN = "_bin"
_DAY = "_day"


@dataclass(frozen=True)
class Ranges:
    """A DataFrame and the date range that each of its rows covers."""

    rows: DataFrame
    span: Span

    def where(self, condition: Column) -> "Ranges":
        """Filter rows by the condition."""
        return Ranges(self.rows.where(condition), self.span)

    def distinct(self) -> "Ranges":
        """Drop duplicate rows."""
        return Ranges(self.rows.distinct(), self.span)


def join_overlapping(
    left: Ranges, *others: Ranges, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left join each row to every combination of the rows that overlap it in ``others``.

    A side without a match contributes one row of nulls. To match only some rows of a side, filter
    that side first. ``key`` must be the only column the sides share.
    """
    _check_distinct_columns(key, left, *others)
    if hot is None:
        hot = find_hot_keys([key], left.rows, *(other.rows for other in others))

    def join_regular_keys(left: Ranges, *others: Ranges) -> DataFrame:
        for other in others:
            left = Ranges(_left_join(left, other, key), left.span)
        return left.rows

    def join_hot_keys(left: Ranges, *others: Ranges) -> DataFrame:
        # Use inner joins, because Spark can split both of their sides when a bin is skewed.
        sides = {f"_matches_{index}": other for index, other in enumerate(others)}
        df = _flag_overlaps_by_day(left, sides, key)
        for flag, other in sides.items():
            pairs_df = overlapping_pairs(
                Ranges(df.where(flag), left.span), other, [key]
            )
            df = pairs_df.unionByName(df.where(~F.col(flag)), allowMissingColumns=True)
        return df.drop(*sides)

    return _route_by_skew(hot, join_regular_keys, join_hot_keys, left, *others)


def flag_overlapping(
    left: Ranges, others: Mapping[str, Ranges], *, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add one boolean column per entry of ``others``: whether any of its rows overlaps the row.

    No row pairs are generated. A row has an overlap if and only if the latest end among the ranges
    starting by its last day is on or after its first day, so one running maximum covers all rows.
    """
    if hot is None:
        hot = find_hot_keys(
            [key], left.rows, *(other.rows for other in others.values())
        )

    def flag_regular_keys(left: Ranges, *sides: Ranges) -> DataFrame:
        return _flag_overlaps_by_row(left, dict(zip(others, sides)), key)

    def flag_hot_keys(left: Ranges, *sides: Ranges) -> DataFrame:
        return _flag_overlaps_by_day(left, dict(zip(others, sides)), key)

    return _route_by_skew(hot, flag_regular_keys, flag_hot_keys, left, *others.values())


def aggregate_overlapping(
    left: Ranges,
    right: Ranges,
    *,
    key: str,
    measures: dict[str, Column],
    fold: dict[str, Column] | None = None,
    drop_copies: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``measures``, aggregated over the right rows that overlap each left row.

    The left rows must be distinct; ``drop_copies`` deduplicates them without an extra shuffle.
    Measures may use the right side's columns and the left side's dates, and must be null or
    empty without a match, as ``sum``, ``min`` and ``collect_set`` are.

    ``fold`` maps each non-date right column that the measures use to an expression that
    pre-aggregates it over rows with the same dates without changing the measures.
    """
    _check_distinct_columns(key, left, right)
    if hot is None:
        hot = find_hot_keys([key], left.rows, right.rows)

    def aggregate_regular_keys(left: Ranges, right: Ranges) -> DataFrame:
        if drop_copies:
            left = Ranges(left.rows.repartition(key), left.span).distinct()
        return (
            _left_join(left, right, key)
            .groupBy(*left.rows.columns)
            .agg(*alias_columns(measures))
        )

    def aggregate_hot_keys(left: Ranges, right: Ranges) -> DataFrame:
        range_keys = [key, *left.span.columns]
        pairs_df = overlapping_pairs(
            _preaggregate_ranges(left, key),
            _preaggregate_ranges(right, key, fold),
            [key],
            spread=True,
        )
        left_df = left.rows.distinct() if drop_copies else left.rows
        return lookup(
            left_df,
            pairs_df.groupBy(*range_keys).agg(*alias_columns(measures)),
            range_keys,
        )

    return _route_by_skew(hot, aggregate_regular_keys, aggregate_hot_keys, left, right)


def overlapping_pairs(
    left: Ranges, right: Ranges, keys: Sequence[str], spread: bool = False
) -> DataFrame:
    """Inner join overlapping ranges by date bin.

    To avoid duplicates, a pair is kept only in the bin of its later start, which both ranges cover.
    ``spread`` sets an explicit partition count, for inputs so small that Spark would use one task
    even though they produce many pairs.
    """
    left_df = _explode_bins(left)
    if spread:
        left_df = left_df.repartition(
            fanout_partitions(left_df.sparkSession), *keys, _BIN
        )
    later_start = F.greatest(left.span.first_day, right.span.first_day)
    is_start_bin = F.col(_BIN) == F.pmod(_bin_number(later_start), F.lit(_BIN_COUNT))
    candidates_df = join_exploded(left_df, _explode_bins(right), [*keys, _BIN])
    return candidates_df.where(left.span.overlaps(right.span) & is_start_bin).drop(_BIN)


def calendar_bins(span: Span, bin_days: int) -> Column:
    """Return a bounded array of bin ids for a range; overlapping ranges share at least one."""
    return F.transform(
        _bin_numbers(span, bin_days), lambda n: F.pmod(n, F.lit(_BIN_COUNT))
    )


def _route_by_skew(
    hot: HotKeys,
    regular_fn: Callable[..., DataFrame],
    hot_fn: Callable[..., DataFrame],
    *sides: Ranges,
) -> DataFrame:
    if not hot:
        return regular_fn(*sides)
    regular_df = regular_fn(*(side.where(~hot.matches) for side in sides))
    return regular_df.unionByName(hot_fn(*(side.where(hot.matches) for side in sides)))


def _check_distinct_columns(key: str, *sides: Ranges) -> None:
    columns = [
        column for side in sides for column in side.rows.columns if column != key
    ]
    duplicates = sorted({column for column in columns if columns.count(column) > 1})
    if duplicates:
        raise ValueError(
            f"Rename or drop the columns that several sides have: {duplicates}"
        )


def _left_join(left: Ranges, right: Ranges, key: str) -> DataFrame:
    right_df = right.rows.withColumnRenamed(key, "_right_key")
    join_condition = (F.col(key) == F.col("_right_key")) & left.span.overlaps(
        right.span
    )
    return left.rows.join(right_df, join_condition, "left").drop("_right_key")


def _flag_overlaps_by_row(
    left: Ranges, others: Mapping[str, Ranges], key: str
) -> DataFrame:
    probe_df = left.rows.withColumn(_DAY, left.span.last_day)
    bounds_dfs = [_to_range_bounds(other, key, flag) for flag, other in others.items()]
    return _max_end_to_flags(
        _with_running_max_end(probe_df, bounds_dfs, key, others), left.span, others
    )


def _flag_overlaps_by_day(
    left: Ranges, others: Mapping[str, Ranges], key: str
) -> DataFrame:
    probe_df = left.rows.withColumn(_DAY, left.span.last_day)
    bounds_dfs = [
        _to_range_bounds(other, key, flag)
        .groupBy(key, _DAY)
        .agg(F.max(flag).alias(flag))
        for flag, other in others.items()
    ]
    max_end_df = _with_running_max_end(
        probe_df.select(key, _DAY).distinct(), bounds_dfs, key, others
    )
    return _max_end_to_flags(
        lookup(probe_df, max_end_df, [key, _DAY]), left.span, others
    )


def _to_range_bounds(side: Ranges, key: str, flag: str) -> DataFrame:
    bounds_df = side.rows.select(
        key, side.span.first_day.alias(_DAY), side.span.last_day.alias(flag)
    )
    return bounds_df.where(filled(key, _DAY, flag))


def _with_running_max_end(
    probe_df: DataFrame, bounds_dfs: list[DataFrame], key: str, flags: Iterable[str]
) -> DataFrame:
    """Add, per flag, the latest end among ranges starting on or before each probe row's day."""
    timeline_df = probe_df.withColumn("_is_question", F.lit(True))
    for bounds_df in bounds_dfs:
        timeline_df = timeline_df.unionByName(bounds_df, allowMissingColumns=True)
    running_window = (
        Window.partitionBy(key)
        .orderBy(_DAY, F.asc_nulls_first("_is_question"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    max_end_df = timeline_df.withColumns(
        {flag: F.max(flag).over(running_window) for flag in flags}
    )
    return max_end_df.where("_is_question").drop("_is_question")


def _max_end_to_flags(df: DataFrame, span: Span, flags: Iterable[str]) -> DataFrame:
    overlaps = {
        flag: (F.col(flag) >= span.first_day).eqNullSafe(True) for flag in flags
    }
    return df.withColumns(overlaps).drop(_DAY)


def _preaggregate_ranges(
    side: Ranges, key: str, fold: dict[str, Column] | None = None
) -> Ranges:
    range_keys = [key, *side.span.columns]
    if fold:
        return Ranges(
            side.rows.groupBy(*range_keys).agg(*alias_columns(fold)), side.span
        )
    return Ranges(side.rows.select(*range_keys).distinct(), side.span)


def _bin_number(day: Column, bin_days: int = _BIN_DAYS) -> Column:
    return F.floor(F.unix_date(day) / bin_days)


def _bin_numbers(span: Span, bin_days: int = _BIN_DAYS) -> Column:
    """Return the bins a range covers, before the modulo; a reversed range gets its start bin."""
    first, last = (
        _bin_number(day, bin_days) for day in (span.first_day, span.last_day)
    )
    return F.sequence(first, F.least(F.greatest(last, first), first + (_BIN_COUNT - 1)))


def _explode_bins(side: Ranges) -> DataFrame:
    """Explode each row into one row per bin that its range covers."""
    exploded_df = side.rows.withColumn(_BIN, F.explode(_bin_numbers(side.span)))
    return exploded_df.withColumn(_BIN, F.pmod(_BIN, F.lit(_BIN_COUNT)))
