"""Exact percentiles from value counts, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import any_of, filled
from careframe.operators.skew import broadcast_if_small, lookup
from careframe.operators.subtotals import (
    ROLLED_UP,
    is_rolled_up,
    level_grouping_id,
    rollup_levels,
    ensure_grand_total,
)

# Each log-scale bin is 0.5% wide, so 18,000 bins cover all 64-bit numbers.
_BINS_PER_LOG_UNIT = 200


def histogram_percentiles(
    rows: DataFrame, dimensions: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute percentiles per rollup level in one pass, for low-cardinality values like day counts.

    Returns the dimensions, rolled_up, value_count and a column ``p<percent>`` for each percent:
    the value at position ``ceil(percent * value_count / 100)``. Nulls are ignored. One task
    processes a row for every distinct value in a group, so the cardinality should be bounded.
    """
    histogram_df = _build_histogram(rows.where(filled(value)), dimensions, value)
    return _percentiles_from_histogram(histogram_df, dimensions, value, percents)


def banded_percentiles(
    rows: DataFrame, dimensions: Sequence[str], value: str, percents: Sequence[int]
) -> DataFrame:
    """Compute :func:`histogram_percentiles` for high-cardinality values, such as amounts.

    The first pass counts values in narrow bins and finds the bins that contain the percentiles.
    The second counts individual values within those bins only.
    """
    bin_id = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned_df = rows.where(filled(value)).select(
        *dimensions, value, bin_id.alias("_band")
    )
    bin_keys = [*dimensions, ROLLED_UP, "_band"]
    target_bins_df = broadcast_if_small(
        _build_histogram(binned_df, dimensions, "_band")
        .where(any_of(_contains_percentile(percent) for percent in percents))
        .drop("_count")
    )
    counts_df = (
        lookup(
            _expand_rollup_levels(binned_df, dimensions),
            target_bins_df,
            bin_keys,
            "inner",
        )
        .groupBy(*bin_keys, "_below", "value_count", value)
        .agg(F.count("*").alias("_count"))
    )
    bin_window = Window.partitionBy(*bin_keys).orderBy(value)
    count_below = F.col("_below") + F.sum("_count").over(bin_window) - F.col("_count")
    return _percentiles_from_histogram(
        counts_df.withColumn("_below", count_below), dimensions, value, percents
    )


def _expand_rollup_levels(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per rollup level, with rolled-up dimensions set to null."""
    grouping_ids = [
        level_grouping_id(level, dimensions) for level in rollup_levels(dimensions)
    ]
    return rows.withColumn(ROLLED_UP, F.explode(F.lit(grouping_ids))).withColumns(
        {
            name: F.when(~is_rolled_up(name, dimensions), F.col(name))
            for name in dimensions
        }
    )


def _build_histogram(
    rows: DataFrame, dimensions: Sequence[str], value: str
) -> DataFrame:
    """Count rows per group and value, adding the count of lower values and the group size."""
    base_counts_df = rows.groupBy(*dimensions, value).agg(F.count("*").alias("_count"))
    counts_df = (
        _expand_rollup_levels(base_counts_df, dimensions)
        .groupBy(*dimensions, ROLLED_UP, value)
        .agg(F.sum("_count").alias("_count"))
    )
    group_window = Window.partitionBy(*dimensions, ROLLED_UP)
    return counts_df.withColumns(
        {
            "_below": F.sum("_count").over(group_window.orderBy(value))
            - F.col("_count"),
            "value_count": F.sum("_count").over(group_window),
        }
    )


def _contains_percentile(percent: int) -> Column:
    """Return whether a histogram row contains the percentile's position."""
    if not 0 < percent <= 100:
        raise ValueError(f"A percentile must be above 0 and at most 100, not {percent}")
    target = F.col("value_count") * percent
    return (F.col("_below") * 100 < target) & (
        target <= (F.col("_below") + F.col("_count")) * 100
    )


def _percentiles_from_histogram(
    histogram_df: DataFrame,
    dimensions: Sequence[str],
    value: str,
    percents: Sequence[int],
) -> DataFrame:
    percentiles_df = histogram_df.groupBy(*dimensions, ROLLED_UP, "value_count").agg(
        *(
            F.max(F.when(_contains_percentile(percent), F.col(value))).alias(
                f"p{percent}"
            )
            for percent in percents
        )
    )
    return ensure_grand_total(percentiles_df, dimensions, "value_count")
