"""Reports with subtotals and a grand total."""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import alias_columns

ROLLED_UP = "rolled_up"

Levels = Sequence[Sequence[str]]
LabelBy = Literal["null", "grouping"]


def rollup_levels(dimensions: Sequence[str]) -> Levels:
    """Return the ROLLUP grouping sets: every prefix of the dimensions, from longest to empty."""
    return [list(dimensions[:size]) for size in range(len(dimensions), -1, -1)]


def cube_levels(dimensions: Sequence[str]) -> Levels:
    """Return the CUBE grouping sets: every subset of the dimensions."""
    sizes = range(len(dimensions), -1, -1)
    return [list(subset) for size in sizes for subset in combinations(dimensions, size)]


def subtotals(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: dict[str, Column],
    levels: Levels | None = None,
    merge: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Aggregate ``measures`` over the grouping sets in ``levels``, which default to a rollup.

    Rows are pre-aggregated once at the finest grain, and every level is computed from that small
    result. Measures are therefore summed, unless ``merge`` specifies another aggregate function.

    Rolled-up dimensions are null, and ``rolled_up`` is a bitmask with the first dimension as its
    most significant bit. As in standard SQL, an empty input still produces a grand total.
    """
    levels = rollup_levels(dimensions) if levels is None else levels
    merge = merge or {}
    pre_aggregated = (
        rows.groupBy(*dimensions)
        .agg(*alias_columns(measures))
        .withColumn("_real", F.lit(True))
    )
    placeholder = (
        rows.limit(0).agg(*alias_columns(measures)).withColumn("_real", F.lit(False))
    )
    # The placeholder row only contributes to the grand total; its other groups are filtered out.
    grouping_sets = [["_real", *level] if level else [] for level in levels]
    dimension_mask = (1 << len(dimensions)) - 1
    return (
        pre_aggregated.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets(grouping_sets, "_real", *dimensions)
        .agg(
            F.grouping_id().bitwiseAND(dimension_mask).cast("int").alias(ROLLED_UP),
            *(merge.get(name, F.sum)(name).alias(name) for name in measures),
        )
        .where(~F.col("_real").eqNullSafe(False))
        .drop("_real")
    )


def ensure_grand_total(
    report: DataFrame, dimensions: Sequence[str], *count_cols: str
) -> DataFrame:
    """Add a grand total row to an empty report, with 0 for ``count_cols`` and null for the rest."""
    keys = [*dimensions, ROLLED_UP]
    placeholder = report.sparkSession.range(0, 1, 1, 1).select(
        F.lit(level_grouping_id((), dimensions)).alias(ROLLED_UP),
        *(F.lit(0).alias(c) for c in count_cols),
    )
    agg_exprs = (F.max(name).alias(name) for name in report.columns if name not in keys)
    return (
        report.unionByName(placeholder, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def level_grouping_id(level: Sequence[str], dimensions: Sequence[str]) -> int:
    """Return the ``rolled_up`` bitmask for rows grouped by ``level``."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(dimensions)) if name not in level
    )


def is_rolled_up(dimension: str, dimensions: Sequence[str]) -> Column:
    """True where ``dimension`` is rolled up, false where it holds a value or a source null."""
    other_dimensions = [name for name in dimensions if name != dimension]
    return (
        F.col(ROLLED_UP).bitwiseAND(level_grouping_id(other_dimensions, dimensions))
        != 0
    )


def level_name(names: Sequence[str]) -> Column:
    """Return each row's rollup level name; ``names`` are ordered from detail to grand total."""
    return F.get(F.lit(list(names)), F.bit_count(ROLLED_UP))


def rollup_sort_keys(dimensions: Sequence[str]) -> list[Column]:
    """Return sort keys that put each subtotal after its detail rows and the grand total last."""
    return [
        key
        for name in dimensions
        for key in (is_rolled_up(name, dimensions), F.col(name))
    ]


def label_totals(
    report: DataFrame,
    labels: Mapping[str, str],
    label_by: LabelBy = "null",
    totals_last: bool = False,
) -> DataFrame:
    """Fill rolled-up dimensions with ``labels``, given in dimension order, and sort the report.

    By default source nulls are labelled too, and rows sort alphabetically by display value.
    ``label_by="grouping"`` preserves source nulls, and ``totals_last`` sorts each total after
    its detail rows.
    """
    if label_by not in get_args(LabelBy):
        raise ValueError(
            f"label_by must be one of {get_args(LabelBy)}, not {label_by!r}"
        )
    dimensions = list(labels)

    def label_dimension(name: str) -> Column:
        is_total = (
            F.col(name).isNull()
            if label_by == "null"
            else is_rolled_up(name, dimensions)
        )
        return F.when(is_total, labels[name]).otherwise(F.col(name).cast("string"))

    sort_keys = (
        rollup_sort_keys(dimensions) if totals_last else [*dimensions, ROLLED_UP]
    )
    labelled = report.withColumns({name: label_dimension(name) for name in dimensions})
    return labelled.orderBy(*sort_keys).drop(ROLLED_UP)
