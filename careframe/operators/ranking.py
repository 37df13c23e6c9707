"""Exact ranks, tiers and cumulative shares by descending value, for any number of rows.

Each operator materializes its input once, since it needs the value distribution before it can
range-partition the rows. ``few`` skips that for known small inputs, such as one row per office.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.operators.groups import with_group_totals
from careframe.operators.ordering import Measure, OrderedGroups, Position, RunningSum
from careframe.operators.skew import lookup
from careframe.sources.storage import materialize

# Ordered from the highest quartile to the lowest.
QUARTILE_LABELS = ("Top 25%", "Above Average", "Below Average", "Bottom 25%")


def rank_rows(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    keys: Sequence[str] = (),
    few: bool = False,
) -> DataFrame:
    """Add rank_with_gaps, rank_no_gaps and unique_position by descending value, nulls last.

    These correspond to ``rank``, ``dense_rank`` and ``row_number``. Ties share the first two;
    ``tiebreakers`` orders them for the third.
    """
    if few:
        return _rank_with_window(df, value, tiebreakers, keys)
    return _rank_distributed(materialize(df), value, tiebreakers, keys)


def assign_tiers(
    df: DataFrame,
    value: str,
    tiebreakers: Sequence[str],
    keys: Sequence[str] = (),
    labels: Sequence[str] = QUARTILE_LABELS,
    few: bool = False,
) -> DataFrame:
    """Rank as :func:`rank_rows` does, and add tier_number and its label as tier.

    Tiers differ in size by at most one row, larger ones first, so ties can be split across tiers.
    """
    if few:
        ranked_df = _rank_with_window(df, value, tiebreakers, keys)
        with_counts_df = ranked_df.withColumn(
            "_group_rows", F.count("*").over(Window.partitionBy(*keys))
        )
    else:
        df = materialize(df)
        ranked_df = _rank_distributed(df, value, tiebreakers, keys)
        with_counts_df = with_group_totals(
            ranked_df, keys, over=df, _group_rows=F.count("*")
        )
    tier = _ntile_from_position(
        F.col("unique_position"), F.col("_group_rows"), len(labels)
    )
    return (
        with_counts_df.withColumn("tier_number", tier)
        .withColumn("tier", F.element_at(F.lit(list(labels)), F.col("tier_number")))
        .drop("_group_rows")
    )


def cumulative_share(df: DataFrame, value: str) -> DataFrame:
    """Add rank_with_gaps, cumulative (the sum of all values at least as high) and cumulative_pct.

    The percentage is relative to the grand total, unrounded, and null if that total is 0.
    """
    df = materialize(df)
    ranks_df = _rank_distinct_values(
        df, value, _order_by_value(df, value, ()), cumulative=RunningSum("_sum")
    )
    total = df.agg(F.sum(value).cast("double")).scalar()
    share = F.try_divide((F.col("cumulative") * 100).cast("double"), total).alias(
        "cumulative_pct"
    )
    return lookup(
        df, ranks_df.select(value, "rank_with_gaps", "cumulative", share), [value]
    )


def _rank_distributed(
    df: DataFrame, value: str, tiebreakers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    groups = _order_by_value(df, value, keys)
    if not groups.cuts:
        return _rank_with_window(df, value, tiebreakers, keys)
    # Rank the distinct values, then number the tied rows within each value.
    value_keys = [*keys, value]
    ranks_df = _rank_distinct_values(df, value, groups, rank_no_gaps=Position())
    numbered_df = OrderedGroups.of(df, value_keys, tiebreakers).annotate(
        df, _among_ties=Position()
    )
    return (
        lookup(
            numbered_df,
            ranks_df.select(*value_keys, "rank_with_gaps", "rank_no_gaps"),
            value_keys,
        )
        .withColumn(
            "unique_position", F.col("rank_with_gaps") + F.col("_among_ties") - 1
        )
        .drop("_among_ties")
    )


def _rank_with_window(
    df: DataFrame, value: str, tiebreakers: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys)
    ranks = {
        "rank_with_gaps": F.rank().over(window.orderBy(F.desc(value))),
        "rank_no_gaps": F.dense_rank().over(window.orderBy(F.desc(value))),
        "unique_position": F.row_number().over(
            window.orderBy(F.desc(value), *tiebreakers)
        ),
    }
    return df.withColumns({name: rank.cast("long") for name, rank in ranks.items()})


def _descending_sort_keys(value: str) -> dict[str, Column]:
    """Return sort keys that, sorted ascending, order ``value`` descending with nulls last."""
    return {"_is_null": F.col(value).isNull(), "_negated": -F.col(value)}


def _order_by_value(df: DataFrame, value: str, keys: Sequence[str]) -> OrderedGroups:
    sort_keys = _descending_sort_keys(value)
    return OrderedGroups.of(df.withColumns(sort_keys), keys, list(sort_keys))


def _rank_distinct_values(
    df: DataFrame, value: str, groups: OrderedGroups, **measures: Measure
) -> DataFrame:
    """Return one row per distinct value, with _ties, _sum, rank_with_gaps and ``measures``."""
    values_df = (
        df.groupBy(*groups.keys, value)
        .agg(F.count("*").alias("_ties"), F.sum(value).alias("_sum"))
        .withColumns(_descending_sort_keys(value))
    )
    ranked_df = groups.annotate(values_df, _reached=RunningSum("_ties"), **measures)
    return ranked_df.withColumn(
        "rank_with_gaps", F.col("_reached") - F.col("_ties") + 1
    )


def _ntile_from_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Compute ``ntile`` from a row's position and the size of its group."""
    base_size = F.floor(row_count / num_tiles)
    num_large_tiles = row_count % num_tiles
    in_large_tile = position <= num_large_tiles * (base_size + 1)
    return (
        F.when(in_large_tile, F.ceil(position / (base_size + 1)))
        .otherwise(F.ceil((position - num_large_tiles) / base_size))
        .cast("int")
    )
