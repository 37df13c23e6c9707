"""Select one row per group, and compare rows with their group's aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, alias_columns, filled
from careframe.functions.numbers import percent
from careframe.operators.skew import lookup


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_column: str | None = None,
) -> DataFrame:
    """Keep the first row of each group; if given, ``rank_column`` holds its rank of 1.

    Spark applies the limit on both sides of the shuffle, so each input partition shuffles only one
    row per group, however large the group is.
    """
    rank_name = rank_column or "_rank"
    ranked_df = df.withColumn(
        rank_name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(F.col(rank_name) == 1).drop("_rank")


def attribute_to_most_visited(
    visits: DataFrame, keys: Sequence[str], target_column: str, date_column: str
) -> DataFrame:
    """Attribute each key to its most frequent target, with visit_count and last_visit_date.

    Ties are broken by the most recent visit, then by the lowest target. Visits with a null key or
    target are ignored.
    """
    visit_counts = (
        visits.where(filled(*keys, target_column))
        .groupBy(*keys, target_column)
        .agg(
            F.count("*").alias("visit_count"),
            F.max(date_column).alias("last_visit_date"),
        )
    )
    order_by = [F.desc("visit_count"), F.desc("last_visit_date"), target_column]
    return first_per_group(visit_counts, keys, order_by)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    over: DataFrame | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, or over all rows if there are no keys.

    Groups are aggregated and joined back, because a window would shuffle each into a single task.
    ``over`` is an optional DataFrame with the same groups that is cheaper to rescan than ``df``.
    """
    over = df if over is None else over
    if keys:
        return lookup(df, over.groupBy(*keys).agg(*alias_columns(aggregates)), keys)
    return df.withColumns(
        {name: over.agg(aggregate).scalar() for name, aggregate in aggregates.items()}
    )


def share_of_total(
    df: DataFrame,
    value_column: str,
    keys: Sequence[str] = (),
    total_column: str = "total",
    share_column: str = "pct_of_total",
) -> DataFrame:
    """Add the group total of ``value_column`` and each row's percentage of it, null if the total is 0."""
    df_with_totals = with_group_totals(df, keys, **{total_column: F.sum(value_column)})
    return df_with_totals.withColumn(share_column, percent(value_column, total_column))


def compare_to_group(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    labels: tuple[str, str] = ("Above Average", "Below Average"),
) -> DataFrame:
    """Add the group mean as group_avg, the deviation from it as vs_group_avg, and a performance label.

    A value equal to the mean gets the first label and a null value the second. The comparison is
    made before dividing, so it is exact for integers and decimals.
    """
    df_with_totals = with_group_totals(
        df, keys, _sum=F.sum(value_column), _count=F.count(value_column)
    )
    scaled_deviation = F.col(value_column) * F.col("_count") - F.col("_sum")
    return df_with_totals.withColumns(
        {
            "group_avg": F.try_divide(F.col("_sum").cast("double"), "_count"),
            "vs_group_avg": F.try_divide(scaled_deviation.cast("double"), "_count"),
            "performance": F.when(scaled_deviation >= 0, labels[0]).otherwise(
                labels[1]
            ),
        }
    ).drop("_sum", "_count")
