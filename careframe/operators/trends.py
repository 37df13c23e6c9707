"""Running totals and period-over-period comparisons for series with one row per key and period.

Partition size is bounded by the number of calendar periods, so plain window functions suffice. For
rows that are not yet aggregated by period, use :mod:`careframe.operators.ordering`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careframe.functions.numbers import percent


def with_running_total(
    series: DataFrame, period_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add running_total (null until the first non-null value) and running_count of periods."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumns(
        {
            "running_total": F.sum(value_col).over(cumulative_window),
            "running_count": F.count("*").over(cumulative_window),
        }
    )


def with_lag_and_lead(
    series: DataFrame,
    period_col: str,
    value_col: str,
    offset: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add value_before (lag) and value_after (lead) at ``offset`` rows, skipping missing periods."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    return series.withColumns(
        {
            "value_before": F.lag(value_col, offset).over(window),
            "value_after": F.lead(value_col, offset).over(window),
        }
    )


def with_change(
    series: DataFrame,
    period_col: str,
    value_col: str,
    offset: int = 1,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add value_before, change and pct_change; pct_change is null if value_before is 0."""
    return (
        with_lag_and_lead(series, period_col, value_col, offset, keys)
        .drop("value_after")
        .withColumn("change", F.col(value_col) - F.col("value_before"))
        .withColumn("pct_change", percent("change", "value_before"))
    )
