"""Time-series reports on events. Events with a null admit date are excluded."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_label, month_start, calendar_month_diff
from careframe.functions.numbers import MONEY_TOTAL
from careframe.operators.trends import (
    with_change,
    with_lag_and_lead,
    with_running_total,
)
from careframe.plans.definitions import OFFICE
from careframe.plans.matching.classification import read_events_with_claim_flag
from careframe.plans.reports.summaries import (
    capture_rates,
    monthly_counts,
    display_capture_rate,
)
from careframe.sources.extracts import read_extract


def running_totals(spark: SparkSession, source: str) -> DataFrame:
    """Report daily and cumulative cost. running_count counts the days that had events."""
    return running_totals_of(
        read_extract(spark, source, "clinical_events")
        .where(filled("admit_date"))
        .groupBy(F.col("admit_date").alias("event_date"))
        .agg(F.sum("cost").alias("total_cost"))
    )


def running_totals_of(summary: DataFrame) -> DataFrame:
    """Compute :func:`running_totals` from a summary with one row per day."""
    daily_costs = summary.select("event_date", F.col("total_cost").alias("daily_cost"))
    return (
        with_running_total(daily_costs, "event_date", "daily_cost")
        .withColumn("running_total", F.col("running_total").cast(MONEY_TOTAL))
        .orderBy("event_date")
    )


def period_change(spark: SparkSession, source: str) -> DataFrame:
    """Report the month-over-month change in event count, skipping months with no events."""
    return period_change_of(
        monthly_counts(read_extract(spark, source, "clinical_events"))
    )


def period_change_of(summary: DataFrame) -> DataFrame:
    """Compute :func:`period_change` from a summary with one row per month."""
    return (
        with_change(
            summary.select("month_year", "event_count"), "month_year", "event_count"
        )
        .withColumnsRenamed({"value_before": "prev_month", "change": "month_change"})
        .orderBy("month_year")
    )


def period_offsets(spark: SparkSession, source: str, *, offset: int = 3) -> DataFrame:
    """Report monthly event counts with their lag and lead at ``offset``, skipping empty months."""
    counts = monthly_counts(read_extract(spark, source, "clinical_events"))
    return with_lag_and_lead(counts, "month_year", "event_count", offset)


def office_capture_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report each office's monthly capture rate, month-over-month change and rank in its region.

    rate_change is null if the office had no events in the previous calendar month.
    """
    events = read_events_with_claim_flag(spark, source).where(filled("admit_date"))
    monthly_rates = capture_rates(
        events, *OFFICE, month_start("admit_date").alias("month")
    )
    office_window = Window.partitionBy(*OFFICE).orderBy("month")
    rank_window = Window.partitionBy("region", "month").orderBy(F.desc("capture_rate"))
    is_consecutive = (
        calendar_month_diff("month", F.lag("month").over(office_window)) == 1
    )
    rate_change = F.col("capture_rate") - F.lag("capture_rate").over(office_window)
    return monthly_rates.select(
        *OFFICE,
        month_label("month").alias("month_year"),
        "event_count",
        display_capture_rate(),
        F.when(is_consecutive, rate_change).cast("double").alias("rate_change"),
        F.rank().over(rank_window).alias("region_rank"),
    )
