"""The daily, monthly and office summaries that the trend and ranking reports are built on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import ColumnOrName, filled
from careframe.functions.dates import month_label, month_start
from careframe.functions.numbers import MONEY_TOTAL, exact_percent, percent
from careframe.operators.reconcile import union_systems
from careframe.operators.subtotals import ROLLED_UP, level_grouping_id, subtotals
from careframe.plans.definitions import OFFICE
from careframe.plans.matching.classification import read_events_with_claim_flag
from careframe.sources.storage import materialize, output_folder, publish_all

# Grouping keys of each summary table.
SUMMARY_KEYS = {
    "daily_summary": ("event_date",),
    "monthly_summary": ("month_year",),
    "office_summary": ("office_name",),
    "office_metrics": OFFICE,
}
_PERIOD_COLUMNS = ("event_date", "month_year")


def capture_rates(flagged_events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute event_count and capture_rate (percent with a claim, one decimal place) per group."""
    return flagged_events.groupBy(*keys).agg(
        F.count("*").alias("event_count"),
        exact_percent(F.count_if("has_claim"), F.count("*")).alias("capture_rate"),
    )


def display_capture_rate() -> Column:
    """Cast capture_rate to double for display. Do any comparisons on the exact decimal first."""
    return F.col("capture_rate").cast("double")


def monthly_counts(events: DataFrame) -> DataFrame:
    """Return month_year and event_count for each admit month that has events."""
    return (
        events.where(filled("admit_date"))
        .groupBy(month_start("admit_date").alias("month"))
        .agg(F.count("*").alias("event_count"))
        .select(month_label("month").alias("month_year"), "event_count")
    )


def summary_tables_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the daily, monthly and two office summaries in a single pass over events and claims.

    Overwrites each table. Returns the union of all four, with the table name in ``summary``.
    """
    return write_summaries(
        read_events_with_claim_flag(spark, source), output_folder(spark, output)
    )


def write_summaries(flagged_events: DataFrame, output: str) -> DataFrame:
    """Run :func:`summary_tables_build` on events that already have the has_claim flag."""
    events = flagged_events.withColumns(
        {"event_date": F.col("admit_date"), "month_year": month_start("admit_date")}
    )
    dimensions = [*_PERIOD_COLUMNS, *OFFICE]
    measures = {
        "event_count": F.count("*"),
        "total_cost": F.sum("cost"),
        "claimed": F.count_if("has_claim"),
    }
    aggregates = subtotals(events, dimensions, measures, list(SUMMARY_KEYS.values()))
    display_columns = {
        "month_year": month_label("month_year"),
        "total_cost": F.col("total_cost").cast(MONEY_TOTAL),
        "capture_rate": percent("claimed", "event_count"),
    }
    aggregates = materialize(aggregates.withColumns(display_columns))
    metric_columns = ["event_count", "total_cost", "capture_rate"]

    def get_summary(keys: Sequence[str]) -> DataFrame:
        at_level = F.col(ROLLED_UP) == level_grouping_id(keys, dimensions)
        has_period = filled(*(key for key in keys if key in _PERIOD_COLUMNS))
        return aggregates.where(at_level & has_period).select(*keys, *metric_columns)

    tables = publish_all(
        {name: get_summary(keys) for name, keys in SUMMARY_KEYS.items()}, output
    )
    return union_systems(tables, "summary", *dimensions, *metric_columns)
