"""Office comparison reports. The capture rate is the percentage of events with a claim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.operators.groups import compare_to_group, share_of_total
from careframe.operators.ranking import assign_tiers, rank_rows
from careframe.plans.definitions import OFFICE
from careframe.plans.matching.classification import read_events_with_claim_flag
from careframe.plans.reports.summaries import capture_rates, display_capture_rate
from careframe.sources.extracts import read_extract


def vs_group_average(spark: SparkSession, source: str) -> DataFrame:
    """Compare each office's capture rate with the unweighted mean of the offices in its region."""
    return region_comparison_of(
        capture_rates(read_events_with_claim_flag(spark, source), *OFFICE)
    )


def percent_of_total(spark: SparkSession, source: str) -> DataFrame:
    """Compute each office name's share of all events, largest first."""
    events = read_extract(spark, source, "clinical_events")
    return shares_of(
        events.groupBy("office_name").agg(F.count("*").alias("event_count"))
    )


def rankings(spark: SparkSession, source: str) -> DataFrame:
    """Compute each office name's rank, dense rank and row number by capture rate."""
    return rankings_of(
        capture_rates(read_events_with_claim_flag(spark, source), "office_name")
    )


def quartile_tiers(spark: SparkSession, source: str) -> DataFrame:
    """Assign office names to quartiles by capture rate, breaking ties by name."""
    return tiers_of(
        capture_rates(read_events_with_claim_flag(spark, source), "office_name")
    )


def region_comparison_of(offices: DataFrame) -> DataFrame:
    """Compute :func:`vs_group_average` from a summary with one row per region and office."""
    decimal_rates = offices.withColumn(
        "capture_rate", F.col("capture_rate").cast("decimal(18,1)")
    )
    return compare_to_group(decimal_rates, ["region"], "capture_rate").select(
        *OFFICE,
        display_capture_rate(),
        F.col("group_avg").alias("region_avg"),
        F.col("vs_group_avg").alias("vs_region_avg"),
        "performance",
    )


def shares_of(offices: DataFrame) -> DataFrame:
    """Compute :func:`percent_of_total` from a summary with one row per office name."""
    counts = offices.select("office_name", "event_count")
    shares = share_of_total(counts, "event_count", total_column="company_total")
    return shares.orderBy(F.desc("event_count"), "office_name")


def rankings_of(offices: DataFrame) -> DataFrame:
    """Compute :func:`rankings` from a summary with one row per office name."""
    rank_columns = ("rank_with_gaps", "rank_no_gaps", "unique_position")
    return rank_rows(offices, "capture_rate", ["office_name"], few=True).select(
        "office_name",
        display_capture_rate(),
        *(F.col(name).cast("int") for name in rank_columns),
    )


def tiers_of(offices: DataFrame) -> DataFrame:
    """Compute :func:`quartile_tiers` from a summary with one row per office name."""
    return assign_tiers(offices, "capture_rate", ["office_name"], few=True).select(
        "office_name",
        display_capture_rate(),
        F.col("tier_number").alias("quartile"),
        "tier",
    )
