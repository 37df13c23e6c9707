"""End-to-end reporting job: write event and summary tables, then report from those tables only."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.numbers import percent
from careframe.operators.skew import lookup
from careframe.plans.definitions import OFFICE
from careframe.plans.matching.coverage import hierarchy_of, patient_events_build
from careframe.plans.reports import offices, rollups, trends
from careframe.plans.reports.summaries import SUMMARY_KEYS, write_summaries
from careframe.sources.storage import child_path, output_folder, publish_all

# Maps each report name to its input table and builder function.
REPORTS = {
    "office_totals": ("patient_events", rollups.office_totals_of),
    "hierarchy_report": ("patient_events", hierarchy_of),
    "grouping_levels": ("patient_events", rollups.grouping_levels_of),
    "rollup_report": ("patient_events", rollups.rollup_of),
    "cube_report": ("patient_events", rollups.cube_of),
    "executive_report": ("patient_events", rollups.executive_lines_of),
    "running_totals": ("daily_summary", trends.running_totals_of),
    "period_change": ("monthly_summary", trends.period_change_of),
    "vs_group_average": ("office_metrics", offices.region_comparison_of),
    "percent_of_total": ("office_summary", offices.shares_of),
    "rankings": ("office_summary", offices.rankings_of),
    "quartile_tiers": ("office_summary", offices.tiers_of),
}


def management_reporting_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tables: str | None = None
) -> DataFrame:
    """Write patient_events and the four summaries, publish all reports, and return the scorecard.

    Tables are written to the ``tables`` folder (default ``<output>/tables``) and reports to
    ``output``. A rerun overwrites both.
    """
    output = output_folder(spark, output)
    tables = tables or child_path(output, "tables")
    write_summaries(
        _with_claim_flag(patient_events_build(spark, source, tables)), tables
    )
    return management_reports(spark, tables, output)


def management_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the twelve reports and office_scorecard from existing tables in the input folder.

    The raw extracts are not needed. Returns the scorecard.
    """
    table_names = ("patient_events", *SUMMARY_KEYS)
    inputs = {
        name: spark.read.parquet(child_path(tables, name)) for name in table_names
    }
    inputs["patient_events"] = _with_claim_flag(inputs["patient_events"])
    reports = {
        name: build_report(inputs[table])
        for name, (table, build_report) in REPORTS.items()
    }
    reports["office_scorecard"] = build_scorecard(
        inputs["office_metrics"], inputs["patient_events"]
    )
    return publish_all(reports, output_folder(spark, output))["office_scorecard"]


def build_scorecard(office_metrics: DataFrame, events: DataFrame) -> DataFrame:
    """Return each office's event volume, cost, match quality, and regional share and rank."""
    match_counts = events.groupBy(*OFFICE).agg(
        F.count_if(F.col("match_type") == "full-match").alias("full_match_count"),
        F.count_if(F.col("match_type") == "orphan").alias("orphan_count"),
    )
    region_window = Window.partitionBy("region")
    return lookup(office_metrics, match_counts, OFFICE).select(
        *OFFICE,
        "event_count",
        "full_match_count",
        "orphan_count",
        "total_cost",
        "capture_rate",
        percent("event_count", F.sum("event_count").over(region_window)).alias(
            "pct_of_region"
        ),
        F.rank()
        .over(region_window.orderBy(F.desc("capture_rate")))
        .alias("region_rank"),
    )


def _with_claim_flag(patient_events: DataFrame) -> DataFrame:
    return patient_events.withColumn("has_claim", F.col("has_claims") == 1)
