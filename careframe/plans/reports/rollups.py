"""Event reports with subtotals.

For reports that label their total rows, ``label_by`` and ``totals_last`` work as described in
:func:`careframe.operators.subtotals.label_totals`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_label, month_start
from careframe.functions.numbers import MONEY_TOTAL, mean_money, percent
from careframe.operators.percentiles import banded_percentiles
from careframe.operators.subtotals import (
    ROLLED_UP,
    LabelBy,
    cube_levels,
    rollup_sort_keys,
    label_totals,
    subtotals,
)
from careframe.plans.definitions import OFFICE, PATIENT, office_level
from careframe.plans.matching.classification import (
    classify_events,
    read_events_with_claim_flag,
    read_match_sources,
)
from careframe.sources.extracts import read_extract

# Labels that each report shows for a rolled-up dimension in subtotal and total rows.
OFFICE_TOTAL_LABELS = {"office_name": "COMPANY TOTAL"}
ROLLUP_LABELS = {"region": "TOTAL", "office_name": "SUBTOTAL"}
CUBE_LABELS = {"region": "ALL", "match_type": "ALL"}

# An HLL sketch with 2**14 registers takes 8 KB and has a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def office_totals(
    spark: SparkSession,
    source: str,
    *,
    label_by: LabelBy = "null",
    totals_last: bool = False,
) -> DataFrame:
    """Report event count, total cost and mean cost per office name, with a company total."""
    return office_totals_of(
        read_extract(spark, source, "clinical_events"), label_by, totals_last
    )


def office_totals_of(
    events: DataFrame, label_by: LabelBy = "null", totals_last: bool = False
) -> DataFrame:
    """Compute :func:`office_totals` from the given events."""
    measures = {
        "event_count": F.count("*"),
        "total_cost": F.sum("cost"),
        "costed": F.count("cost"),
    }
    report = subtotals(events, ["office_name"], measures).select(
        "office_name",
        ROLLED_UP,
        "event_count",
        F.col("total_cost").cast(MONEY_TOTAL),
        mean_money("total_cost", "costed").alias("avg_cost"),
    )
    return label_totals(report, OFFICE_TOTAL_LABELS, label_by, totals_last)


def grouping_levels(spark: SparkSession, source: str) -> DataFrame:
    """Count events per office, per region and overall, tagging each row with its grouping level.

    The level distinguishes subtotal rows from groups whose office or region is null in the data.
    """
    return grouping_levels_of(read_extract(spark, source, "clinical_events"))


def grouping_levels_of(events: DataFrame) -> DataFrame:
    """Compute :func:`grouping_levels` from the given events."""
    report = subtotals(events, OFFICE, {"event_count": F.count("*")})
    return report.orderBy(*rollup_sort_keys(OFFICE)).select(
        *OFFICE, "event_count", office_level()
    )


def rollup_report(
    spark: SparkSession,
    source: str,
    *,
    label_by: LabelBy = "null",
    totals_last: bool = False,
) -> DataFrame:
    """Roll event counts up from office to region to company, with labelled subtotals."""
    return rollup_of(
        read_extract(spark, source, "clinical_events"), label_by, totals_last
    )


def rollup_of(
    events: DataFrame, label_by: LabelBy = "null", totals_last: bool = False
) -> DataFrame:
    """Compute :func:`rollup_report` from the given events."""
    report = subtotals(events, OFFICE, {"event_count": F.count("*")})
    return label_totals(report, ROLLUP_LABELS, label_by, totals_last)


def cube_report(
    spark: SparkSession,
    source: str,
    *,
    label_by: LabelBy = "null",
    totals_last: bool = False,
) -> DataFrame:
    """Cross-tabulate events by region and match type, with totals for both dimensions."""
    return cube_of(
        classify_events(*read_match_sources(spark, source)), label_by, totals_last
    )


def cube_of(
    events: DataFrame, label_by: LabelBy = "null", totals_last: bool = False
) -> DataFrame:
    """Compute :func:`cube_report` from events that already have a match_type column."""
    dimensions = list(CUBE_LABELS)
    report = subtotals(
        events, dimensions, {"event_count": F.count("*")}, cube_levels(dimensions)
    )
    return label_totals(report, CUBE_LABELS, label_by, totals_last)


def executive_report(
    spark: SparkSession, source: str, *, totals_last: bool = False
) -> DataFrame:
    """Report event counts and claim coverage as line items by office, region and company.

    A region's total precedes its offices, or follows them with ``totals_last``. sort_order is the
    row's depth in the hierarchy: 0 for the company, 1 for a region and 2 for an office.
    """
    return executive_lines_of(read_events_with_claim_flag(spark, source), totals_last)


def executive_lines_of(events: DataFrame, totals_last: bool = False) -> DataFrame:
    """Compute :func:`executive_report` from events that already have the has_claim flag."""
    measures = {"events": F.count("*"), "with_claims": F.count_if("has_claim")}
    report = subtotals(events, OFFICE, measures)
    report = report.withColumn("sort_order", len(OFFICE) - F.bit_count(ROLLED_UP))
    label_by_depth = F.array(
        F.lit("=== COMPANY TOTAL ==="),
        F.concat(F.lit(">> "), "region", F.lit(" TOTAL")),
        F.col("office_name"),
    )
    default_order = [F.asc_nulls_last("region"), "sort_order", "office_name"]
    return report.orderBy(
        *(rollup_sort_keys(OFFICE) if totals_last else default_order)
    ).select(
        F.get(label_by_depth, "sort_order").alias("line_item"),
        *measures,
        percent("with_claims", "events").alias("claims_pct"),
        "sort_order",
    )


def cost_percentile_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report exact percentiles of event cost per office, per region and for the company.

    Percentiles are discrete, not interpolated: each is the cost of an actual event in the group.
    """
    events = read_extract(spark, source, "clinical_events")
    percentiles = (25, 50, 75, 95)
    return banded_percentiles(events, OFFICE, "cost", percentiles).select(
        *OFFICE,
        office_level(),
        F.col("value_count").alias("cost_count"),
        *(f"p{percentile}" for percentile in percentiles),
    )


def approx_patient_cube(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct patients over a full cube of region, event type and month.

    Builds one HyperLogLog sketch per cell and unions the sketches for totals. rolled_up is a
    bitmask of the rolled-up dimensions: 4 for region, 2 for event type and 1 for month.
    """
    events = read_extract(spark, source, "clinical_events").where(filled(PATIENT))
    dimensions = ["region", "event_type", "month"]
    cube = subtotals(
        events.withColumn("month", month_start("admit_date")),
        dimensions,
        {
            "event_count": F.count("*"),
            "patients": F.hll_sketch_agg(PATIENT, _SKETCH_LOG_SIZE),
        },
        cube_levels(dimensions),
        merge={"patients": F.hll_union_agg},
    )
    return cube.select(
        "region",
        "event_type",
        month_label("month").alias("month_year"),
        ROLLED_UP,
        "event_count",
        F.hll_sketch_estimate("patients").alias("patient_estimate"),
    )
