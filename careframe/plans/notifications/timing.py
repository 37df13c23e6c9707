"""Measure the lag between an admission and its first HIE notice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import percent, sum_or_zero
from careframe.operators.overlap import aggregate_overlapping
from careframe.operators.percentiles import histogram_percentiles
from careframe.operators.subtotals import ROLLED_UP, level_name, ensure_grand_total
from careframe.plans.definitions import (
    ENCOUNTER,
    OFFICE,
    PATIENT,
    STAY,
    office_level,
    patient_ranges,
)
from careframe.sources.extracts import read_extract


def notification_timing(spark: SparkSession, source: str) -> DataFrame:
    """Compute each event's lag in days from admission to the earliest overlapping HIE notice."""
    lag = F.col("lag_days")
    buckets = {
        "early": lag < 0,
        "same day": lag == 0,
        "1-2 days": lag <= 2,
        "3-7 days": lag <= 7,
        "8+ days": lag >= 8,
    }
    return _read_notice_lags(spark, source).select(
        "event_id",
        PATIENT,
        "admit_date",
        "first_notified_date",
        "lag_days",
        first_matching_label(buckets, default="not notified").alias("lag_bucket"),
    )


def notification_scorecard(
    spark: SparkSession, source: str, *, timely_days: int = 2
) -> DataFrame:
    """Report notified event counts and timeliness by office, by region and overall.

    The timely_pct denominator includes events without a notice. median_lag is exact.
    """
    lag = F.col("lag_days")
    frequency = F.col("events")
    histogram = (
        _read_notice_lags(spark, source, *OFFICE)
        .groupBy(*OFFICE, lag)
        .agg(F.count("*").alias("events"))
    )
    scorecard = histogram.rollup(*OFFICE).agg(
        F.grouping_id().alias(ROLLED_UP),
        F.sum(frequency).alias("event_count"),
        sum_or_zero(F.when(filled(lag), frequency)).alias("notified_count"),
        percent(
            sum_or_zero(F.when(lag <= timely_days, frequency)), F.sum(frequency)
        ).alias("timely_pct"),
        F.percentile(lag, 0.5, frequency).alias("median_lag"),
    )
    return ensure_grand_total(
        scorecard, OFFICE, "event_count", "notified_count"
    ).select(
        *OFFICE,
        office_level(),
        "event_count",
        "notified_count",
        "timely_pct",
        "median_lag"
    )


def facility_notification_lag(spark: SparkSession, source: str) -> DataFrame:
    """Report first-notice lag percentiles in days, by sending facility and overall.

    The office scorecard groups lag by recipient; this report groups it by sender. Each encounter
    counts once per facility, measured from its start to that facility's earliest notice. Notices
    with a null facility form their own group, which row_level distinguishes from the grand total.
    """
    notices = read_extract(spark, source, "hie_encounters")
    lag = F.datediff(F.col("notified_at").cast("date"), ENCOUNTER.first_day)
    first_notices = (
        notices.where(filled("notified_at", ENCOUNTER.start))
        .groupBy("facility", "hie_encounter_id")
        .agg(F.min(F.struct("notified_at", lag.alias("lag")))["lag"].alias("lag"))
    )
    report = histogram_percentiles(first_notices, ["facility"], "lag", (50, 90, 100))
    labeled = report.withColumn(ROLLED_UP, level_name(("DETAIL", "GRAND TOTAL")))
    return labeled.toDF(
        "facility", "row_level", "encounters", "p50_lag", "p90_lag", "max_lag"
    )


def with_notice_lag(
    events: DataFrame, encounters: DataFrame, *columns: str
) -> DataFrame:
    """Return each event's id, patient, dates and ``columns``, plus first_notified_date and lag_days."""
    with_first_notice = aggregate_overlapping(
        patient_ranges(events, STAY, "event_id", *columns),
        patient_ranges(
            encounters.where(filled("notified_at")), ENCOUNTER, "notified_at"
        ),
        key=PATIENT,
        measures={"first_notified_date": F.min("notified_at").cast("date")},
        fold={"notified_at": F.min("notified_at")},
    )
    return with_first_notice.withColumn(
        "lag_days", F.datediff("first_notified_date", "admit_date")
    )


def _read_notice_lags(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    events = read_extract(spark, source, "clinical_events")
    return with_notice_lag(
        events, read_extract(spark, source, "hie_encounters"), *columns
    )
