"""First and last stays, new patient cohorts, and the daily census."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_label, month_start, calendar_month_diff
from careframe.functions.numbers import percent
from careframe.operators.groups import first_per_group
from careframe.operators.overlap import Ranges
from careframe.operators.spans import count_per_day
from careframe.plans.definitions import PATIENT, STAY
from careframe.sources.extracts import read_extract


def first_admission(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's first stay. Null admit dates sort first."""
    return _one_stay_per_patient(
        read_extract(spark, source, "admissions"), F.asc("admit_date")
    )


def last_admission(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's most recent stay, preferring stays with a non-null admit date."""
    return _one_stay_per_patient(
        read_extract(spark, source, "admissions"), F.desc("admit_date")
    )


def new_patient_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Group patients into cohorts by month of first stay, and count active patients per month."""
    active_months = (
        read_extract(spark, source, "admissions")
        .where(filled(PATIENT, "admit_date"))
        .groupBy(PATIENT)
        .agg(F.collect_set(month_start("admit_date")).alias("months"))
        .select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
    )
    cohort_counts = active_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_patients")
    )
    # Every patient is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_patients").over(Window.partitionBy("cohort"))
    return cohort_counts.select(
        month_label("cohort").alias("cohort_month"),
        calendar_month_diff("month", "cohort").alias("months_since"),
        "active_patients",
        cohort_size.alias("cohort_size"),
        percent("active_patients", cohort_size).alias("active_pct"),
    )


def daily_census(spark: SparkSession, source: str) -> DataFrame:
    """Count in-house, admitted and discharged stays per region and day, for completed stays only."""
    census = count_per_day(
        Ranges(read_extract(spark, source, "admissions"), STAY), ["region"]
    )
    return census.toDF("region", "census_date", "in_house", "admitted", "discharged")


def _one_stay_per_patient(admissions: DataFrame, sort_key: Column) -> DataFrame:
    selected_stays = first_per_group(
        admissions, [PATIENT], [sort_key, "admission_id"], "visit_number"
    )
    return selected_stays.select(PATIENT, *STAY.columns, "diagnosis", "visit_number")
