"""Patient attribution to the most frequently visited office."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.numbers import percent
from careframe.operators.groups import attribute_to_most_visited
from careframe.plans.definitions import PATIENT
from careframe.sources.extracts import read_extract


def provider_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each patient to the office where they had the most stays.

    Ties are broken by most recent stay, then by office name in ascending order.
    """
    admissions = read_extract(spark, source, "admissions")
    return attribute_to_most_visited(admissions, [PATIENT], "office_name", "admit_date")


def attribution_shift(spark: SparkSession, source: str) -> DataFrame:
    """Count year-over-year patient transitions between attributed offices.

    Attribution is based on all clinical events in a calendar year. Patients whose office is
    unchanged are included, and share_pct is relative to those with from_office in the prior year.
    """
    events = read_extract(spark, source, "clinical_events")
    events = events.withColumn("to_year", F.year("admit_date"))
    attributions = attribute_to_most_visited(
        events, [PATIENT, "to_year"], "office_name", "admit_date"
    )
    prior_year_window = (
        Window.partitionBy(PATIENT).orderBy("to_year").rangeBetween(-1, -1)
    )
    transitions = (
        attributions.withColumn(
            "from_office", F.max("office_name").over(prior_year_window)
        )
        .where(F.col("from_office").isNotNull())
        .groupBy("to_year", "from_office", F.col("office_name").alias("to_office"))
        .agg(F.count("*").alias("patient_count"))
    )
    from_office_total = F.sum("patient_count").over(
        Window.partitionBy("to_year", "from_office")
    )
    return transitions.withColumn(
        "share_pct", percent("patient_count", from_office_total)
    )
