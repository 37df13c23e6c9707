"""Matching claims to events by date range or nearest date rather than exact admit date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.overlap import aggregate_overlapping
from careframe.operators.skew import anti_join, broadcast_if_small, lookup
from careframe.plans.definitions import PATIENT, SERVICE_DAY, STAY, patient_ranges
from careframe.plans.matching.classification import (
    PATIENT_DAY_KEY,
    key_claims_by_patient_day,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize_with_count


def claims_to_events(spark: SparkSession, source: str) -> DataFrame:
    """Assign each claim to one event covering its service date, to avoid double-counting amounts.

    If several events match, ties are broken by latest admit date, then by lowest event id.
    """
    claims = read_extract(spark, source, "claims")
    events = read_extract(spark, source, "clinical_events")
    day_of_stay = F.datediff("service_date", "admit_date") + 1
    assigned = aggregate_overlapping(
        patient_ranges(claims, SERVICE_DAY, "claim_id", "amount"),
        patient_ranges(
            events.withColumn("events", F.lit(1)), STAY, "event_id", "events"
        ),
        key=PATIENT,
        measures={
            "best": F.min(F.struct(day_of_stay.alias("day_of_stay"), "event_id")),
            "candidates": F.sum("events"),
        },
        fold={"event_id": F.min("event_id"), "events": F.sum("events")},
        drop_copies=True,
    )
    return assigned.select(
        "claim_id",
        PATIENT,
        "service_date",
        "amount",
        "best.event_id",
        F.coalesce("candidates", F.lit(0)).alias("candidate_count"),
        "best.day_of_stay",
    )


def near_miss_claims(
    spark: SparkSession, source: str, *, max_days: int = 3
) -> DataFrame:
    """For events without a claim on the admit date, list the nearest claims within ``max_days``.

    All claims tied at the minimum distance are kept, whether before or after the admit date.
    """
    claims = key_claims_by_patient_day(
        read_extract(spark, source, "claims"), "claim_id", "amount"
    )
    events = read_extract(spark, source, "clinical_events").select(
        "event_id", *PATIENT_DAY_KEY
    )
    offsets = [offset for offset in range(-max_days, max_days + 1) if offset]
    # Explode the offsets to allow an equi-join, and find the nearest dates before joining claims.
    candidate_days = (
        anti_join(events.where(filled(*PATIENT_DAY_KEY)), claims, PATIENT_DAY_KEY)
        .withColumn("day_offset", F.explode(F.lit(offsets)))
        .withColumn("admit_date", F.date_add("admit_date", "day_offset"))
    )
    distance_window = Window.partitionBy("event_id").orderBy(F.abs("day_offset"))
    nearest, nearest_count = materialize_with_count(
        lookup(
            candidate_days,
            claims.select(*PATIENT_DAY_KEY).distinct(),
            PATIENT_DAY_KEY,
            "left_semi",
        )
        .withColumn("nearness", F.rank().over(distance_window))
        .where(F.col("nearness") == 1)
    )
    nearest_days = broadcast_if_small(
        nearest.select(*PATIENT_DAY_KEY).distinct(), nearest_count
    )
    nearest_claims = lookup(
        claims, nearest_days, PATIENT_DAY_KEY, "left_semi"
    ).distinct()
    pairs = nearest.join(nearest_claims, list(PATIENT_DAY_KEY))
    return pairs.select("event_id", "claim_id", "day_offset", "amount")
