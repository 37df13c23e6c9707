"""Find HIE encounters that are missing from the network's own records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.operators.overlap import Ranges, flag_overlapping
from careframe.operators.skew import find_hot_keys, salted_lookup
from careframe.plans.definitions import ENCOUNTER, PATIENT, STAY
from careframe.sources.extracts import read_extract


def unmatched_hie_encounters(spark: SparkSession, source: str) -> DataFrame:
    """Return the HIE encounters with no notice overlapping a clinical event, with a reason code.

    The reason is ``incomplete`` if no notice has a patient id and both dates, ``unknown_patient``
    if no complete notice references a patient with events, and ``no_overlap`` otherwise.
    """
    encounters = read_extract(spark, source, "hie_encounters")
    events = read_extract(spark, source, "clinical_events")
    hot_keys = find_hot_keys([PATIENT], encounters, events)
    notices = flag_overlapping(
        Ranges(encounters, ENCOUNTER),
        {"has_event": Ranges(events, STAY)},
        key=PATIENT,
        hot=hot_keys,
    )
    known_patients = (
        events.select(PATIENT).distinct().withColumn("known_patient", F.lit(True))
    )
    is_complete = filled(PATIENT, *ENCOUNTER.columns)
    reasons = {
        "incomplete": ~F.bool_or(is_complete),
        "unknown_patient": ~F.bool_or(is_complete & filled("known_patient")),
    }
    return (
        salted_lookup(notices, known_patients, hot_keys, "hie_encounter_id")
        .groupBy("hie_encounter_id")
        .agg(
            F.bool_or("has_event").alias("matched"),
            first_matching_label(reasons, default="no_overlap").alias("reason"),
            F.count("*").alias("notice_count"),
            F.min("notified_at").alias("first_notified_at"),
        )
        .where(~F.col("matched"))
        .drop("matched")
    )
