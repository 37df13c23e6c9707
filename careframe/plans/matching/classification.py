"""Classify clinical events by the source systems that have a matching record.

A claim matches an event of the same patient if its service date equals the admit date. An HIE
encounter or an authorization matches if its date range overlaps the stay.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import all_of, filled
from careframe.functions.labels import first_matching_label
from careframe.operators.overlap import Ranges, flag_overlapping, join_overlapping
from careframe.operators.skew import (
    HotKeys,
    find_hot_keys,
    left_join_many,
    with_exists_flag,
)
from careframe.plans.definitions import (
    AUTH_PERIOD,
    ENCOUNTER,
    PATIENT,
    STAY,
    patient_ranges,
)
from careframe.sources.extracts import read_extract

# Required sources for each match class, in order of precedence. An event with a claim and an
# encounter but no authorization has no dedicated class and is classified as claims-only.
MATCH_CLASSES = {
    "full-match": ("claim", "hie", "auth"),
    "claims-auth": ("claim", "auth"),
    "hie-auth": ("hie", "auth"),
    "claims-only": ("claim",),
    "hie-only": ("hie",),
    "auth-only": ("auth",),
    "orphan": (),
}

PATIENT_DAY_KEY = (PATIENT, "admit_date")

MatchClasses = Mapping[str, Sequence[str]]


def match_type(
    has_claim: Column,
    has_hie: Column,
    has_auth: Column,
    classes: MatchClasses = MATCH_CLASSES,
) -> Column:
    """Return the first match class whose required sources all have a match."""
    flags = {"claim": has_claim, "hie": has_hie, "auth": has_auth}
    rules = {
        name: all_of(flags[source] for source in required)
        for name, required in classes.items()
    }
    return first_matching_label(rules)


def key_claims_by_patient_day(claims: DataFrame, *columns: str) -> DataFrame:
    """Alias service_date to admit_date for joining to events, and drop rows with null join keys."""
    keyed = claims.select(PATIENT, F.col("service_date").alias("admit_date"), *columns)
    return keyed.where(filled(*PATIENT_DAY_KEY))


def with_claim_flag(
    events: DataFrame, claims: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add has_claim, which is true if at least one claim matches the event."""
    return with_exists_flag(
        events,
        key_claims_by_patient_day(claims),
        PATIENT_DAY_KEY,
        "has_claim",
        hot_keys,
    )


def classify_events(
    events: DataFrame,
    claims: DataFrame,
    encounters: DataFrame,
    authorizations: DataFrame,
    classes: MatchClasses = MATCH_CLASSES,
) -> DataFrame:
    """Add has_claim, has_hie, has_auth and match_type, keeping one row per event."""
    sources = {
        "has_hie": Ranges(encounters, ENCOUNTER),
        "has_auth": Ranges(authorizations, AUTH_PERIOD),
    }
    hot_keys = find_hot_keys([PATIENT], events, encounters, authorizations)
    flagged = flag_overlapping(Ranges(events, STAY), sources, key=PATIENT, hot=hot_keys)
    return with_claim_flag(flagged, claims, hot_keys).withColumn(
        "match_type",
        match_type(F.col("has_claim"), F.col("has_hie"), F.col("has_auth"), classes),
    )


def read_match_sources(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Read and validate the events, claims, encounters and authorizations, in that order."""
    tables = ("clinical_events", "claims", "hie_encounters", "authorizations")
    return tuple(read_extract(spark, source, table) for table in tables)


def read_events_with_claim_flag(spark: SparkSession, source: str) -> DataFrame:
    """Read the clinical events and add the has_claim flag."""
    events = read_extract(spark, source, "clinical_events")
    claims = read_extract(spark, source, "claims")
    return with_claim_flag(events, claims, find_hot_keys(PATIENT_DAY_KEY, events))


def three_way_match(spark: SparkSession, source: str) -> DataFrame:
    """Join each event to its claims, HIE encounters and authorizations, and classify it.

    Returns one row per event and combination of matching rows, including duplicate deliveries.
    The id is null for any source without a match.
    """
    events, claims, encounters, authorizations = read_match_sources(spark, source)
    claims = key_claims_by_patient_day(claims, "claim_id")
    # A single sample detects skew in both claims per patient-day and date ranges per patient.
    null_date_sources = (
        table.withColumn("admit_date", F.lit(None).cast("date"))
        for table in (events, encounters, authorizations)
    )
    hot_keys = find_hot_keys(PATIENT_DAY_KEY, claims, *null_date_sources)
    stays = patient_ranges(events, STAY, "event_id")
    ranges = [
        patient_ranges(encounters, ENCOUNTER, "hie_encounter_id"),
        patient_ranges(authorizations, AUTH_PERIOD, "authorization_id"),
    ]

    def join_ranges(df: DataFrame) -> DataFrame:
        return join_overlapping(
            Ranges(df, STAY), *ranges, key=PATIENT, hot=hot_keys.on_first_key()
        )

    # Join claims before the range join fans out, except on hot keys, where claims fan out more.
    is_hot_key = hot_keys.matches if hot_keys else F.lit(False)
    non_skewed = stays.rows.where(~is_hot_key)
    joined = join_ranges(
        non_skewed.join(claims.where(~is_hot_key), list(PATIENT_DAY_KEY), "left")
    )
    if hot_keys:
        skewed = join_ranges(stays.rows.where(is_hot_key))
        skewed = left_join_many(
            skewed, claims.where(is_hot_key), PATIENT_DAY_KEY, hot_keys
        )
        joined = joined.unionByName(skewed)
    id_columns = ["claim_id", "hie_encounter_id", "authorization_id"]
    return joined.select(
        "event_id",
        *PATIENT_DAY_KEY,
        *id_columns,
        match_type(*map(filled, id_columns)).alias("match_type")
    )
