"""Incrementally update stored match classes as events and match evidence arrive."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import Span, start_of_day
from careframe.operators.overlap import Ranges, flag_overlapping
from careframe.operators.reconcile import union_systems
from careframe.operators.skew import lookup
from careframe.plans.definitions import (
    AUTH_PERIOD,
    ENCOUNTER,
    PATIENT,
    SERVICE_DAY,
    STAY,
)
from careframe.plans.matching.classification import (
    PATIENT_DAY_KEY,
    match_type,
    read_match_sources,
)
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import child_path, materialize, output_folder

_EVENT_COLUMNS = ["event_id", PATIENT, *STAY.columns]
_EVIDENCE_SPAN = Span("first_day", "last_day")
_EVIDENCE_KEY = ["kind", PATIENT, *_EVIDENCE_SPAN.columns]


def late_claim_rematch(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cutoff: dt.date = dt.date(2024, 4, 1),
) -> DataFrame:
    """Upsert the extracts into event_classes, and return the events reclassified by late claims.

    If the table does not exist, it is initialized from claims received before ``cutoff``. After
    the run it equals a full rematch of all data loaded into ``output``, in one batch or several.
    It stores the arrival time of each event's first claim, so any run can report on any cutoff.
    """
    output = output_folder(spark, output)
    events, claims, encounters, authorizations = read_match_sources(spark, source)
    classes_table = MergedTable(
        spark, child_path(output, "event_classes"), ["event_id"]
    )
    evidence_table = MergedTable(
        spark, child_path(output, "match_evidence"), _EVIDENCE_KEY
    )
    if not classes_table.exists():
        on_time_claims = claims.where(F.col("received_at") < start_of_day(cutoff))
        merge_delivery(
            classes_table,
            evidence_table,
            events,
            _evidence(on_time_claims, encounters, authorizations),
        )
    merge_delivery(
        classes_table,
        evidence_table,
        events,
        _evidence(claims, encounters, authorizations),
    )

    type_without_claim = match_type(F.lit(False), F.col("has_hie"), F.col("has_auth"))
    return (
        classes_table.read()
        .where(F.col("first_claim_at") >= start_of_day(cutoff))
        .select(
            "event_id",
            type_without_claim.alias("old_match_type"),
            "match_type",
            "first_claim_at",
        )
        .withColumnRenamed("match_type", "new_match_type")
    )


def merge_delivery(
    classes_table: MergedTable,
    evidence_table: MergedTable,
    events: DataFrame,
    incoming_evidence: DataFrame,
) -> None:
    """Classify and upsert new events, corrected events and events of patients with new evidence."""
    stored_evidence = (
        evidence_table.read() if evidence_table.exists() else incoming_evidence.limit(0)
    )
    stored_events = (
        classes_table.read() if classes_table.exists() else events.limit(0)
    ).select(_EVENT_COLUMNS)
    previous = stored_evidence.withColumnRenamed(
        "first_claim_at", "known_at"
    ).withColumn("known", F.lit(True))
    new_evidence = materialize(
        incoming_evidence.join(previous, _EVIDENCE_KEY, "left")
        .where(~filled("known") | (F.col("first_claim_at") < F.col("known_at")))
        .select(incoming_evidence.columns)
    )
    changed_events = materialize(events.select(_EVENT_COLUMNS).subtract(stored_events))
    rematch_candidates = lookup(
        stored_events, new_evidence.select(PATIENT).distinct(), [PATIENT], "left_semi"
    )
    affected_events = materialize(
        changed_events.union(
            rematch_candidates.join(changed_events, "event_id", "left_anti")
        )
    )
    # Merge the evidence last, so a retry after a failure between the merges still sees it as new.
    classes_table.merge(
        _classify_from_evidence(
            affected_events, stored_evidence.unionByName(new_evidence)
        )
    )
    evidence_table.merge(new_evidence)


def _evidence(
    claims: DataFrame, encounters: DataFrame, authorizations: DataFrame
) -> DataFrame:
    """Return distinct date ranges per source and patient, with the earliest arrival for claims."""

    def select_ranges(df: DataFrame, span: Span, arrival_time: Column) -> DataFrame:
        selected = df.select(
            PATIENT, span.first_day, span.last_day, arrival_time.cast("timestamp_ntz")
        )
        return selected.toDF(PATIENT, *_EVIDENCE_SPAN.columns, "arrival")

    ranges_by_source = {
        "claim": select_ranges(claims, SERVICE_DAY, F.col("received_at")),
        "hie": select_ranges(encounters, ENCOUNTER, F.lit(None)),
        "auth": select_ranges(authorizations, AUTH_PERIOD, F.lit(None)),
    }
    return (
        union_systems(ranges_by_source, *_EVIDENCE_KEY, "arrival")
        .where(filled(*_EVIDENCE_KEY))
        .groupBy(*_EVIDENCE_KEY)
        .agg(F.min("arrival").alias("first_claim_at"))
    )


def _classify_from_evidence(events: DataFrame, evidence: DataFrame) -> DataFrame:
    kind = F.col("kind")
    ranges = {
        f"has_{k}": Ranges(evidence.where(kind == k), _EVIDENCE_SPAN)
        for k in ("hie", "auth")
    }
    daily_claims = (
        evidence.where(kind == "claim")
        .groupBy(PATIENT, _EVIDENCE_SPAN.first_day.alias("admit_date"))
        .agg(F.min("first_claim_at").alias("first_claim_at"))
    )
    return (
        lookup(
            flag_overlapping(Ranges(events, STAY), ranges, key=PATIENT),
            daily_claims,
            PATIENT_DAY_KEY,
        )
        .withColumn("has_claim", filled("first_claim_at"))
        .withColumn("match_type", match_type(*map(F.col, ("has_claim", *ranges))))
    )
