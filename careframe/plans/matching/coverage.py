"""Build and publish the match coverage report and the classified event table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.numbers import percent
from careframe.operators.overlap import Ranges, aggregate_overlapping
from careframe.operators.reconcile import count_by_system
from careframe.operators.skew import find_hot_keys, lookup
from careframe.operators.spans import with_distinct_count_weights
from careframe.operators.subtotals import LabelBy, label_totals, subtotals
from careframe.plans.definitions import (
    AUTH_PERIOD,
    ENCOUNTER,
    OFFICE,
    PATIENT,
    STAY,
    patient_ranges,
)
from careframe.plans.matching.classification import (
    PATIENT_DAY_KEY,
    key_claims_by_patient_day,
    classify_events,
    match_type,
    read_match_sources,
)
from careframe.sources.storage import output_folder, publish

# Label shown for each rolled-up dimension in subtotal and grand total rows.
COVERAGE_LABELS = {
    "region": "ALL REGIONS",
    "office_name": "ALL OFFICES",
    "match_type": "ALL TYPES",
}


class IncompleteTableError(RuntimeError):
    """Raised when a stored table does not contain every event exactly once."""


def hierarchy_report(
    spark: SparkSession,
    source: str,
    *,
    label_by: LabelBy = "null",
    totals_last: bool = False,
) -> DataFrame:
    """Report event counts and claim coverage by region, office and match type, with subtotals."""
    return hierarchy_of(
        classify_events(*read_match_sources(spark, source)), label_by, totals_last
    )


def hierarchy_of(
    events: DataFrame, label_by: LabelBy = "null", totals_last: bool = False
) -> DataFrame:
    """Build :func:`hierarchy_report` from events that already have has_claim and match_type."""
    counts = {"event_count": F.count("*"), "claimed": F.count_if("has_claim")}
    report = subtotals(events, list(COVERAGE_LABELS), counts)
    report = report.withColumn("claims_pct", percent("claimed", "event_count")).drop(
        "claimed"
    )
    return label_totals(report, COVERAGE_LABELS, label_by, totals_last)


def match_coverage_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Match every event to claims, HIE and authorizations, and publish the coverage report.

    Writes the sorted result of :func:`hierarchy_report` to the match_coverage_report table,
    overwriting any previous version.
    """
    report = hierarchy_report(spark, source)
    stored = publish(report, output_folder(spark, output), "match_coverage_report")
    return stored.orderBy(*COVERAGE_LABELS)


def patient_events_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the patient_events table, with each event's match class and supporting evidence.

    The evidence is the distinct count of matching ids per source and the minimum claim id. The
    job fails, leaving any previous table intact, unless every event was written exactly once.
    """
    events, claims, encounters, authorizations = read_match_sources(spark, source)
    patient_events = count_matches(events, claims, encounters, authorizations)
    check = partial(check_each_event_once, events=events)
    return publish(
        patient_events, output_folder(spark, output), "patient_events", check
    )


def count_matches(
    events: DataFrame,
    claims: DataFrame,
    encounters: DataFrame,
    authorizations: DataFrame,
) -> DataFrame:
    """Build the patient_events rows by counting each event's distinct matches per source."""
    weighted_notices = with_distinct_count_weights(
        Ranges(encounters, ENCOUNTER), PATIENT, "hie_encounter_id"
    )
    # Rows sharing an authorization id are exact duplicates, so each distinct row has weight 1.
    weighted_auths = patient_ranges(
        authorizations, AUTH_PERIOD, "authorization_id"
    ).rows.distinct()
    weighted_auths = weighted_auths.select(
        PATIENT,
        AUTH_PERIOD.first_day.alias(weighted_notices.span.start),
        AUTH_PERIOD.last_day.alias(weighted_notices.span.end),
        F.lit(1).alias("approvals"),
    )
    evidence = weighted_notices.rows.withColumnRenamed("weight", "notices")
    evidence = evidence.unionByName(weighted_auths, allowMissingColumns=True)
    overlap_counts = aggregate_overlapping(
        patient_ranges(events, STAY, "event_id", *OFFICE, "cost"),
        Ranges(evidence, weighted_notices.span),
        key=PATIENT,
        measures={"hie_count": F.sum("notices"), "auth_count": F.sum("approvals")},
        fold={"notices": F.sum("notices"), "approvals": F.sum("approvals")},
        hot=find_hot_keys([PATIENT], events, encounters, authorizations),
    )
    daily_claims = (
        key_claims_by_patient_day(claims, "claim_id")
        .groupBy(*PATIENT_DAY_KEY)
        .agg(
            F.min("claim_id").alias("claim_id"),
            F.count_distinct("claim_id").alias("claim_count"),
        )
    )
    count_columns = ["claim_count", "hie_count", "auth_count"]
    match_counts = lookup(overlap_counts, daily_claims, PATIENT_DAY_KEY).fillna(
        0, subset=count_columns
    )
    return match_counts.select(
        "event_id",
        *PATIENT_DAY_KEY,
        *OFFICE,
        "cost",
        match_type(*(F.col(column) > 0 for column in count_columns)).alias(
            "match_type"
        ),
        (F.col("claim_count") > 0).cast("int").alias("has_claims"),
        "claim_id",
        *count_columns,
    )


def check_each_event_once(stored: DataFrame, events: DataFrame) -> None:
    """Raise :class:`IncompleteTableError` unless each event id is in both tables exactly once."""
    counts = count_by_system({"stored": stored, "events": events}, "event_id")
    mismatch_count = counts.where(
        (F.col("stored") != 1) | (F.col("events") != 1)
    ).count()
    if mismatch_count:
        raise IncompleteTableError(
            f"{mismatch_count} event ids are missing, unexpected or repeated"
        )
