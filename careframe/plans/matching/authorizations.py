"""Match clinical events to authorizations by patient and date range overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.overlap import aggregate_overlapping, join_overlapping
from careframe.operators.skew import find_hot_keys
from careframe.operators.spans import MERGED_SPAN, merge_spans
from careframe.plans.definitions import AUTH_PERIOD, PATIENT, STAY, patient_ranges
from careframe.sources.extracts import read_extract


def overlap_join(spark: SparkSession, source: str) -> DataFrame:
    """Left join events to authorization rows on patient and overlapping dates.

    Unmatched events appear once, with null authorization columns.
    """
    events, authorizations = _read_events_and_auths(spark, source)
    return join_overlapping(
        patient_ranges(events, STAY, "event_id"),
        patient_ranges(authorizations, AUTH_PERIOD, "authorization_id"),
        key=PATIENT,
    )


def overlap_join_filtered(
    spark: SparkSession,
    source: str,
    *,
    event_type: str = "ADMISSION",
    auth_type: str = "INPATIENT"
) -> DataFrame:
    """Left join events of ``event_type`` to overlapping authorizations of ``auth_type``.

    Events that only have authorizations of other types are kept as unmatched rows.
    """
    events, authorizations = _read_events_and_auths_by_type(
        spark, source, event_type, auth_type
    )
    joined = join_overlapping(
        patient_ranges(events, STAY, "event_id"),
        patient_ranges(authorizations, AUTH_PERIOD, "authorization_id", "auth_type"),
        key=PATIENT,
    )
    return joined.select("event_id", PATIENT, "authorization_id", "auth_type")


def overlap_join_strict(spark: SparkSession, source: str) -> DataFrame:
    """Left join authorization rows to overlapping events, keeping unused authorizations.

    This is the payer's view, in which an authorization with a null end date matches no events.
    """
    events, authorizations = _read_events_and_auths(spark, source)
    joined = join_overlapping(
        patient_ranges(
            authorizations, AUTH_PERIOD.with_null_end("never"), "authorization_id"
        ),
        patient_ranges(events, STAY, "event_id"),
        key=PATIENT,
    )
    return joined.select("authorization_id", PATIENT, "event_id")


def overlap_join_open_ended(spark: SparkSession, source: str) -> DataFrame:
    """Left join events to distinct authorizations, treating null end dates as open-ended.

    This also covers patients who are not yet discharged. open_ended flags matches where either
    end date is null.
    """
    events, authorizations = _read_events_and_auths(spark, source)
    auth_ranges = patient_ranges(
        authorizations, AUTH_PERIOD.with_null_end("open"), "authorization_id"
    )
    joined = join_overlapping(
        patient_ranges(events, STAY.with_null_end("open"), "event_id"),
        auth_ranges.distinct(),
        key=PATIENT,
        hot=find_hot_keys([PATIENT], events, authorizations),
    )
    is_open_ended = F.when(
        filled("authorization_id"), ~filled(STAY.end, AUTH_PERIOD.end)
    )
    return joined.select(
        "event_id", PATIENT, "authorization_id", is_open_ended.alias("open_ended")
    )


def best_match(spark: SparkSession, source: str) -> DataFrame:
    """Select the overlapping authorization whose start date is closest to each event's admit date.

    Ties are broken by lowest authorization ID. Unmatched events are kept.
    """
    events, authorizations = _read_events_and_auths(spark, source)
    candidate = F.struct(
        F.abs(F.datediff(STAY.start, AUTH_PERIOD.start)).alias("days_apart"),
        "authorization_id",
        AUTH_PERIOD.start,
    )
    matched = aggregate_overlapping(
        patient_ranges(events, STAY, "event_id"),
        patient_ranges(authorizations, AUTH_PERIOD, "authorization_id"),
        key=PATIENT,
        measures={"best": F.min(candidate)},
        fold={"authorization_id": F.min("authorization_id")},
    )
    return matched.select(
        "event_id",
        PATIENT,
        "admit_date",
        "best.authorization_id",
        "best.auth_start_date",
        "best.days_apart",
        F.lit(1).alias("match_rank"),
    )


def authorization_spans(spark: SparkSession, source: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent authorizations into continuous periods."""
    authorizations = read_extract(spark, source, "authorizations")
    auth_ranges = patient_ranges(
        authorizations, AUTH_PERIOD, "authorization_id"
    ).distinct()
    return merge_spans(auth_ranges, [PATIENT]).withColumnRenamed(
        "range_count", "authorization_count"
    )


def unauthorized_stay_days(
    spark: SparkSession,
    source: str,
    *,
    event_type: str = "ADMISSION",
    auth_type: str = "INPATIENT"
) -> DataFrame:
    """Count the days of each completed admission not covered by an inpatient authorization."""
    events, authorizations = _read_events_and_auths_by_type(
        spark, source, event_type, auth_type
    )
    # Merged periods are disjoint and non-adjacent, so days are additive and the day after each is uncovered.
    periods = merge_spans(patient_ranges(authorizations, AUTH_PERIOD), [PATIENT])
    covers_admission = MERGED_SPAN.first_day <= STAY.first_day
    stays = aggregate_overlapping(
        patient_ranges(events.where(STAY.is_forward()), STAY, "event_id"),
        patient_ranges(periods, MERGED_SPAN),
        key=PATIENT,
        measures={
            "covered": F.sum(STAY.shared_days(MERGED_SPAN)),
            "covered_until": F.max(F.when(covers_admission, MERGED_SPAN.last_day)),
        },
        hot=find_hot_keys([PATIENT], events),
    )
    covered_days = F.coalesce("covered", F.lit(0)).cast("int")
    uncovered_days = STAY.day_count() - covered_days
    first_uncovered_date = F.coalesce(F.date_add("covered_until", 1), STAY.first_day)
    return stays.select(
        "event_id",
        STAY.day_count().alias("stay_days"),
        covered_days.alias("covered_days"),
        uncovered_days.alias("uncovered_days"),
        F.when(uncovered_days > 0, first_uncovered_date).alias("first_uncovered_date"),
    )


def _read_events_and_auths(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    events = read_extract(spark, source, "clinical_events")
    return events, read_extract(spark, source, "authorizations")


def _read_events_and_auths_by_type(
    spark: SparkSession, source: str, event_type: str, auth_type: str
) -> tuple[DataFrame, DataFrame]:
    events, authorizations = _read_events_and_auths(spark, source)
    return (
        events.where(F.col("event_type") == event_type),
        authorizations.where(F.col("auth_type") == auth_type),
    )
