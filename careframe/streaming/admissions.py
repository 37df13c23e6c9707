"""Streaming jobs on the admissions feed, where stays can arrive out of order.

Both jobs store history in partitioned tables instead of streaming state. Each batch then reads only
the affected partitions, and its joins can distribute a skewed patient key across many tasks.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.groups import with_group_totals
from careframe.operators.overlap import Ranges, overlapping_pairs
from careframe.operators.skew import lookup
from careframe.plans.admissions.readmissions import with_next_stay
from careframe.plans.definitions import ENCOUNTER, PATIENT, READMISSION_DAYS, STAY
from careframe.sources.storage import materialize
from careframe.streaming.runner import (
    StreamJob,
    build_partition_filters,
    get_affected_partitions,
)

# These define the table partitioning, so they must not change while a checkpoint is in use.
ARRIVAL_PERIOD_DAYS = 32
PATIENT_BUCKETS = 32

_STAY_NOTICE_KEY = ["admission_id", "hie_encounter_id", "notified_at"]


def stream_admission_notice_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_days: int = 7,
    interval: str | None = None,
) -> DataFrame:
    """Match stays to HIE notices and append the pairs to the admission_notices table.

    A notice matches a stay for the same patient if their dates overlap and they arrive at most
    ``within_days`` days apart, in either order. Duplicate notices are counted once.
    """
    job = StreamJob(spark, source, output, "admission_notices", interval)
    history_table = job.work_table(
        "arrivals", keys=(), part=_arrival_period(F.col("arrived_at"))
    )
    matches_table = job.table("admission_notices", _STAY_NOTICE_KEY)

    def read_arrivals(extract_name: str, *columns: str) -> DataFrame:
        feed = job.feed(extract_name, PATIENT, *columns).where(
            filled(PATIENT, *columns)
        )
        renamed_df = feed.toDF(PATIENT, "id", "arrived_at", "first_day", "last_day")
        return renamed_df.withColumn("is_stay", F.lit(extract_name == "admissions"))

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        new_arrivals = materialize(
            arrivals.distinct().withColumn("batch", F.lit(batch_id).cast("long"))
        )
        history_table.merge(new_arrivals, commit=batch_id)
        candidates = history_table.read(
            parts=get_affected_partitions(
                new_arrivals, _explode_arrival_periods("arrived_at", within_days)
            )
        )
        previous_arrivals = candidates.where(F.col("batch") < batch_id)
        new_stay_matches = join_stays_to_notices(new_arrivals, candidates, within_days)
        matches = new_stay_matches.union(
            join_stays_to_notices(previous_arrivals, new_arrivals, within_days)
        )
        matches_table.merge(matches.distinct(), commit=batch_id)

    stays = read_arrivals("admissions", "admission_id", "recorded_at", *STAY.columns)
    notices = read_arrivals(
        "hie_encounters", "hie_encounter_id", "notified_at", *ENCOUNTER.columns
    )
    job.for_each_batch(stays.union(notices), process_batch)
    return matches_table.read()


def join_stays_to_notices(
    stay_candidates: DataFrame, notice_candidates: DataFrame, within_days: int
) -> DataFrame:
    """Range join stays to notices, keyed by patient, arrival period and care date bucket."""
    columns = [PATIENT, "id", "arrived_at", "first_day", "last_day"]
    stays = (
        stay_candidates.where("is_stay")
        .select(columns)
        .toDF(PATIENT, "admission_id", "recorded_at", *STAY.columns)
        .withColumn("period", _explode_arrival_periods("recorded_at", within_days))
    )
    notices = (
        notice_candidates.where("NOT is_stay")
        .select(columns)
        .toDF(PATIENT, "hie_encounter_id", "notified_at", *ENCOUNTER.columns)
        .withColumn("period", _arrival_period(F.col("notified_at")))
    )
    notified_at = F.col("notified_at")
    recorded_at = F.col("recorded_at")
    tolerance = F.lit(dt.timedelta(days=within_days))
    return (
        overlapping_pairs(
            Ranges(stays, STAY), Ranges(notices, ENCOUNTER), [PATIENT, "period"]
        )
        .where(notified_at.between(recorded_at - tolerance, recorded_at + tolerance))
        .select(
            *_STAY_NOTICE_KEY,
            PATIENT,
            recorded_at,
            (notified_at < recorded_at).alias("notice_first"),
        )
    )


def stream_readmission_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    within_days: int = READMISSION_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the readmission_alerts table of stays with a readmission within ``within_days``.

    A late-arriving stay can create, update or delete alerts for adjacent stays, so the job also
    stores the stays and each batch re-evaluates those it may affect. Both tables are sorted by
    patient, so a batch of up to 4,000 patients reads only the Parquet pages that contain them.
    """
    job = StreamJob(spark, source, output, "readmission_alerts", interval)
    bucket = F.pmod(F.xxhash64(PATIENT), F.lit(PATIENT_BUCKETS))
    stays_table = job.work_table("stays", part=bucket, sorted_by=PATIENT)
    alerts_table = job.table(
        "readmission_alerts", ["admission_id"], bucket, sorted_by=PATIENT
    )

    def process_batch(new_stays: DataFrame, batch_id: int) -> None:
        stays_table.merge(new_stays, commit=batch_id)
        if not alerts_table.has_commit(batch_id):
            partition_filters = build_partition_filters(new_stays, bucket, PATIENT)
            affected_stays = materialize(
                _get_affected_stays(
                    stays_table.read(parts=partition_filters), new_stays
                )
            )
            current_alerts = readmission_alerts(affected_stays, within_days)
            alerts_table.replace_matching(
                current_alerts,
                affected_stays.select("admission_id"),
                batch_id,
                partition_filters,
            )

    feed = job.feed("admissions", "admission_id", PATIENT, *STAY.columns)
    job.for_each_batch(feed.where(filled(PATIENT, "admit_date")), process_batch)
    return alerts_table.read()


def readmission_alerts(stays: DataFrame, within_days: int) -> DataFrame:
    """Return the alerts for ``stays``, which must include all later stays of the same patients."""
    return (
        with_next_stay(stays)
        .where(F.col("days_to_readmit") <= within_days)
        .select("admission_id", PATIENT, "next_admission_id", "days_to_readmit")
    )


def _arrival_period(timestamp: Column, offset_days: int = 0) -> Column:
    return F.floor(
        (F.unix_date(timestamp.cast("date")) + offset_days) / ARRIVAL_PERIOD_DAYS
    )


def _explode_arrival_periods(timestamp_column: str, days: int) -> Column:
    return F.explode(
        F.sequence(
            _arrival_period(F.col(timestamp_column), -days),
            _arrival_period(F.col(timestamp_column), days),
        )
    )


def _get_affected_stays(stays: DataFrame, new_stays: DataFrame) -> DataFrame:
    """Return each affected patient's stays from the last admit date before their first new stay."""
    earliest_new_dates = new_stays.groupBy(PATIENT).agg(
        F.min("admit_date").alias("earliest_new")
    )
    admit_date = F.col("admit_date")
    history = with_group_totals(
        lookup(stays, earliest_new_dates, [PATIENT], "inner"),
        [PATIENT],
        last_before=F.max(F.when(admit_date < F.col("earliest_new"), admit_date)),
    )
    is_affected = admit_date >= F.coalesce("last_before", "earliest_new")
    return history.where(is_affected).select(*stays.columns)
