"""Detect bursts of corrections to an event record, regardless of how late a version arrives.

A streaming session window requires a watermark, which would drop late versions. Sessions are
instead stored in a table partitioned by month and sorted by patient, and each batch merges the
sessions for its own record keys.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_number
from careframe.operators.sessions import sessionize
from careframe.plans.definitions import PATIENT
from careframe.plans.versions.current import RECORD_KEY
from careframe.sources.storage import materialize
from careframe.streaming.deliveries import STATE_RETENTION_DAYS, for_each_new_batch
from careframe.streaming.runner import StreamJob, read_matching_rows

_BURST_KEY = [*RECORD_KEY, "burst_start"]


def stream_resubmission_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    gap_hours: int = 24,
    memory_days: int = STATE_RETENTION_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the resubmission_bursts table of versions created at most ``gap_hours`` hours apart.

    A burst contains two or more versions of a patient's record for one day and references the
    latest version, breaking ties by lowest ID. A late version can extend a burst or merge two.
    Redeliveries are deduplicated using streaming state for ``memory_days`` days, and using a
    persisted log after that.
    """
    job = StreamJob(spark, source, output, "resubmission_bursts", interval)
    month_partition = month_number("event_date")
    bursts_table = job.table("resubmission_bursts", _BURST_KEY, month_partition)
    sessions_table = job.work_table(
        "sessions", _BURST_KEY, month_partition, sorted_by=PATIENT
    )

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        new_sessions = materialize(versions_to_sessions(versions))
        existing_sessions = new_sessions.limit(0)
        if sessions_table.exists():
            existing_sessions = materialize(
                read_matching_rows(sessions_table, new_sessions, RECORD_KEY)
            )
        merged_sessions = materialize(
            joined_sessions(
                existing_sessions.union(new_sessions), dt.timedelta(hours=gap_hours)
            )
        )
        obsolete_sessions = existing_sessions.join(
            merged_sessions, _BURST_KEY, "left_anti"
        )
        # Commit sessions last, so a replayed batch either sees them unchanged or is a no-op.
        is_burst = F.col("record_count") > 1
        bursts_table.merge(
            merged_sessions.where(is_burst), batch_id, obsolete_sessions.where(is_burst)
        )
        sessions_table.merge(merged_sessions, batch_id, obsolete_sessions)

    (feed,) = job.feeds_in_order(source_events="received_at")
    required_columns = ["record_id", *RECORD_KEY, "created_timestamp"]
    versions = feed.where(filled(*required_columns)).select(
        *required_columns, "received_at"
    )
    for_each_new_batch(
        job,
        versions,
        process_batch,
        key="record_id",
        arrival="received_at",
        memory_days=memory_days,
    )
    return bursts_table.read()


def versions_to_sessions(versions: DataFrame) -> DataFrame:
    """Convert each version to a single-record session."""
    return versions.select(
        *RECORD_KEY,
        F.col("created_timestamp").alias("burst_start"),
        F.col("created_timestamp").alias("burst_end"),
        F.lit(1).cast("long").alias("record_count"),
        F.col("record_id").alias("final_record_id"),
    )


def joined_sessions(sessions: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """Merge sessions that share a record key and are at most ``max_gap`` apart."""
    recency_key = F.struct("burst_end", F.bitwise_not("final_record_id"))
    return sessionize(
        sessions,
        RECORD_KEY,
        "burst_start",
        "burst_end",
        max_gap,
        record_count=F.sum("record_count"),
        final_record_id=F.max_by("final_record_id", recency_key),
    )
