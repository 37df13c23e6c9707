"""Streaming job that upserts event records and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.plans.versions.current import RECORD_KEY, VERSION_COLUMNS, is_usable
from careframe.streaming.runner import StreamJob, deduplicate_stream


def stream_latest_record(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    interval: str | None = None
) -> DataFrame:
    """Maintain current_records with the latest record version for each patient and day.

    The most recently created version wins regardless of arrival order, with ties broken by the
    lowest record ID. version_count is the number of distinct records for the key.
    """
    job = StreamJob(spark, source, output, "current_records", interval)
    # Bitwise NOT reverses the sort order of the IDs and, unlike negation, cannot overflow.
    sort_key = F.struct("created_timestamp", F.bitwise_not("record_id"))
    feed = job.feed("source_events", *RECORD_KEY, *VERSION_COLUMNS)
    latest_df = (
        deduplicate_stream(feed.where(is_usable()), "record_id")
        .groupBy(*RECORD_KEY)
        .agg(
            F.max_by(F.struct(*VERSION_COLUMNS), sort_key).alias("newest"),
            F.count("*").alias("version_count"),
        )
    )
    return job.merge(
        latest_df.select(*RECORD_KEY, "newest.*", "version_count"), RECORD_KEY
    )
