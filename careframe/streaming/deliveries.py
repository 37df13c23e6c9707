"""Deduplicate a feed across micro-batches with bounded state.

The state store counts the occurrences of each recent record until the watermark evicts it. A record
is new if all its occurrences so far are in the current batch. Spark drops rows that arrive behind
the watermark, so the input also bypasses the stateful aggregation, and late records are checked
against a persisted delivery log.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import month_number
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import materialize
from careframe.streaming.event_time import day_to_instant
from careframe.streaming.runner import StreamJob, read_matching_rows

STATE_RETENTION_DAYS = 30

# State eviction emits nothing, so it can wait for the next batch that has data.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def for_each_new_batch(
    job: StreamJob,
    feed: DataFrame,
    process: Callable[[DataFrame, int], None],
    *,
    key: str,
    arrival: str,
    memory_days: int = STATE_RETENTION_DAYS,
) -> None:
    """Call ``process`` with each batch's deduplicated, previously unseen records and the batch ID.

    Rows with the same integer ``key`` must be exact duplicates. State is retained for records whose
    ``arrival`` is at most ``memory_days`` days before the latest; this only affects whether a
    duplicate is detected from state or from the log. A replayed batch receives the same records.
    """
    if memory_days < 0:
        raise ValueError("memory_days must not be negative")
    log = job.work_table("delivered", part=F.col("month"), sorted_by="id")
    deliveries = feed.select(
        F.col(key).alias("id"),
        F.zeroifnull(month_number(arrival)).alias("month"),
        F.struct("*").alias("record"),
    )
    counts = (
        feed.where(filled(arrival))
        .select(F.col(key).alias("id"), day_to_instant(arrival).alias("day"))
        .withWatermark("day", f"{memory_days + 1} days")
        .groupBy("id", "day")
        .agg(F.count("*").alias("copies_so_far"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _drop_logged_late_records(
            job.stored(_drop_records_seen_in_state(batch_df)), log, batch_id
        )
        log.merge(
            new_df.select("id", "month", F.lit(batch_id).cast("long").alias("batch")),
            batch_id,
        )
        process(new_df.select("record.*"), batch_id)

    combined_df = deliveries.unionByName(counts.drop("day"), allowMissingColumns=True)
    job.for_each_batch(combined_df, process_batch, settings=_DISABLE_NO_DATA_BATCHES)


def _drop_records_seen_in_state(deliveries_and_counts: DataFrame) -> DataFrame:
    """Return one row per record, excluding those the state store counted in an earlier batch."""
    is_late = ~filled("copies_so_far")
    return (
        deliveries_and_counts.groupBy("id")
        .agg(
            F.min("month").alias("month"),
            F.min("record").alias("record"),
            F.count("record").alias("copies"),
            F.sum("copies_so_far").alias("copies_so_far"),
        )
        .where(is_late | (F.col("copies") == F.col("copies_so_far")))
        .select("id", "month", "record", is_late.alias("is_straggler"))
    )


def _drop_logged_late_records(
    records: DataFrame, log: MergedTable, batch_id: int
) -> DataFrame:
    """Drop late records that an earlier batch already wrote to the delivery log."""
    late_records = records.where("is_straggler")
    if not log.exists() or late_records.isEmpty():
        return records
    logged_df = read_matching_rows(log, late_records, ["id"]).where(
        F.col("batch") < batch_id
    )
    unseen_df = materialize(late_records.join(logged_df, "id", "left_anti"))
    return records.where("NOT is_straggler").unionByName(unseen_df)
