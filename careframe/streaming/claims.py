"""Streaming jobs on the claims feed. Each claim is counted once, even if late or redelivered.

Claims from the last ``memory_days`` days are deduplicated using streaming state, and older ones
using a persisted log. The value of ``memory_days`` does not affect results.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.operators.skew import anti_join, broadcast_if_small
from careframe.plans.definitions import PATIENT, claim_lag_days
from careframe.sources.extracts import fingerprint_input_files
from careframe.sources.storage import (
    child_path,
    is_write_complete,
    materialize,
    archive_existing,
)
from careframe.streaming.deliveries import STATE_RETENTION_DAYS, for_each_new_batch
from careframe.streaming.runner import StreamJob, add_to_totals, get_affected_partitions

_for_each_new_claims_batch = partial(
    for_each_new_batch, key="claim_id", arrival="received_at"
)


def stream_claim_event_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    memory_days: int = STATE_RETENTION_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Append each incoming claim to the claim_matches table, with one row per matching event.

    A claim matches events for the same patient whose admit date equals its service date. Events
    are read as of the start of the run. An unmatched claim gets one row with a null event.
    """
    job = StreamJob(spark, source, output, "claim_matches", interval)
    feed = job.feed(
        "claims", "claim_id", PATIENT, "service_date", "received_at", "amount"
    )
    events = load_events_by_month(job)
    matches_table = job.table("claim_matches")

    def process_batch(claims: DataFrame, batch_id: int) -> None:
        matched_df = materialize(match_claims_to_events(events, claims, claims.count()))
        result_df = matched_df.unionByName(
            anti_join(claims, matched_df, ["claim_id"]), allowMissingColumns=True
        )
        matches_table.merge(
            result_df["claim_id", "event_id", "office_name", "received_at", "amount"],
            batch_id,
        )

    _for_each_new_claims_batch(job, feed, process_batch, memory_days=memory_days)
    return matches_table.read()


def load_events_by_month(job: StreamJob) -> DataFrame:
    """Return a copy of the events partitioned by month, reused until the source files change."""
    events = job.current("clinical_events").select(
        "event_id", "office_name", PATIENT, F.col("admit_date").alias("service_date")
    )
    events = events.withColumn("month", _service_month())
    cache_path = child_path(
        job.work_folder, "events", fingerprint_input_files(events) or uuid.uuid4().hex
    )
    if not is_write_complete(job.spark, cache_path):
        archive_existing(job.spark, cache_path)
        valid_events = events.where(filled(PATIENT, "service_date")).hint(
            "rebalance", "month"
        )
        valid_events.write.partitionBy("month").parquet(cache_path)
    return job.spark.read.schema(events.schema).parquet(cache_path)


def match_claims_to_events(
    events: DataFrame, claims: DataFrame, claim_count: int
) -> DataFrame:
    """Join a batch of claims to events, scanning only the month partitions in the batch."""
    candidate_events = events.where(
        F.col("month").isin(get_affected_partitions(claims, _service_month()))
    )
    # An inner join allows broadcasting a small batch, whereas a left join would shuffle the events.
    return candidate_events.join(
        broadcast_if_small(claims, claim_count), [PATIENT, "service_date"]
    )


def stream_daily_claim_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    late_after_days: int = 30,
    memory_days: int = STATE_RETENTION_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the daily_claim_totals table, aggregated by payer and service date."""
    job = StreamJob(spark, source, output, "daily_claim_totals", interval)
    totals_table = job.table("daily_claim_totals", ["payer", "service_date"])

    def process_batch(claims: DataFrame, batch_id: int) -> None:
        batch_totals = claims.groupBy(totals_table.keys).agg(
            F.count("*").alias("claim_count"),
            F.sum("amount").alias("total_amount"),
            F.count_if(claim_lag_days() > late_after_days).alias("late_count"),
        )
        add_to_totals(totals_table, batch_totals, batch_id)

    feed = job.feed("claims", "claim_id", *totals_table.keys, "received_at", "amount")
    _for_each_new_claims_batch(
        job, feed.where(filled("service_date")), process_batch, memory_days=memory_days
    )
    return totals_table.read()


def stream_unknown_npis(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    memory_days: int = STATE_RETENTION_DAYS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the onboarding_queue table of billing providers missing from the reference list.

    Totals are tracked for all providers. The queue is synchronized with the current reference list
    at the end of a run, and after each batch when running continuously. Onboarded providers are
    removed, and delisted providers are added with totals for all their claims.
    """
    job = StreamJob(spark, source, output, "onboarding_queue", interval)
    billing_table = job.work_table("billing", ["npi"])
    queue_table = job.table("onboarding_queue", ["npi"])

    def refresh_queue() -> None:
        queue_table.synchronize(
            anti_join(billing_table.read(), job.current("reference_providers"), ["npi"])
        )

    def process_batch(claims: DataFrame, batch_id: int) -> None:
        batch_totals = _aggregate_provider_totals(claims)
        add_to_totals(
            billing_table,
            batch_totals,
            batch_id,
            first_received_at=F.min,
            last_received_at=F.max,
        )
        if interval:
            refresh_queue()

    feed = job.feed("claims", "claim_id", "npi", "received_at", "amount")
    _for_each_new_claims_batch(
        job, feed.where(filled("npi")), process_batch, memory_days=memory_days
    )
    refresh_queue()
    return queue_table.read()


def _service_month() -> Column:
    return F.year("service_date") * 100 + F.month("service_date")


def _aggregate_provider_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("npi").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count("*").alias("claim_count"),
        F.sum("amount").alias("total_amount"),
    )
