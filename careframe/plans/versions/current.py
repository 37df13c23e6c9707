"""Deduplicate, load and upsert the current version of each event record."""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import start_of_day
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import checksum
from careframe.operators.groups import first_per_group
from careframe.plans.definitions import PATIENT
from careframe.sources.extracts import read_extract
from careframe.sources.merged_table import MergedTable
from careframe.sources.storage import (
    child_path,
    exists,
    output_folder,
    publish,
    write_new_file,
)

RECORD_KEY = (PATIENT, "event_date")
VERSION_COLUMNS = ("record_id", "created_timestamp", "event_type", "cost")

# Maps each rejection reason to the required column that is missing, in order of precedence.
REQUIRED_COLUMNS = {
    "no_patient": PATIENT,
    "no_date": "event_date",
    "no_timestamp": "created_timestamp",
}

# Start date of each delivery batch after the first.
DELIVERY_STARTS = (dt.date(2024, 1, 1), dt.date(2024, 4, 1))


def is_usable() -> Column:
    """Return a predicate for records that have the key and timestamp required for versioning."""
    return filled(*REQUIRED_COLUMNS.values())


def get_latest_versions(
    records: DataFrame, rank_column: str | None = None
) -> DataFrame:
    """Return the latest record per key by created_timestamp, breaking ties by lowest record_id."""
    sort_keys = [F.desc("created_timestamp"), "record_id"]
    return first_per_group(records, RECORD_KEY, sort_keys, rank_column)


def latest_record(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest version per patient and event date, with all its columns.

    Records are not validated: null keys are grouped together, and null timestamps sort as oldest.
    """
    return get_latest_versions(read_extract(spark, source, "source_events"), "row_rank")


def source_event_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the feed into the current_events and quarantined_events tables, overwriting both.

    Returns the load log: each record's outcome and the number of times it was delivered.
    """
    output = output_folder(spark, output)
    feed = read_extract(spark, source, "source_events")
    reject_reason = first_matching_label(
        {reason: ~filled(column) for reason, column in REQUIRED_COLUMNS.items()}
    )
    current = publish(
        get_latest_versions(feed.where(is_usable())), output, "current_events"
    )
    rejected = feed.where(~is_usable()).distinct().withColumn("reason", reject_reason)
    publish(rejected, output, "quarantined_events")

    delivery_counts = feed.groupBy(
        "record_id", *RECORD_KEY, reject_reason.alias("defect")
    ).agg(F.count("*").alias("deliveries"))
    current_ids = current.select("record_id", F.lit("current").alias("standing"))
    return delivery_counts.join(current_ids, "record_id", "left").select(
        "record_id",
        *RECORD_KEY,
        F.coalesce("defect", "standing", F.lit("superseded")).alias("outcome"),
        "deliveries",
    )


def source_event_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    delivery_starts: Sequence[dt.date] = DELIVERY_STARTS,
) -> DataFrame:
    """Upsert the feed into event_records one delivery batch at a time, and return the table.

    Batches are split by arrival time and numbered from 1. A batch is skipped if it was already
    merged with exactly the same records, so an interrupted run resumes where it stopped. A batch
    that has since gained records is merged again.
    """
    feed = read_extract(spark, source, "source_events")
    path = child_path(output_folder(spark, output), "event_records")
    table = MergedTable(spark, path, RECORD_KEY)
    for batch_id, (start, end) in enumerate(
        pairwise([None, *delivery_starts, None]), 1
    ):
        batch = (
            feed.where(F.col("received_at") >= start_of_day(start)) if start else feed
        )
        batch = batch.where(F.col("received_at") < start_of_day(end)) if end else batch
        batch_checksum = batch.agg(checksum("record_id")).first()[0]
        marker_path = child_path(path, "_receipts", f"{batch_id}-{batch_checksum}")
        if not exists(spark, marker_path):
            merge_delivery(table, batch, batch_id)
            write_new_file(spark, marker_path, b"")
    return table.read()


def merge_delivery(table: MergedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert a delivery batch. The merge is idempotent and independent of batch order."""
    versions = get_latest_versions(
        batch.where(is_usable()).select(*RECORD_KEY, *VERSION_COLUMNS)
    )
    batch_id_col = F.lit(batch_id)
    changes = versions.withColumns(
        {"inserted_batch": batch_id_col, "updated_batch": batch_id_col}
    )
    if table.exists():
        existing = table.read().select(*RECORD_KEY, F.struct("*").alias("stored"))
        incoming_ts = F.col("created_timestamp")
        existing_ts = F.col("stored.created_timestamp")
        loses_tie = (incoming_ts == existing_ts) & (
            F.col("record_id") >= F.col("stored.record_id")
        )
        merged = (
            F.when((incoming_ts < existing_ts) | loses_tie, F.col("stored"))
            .otherwise(F.struct(*changes.columns))
            .withField(
                "inserted_batch", F.least("inserted_batch", "stored.inserted_batch")
            )
        )
        changes = (
            changes.join(existing, list(RECORD_KEY), "left")
            .withColumn("merged", merged)
            .where(~F.col("merged").eqNullSafe(F.col("stored")))
            .select("merged.*")
        )
    table.merge(changes, commit=(table.last_commit() or 0) + 1)
