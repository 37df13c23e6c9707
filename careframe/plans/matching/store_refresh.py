"""Incrementally load claims and HIE notices into the patient store without rewriting it."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.dates import start_of_day
from careframe.functions.numbers import MONEY_TOTAL
from careframe.plans.definitions import PATIENT
from careframe.plans.matching.patient_store import (
    DEFAULT_SCHEMA,
    PROFILE_TABLE,
    RECORD_IDS,
    open_store,
    replace_profiles,
    summarize_patients,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize, publish

CHANGES_TABLE = "patient_profile_changes"

# Append-only sources and their arrival timestamp columns.
FEEDS = {"claims": "received_at", "hie_encounters": "notified_at"}


def patient_store_refresh(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    schema: str = DEFAULT_SCHEMA,
    since: dt.date | None = None,
) -> DataFrame:
    """Append new claims and notices to the store in ``output``, and recompute affected profiles.

    The source may overlap the stored data; ``since`` excludes rows that arrived before that date.
    Appends are idempotent, and rerunning after a failure completes the load. Events and
    authorizations are updated in place upstream, so patient_store_amend handles those.
    Publishes and returns patient_profile_changes, with one row per changed profile.
    """
    store = open_store(spark, schema, output)
    batches = {name: _read_feed_since(spark, source, name, since) for name in FEEDS}
    for name, df in batches.items():
        store.append_missing(df, name)

    # Include patients with no new rows, since a failed run may already have appended their rows.
    patient_ids = reduce(
        DataFrame.union, (df.select(PATIENT) for df in batches.values())
    )
    affected_patients = materialize(patient_ids.where(filled(PATIENT)).distinct())
    updated_profiles = materialize(
        summarize_patients(
            {name: store.rows_of(name, affected_patients) for name in RECORD_IDS}
        )
    )
    changes = publish(
        diff_profiles(store.table(PROFILE_TABLE), updated_profiles),
        output,
        CHANGES_TABLE,
    )
    replace_profiles(store, affected_patients, updated_profiles)
    return changes


def diff_profiles(previous: DataFrame, updated: DataFrame) -> DataFrame:
    """Return metric deltas for each updated profile that is new or has changed in any column."""

    def pack_profiles(profiles: DataFrame, alias: str) -> DataFrame:
        return profiles.select(PATIENT, F.struct(*previous.columns).alias(alias))

    def compute_delta(metric: str) -> Column:
        return F.zeroifnull(F.col("now")[metric]) - F.zeroifnull(
            F.col("before")[metric]
        )

    return (
        pack_profiles(updated, "now")
        .join(pack_profiles(previous, "before"), PATIENT, "left")
        .where(~F.col("now").eqNullSafe(F.col("before")))
        .select(
            PATIENT,
            (~filled("before")).alias("is_new"),
            compute_delta("claim_count").alias("added_claims"),
            compute_delta("hie_count").alias("added_encounters"),
            compute_delta("claimed_events").alias("newly_claimed_events"),
            compute_delta("billed_amount").cast(MONEY_TOTAL).alias("added_amount"),
            "now.system_count",
            "now.first_date",
            "now.last_date",
        )
    )


def _read_feed_since(
    spark: SparkSession, source: str, feed: str, since: dt.date | None
) -> DataFrame:
    """Read a feed, dropping rows that arrived before ``since``. Null arrival times are kept."""
    df = read_extract(spark, source, feed)
    arrival_time = F.col(FEEDS[feed])
    return (
        df.where(arrival_time.isNull() | (arrival_time >= start_of_day(since)))
        if since
        else df
    )
