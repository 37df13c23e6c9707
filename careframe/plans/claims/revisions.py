"""Detect claims whose event record was revised after billing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import all_of, filled
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import MONEY_TOTAL
from careframe.operators.as_of import as_known_join
from careframe.plans.definitions import PATIENT, deduplicate_claims
from careframe.plans.versions.current import VERSION_COLUMNS
from careframe.sources.extracts import read_extract
from careframe.sources.storage import materialize

# Event record fields that affect billing.
BILLED_FIELDS = ("event_type", "cost")


def claim_record_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Join each claim to the event record for its service date, as of the claim's receipt time.

    The as-of version is the most recently created of those received by then, not necessarily the
    last received. record_status compares it with the latest version: current if they are the
    same, restated if only the version differs, revised if the event type or cost differs, and
    otherwise recorded_later or no_record. Revised claims are candidates for a corrected bill.
    """
    claims = read_extract(spark, source, "claims")
    versions = read_extract(spark, source, "source_events").select(
        PATIENT,
        F.col("event_date").alias("service_date"),
        "received_at",
        *VERSION_COLUMNS
    )
    claims_with_versions = as_known_join(
        materialize(
            deduplicate_claims(claims, "payer", PATIENT, "service_date", "received_at")
        ),
        versions,
        [PATIENT, "service_date"],
        row_time="received_at",
        known_from="received_at",
        newest_by=["created_timestamp", F.bitwise_not("record_id")],
    )
    as_of, latest = F.col("known"), F.col("latest")
    status_rules = {
        "no_record": ~filled(latest),
        "recorded_later": ~filled(as_of),
        "current": as_of["record_id"] == latest["record_id"],
        "restated": all_of(
            as_of[field].eqNullSafe(latest[field]) for field in BILLED_FIELDS
        ),
    }
    return claims_with_versions.select(
        "claim_id",
        "payer",
        PATIENT,
        "service_date",
        as_of["record_id"].alias("record_id"),
        latest["record_id"].alias("latest_record_id"),
        first_matching_label(status_rules, default="revised").alias("record_status"),
        (latest["cost"] - as_of["cost"]).cast(MONEY_TOTAL).alias("cost_change"),
    )
