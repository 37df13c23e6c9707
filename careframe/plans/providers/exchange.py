"""Export each payer's roster corrections as validated text files.

A delivery is a folder with ``csv/recipient=<payer>``, ``json/recipient=<payer>``, a JSON Lines
``manifest``, and ``verified_records``, a Parquet copy of the records read back during validation.
"""

import datetime as dt
from functools import reduce
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careframe.functions.columns import filled
from careframe.functions.labels import first_matching_label
from careframe.functions.numbers import MONEY_TOTAL, sum_or_zero
from careframe.plans.definitions import (
    NETWORK_PERIOD,
    deduplicate_claims,
    default_run_date,
)
from careframe.sources.extracts import read_extract
from careframe.sources.storage import (
    child_path,
    materialize,
    output_folder,
    publish,
    staging,
)
from careframe.sources.text_tables import TextFormat, read_text, write_text

DELIVERY_FOLDER = "roster_exchange"
QUARANTINE_TABLE = "quarantined_roster_records"

RECORD_SCHEMA = (
    "payer string, npi string, action string, provider_name string, claim_count bigint, "
    f"billed_amount {MONEY_TOTAL}"
)
MANIFEST_SCHEMA = "payer string, record_count bigint, billed_total decimal(38,2)"

_REQUIRED_COLUMNS = ["payer", "npi", "action", "claim_count", "billed_amount"]


class DeliveryError(ValueError):
    """Raised when a delivery's files are corrupt or inconsistent with each other."""


def payer_roster_exchange_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Export CSV and JSON files of the providers each payer should add, terminate or review.

    The files are staged, read back and validated against each other and the manifest before they
    replace ``<output>/run_date=<date>/roster_exchange``. Returns the records as read back.
    """
    run_date = run_date or default_run_date()
    extracts = ("payer_rosters", "reference_providers", "claims")
    rosters, reference, claims = (
        read_extract(spark, source, name) for name in extracts
    )
    records = materialize(
        with_billing(roster_actions(rosters, reference, run_date), claims)
    )
    run_path = child_path(
        output_folder(spark, output), f"run_date={run_date.isoformat()}"
    )
    with staging(spark, run_path, DELIVERY_FOLDER) as staging_path:
        write_delivery(records, rosters.select("payer"), staging_path)
        verified = roster_delivery_check(spark, staging_path, run_path)
        verified.write.parquet(child_path(staging_path, "verified_records"))
    return spark.read.schema(RECORD_SCHEMA).parquet(
        child_path(run_path, DELIVERY_FOLDER, "verified_records")
    )


def roster_actions(
    rosters: DataFrame, reference: DataFrame, run_date: dt.date
) -> DataFrame:
    """Compare rosters on ``run_date`` with the reference list and return actions by payer and NPI.

    The action is add for an active provider missing from a payer's roster, terminate for a
    rostered provider who is not active, and review for one missing from the reference list.
    """
    in_network = F.lit(run_date).between(
        NETWORK_PERIOD.first_day, NETWORK_PERIOD.last_day
    )
    reference_status = reference.select(
        "npi",
        F.col("status").eqNullSafe("ACTIVE").alias("is_active"),
        F.nullif("provider_name", F.lit("")).alias("provider_name"),
    )
    providers = (
        reference_status.unionByName(
            rosters.where(in_network)["npi", "payer"], allowMissingColumns=True
        )
        .where(filled("npi"))
        .groupBy("npi")
        .agg(
            F.collect_set("payer").alias("listing"),
            F.bool_or("is_active").alias("is_active"),
            F.min("provider_name").alias("provider_name"),
        )
    )
    is_active = F.col("is_active")
    missing_payers = F.array_except(
        rosters.agg(F.collect_set("payer")).scalar(), "listing"
    )
    affected_payers = F.when(is_active, missing_payers).otherwise(F.col("listing"))
    action = first_matching_label(
        {"add": is_active, "terminate": ~is_active}, default="review"
    )
    return providers.withColumn("concerned", affected_payers).select(
        F.explode("concerned").alias("payer"),
        "npi",
        action.alias("action"),
        "provider_name",
    )


def with_billing(actions: DataFrame, claims: DataFrame) -> DataFrame:
    """Add all-time claim_count and billed_amount totals for each payer and NPI."""
    join_keys = ["payer", "npi"]
    billing = (
        deduplicate_claims(claims.where(filled(*join_keys)), *join_keys, "amount")
        .groupBy(join_keys)
        .agg(F.count("*").alias("claims"), F.sum("amount").alias("amount"))
    )
    return actions.join(billing, join_keys, "left").select(
        *actions.columns,
        F.zeroifnull("claims").alias("claim_count"),
        F.zeroifnull("amount").cast(MONEY_TOTAL).alias("billed_amount"),
    )


def write_delivery(records: DataFrame, payers: DataFrame, folder: str) -> None:
    """Write the records as CSV and JSON, plus a manifest that includes payers with no records."""
    partitioned = records.withColumn("recipient", F.col("payer")).hint(
        "rebalance", "recipient"
    )
    sorted_records = partitioned.sortWithinPartitions("recipient", "npi")
    for text_format in get_args(TextFormat):
        write_text(
            sorted_records, child_path(folder, text_format), text_format, ["recipient"]
        )
    manifest = _compute_control_totals(
        records.unionByName(payers.distinct(), allowMissingColumns=True)
    )
    write_text(manifest.orderBy("payer"), child_path(folder, "manifest"), "json")


def roster_delivery_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the roster delivery at ``source`` and return its records.

    Malformed records are written to quarantined_roster_records. Raises :class:`DeliveryError` if
    any record is malformed, the CSV and JSON differ, or the totals do not match the manifest.
    """
    csv_result, json_result = (
        read_text(
            spark,
            child_path(source, text_format),
            text_format,
            RECORD_SCHEMA,
            _REQUIRED_COLUMNS,
        )
        for text_format in get_args(TextFormat)
    )
    manifest = read_text(
        spark, child_path(source, "manifest"), "json", MANIFEST_SCHEMA, ["record_count"]
    )
    rejected = reduce(
        DataFrame.unionByName, (r.rejected for r in (csv_result, json_result, manifest))
    )
    expected_totals = manifest.loaded.where(F.col("record_count") != 0)
    violations = {
        "records are unreadable": publish(
            rejected, output_folder(spark, output), QUARANTINE_TABLE
        ),
        "records differ between the formats": _symmetric_difference(
            csv_result.loaded, json_result.loaded
        ),
        "totals differ from the manifest": _symmetric_difference(
            _compute_control_totals(csv_result.loaded), expected_totals
        ),
    }
    if errors := [
        f"{count} {message}"
        for message, df in violations.items()
        if (count := df.count())
    ]:
        raise DeliveryError("; ".join(errors))
    return csv_result.loaded


def _compute_control_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("payer").agg(
        F.count("npi").alias("record_count"),
        sum_or_zero("billed_amount").alias("billed_total"),
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed = left.withColumn("excess", F.lit(1)).unionByName(
        right.withColumn("excess", F.lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("excess").alias("excess"))
        .where("excess != 0")
    )
